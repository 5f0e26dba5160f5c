"""Batched prechecks for data tests, so that only tests that may fail need to query for violating rows.

Most tests reduce to value counts on one or two tables. Each column set is scanned and shuffled once, as 64-bit hashes,
however many tests count it. Table equality checks only compare sums of the hashes.
A hash collision can cause a false positive, which only costs time, or a false negative, with a probability of
the table's row count in 2 ** 64.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, compress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from starwright.functions.columns import alias_columns, quoted
from starwright.operators.compare import row_hash_sql
from starwright.operators.joins import union_by_name
from starwright.plans.concurrency import run_concurrently

# Failure condition for a precheck whose two sides must contain the same multiset of values.
COUNT_MISMATCH = "here <> there"


@dataclass(frozen=True)
class Precheck:
    """Counts each value of ``columns`` in ``table`` as ``here``, and of ``other_columns`` in ``other`` as ``there``.

    ``alarm`` is the SQL failure condition over the two counts and ``has_null``, which is true if any column is null.
    If ``columns`` is omitted, all columns common to both tables are compared.
    """

    alarm: str
    table: str
    columns: tuple[str, ...] | None = None
    other: str | None = None
    other_columns: tuple[str, ...] | None = None

    def sides(
        self, tables: Mapping[str, DataFrame]
    ) -> list[tuple[str, tuple[str, ...]]]:
        """Return the one or two ``(table, columns)`` pairs to count."""
        columns = self.columns
        if columns is None:
            columns = tuple(
                name
                for name in tables[self.other].columns
                if name in tables[self.table].columns
            )
        return [
            (self.table, columns),
            *([(self.other, self.other_columns or columns)] if self.other else []),
        ]


class _IndexedPrecheck(NamedTuple):
    """A precheck with its list index (``place``) and the indices of its hashed DataFrames (``sides``)."""

    place: int
    alarm: str
    sides: tuple[int, ...]


def find_failed_prechecks(
    tables: Mapping[str, DataFrame], prechecks: Iterable[Precheck]
) -> set[Precheck]:
    """Return the prechecks whose failure condition is true for at least one value."""
    values: list[DataFrame] = []
    plans_by_hash = defaultdict(dict)

    @cache
    def register_side(table: str, columns: tuple[str, ...]) -> int:
        """Return the side's ID. Tables and views with equivalent plans share an ID to avoid duplicate work."""
        has_null = " OR ".join(f"{quoted(name)} IS NULL" for name in columns) or "false"
        hashed_df = tables[table].selectExpr(
            f"{row_hash_sql(columns)} AS value", f"{has_null} AS has_null"
        )
        # Unlike the plans that ``sameSemantics`` compares, optimized plans have their projections collapsed.
        plan = hashed_df._jdf.queryExecution().optimizedPlan()
        candidate_plans = plans_by_hash[plan.semanticHash()]
        for side_id, candidate in candidate_plans.items():
            if plan.sameResult(candidate):
                return side_id
        candidate_plans[len(values)] = plan
        values.append(hashed_df)
        return len(values) - 1

    prechecks = list(dict.fromkeys(prechecks))
    indexed = [
        _IndexedPrecheck(
            index,
            check.alarm,
            tuple(register_side(*side) for side in check.sides(tables)),
        )
        for index, check in enumerate(prechecks)
    ]
    jobs = [
        partial(_compare_counts, values, group)
        for group in _group_by_shared_sides(
            c for c in indexed if c.alarm != COUNT_MISMATCH
        )
    ]
    if equality_checks := [check for check in indexed if check.alarm == COUNT_MISMATCH]:
        jobs.insert(0, partial(_compare_checksums, values, equality_checks))
    results = run_concurrently(values[0].sparkSession, *jobs) if jobs else []
    return {prechecks[index] for failed_indices in results for index in failed_indices}


def _group_by_shared_sides(
    prechecks: Iterable[_IndexedPrecheck],
) -> list[list[_IndexedPrecheck]]:
    """Group prechecks into connected components, so that no two groups share a side."""
    groups: list[list[_IndexedPrecheck]] = []
    for check in prechecks:
        overlapping = [
            group
            for group in groups
            if set(check.sides).intersection(_get_side_ids(group))
        ]
        groups = [
            *(group for group in groups if group not in overlapping),
            [*chain(*overlapping), check],
        ]
    return groups


def _get_side_ids(prechecks: Iterable[_IndexedPrecheck]) -> list[int]:
    return sorted({side_id for check in prechecks for side_id in check.sides})


def _union_sides(values: Sequence[DataFrame], side_ids: Iterable[int]) -> DataFrame:
    return union_by_name(
        values[side_id].selectExpr("*", f"{side_id} AS side") for side_id in side_ids
    )


def _compare_counts(
    values: Sequence[DataFrame], prechecks: Sequence[_IndexedPrecheck]
) -> list[int]:
    """Return the indices of the failed prechecks, using a single shuffle that includes each side once."""
    side_ids = _get_side_ids(prechecks)
    aggregations = {
        f"side_{side_id}": f"count_if(side = {side_id})" for side_id in side_ids
    }
    counts_df = (
        _union_sides(values, side_ids)
        .groupBy("value", "has_null")
        .agg(*alias_columns(aggregations))
    )
    for check in prechecks:
        left_count, right_count, *_ = *(
            col(f"side_{side_id}") for side_id in check.sides
        ), lit(0)
        counts_df = counts_df.withColumns({"here": left_count, "there": right_count})
        counts_df = counts_df.withColumn(
            f"alarm_{check.place}", expr(f"here + there > 0 AND ({check.alarm})")
        )
    failure_flags = counts_df.selectExpr(
        *(f"bool_or(alarm_{check.place})" for check in prechecks)
    ).first()
    return [check.place for check in compress(prechecks, failure_flags)]


def _compare_checksums(
    values: Sequence[DataFrame], prechecks: Sequence[_IndexedPrecheck]
) -> list[int]:
    """Return the indices of the prechecks whose sides differ as multisets. Only partial sums are shuffled.

    Hashes are summed in 16-bit chunks to avoid integer overflow.
    """
    chunk_sums = [
        expr(f"sum(shiftright(value, {shift}) & 65535)") for shift in range(0, 64, 16)
    ]
    checksums_df = (
        _union_sides(values, _get_side_ids(prechecks))
        .groupBy("side")
        .agg(array(count("*"), *chunk_sums))
    )
    checksums_by_side = dict(checksums_df.collect())
    checksums_by_check = {
        check.place: [*map(checksums_by_side.get, check.sides), None]
        for check in prechecks
    }
    return [
        index
        for index, (left, right, *_) in checksums_by_check.items()
        if left != right
    ]
