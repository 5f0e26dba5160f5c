"""Declared data tests. A test names its violating rows; it passes when there are none."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, struct

from starwright.errors import DataQualityError
from starwright.functions.columns import quoted, make_unique_column_name
from starwright.operators.compare import multiset_diff, compute_totals, totals_diff
from starwright.operators.dedup import repeated_keys
from starwright.operators.joins import (
    join_fanout,
    lookup_join,
    orphan_keys,
    union_by_name,
)
from starwright.operators.rules import violations
from starwright.operators.screens import COUNT_MISMATCH, Precheck, find_failed_prechecks
from starwright.operators.sizing import fits_broadcast, disable_broadcast
from starwright.sources.literals import literal_table
from starwright.sources.scratch import materialize

Tables = Mapping[str, DataFrame]

_CHECK_KEY_COLUMNS = ["source", "test_name", "subject"]
_ROW_COUNT_MEASURE = {"rows": "count(*)"}
_REPEATED = "here > 1 AND NOT has_null"
_UNMATCHED = "here > 0 AND there = 0"


@dataclass(frozen=True)
class Check:
    """A test of the table ``source``.

    ``demand`` is either a SQL predicate that every row must satisfy, where unknown passes, or a function that is
    given all tables and returns the violating rows. A test with ``screens`` can fail only if one raises its alarm.
    """

    source: str
    test_name: str
    subject: str
    demand: str | Callable[[Tables], DataFrame]
    screens: tuple[Precheck, ...] = ()


def not_null(source: str, *columns: str, subject: str | None = None) -> Check:
    """No row has a null in any of the columns."""
    return Check(
        source, "not_null", subject or ",".join(columns), _all_not_null_sql(columns)
    )


def unique(
    source: str, *columns: str, subject: str | None = None, every_row: bool = False
) -> Check:
    """No fully non-null value of the columns occurs twice. Each such value violates, or ``every_row`` with it."""

    def repeated(tables: Tables) -> DataFrame:
        values = repeated_keys(
            tables[source].filter(_all_not_null_sql(columns)), columns
        )
        return (
            lookup_join(tables[source], materialize(values), columns, "inner")
            if every_row
            else values
        )

    screen = Precheck(_REPEATED, source, columns)
    return Check(source, "unique", subject or ",".join(columns), repeated, (screen,))


def relationship(
    source: str,
    column: str,
    parent: str,
    parent_key: str | None = None,
    *,
    subject: str | None = None,
) -> Check:
    """Every non-null value of the column is a key of the parent table."""

    def orphans(tables: Tables) -> DataFrame:
        rows = tables[source].filter(_all_not_null_sql([column]))
        keys = tables[parent].select(col(parent_key or column).alias(column))
        if fits_broadcast(keys):
            return lookup_join(rows, keys, [column], "left_anti")
        # Distinct values cannot skew, and the missing ones are usually few enough to be sent to the rows.
        missing = materialize(
            orphan_keys(rows, keys, column).select(col("key_value").alias(column))
        )
        return lookup_join(rows, missing, [column], "left_semi")

    screen = Precheck(
        f"{_UNMATCHED} AND NOT has_null",
        source,
        (column,),
        parent,
        (parent_key or column,),
    )
    return Check(source, "relationships", subject or column, orphans, (screen,))


def same_rows(source: str, origin: str) -> Check:
    """The table holds the same multiset of rows as its origin, over the columns that both have."""

    def differences(tables: Tables) -> DataFrame:
        rows, original = tables[source], tables[origin]
        return multiset_diff(
            original.select(
                *(name for name in original.columns if name in rows.columns)
            ),
            rows,
        )

    return Check(
        source,
        "same_rows",
        origin,
        differences,
        (Precheck(COUNT_MISMATCH, source, other=origin),),
    )


def same_totals(source: str, origin: str, *aggregates: str) -> Check:
    """SQL aggregates give the same result on the table and on its origin."""

    def differences(tables: Tables) -> DataFrame:
        return totals_diff(
            tables[origin],
            tables[source],
            {aggregate: aggregate for aggregate in aggregates},
        )

    return Check(
        source,
        "same_totals",
        origin,
        differences,
        (Precheck(COUNT_MISMATCH, source, other=origin),),
    )


def same_count(source: str, origin: str, set_aside: str | None = None) -> Check:
    """The table has as many rows as its origin, once those of a table ``set_aside`` are added."""

    def difference(tables: Tables) -> DataFrame:
        return totals_diff(
            tables[origin],
            union_by_name(
                tables[name].select() for name in (source, set_aside) if name
            ),
            _ROW_COUNT_MEASURE,
        )

    return Check(
        source,
        "row_count",
        origin,
        difference,
        () if set_aside else (Precheck(COUNT_MISMATCH, source, (), origin),),
    )


def agrees_with(source: str, parent: str, key: str, copied: Mapping[str, str]) -> Check:
    """Each ``copied`` column equals the parent column it was taken from, or is null where there is no parent row."""

    def disagreeing(tables: Tables) -> DataFrame:
        originals = tables[parent].selectExpr(
            key, *(f"{theirs} AS expected_{ours}" for ours, theirs in copied.items())
        )
        rows = tables[source]
        differs = " OR ".join(f"NOT {name} <=> expected_{name}" for name in copied)
        if fits_broadcast(originals):
            return rows.join(broadcast(originals), key, "left").filter(differs)
        # Only the distinct copies meet the parent, and the wrong ones are usually few enough to be sent to the rows.
        copy = make_unique_column_name(rows, "_copy")
        values = struct(key, *copied)
        pairs = (
            rows.select(key, *copied)
            .distinct()
            .join(disable_broadcast(originals), key, "left")
        )
        wrong = materialize(
            pairs.filter(differs).select(values.alias(copy), *originals.columns[1:])
        )
        found = lookup_join(rows.withColumn(copy, values), wrong, [copy], "inner")
        return found.select(
            key, *(quoted(name) for name in found.columns if name not in (key, copy))
        )

    unmatched = Precheck(
        _UNMATCHED, source, (key, *copied), parent, (key, *copied.values())
    )
    ambiguous = Precheck("here > 1 OR has_null", parent, (key,))
    return Check(source, "agrees_with", parent, disagreeing, (unmatched, ambiguous))


def joins_once(source: str, dimension: str, key: str) -> Check:
    """Every key of the table matches exactly one dimension row, so a join neither drops nor multiplies rows."""

    def other_keys(tables: Tables) -> DataFrame:
        return join_fanout(tables[source], tables[dimension], key, _ROW_COUNT_MEASURE)

    screen = Precheck(
        "here > 0 AND (there <> 1 OR has_null)", source, (key,), dimension
    )
    return Check(source, "joins_once", dimension, other_keys, (screen,))


def has_rows(source: str, expected: int) -> Check:
    """The table has exactly this many rows."""
    return Check(
        source,
        "row_count",
        str(expected),
        lambda tables: compute_totals(tables[source], _ROW_COUNT_MEASURE).filter(
            f"amount <> {expected}"
        ),
    )


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)


def prescreen_checks(tables: Tables, checks: Sequence[Check]) -> list[Check]:
    """The tests that may fail: those without screens, and those with a screen that raises its alarm."""
    raised = find_failed_prechecks(
        tables, (screen for check in checks for screen in check.screens)
    )
    return [
        check
        for check in checks
        if not check.screens or raised.intersection(check.screens)
    ]


def find_violations(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """One row per test and violation, with the violating ``row`` as JSON. A table's predicates share one scan."""
    predicates: dict[str, dict[str, str]] = {}
    found = [
        literal_table(
            next(iter(tables.values())).sparkSession, [], "test string, row string"
        )
    ]
    for check in checks:
        test = json.dumps([check.source, check.test_name, check.subject])
        if isinstance(check.demand, str):
            predicates.setdefault(check.source, {})[test] = check.demand
        else:
            found.append(
                check.demand(tables).select(
                    lit(test).alias("test"), expr("to_json(struct(*)) AS row")
                )
            )
    for source, rules in predicates.items():
        as_json = (
            f"to_json(struct({', '.join(map(quoted, tables[source].columns))})) AS row"
        )
        broken = tables[source].filter(
            " OR ".join(f"NOT ({rule})" for rule in rules.values())
        )
        found.append(
            violations(broken, rules, unknown_passes=True).selectExpr(
                "rule_name AS test", as_json
            )
        )
    identity = [
        f"from_json(test, 'array<string>')[{place}] AS {name}"
        for place, name in enumerate(_CHECK_KEY_COLUMNS)
    ]
    return union_by_name(found).selectExpr(*identity, "row")


def summarize_checks(checks: Sequence[Check], violating: DataFrame) -> DataFrame:
    """One row per declared test, with its number of ``failures`` and whether it ``passed``."""
    identities = [(check.source, check.test_name, check.subject) for check in checks]
    declared = literal_table(
        violating.sparkSession,
        identities,
        "source string, test_name string, subject string",
    )
    failures = violating.groupBy(*_CHECK_KEY_COLUMNS).agg(count("*").alias("failures"))
    results = declared.join(failures, _CHECK_KEY_COLUMNS, "left")
    return results.selectExpr(
        *_CHECK_KEY_COLUMNS,
        "nvl(failures, 0) AS failures",
        "failures IS NULL AS passed",
    )


def require_passed(results: DataFrame, what: str) -> None:
    """Raise once, naming every row of a per-check result table that has not ``passed``."""
    failed = results.filter("passed IS NOT TRUE").drop("passed").collect()
    if failed:
        lines = sorted(
            ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in failed
        )
        raise DataQualityError("\n  ".join([f"{what}: {len(failed)} failed", *lines]))
