"""Named measures, evaluated in a BI-style filter context of slicers and grouping columns."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_if,
    expr,
    grouping_id,
    lit,
    when,
)

from starwright.errors import UsageError

Slicers = Mapping[str, Collection]


@dataclass(frozen=True)
class Aggregate:
    """A SQL aggregate call over the facts in the current group that match the slicers."""

    sql: str


@dataclass(frozen=True)
class CountAcross:
    """A fact count with every filter on ``column`` removed, or replaced by ``column = equal_to``.

    Both the slicer and the grouping on that column are ignored; all other filters still apply.
    """

    column: str
    equal_to: str | None = None


@dataclass(frozen=True)
class Formula:
    """A SQL expression over the measures named in ``inputs``."""

    sql: str
    inputs: tuple[str, ...] = ()


Measure = Aggregate | CountAcross | Formula


class MeasureSet:
    """Named measures, each declared after its dependencies. Any subset is evaluated in one scan."""

    def __init__(self, measures: Mapping[str, Measure]):
        self.measures = dict(measures)

    def evaluate(
        self,
        facts: DataFrame,
        names: Sequence[str],
        by: Sequence[str] = (),
        slicers: Slicers | None = None,
    ) -> DataFrame:
        """Evaluate the named measures for each ``by`` group that has a fact matching all slicers.

        ``slicers`` maps columns to their allowed values. Without ``by`` the result is one row, even if no facts match.
        """
        return self._evaluate(facts, names, by, [by], slicers or {}).select(*by, *names)

    def drill_down(
        self,
        facts: DataFrame,
        names: Sequence[str],
        hierarchy: Sequence[str],
        slicers: Slicers | None = None,
        from_depth: int = 0,
    ) -> DataFrame:
        """Evaluate the measures directly from the facts at each hierarchy level; ``depth`` 0 is the grand total."""
        grouping_sets = [
            hierarchy[:depth] for depth in range(from_depth, len(hierarchy) + 1)
        ]
        depth = (len(hierarchy) - bit_count("_level")).alias("depth")
        return self._evaluate(
            facts, names, hierarchy, grouping_sets, slicers or {}
        ).select(depth, *hierarchy, *names)

    def by_each(
        self,
        facts: DataFrame,
        names: Sequence[str],
        columns: Sequence[str],
        slicers: Slicers | None = None,
    ) -> DataFrame:
        """Evaluate the measures by each column separately, returning a row per ``dimension`` and string ``member``.

        If any facts match, the row where both are null holds the grand total.
        """
        result = self._evaluate(
            facts,
            names,
            columns,
            [[], *([column] for column in columns)],
            slicers or {},
        )
        grouped_by = [
            when(expr(f"getbit(_level, {bit}) = 0"), name)
            for bit, name in enumerate(reversed(columns))
        ]
        member = coalesce(*(col(column).cast("string") for column in columns))
        return result.select(
            coalesce(*grouped_by).alias("dimension"), member.alias("member"), *names
        )

    def _evaluate(
        self,
        facts: DataFrame,
        names: Sequence[str],
        by: Sequence[str],
        grouping_sets: Sequence[Sequence[str]],
        slicers: Slicers,
    ) -> DataFrame:
        required_measures = self._needed(names)
        overridden_cols = {
            measure.column
            for measure in required_measures.values()
            if isinstance(measure, CountAcross)
        }
        # Slicers that no measure overrides filter the scan. The others become conditions inside the aggregates.
        scan_slicers = {
            column: values
            for column, values in slicers.items()
            if column not in overridden_cols
        }
        agg_slicers = {
            column: values
            for column, values in slicers.items()
            if column in overridden_cols
        }
        flags = {"_selected": _slicer_predicate(agg_slicers)}
        aggregates = [expr("bool_or(_selected) AS _has_facts")]
        for name, measure in required_measures.items():
            if isinstance(measure, Aggregate):
                aggregates.append(
                    expr(
                        measure.sql
                        + (" FILTER (WHERE _selected)" if agg_slicers else "")
                    ).alias(name)
                )
            elif isinstance(measure, CountAcross):
                flags[f"_in_{name}"] = _slicer_predicate(
                    _override_slicers(agg_slicers, measure)
                )
                aggregates.append(count_if(f"_in_{name}").alias(name))
        flagged = facts.filter(_slicer_predicate(scan_slicers)).withColumns(flags)
        if len(grouping_sets) == 1:
            result = flagged.groupBy(*by).agg(lit(0).alias("_level"), *aggregates)
        else:
            result = flagged.groupingSets(grouping_sets, *by).agg(
                grouping_id().alias("_level"), *aggregates
            )
        for name, measure in required_measures.items():
            if isinstance(measure, Formula):
                result = result.withColumn(name, expr(measure.sql))
            elif isinstance(measure, CountAcross) and measure.column in by:
                window = Window.partitionBy(
                    "_level", *(column for column in by if column != measure.column)
                )
                result = result.withColumn(name, F.sum(name).over(window))
        return result.filter("_has_facts") if by else result

    def _needed(self, names: Sequence[str]) -> dict[str, Measure]:
        """Return the named measures and their transitive dependencies, in declaration order."""
        if unknown := [name for name in names if name not in self.measures]:
            raise UsageError(f"unknown measures: {', '.join(unknown)}")
        required_names = set(names)
        for name, measure in reversed(self.measures.items()):
            if name in required_names and isinstance(measure, Formula):
                required_names.update(measure.inputs)
        return {
            name: measure
            for name, measure in self.measures.items()
            if name in required_names
        }


def _override_slicers(slicers: Slicers, measure: CountAcross) -> Slicers:
    other_slicers = {
        column: values for column, values in slicers.items() if column != measure.column
    }
    return (
        other_slicers
        if measure.equal_to is None
        else {**other_slicers, measure.column: [measure.equal_to]}
    )


def _slicer_predicate(slicers: Slicers) -> Column:
    """Build a predicate for facts that match every slicer. A slicer that includes ``None`` also matches nulls."""
    conditions = [
        col(column).isin(list(values)) | (col(column).isNull() & lit(None in values))
        for column, values in slicers.items()
    ]
    return reduce(and_, conditions, lit(True))
