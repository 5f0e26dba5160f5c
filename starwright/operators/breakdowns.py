"""Grouped reports: multi-dimension aggregations in one scan, percentages, rankings and crosstabs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    grouping,
    lit,
    replace,
    sort_array,
    struct,
    when,
)

from starwright.functions.columns import ColumnLike, as_column, alias_columns
from starwright.functions.numbers import percent
from starwright.operators.joins import lookup_join
from starwright.operators.ordering import number_rows
from starwright.sources.literals import literal_table
from starwright.sources.scratch import checkpoint, materialize

TOTAL_LABEL = "Total"

_HEADINGS_SCHEMA = "label string, place bigint"


def aggregate_by_dimensions(
    rows: DataFrame,
    dimensions: Mapping[str, ColumnLike],
    measures: Mapping[str, ColumnLike],
) -> DataFrame:
    """Aggregate by each dimension separately in one scan, returning a row per ``dimension`` and string ``member``."""
    group_cols = {f"_by_{name}": as_column(value) for name, value in dimensions.items()}
    dimension = coalesce(
        *(when(grouping(f"_by_{name}") == 0, name) for name in dimensions)
    )
    grouped = rows.withColumns(group_cols).groupingSets(
        [[name] for name in group_cols], *group_cols
    )
    member = coalesce(*(col(name).cast("string") for name in group_cols))
    return grouped.agg(dimension.alias("dimension"), *alias_columns(measures)).select(
        "dimension", member.alias("member"), *measures
    )


def with_percentage(df: DataFrame, count: str) -> DataFrame:
    """Add ``pct``, each member's percentage of its dimension total, to the result of ``aggregate_by_dimensions``.

    Supports high-cardinality dimensions, since only the totals (one row per dimension) are broadcast.
    """
    df = checkpoint(df)
    totals = df.groupBy("dimension").agg(F.sum(count).alias("_total"))
    return (
        df.join(broadcast(totals), "dimension")
        .withColumn("pct", percent(count, "_total"))
        .drop("_total")
    )


def top_k(
    rows: DataFrame, order: Sequence[ColumnLike], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``place``. Each task emits at most ``k`` rows per group."""
    candidates = rows if by else rows.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates.withColumn("place", row_number).filter(col("place") <= k)


@dataclass(frozen=True)
class Crosstab:
    """Row counts by two categorical columns of any cardinality.

    ``headings`` maps each column ``label`` to its position (``place``) from 1 to ``width``, with the total last.
    ``counts`` holds the non-empty cells and totals as ``is_total``, ``name`` (the row label), ``place`` and ``count``.
    """

    row: str
    column: str
    width: int
    headings: DataFrame
    counts: DataFrame

    def wide(self, names: Sequence[str]) -> DataFrame:
        """Pivot to wide format: one column per label, named by ``names``, plus a ``total`` column."""
        positions = {name: position for position, name in enumerate(names, start=1)} | {
            "total": self.width
        }
        aggregates = {
            name: f"sum(IF(place = {position}, count, 0))"
            for name, position in positions.items()
        }
        return self.counts.groupBy("is_total", col("name").alias(self.row)).agg(
            *alias_columns(aggregates)
        )

    def cells(self) -> DataFrame:
        """Return one row per cell, including empty cells and totals. ``all_rows`` and ``all_columns`` flag totals."""
        row_totals = self.counts.filter(col("place") == self.width)
        zeros = row_totals.selectExpr(
            "is_total",
            "name",
            f"explode(sequence(1L, {self.width})) AS place",
            "0L AS count",
        )
        grid = (
            self.counts.unionByName(zeros)
            .groupBy("is_total", "name", "place")
            .agg(F.sum("count").alias("count"))
        )
        output_cols = {
            "all_rows": "is_total",
            "all_columns": f"place = {self.width}",
            self.row: "name",
            self.column: "label",
        }
        return lookup_join(grid, self.headings, ["place"]).select(
            *alias_columns(output_cols), "count"
        )

    def sheet(self) -> DataFrame:
        """Render the crosstab as ordered CSV lines: header, data rows, then totals."""
        labels = sort_array(
            collect_list(struct("place", _escape_csv_field("label").alias("text")))
        )["text"]
        header = self.headings.agg(
            lit(-1), lit(""), concat_ws(",", _escape_csv_field(lit(self.row)), labels)
        )
        gap_size_sql = "place - lag(place, 1, 0) OVER (PARTITION BY is_total, name ORDER BY place) - 1"
        padded = self.counts.selectExpr(
            "*", f"repeat('0,', int({gap_size_sql})) || count AS text"
        )
        line = concat_ws(
            ",",
            _escape_csv_field("name"),
            expr("sort_array(collect_list((place, text))).text"),
        )
        body = (
            padded.groupBy("is_total", "name")
            .agg(line.alias("line"))
            .selectExpr("int(is_total)", "name", "line")
        )
        return (
            body.union(header)
            .toDF("section", "name", "line")
            .orderBy("section", "name")
            .select("line")
        )


def crosstab(
    rows: DataFrame, row: str, column: str, labels: Sequence[str] | None = None
) -> Crosstab:
    """Count rows by two non-null string columns, with row and column totals.

    Only rows whose ``column`` value is in ``labels`` are counted. ``labels`` defaults to the sorted distinct values.
    """
    spark = rows.sparkSession
    cells = rows.groupBy(col(row).alias("name"), col(column).alias("label")).count()
    if labels is None:
        cells = materialize(cells)
        headings = materialize(
            number_rows(cells.select("label").distinct(), ["label"], "place")
        )
        width = headings.count() + 1
    else:
        headings = literal_table(
            spark,
            [(label, position) for position, label in enumerate(labels, start=1)],
            _HEADINGS_SCHEMA,
        )
        width = len(labels) + 1
    # Each cell contributes to its own count and to the row, column and grand totals. The grand total always exists.
    contributions = lookup_join(cells, headings, ["label"], "inner").selectExpr(
        f"stack(2, false, name, true, '{TOTAL_LABEL}') AS (is_total, name)",
        f"array(place, {width}) AS places",
        "count",
    )
    contributions = contributions.selectExpr(
        "is_total", "name", "explode(places) AS place", "count"
    )
    zero_total = literal_table(
        spark, [(True, TOTAL_LABEL, width, 0)], contributions.schema.toDDL()
    )
    counts = (
        contributions.union(zero_total)
        .groupBy("is_total", "name", "place")
        .agg(F.sum("count").alias("count"))
    )
    headings = headings.union(
        literal_table(spark, [(TOTAL_LABEL, width)], _HEADINGS_SCHEMA)
    )
    return Crosstab(row, column, width, headings, materialize(counts))


def _escape_csv_field(text: ColumnLike) -> Column:
    text, quote = as_column(text), lit('"')
    return when(
        text.rlike('[",\\r\\n]'), concat(quote, replace(text, quote, lit('""')), quote)
    ).otherwise(text)
