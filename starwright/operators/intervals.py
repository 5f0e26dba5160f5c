"""Overlap counts for date intervals, computed without a pairwise self-join."""

from pyspark.sql import DataFrame

from starwright.functions.columns import alias_columns
from starwright.operators.joins import enrich
from starwright.sources.scratch import materialize


def with_overlap_counts(
    df: DataFrame, start_col: str, end_col: str, by: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of other rows in the ``by`` group that overlap the row's inclusive interval.

    Rows with a null group or date, or that end before they start, are treated as empty intervals. The count is the
    number of other intervals that start on or before the row's end date, minus those that end before its start date.
    Both come from running totals over one row per group and day, so window size is bounded by the date range
    regardless of group size.
    """
    is_valid = f"{by} IS NOT NULL AND {start_col} <= {end_col}"
    events = df.filter(is_valid).selectExpr(
        f"{by} AS grp",
        f"stack(2, {start_col}, 1, 0, {end_col}, 0, 1) AS (day, starts, ends)",
    )
    daily_counts = events.groupBy("grp", "day").agg(
        *alias_columns({"starts": "sum(starts)", "ends": "sum(ends)"})
    )
    window_sql = "OVER (PARTITION BY grp ORDER BY day)"
    running_totals = materialize(
        daily_counts.selectExpr(
            "(grp, day) AS at",
            f"sum(starts) {window_sql} AS started",
            f"sum(ends) {window_sql} - ends AS ended",
        )
    )
    bounds = {"_first": start_col, "_last": end_col}
    keyed = df.select(
        "*",
        *alias_columns(
            {
                key: f"struct({by} AS grp, {date_col} AS day)"
                for key, date_col in bounds.items()
            }
        ),
    )
    enriched = enrich(
        keyed,
        {
            "_first": running_totals.selectExpr("at AS _first", "ended AS _ended"),
            "_last": running_totals.selectExpr("at AS _last", "started AS _started"),
        },
    )
    return enriched.select(
        *df.columns,
        *alias_columns({output_col: f"IF({is_valid}, _started - _ended - 1, 0)"}),
    )
