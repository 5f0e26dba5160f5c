"""Base trip tables in two layouts: one unpartitioned, the other partitioned by day and clustered by zone."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwright.errors import DataQualityError
from starwright.functions.columns import alias_columns
from starwright.functions.numbers import money_sum, rounded_mean
from starwright.operators.compare import combine_summaries
from starwright.operators.joins import with_labels, union_by_name
from starwright.plans.concurrency import run_concurrently
from starwright.sources.layouts import cluster_by_range
from starwright.sources.scratch import checkpoint
from starwright.sources.store import Draft, Store, Version
from starwright.sources.tables import Source
from starwright.trips.base import WHOLE_YEAR, ZONES, build_base_trips, read_trips

UNPARTITIONED_TABLE = "trips_plain"
PARTITIONED_TABLE = "trips_by_day"
PARTITION_COLUMN = "pickup_date"
# Maintained alongside ``PARTITIONED_TABLE`` by the streaming load.
DAILY_TOTALS = "daily_totals"


def prepare_partitioned_write(trips_df: DataFrame) -> DataFrame:
    """Cluster trips by pickup date and zone for a write partitioned by ``PARTITION_COLUMN``."""
    return cluster_by_range(trips_df, [PARTITION_COLUMN, *ZONES])


def write_layouts(draft: Draft, trips_df: DataFrame) -> None:
    """Overwrite ``UNPARTITIONED_TABLE`` and ``PARTITIONED_TABLE``, and unregister any now-stale daily totals."""
    draft.unlist(DAILY_TOTALS)
    run_concurrently(
        trips_df.sparkSession,
        lambda: draft.replace(UNPARTITIONED_TABLE, trips_df),
        lambda: draft.replace(
            PARTITIONED_TABLE,
            prepare_partitioned_write(trips_df),
            day_column=PARTITION_COLUMN,
        ),
    )


def build_tables(
    spark: SparkSession, source: Source, output: str, *, force: bool = False
) -> DataFrame:
    """Write both layouts, publish them if their counts and sums match, and return the reconciliation report."""
    draft = Store(spark, output).draft()
    if not force:
        draft.refuse_existing(UNPARTITIONED_TABLE, PARTITIONED_TABLE)
    write_layouts(draft, build_base_trips(read_trips(spark, source)))
    comparison_df = checkpoint(compare_layouts(draft))
    if mismatch := comparison_df.filter(
        "NOT (counts_equal AND fares_equal AND totals_equal)"
    ).first():
        raise DataQualityError(f"the two trip tables differ: {mismatch.asDict()}")
    draft.publish()
    return comparison_df


def compare_layouts(version: Version) -> DataFrame:
    """Reconcile row counts and sums between the two stored tables and return a single-row report."""
    sum_aggs = {
        "fare_sum": money_sum("fare_amount"),
        "total_sum": money_sum("total_amount"),
    }
    unpartitioned_aggs = {
        "base_rows": "count(*)",
        **{f"base_{name}": expr for name, expr in sum_aggs.items()},
    }
    partitioned_aggs = {
        "optimized_rows": "count(*)",
        "day_partitions": f"count(DISTINCT {PARTITION_COLUMN})",
        **sum_aggs,
    }
    summary_df = combine_summaries(
        version[UNPARTITIONED_TABLE].agg(*alias_columns(unpartitioned_aggs)),
        version.read_days(PARTITIONED_TABLE, *WHOLE_YEAR).agg(
            *alias_columns(partitioned_aggs)
        ),
    )
    return summary_df.selectExpr(
        "base_rows",
        *partitioned_aggs,
        "base_rows = optimized_rows AS counts_equal",
        "base_fare_sum <=> fare_sum AS fares_equal",
        "base_total_sum <=> total_sum AS totals_equal",
        "base_rows >= 1000000 AS at_least_million",
    )


def read_zone_trips(
    version: Version, zone: str, start_date: date, end_date: date
) -> dict[str, DataFrame]:
    """Return the trips for a pickup zone and inclusive date range, keyed by the layout they were read from."""
    trips_by_layout = {
        "partitioned": version.read_days(PARTITIONED_TABLE, start_date, end_date),
        "plain": version[UNPARTITIONED_TABLE].filter(
            col(PARTITION_COLUMN).between(start_date, end_date)
        ),
    }
    return {
        layout: df.filter(col("pickup_location_id") == zone)
        for layout, df in trips_by_layout.items()
    }


def summarize_zone_fares(
    version: Version, zone: str, start_date: date, end_date: date
) -> DataFrame:
    """Return the trip count, mean fare and total fare for a pickup zone and date range, one row per layout."""
    aggs = {
        "trips": "count(*)",
        "avg_fare": rounded_mean("fare_amount"),
        "fare_sum": money_sum("fare_amount"),
    }
    trips_by_layout = read_zone_trips(version, zone, start_date, end_date)
    return union_by_name(
        with_labels(df.agg(*alias_columns(aggs)), layout=layout)
        for layout, df in trips_by_layout.items()
    )
