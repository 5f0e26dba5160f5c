"""A pre-aggregated trip summary for the dashboard, so charts never scan trip-level data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwright.errors import DataQualityError
from starwright.functions.columns import alias_columns
from starwright.functions.numbers import rounded_quotient
from starwright.operators.breakdowns import aggregate_by_dimensions
from starwright.plans.models import Catalog, Model
from starwright.plans.stages import Stage, run_stages
from starwright.sources.store import Draft, Store
from starwright.sources.tables import Source, require_structure
from starwright.trips.base import (
    COMPLETE_MONTHS,
    build_base_trips,
    pickup_range_sql,
    read_trips,
)

SUMMARY = "trip_summary"
SUMMARY_SCHEMA = """kind string, member string, trips bigint,
                    avg_fare decimal(12,2), avg_total decimal(12,2), avg_miles decimal(12,2)"""

# Grouping expression for each ``kind`` of summary row: month, pickup zone and hour.
SUMMARY_DIMENSIONS = {
    "MES": "month(pickup_date)",
    "ZONA": "pickup_location_id",
    "HORA": "pickup_hour",
}


def _build_view(name: str, kind: str, key_column: str, data_type: str) -> Model:
    def select_dimension(summary: DataFrame) -> DataFrame:
        df = summary.filter(summary.kind == kind)
        return df.select(
            df.member.cast(data_type).alias(key_column), *summary.columns[2:]
        )

    return Model(name, (SUMMARY,), select_dimension, (key_column,))


VIEWS = [
    _build_view("trips_by_month", "MES", "pickup_month", "int"),
    _build_view("trips_by_zone", "ZONA", "pickup_location_id", "string"),
    _build_view("trips_by_hour", "HORA", "pickup_hour", "int"),
]


def summarize_trips(base_trips: DataFrame) -> DataFrame:
    """Compute trip counts and exact means by month, by zone and by hour in a single scan.

    Each dimension is rolled up from a few thousand pre-aggregated groups, so a trip is summed once, not three times.
    """
    amounts = {
        "avg_fare": "fare_amount",
        "avg_total": "total_amount",
        "avg_miles": "trip_distance",
    }
    sums = {
        "n": "count(*)",
        **{amount: f"sum({amount})" for amount in amounts.values()},
    }
    pre_aggregated = (
        base_trips.filter(pickup_range_sql(*COMPLETE_MONTHS))
        .groupBy(*alias_columns(SUMMARY_DIMENSIONS))
        .agg(*alias_columns(sums))
    )
    means = {
        name: rounded_quotient(f"sum({amount})", "sum(n)")
        for name, amount in amounts.items()
    }
    summary = aggregate_by_dimensions(
        pre_aggregated,
        {kind: kind for kind in SUMMARY_DIMENSIONS},
        {"trips": "sum(n)", **means},
    )
    return summary.withColumnRenamed("dimension", "kind")


def build_dashboard(
    spark: SparkSession, source: Source, output_path: str, *, force: bool = False
) -> Catalog:
    """Write the summary if it is missing or ``force`` is set, always validate it, and return it with its views."""

    def write_summary(draft: Draft) -> None:
        draft.replace(
            SUMMARY, summarize_trips(build_base_trips(read_trips(spark, source)))
        )

    summary = run_stages(
        Store(spark, output_path),
        [Stage("summary", (SUMMARY,), write_summary)],
        force=force,
    )[SUMMARY]
    _validate_summary(summary)
    return Catalog({SUMMARY: summary}, VIEWS)


def _validate_summary(summary: DataFrame) -> None:
    require_structure(SUMMARY, summary.schema, StructType.fromDDL(SUMMARY_SCHEMA))
    totals = summary.selectExpr(
        *(
            f"sum(trips) FILTER (WHERE kind = '{kind}') AS {kind}"
            for kind in SUMMARY_DIMENSIONS
        )
    ).first()
    if len(set(totals)) > 1:
        raise DataQualityError(
            f"the kinds of {SUMMARY} add up to different numbers of trips: {totals.asDict()}"
        )
