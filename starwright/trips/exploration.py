"""Data profiling of raw trips before cleaning. Each query is a single scan with a small shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import month

from starwright.functions.columns import alias_columns
from starwright.functions.numbers import rounded_mean
from starwright.trips.base import WHOLE_YEAR, YEAR, pickup_range_sql

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000


def quality_counters(trips: DataFrame) -> DataFrame:
    """Return one row with the failure count for each data quality check. A trip may fail several checks."""
    checks = {
        "null_pickup": "pickup_datetime IS NULL",
        "null_dropoff": "dropoff_datetime IS NULL",
        "invalid_duration": "dropoff_datetime <= pickup_datetime",
        f"outside_{YEAR}": f"NOT {pickup_range_sql(*WHOLE_YEAR)}",
        "bad_distance": "nvl(trip_distance, 0) <= 0",
        "bad_fare": "nvl(fare_amount, 0) <= 0",
        "bad_total": "nvl(total_amount, 0) <= 0",
        "missing_origin": "nvl(pickup_location_id, '') = ''",
        "missing_destination": "nvl(dropoff_location_id, '') = ''",
        "null_passengers": "passenger_count IS NULL",
    }
    return trips.selectExpr(
        "count(*) AS total_rows",
        *(f"count_if({condition}) AS {name}" for name, condition in checks.items()),
        "min(pickup_datetime) AS first_pickup",
        "max(pickup_datetime) AS last_pickup",
    )


def monthly_metrics(trips: DataFrame) -> DataFrame:
    """Compute monthly counts, exact means and approximate median fare for trips with a positive distance and fare."""
    measures = {
        "trips": "count(*)",
        "avg_miles": rounded_mean("trip_distance"),
        "avg_fare": rounded_mean("fare_amount"),
        "avg_total": rounded_mean("total_amount"),
        "median_fare": f"percentile_approx(fare_amount, 0.5, {MEDIAN_ACCURACY})",
    }
    filtered_trips = trips.filter(
        f"{pickup_range_sql(*WHOLE_YEAR)} AND trip_distance > 0 AND fare_amount > 0"
    )
    return filtered_trips.groupBy(month("pickup_datetime").alias("pickup_month")).agg(
        *alias_columns(measures)
    )


def payment_summary(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean recorded tip and mean total per payment type, including refunds and invalid trips."""
    measures = {
        "trips": "count(*)",
        "avg_tip": rounded_mean("tip_amount"),
        "avg_total": rounded_mean("total_amount"),
    }
    return (
        trips.filter(pickup_range_sql(*WHOLE_YEAR))
        .groupBy("payment_type")
        .agg(*alias_columns(measures))
    )
