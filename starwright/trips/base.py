"""Raw taxi trips and the cleaned base dataset used by all downstream jobs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwright.functions.dates import elapsed
from starwright.sources.tables import Source, read_parquet, require_columns

RAW_SCHEMA = """
    vendor_id string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, passenger_count bigint,
    trip_distance decimal(12,2), rate_code string, store_and_fwd_flag string, payment_type string,
    fare_amount decimal(12,2), extra decimal(12,2), mta_tax decimal(12,2), tip_amount decimal(12,2),
    tolls_amount decimal(12,2), imp_surcharge decimal(12,2), airport_fee decimal(12,2), total_amount decimal(12,2),
    pickup_location_id string, dropoff_location_id string, data_file_year bigint, data_file_month bigint"""

YEAR = 2022
WHOLE_YEAR = (date(YEAR, 1, 1), date(YEAR, 12, 31))
# December's source data is incomplete, so dashboards and models exclude it.
COMPLETE_MONTHS = (date(YEAR, 1, 1), date(YEAR, 11, 30))
ZONES = ("pickup_location_id", "dropoff_location_id")


def pickup_range_sql(start: date, end: date) -> str:
    """Build a SQL predicate for an inclusive pickup date range, on the raw timestamp so scans can skip row groups."""
    end_exclusive = end + timedelta(days=1)
    return f"(pickup_datetime >= TIMESTAMP_NTZ '{start}' AND pickup_datetime < TIMESTAMP_NTZ '{end_exclusive}')"


def read_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Read raw trips from a DataFrame or Parquet path and validate them against ``RAW_SCHEMA``."""
    trips = read_parquet(spark, source) if isinstance(source, str) else source
    require_columns("the trip source", trips.schema, StructType.fromDDL(RAW_SCHEMA))
    return trips


def build_base_trips(trips: DataFrame) -> DataFrame:
    """Filter to the year's valid trips, keeping duplicates, and add date, hour, weekday (1 is Sunday) and duration."""
    valid_trips = trips.filter(
        f"""{pickup_range_sql(*WHOLE_YEAR)} AND dropoff_datetime > pickup_datetime
            AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0
            AND pickup_location_id <> '' AND dropoff_location_id <> ''"""
    )
    return valid_trips.selectExpr(
        "date(pickup_datetime) AS pickup_date",
        "pickup_datetime",
        "dropoff_datetime",
        "vendor_id",
        "nvl(passenger_count, 0) AS passenger_count",
        "trip_distance",
        "rate_code",
        "store_and_fwd_flag",
        "payment_type",
        "fare_amount",
        "total_amount",
        "tip_amount",
        *ZONES,
        "hour(pickup_datetime) AS pickup_hour",
        "dayofweek(pickup_datetime) AS pickup_weekday",
    ).withColumn(
        "duration_seconds", elapsed("pickup_datetime", "dropoff_datetime", "SECOND")
    )
