"""The feature table, its deterministic sample and its time-based splits."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, month

from starwright.functions.columns import alias_columns
from starwright.functions.numbers import money_sum
from starwright.operators.sampling import hash_sample, tail_fraction_predicate
from starwright.sources.scratch import checkpoint
from starwright.sources.store import Store
from starwright.sources.tables import Source
from starwright.trips.base import (
    COMPLETE_MONTHS,
    YEAR,
    ZONES,
    build_base_trips,
    pickup_range_sql,
    read_trips,
)
from starwright.trips.tables import PARTITION_COLUMN, prepare_partitioned_write

TRAINING_DATE_RANGE = (date(YEAR, 1, 1), date(YEAR, 8, 31))
VALIDATION_DATE_RANGE = (date(YEAR, 9, 1), date(YEAR, 10, 31))
TEST_DATE_RANGE = (date(YEAR, 11, 1), date(YEAR, 11, 30))
TRAIN_VALIDATION_DATE_RANGE = (TRAINING_DATE_RANGE[0], VALIDATION_DATE_RANGE[1])

# Fares outside this range are excluded from training and validation but kept in the test set.
MODEL_FARE_RANGE = (2, 250)
SEQUENTIAL_VALIDATION_SHARE = Fraction(1, 5)

NUMERIC_FEATURES = (
    "trip_distance",
    "passenger_count",
    "pickup_hour",
    "pickup_weekday",
    "pickup_month",
)
CATEGORICAL_FEATURES = ("vendor_id", *ZONES)

SAMPLE = "trip_sample"
SAMPLE_ONE_IN = 500

_SPLIT_NAME_EXPR = "IF(is_validation, 'VALIDACION', 'TRAIN')"


def feature_rows(base_trips: DataFrame) -> DataFrame:
    """Select the fare, features and validation flag for trips in the complete months."""
    derived = {
        "pickup_month": month(PARTITION_COLUMN),
        "is_validation": expr(pickup_range_sql(*VALIDATION_DATE_RANGE)),
    }
    trips = base_trips.filter(pickup_range_sql(*COMPLETE_MONTHS)).withColumns(derived)
    return trips.select(
        PARTITION_COLUMN,
        "pickup_datetime",
        "dropoff_datetime",
        "fare_amount",
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
        "is_validation",
    )


def with_trip_ids(trips: DataFrame) -> DataFrame:
    """Prepend a positional ``trip_id`` surrogate key, since trips have no natural key and may be exact duplicates.

    Call this as the last step before a write, so IDs are unique despite task retries and stable once stored.
    """
    return trips.selectExpr(
        "lpad(hex(monotonically_increasing_id()), 16, '0') AS trip_id", "*"
    )


def sample_features(base_trips: DataFrame, one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """Sample one in ``one_in`` feature rows by hashing the pickup time (to the second), distance and zones."""
    sample_key = concat_ws(
        "|", expr("left(string(pickup_datetime), 19)"), "trip_distance", *ZONES
    )
    return hash_sample(feature_rows(base_trips), sample_key, one_in).drop(
        "dropoff_datetime"
    )


def write_sample(
    spark: SparkSession,
    source: Source,
    output_path: str,
    *,
    one_in: int = SAMPLE_ONE_IN,
    force: bool = False,
) -> DataFrame:
    """Publish the sample partitioned by day and read it back. Overwriting an existing sample requires ``force``."""
    draft = Store(spark, output_path).draft()
    if not force:
        draft.refuse_existing(SAMPLE)
    # Range partitioning scans its input twice, and reading a checkpoint is far cheaper than recomputing the sample.
    sample = checkpoint(
        sample_features(build_base_trips(read_trips(spark, source)), one_in)
    )
    draft.replace(
        SAMPLE,
        with_trip_ids(prepare_partitioned_write(sample)),
        day_column=PARTITION_COLUMN,
    )
    return draft.publish().read_days(SAMPLE, *COMPLETE_MONTHS)


def calendar_split(features: DataFrame) -> DataFrame:
    """Split eligible trips into training and validation sets, holding out the last two months for validation."""
    eligible_trips = features.filter(
        pickup_range_sql(*TRAIN_VALIDATION_DATE_RANGE)
    ).filter(col("fare_amount").between(*MODEL_FARE_RANGE))
    return eligible_trips.withColumn("split_name", expr(_SPLIT_NAME_EXPR))


def sequential_split(
    features: DataFrame, validation_fraction: Fraction = SEQUENTIAL_VALIDATION_SHARE
) -> DataFrame:
    """Hold out the latest fraction of eligible trips for validation. Equal pickup times stay in the same set."""
    eligible_trips = calendar_split(features)
    is_validation = tail_fraction_predicate(
        eligible_trips, "pickup_datetime", validation_fraction
    )
    return eligible_trips.withColumn("is_validation", is_validation).withColumn(
        "split_name", expr(_SPLIT_NAME_EXPR)
    )


def split_report(features: DataFrame) -> DataFrame:
    """Report trip count, date range and fare range for the training, validation and test months, outliers included."""
    split_name = expr(
        f"IF({pickup_range_sql(*TEST_DATE_RANGE)}, 'TEST', {_SPLIT_NAME_EXPR}) AS split_name"
    )
    measures = {
        "trips": "count(*)",
        "first_date": F.min(PARTITION_COLUMN),
        "last_date": F.max(PARTITION_COLUMN),
        "min_fare": "min(fare_amount)",
        "max_fare": "max(fare_amount)",
    }
    return features.groupBy(split_name).agg(*alias_columns(measures))


def describe_split(split_df: DataFrame) -> DataFrame:
    """Report trip count, pickup time range and fare total for the training and validation sets."""
    measures = {
        "trips": "count(*)",
        "first_pickup": "min(pickup_datetime)",
        "last_pickup": "max(pickup_datetime)",
        "fare_sum": money_sum("fare_amount"),
    }
    return split_df.groupBy("split_name").agg(*alias_columns(measures))
