"""Entry points for the trip jobs and reports. Each takes a session and a directory with ``taxi_trips.parquet``.

Job output is written to a scratch directory; call the underlying job directly to set the output path.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starwright.sources.scratch import create_scratch_dir
from starwright.sources.store import Store
from starwright.sources.tables import read_table
from starwright.trips import (
    dashboard,
    exploration,
    features,
    modelling,
    prediction_views,
    tables,
)
from starwright.trips.base import YEAR, ZONES, build_base_trips

_TRIP_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    *ZONES,
    "trip_distance",
    "fare_amount",
)


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def _get_output_dir(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "trips")


def _train_and_predict(
    spark: SparkSession, data_dir: str, spec: modelling.ModelSpec, *score_cols: str
) -> DataFrame:
    return modelling.run_model(
        spark, _read_trips(spark, data_dir), _get_output_dir(spark), spec
    ).select(*_TRIP_COLUMNS, *score_cols)


def quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the raw trips."""
    return exploration.quality_counters(_read_trips(spark, data_dir))


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, averages and median fare per month."""
    return exploration.monthly_metrics(_read_trips(spark, data_dir))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trip counts, tips and totals by payment type."""
    return exploration.payment_summary(_read_trips(spark, data_dir))


def base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid trips with their derived columns."""
    return build_base_trips(_read_trips(spark, data_dir))


def tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unpartitioned and partitioned trip tables and return their reconciliation report."""
    return tables.build_tables(
        spark, _read_trips(spark, data_dir), _get_output_dir(spark)
    )


def june_fares_of_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize June fares for pickup zone 161 from each table layout."""
    draft = Store(spark, _get_output_dir(spark)).draft()
    tables.write_layouts(draft, base(spark, data_dir))
    return tables.summarize_zone_fares(
        draft.publish(), "161", date(YEAR, 6, 1), date(YEAR, 6, 30)
    )


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job and return its summary by month, zone and hour."""
    return dashboard.build_dashboard(
        spark, _read_trips(spark, data_dir), _get_output_dir(spark)
    )[dashboard.SUMMARY]


def hash_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a 1-in-500 hash sample of the feature rows."""
    return features.write_sample(
        spark, _read_trips(spark, data_dir), _get_output_dir(spark)
    )


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training, validation and test periods."""
    return features.split_report(features.feature_rows(base(spark, data_dir)))


def sequential_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training and validation sets of the sequential split, which holds out the latest 20%."""
    return features.describe_split(
        features.sequential_split(features.feature_rows(base(spark, data_dir)))
    )


def fare_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear model and predict the fare for each trip in the test month."""
    return _train_and_predict(
        spark, data_dir, modelling.LINEAR, "estimate", "abs_error"
    )


def fare_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted trees model and predict the fare for each trip in the test month."""
    return _train_and_predict(
        spark, data_dir, modelling.BOOSTED_TREES, "estimate", "abs_error"
    )


def high_fare_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic model and predict the probability of a high fare for each trip in the test month."""
    return _train_and_predict(
        spark,
        data_dir,
        modelling.LOGISTIC,
        "actual_class",
        "probability",
        "predicted_class",
    )


def model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full modelling job and return the test metrics of the linear and logistic models."""
    return modelling.run_modelling(
        spark, _read_trips(spark, data_dir), _get_output_dir(spark)
    )[modelling.METRICS]


def model_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three linear variants and rank them on the test month."""
    return modelling.run_experiments(
        spark, _read_trips(spark, data_dir), _get_output_dir(spark)
    )


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' backtested forecasts alongside the historical baseline."""
    forecasts_df = modelling.run_forecast(
        spark, _read_trips(spark, data_dir), _get_output_dir(spark)
    )[modelling.FORECASTS]
    return forecasts_df.select(
        "forecast_date",
        "origin_date",
        "history_trips",
        "target_trips",
        "actual_rate",
        "baseline",
        "linear_forecast",
        "logistic_forecast",
    )


def prediction_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and seven-day rolling aggregates of both models' test month predictions, joined by date."""
    output = _get_output_dir(spark)
    modelling.run_scoring(spark, _read_trips(spark, data_dir), output)
    prediction_views.publish_views(spark, output)
    return prediction_views.build_daily_overview(
        prediction_views.open_views(spark, output)
    )
