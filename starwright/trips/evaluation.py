"""Model evaluation on scored trips with a ``fare_amount``, regression ``estimate`` and classifier ``probability``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from starwright.functions.columns import alias_columns
from starwright.functions.numbers import rounded_mean, rounded_quotient
from starwright.operators import timeseries
from starwright.operators.joins import with_labels
from starwright.operators.metrics import (
    confusion_metrics,
    probability_metrics,
    regression_metrics,
)
from starwright.sources.scratch import checkpoint
from starwright.trips.learners import HIGH_FARE_THRESHOLD
from starwright.trips.tables import PARTITION_COLUMN

# High-fare predicates for the actual label, the regression and the classifier.
IS_HIGH_FARE = {
    "actual": f"fare_amount >= {HIGH_FARE_THRESHOLD}",
    "linear": f"estimate >= {HIGH_FARE_THRESHOLD}",
    "logistic": "probability > 0.5",
}
_FORECASTS = {
    "linear_forecast": "linear",
    "logistic_forecast": "logistic",
    "baseline": "actual",
}
_FORECAST_COLUMNS_BY_MODEL = {
    "LINEAL": "linear_forecast",
    "LOGISTICA": "logistic_forecast",
    "BASELINE_HISTORICO": "baseline",
}


def score_metrics(scored: DataFrame) -> DataFrame:
    """Return one row per model: regression errors for the estimates, ROC AUC and log loss for the probabilities."""
    linear = scored.agg(
        count("*").alias("trips"), *regression_metrics("fare_amount", "estimate")
    )
    logistic = probability_metrics(
        scored, IS_HIGH_FARE["actual"], "probability"
    ).withColumnRenamed("scored", "trips")
    return with_labels(linear, model="LINEAL").unionByName(
        with_labels(logistic, model="LOGISTICA"), allowMissingColumns=True
    )


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Compute confusion matrix metrics to compare both models on high-fare classification."""
    predictions = {
        "LINEAL": IS_HIGH_FARE["linear"],
        "LOGISTICA": IS_HIGH_FARE["logistic"],
    }
    return confusion_metrics(
        scored, IS_HIGH_FARE["actual"], predictions
    ).withColumnRenamed("scored", "trips")


def daily_means(scored: DataFrame) -> DataFrame:
    """Compute each day's trip count, classifier accuracy, and mean fare, estimate and probability."""
    # Sum scores as decimals so row order cannot move a mean across a rounding boundary. A double represents a
    # fraction such as 1/3 to only 16 digits, so round off the floating-point error before it can affect a tie.
    avg_probability = rounded_mean("CAST(probability AS decimal(22,20))", 15, 14)
    measures = {
        "trips": "count(*)",
        "avg_fare": rounded_mean("fare_amount", 14, 2),
        "avg_estimate": rounded_mean("CAST(estimate AS decimal(26,12))", 14, 2),
        "avg_probability": avg_probability.cast("decimal(5,4)"),
        "accuracy": rounded_mean(
            f"int(({IS_HIGH_FARE['logistic']}) = ({IS_HIGH_FARE['actual']}))", 5, 4
        ),
    }
    return scored.groupBy(PARTITION_COLUMN).agg(*alias_columns(measures))


def with_moving_means(days: DataFrame) -> DataFrame:
    """Add unweighted moving averages to ``daily_means``, over each day and the previous six days with trips."""
    window = timeseries.trailing_window(PARTITION_COLUMN)
    moving_averages = {
        "fare_ma7": timeseries.moving_mean("avg_fare", window, 14, 2),
        "estimate_ma7": timeseries.moving_mean("avg_estimate", window, 14, 2),
        "probability_ma7": timeseries.moving_mean("avg_probability", window, 5, 4),
    }
    return days.withColumns(moving_averages)


def _daily_counts(scored: DataFrame) -> DataFrame:
    counts = {
        "trips": "count(*)",
        **{series: f"count_if({is_high})" for series, is_high in IS_HIGH_FARE.items()},
    }
    return scored.groupBy(PARTITION_COLUMN).agg(*alias_columns(counts))


def rolling_rates(scored: DataFrame) -> DataFrame:
    """Compute actual and predicted high-fare rates per day and trip-weighted over the last seven days with trips."""
    window = timeseries.trailing_window(PARTITION_COLUMN)
    daily_rates = {
        f"{series}_rate": rounded_quotient(series, "trips", 5, 4)
        for series in IS_HIGH_FARE
    }
    moving_rates = {
        f"{series}_ma7": timeseries.moving_rate(series, "trips", window)
        for series in IS_HIGH_FARE
    }
    return _daily_counts(scored).select(
        PARTITION_COLUMN, "trips", *alias_columns(daily_rates | moving_rates)
    )


def rolling_forecast(scored: DataFrame) -> DataFrame:
    """Return validated daily high-fare rate forecasts from the prior week, for both models and a historical baseline."""
    forecasts = checkpoint(
        timeseries.rolling_origin_forecast(
            _daily_counts(scored), PARTITION_COLUMN, "trips", "actual", _FORECASTS
        )
    )
    timeseries.verify_forecasts(forecasts, list(_FORECASTS))
    return forecasts.drop("history_days")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and bias of the three forecasts, in percentage points."""
    return timeseries.forecast_errors(forecasts, _FORECAST_COLUMNS_BY_MODEL)
