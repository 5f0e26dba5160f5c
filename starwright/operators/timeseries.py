"""Window operations on daily time series.

Every window runs on aggregated data with one row per day, so its size is bounded by the date range rather than the
data volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lead, try_divide, unix_date

from starwright.errors import DataQualityError
from starwright.functions.columns import alias_columns
from starwright.functions.numbers import rounded_quotient
from starwright.operators.rules import count_violations

DAYS_PER_WEEK = 7


def find_date_gaps(df: DataFrame, date_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's date gaps as ``date_col``, ``next_<date_col>`` and the ``missing_days`` between them."""
    next_date = lead(date_col).over(Window.partitionBy(*by).orderBy(date_col))
    pairs_df = (
        df.select(*by, date_col).distinct().withColumn(f"next_{date_col}", next_date)
    )
    return pairs_df.withColumn(
        "missing_days", datediff(f"next_{date_col}", date_col) - 1
    ).filter("missing_days > 0")


def trailing_window(date_col: str, size: int = DAYS_PER_WEEK) -> WindowSpec:
    """Return a window of ``size`` rows ending at the current row. Missing days are skipped, not counted as zero."""
    return Window.orderBy(date_col).rowsBetween(1 - size, Window.currentRow)


def moving_mean(
    value_col: str, window: WindowSpec, precision: int, scale: int
) -> Column:
    """Return the unweighted moving average of daily values, regardless of each day's volume."""
    return rounded_quotient(
        F.sum(value_col).over(window), count(value_col).over(window), precision, scale
    )


def moving_rate(
    numerator_col: str, denominator_col: str, window: WindowSpec, scale: int = 4
) -> Column:
    """Return the ratio of sums over the window, which weights each day by ``denominator_col``."""
    return rounded_quotient(
        F.sum(numerator_col).over(window),
        F.sum(denominator_col).over(window),
        scale + 1,
        scale,
    )


def rolling_origin_forecast(
    df: DataFrame,
    date_col: str,
    total_col: str,
    actual_col: str,
    forecasts: Mapping[str, str],
    history_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast each day's rate as the rate over the preceding ``history_days`` calendar days.

    ``df`` has one row of counts per day; ``forecasts`` maps each output column to its source count column.
    Only days with a complete history get a forecast, and no data from that day or later leaks into it.
    """
    window = Window.orderBy(unix_date(date_col)).rangeBetween(-history_days, -1)
    history_total = F.sum(total_col).over(window)
    forecasts_df = df.select(
        col(date_col).alias("forecast_date"),
        F.max(date_col).over(window).alias("origin_date"),
        F.min(date_col).over(window).alias("history_start"),
        count("*").over(window).alias("history_days"),
        history_total.alias(f"history_{total_col}"),
        col(total_col).alias(f"target_{total_col}"),
        try_divide(actual_col, total_col).alias("actual_rate"),
        *(
            try_divide(F.sum(count_col).over(window), history_total).alias(name)
            for name, count_col in forecasts.items()
        ),
    )
    return forecasts_df.filter(col("history_days") == history_days)


def verify_forecasts(
    df: DataFrame, forecast_cols: Sequence[str], history_days: int = DAYS_PER_WEEK
) -> None:
    """Raise unless every window is complete and ends the day before its forecast, and every rate is in [0, 1]."""
    rules = {
        "whole_window": f"history_days = {history_days} AND datediff(origin_date, history_start) = {history_days - 1}",
        "one_day_ahead": "datediff(forecast_date, origin_date) = 1",
        **{
            f"{rate}_in_range": f"{rate} BETWEEN 0 AND 1"
            for rate in ("actual_rate", *forecast_cols)
        },
    }
    failed_rules = (
        count_violations(df, rules, "forecast_date").filter("violations > 0").collect()
    )
    if failed_rules:
        details = "; ".join(
            f"{rule.rule_name} on {rule.violations} days from {rule.first_pos}"
            for rule in failed_rules
        )
        raise DataQualityError(f"forecasts break {details}")


def forecast_errors(df: DataFrame, models: Mapping[str, str]) -> DataFrame:
    """Compute MAE, RMSE and bias in percentage points for each ``model: forecast column``, weighting days equally."""
    error_cols = alias_columns(
        {
            model: f"100 * ({forecast} - actual_rate)"
            for model, forecast in models.items()
        }
    )
    errors_df = df.select("forecast_date", *error_cols).unpivot(
        "forecast_date", list(models), "model", "error"
    )
    aggregations = {
        "day_count": "count(*)",
        "first_date": "min(forecast_date)",
        "last_date": "max(forecast_date)",
        "mae_pp": "CAST(avg(abs(error)) AS decimal(8,4))",
        "rmse_pp": "CAST(sqrt(avg(error * error)) AS decimal(8,4))",
        "bias_pp": "CAST(avg(error) AS decimal(8,4))",
    }
    return errors_df.groupBy("model").agg(*alias_columns(aggregations))
