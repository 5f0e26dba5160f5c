import hashlib
import math
import random
from datetime import date, timedelta
from decimal import Decimal
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import col, expr, lit

from starwright.errors import DataQualityError
from starwright.operators import metrics, timeseries
from starwright.operators.sampling import hash_sample
from tests.helpers import create_df, collect_single_row, collect_sorted_rows


def day(offset: int) -> date:
    return date(2022, 10, 31) + timedelta(days=offset)


def run_backtest(spark, counts: dict[int, tuple[int, int]]):
    daily_df = create_df(
        spark,
        "d date, trips int, high int",
        [(day(offset), *pair) for offset, pair in counts.items()],
    )
    return timeseries.rolling_origin_forecast(
        daily_df, "d", "trips", "high", {"baseline": "high"}
    )


DAILY_COUNTS = {offset: (100 + offset, 20 + offset % 7) for offset in range(1, 31)}


def test_roc_auc_matches_pairwise_calculation(spark, as_if_large):
    rng = random.Random(5)
    predictions = [
        (rng.random() < p, p) for p in (rng.randrange(1, 40) / 40 for _ in range(400))
    ]
    positives, negatives = (
        [p for label, p in predictions if label == target] for target in (True, False)
    )
    result = collect_single_row(
        metrics.probability_metrics(
            create_df(spark, "y boolean, p double", predictions), "y", "p"
        )
    )
    assert result == {
        "scored": 400,
        "roc_auc": pytest.approx(
            fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)
        ),
        "log_loss": pytest.approx(
            fmean(-math.log(p if label else 1 - p) for label, p in predictions)
        ),
    }


def test_roc_auc_is_null_for_single_class_and_log_loss_is_finite_at_zero_probability(
    spark,
):
    result = collect_single_row(
        metrics.probability_metrics(
            create_df(spark, "y boolean, p double", [(True, 0.0)]), "y", "p"
        )
    )
    assert result["roc_auc"] is None and math.isfinite(result["log_loss"])


def test_regression_metrics(spark):
    df = create_df(spark, "y int, e double", [(1, 2.0), (3, 3.0), (8, 5.0)])
    result = collect_single_row(df.agg(*metrics.regression_metrics("y", "e")))
    assert result == pytest.approx(
        {
            "mae": 4 / 3,
            "mse": 10 / 3,
            "rmse": math.sqrt(10 / 3),
            "r2": 1 - 10 / 3 / pvariance([1, 3, 8]),
        }
    )
    assert (
        collect_single_row(df.agg(*metrics.regression_metrics("0.1", "e")))["r2"]
        is None
    )


def test_confusion_metrics_handle_division_by_zero(spark):
    df = create_df(
        spark,
        "y boolean, p boolean",
        [(True, True), (True, False), (True, False), (False, True)],
    )
    metrics_df = metrics.confusion_metrics(df, "y", {"model": "p", "never": "false"})
    assert collect_sorted_rows(metrics_df) == [
        ("model", 4, 1, 0, 1, 2, 0.25, 0.5, 1 / 3, 0.4),
        ("never", 4, 0, 1, 0, 3, 0.25, None, 0, 0),
    ]
    assert collect_sorted_rows(metrics.confusion_matrix(metrics_df))[:2] == [
        ("model", 0, 0, 1),
        ("model", 1, 2, 1),
    ]


def test_hash_sample_is_reproducible_outside_spark(spark):
    sample_df = hash_sample(spark.range(500), expr("'ñ' || id"), 7)
    assert collect_sorted_rows(sample_df) == [
        (n,)
        for n in range(500)
        if int(hashlib.md5(f"ñ{n}".encode()).hexdigest()[:8], 16) % 7 == 0
    ]


def test_finds_date_gaps_within_each_group(spark):
    df = create_df(
        spark,
        "g int, d date",
        [(1, day(1)), (1, day(1)), (1, day(2)), (1, day(6)), (2, day(9))],
    )
    assert collect_sorted_rows(timeseries.find_date_gaps(df, "d", ["g"])) == [
        (1, day(2), day(6), 3)
    ]


def test_moving_rate_is_weighted_and_moving_mean_is_unweighted(spark):
    daily_df = create_df(
        spark, "d date, part int, whole int", [(day(1), 1, 1), (day(20), 0, 9)]
    )
    window = timeseries.trailing_window("d")
    smoothed_df = daily_df.select(
        "d",
        timeseries.moving_mean("part", window, 5, 4),
        timeseries.moving_rate("part", "whole", window),
    )
    assert collect_sorted_rows(smoothed_df)[1] == (
        day(20),
        Decimal("0.5"),
        Decimal("0.1"),
    )


def test_forecasts_start_after_full_week_and_skip_windows_with_gaps(spark):
    assert collect_sorted_rows(run_backtest(spark, DAILY_COUNTS), "forecast_date") == [
        (day(offset),) for offset in range(8, 31)
    ]
    counts_with_gap = {
        offset: counts for offset, counts in DAILY_COUNTS.items() if offset != 15
    }
    assert collect_sorted_rows(
        run_backtest(spark, counts_with_gap), "forecast_date"
    ) == [(day(n),) for n in [*range(8, 15), *range(23, 31)]]


def test_forecast_does_not_leak_future_data(spark):
    modified_counts = DAILY_COUNTS | dict.fromkeys(range(8, 31), (1000, 999))
    expected = sum(DAILY_COUNTS[n][1] for n in range(1, 8)) / sum(
        DAILY_COUNTS[n][0] for n in range(1, 8)
    )
    for counts in (DAILY_COUNTS, modified_counts):
        assert collect_sorted_rows(
            run_backtest(spark, counts), "forecast_date", "baseline"
        )[0] == (day(8), expected)


def test_invalid_forecasts_are_rejected(spark):
    valid_df = run_backtest(spark, DAILY_COUNTS)
    timeseries.verify_forecasts(valid_df, ["baseline"])
    invalid_df = valid_df.withColumns(
        {"baseline": lit(1.5), "origin_date": col("forecast_date")}
    )
    with pytest.raises(
        DataQualityError, match="whole_window.*one_day_ahead.*baseline_in_range"
    ):
        timeseries.verify_forecasts(invalid_df, ["baseline"])


def test_forecast_errors_are_in_percentage_points(spark):
    df = create_df(
        spark,
        "forecast_date date, actual_rate double, f double",
        [(day(1), 0.5, 0.53), (day(2), 0.5, 0.46)],
    )
    errors_df = timeseries.forecast_errors(df, {"m": "f"})
    assert collect_sorted_rows(errors_df) == [
        ("m", 2, day(1), day(2), Decimal("3.5"), Decimal("3.5355"), Decimal("-0.5"))
    ]
