import math
from datetime import datetime
from decimal import Decimal
from functools import partial
from statistics import fmean

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    regr_intercept,
    regr_slope,
    spark_partition_id,
)

from starwright.errors import DataQualityError, MissingOutputError, SourceError
from starwright.operators.metrics import probability_metrics
from starwright.sources.scratch import checkpoint
from starwright.sources.store import Store
from starwright.trips import features, learners, modelling, prediction_views, queries
from starwright.trips.base import build_base_trips
from tests.helpers import create_df, collect_single_row, collect_sorted_rows
from tests.samples import make_linear_fare_trips, make_trip, trips

TEST_MONTH_PICKUP = datetime(2022, 11, 9, 23)
SCORED_SCHEMA = (
    "pickup_date date, fare_amount decimal(12,2), estimate double, probability double"
)
EDGE_CASE_TEST_TRIPS = [
    *[make_trip(TEST_MONTH_PICKUP, vendor_id=None)] * 2,
    make_trip(
        TEST_MONTH_PICKUP,
        vendor_id="new",
        pickup_location_id="new",
        passenger_count=None,
    ),
    make_trip(TEST_MONTH_PICKUP, miles=99, fare=301),
]


def create_calendar_split(spark, rows):
    return features.calendar_split(
        features.feature_rows(build_base_trips(trips(spark, rows)))
    )


@pytest.fixture(scope="module")
def source(spark):
    return trips(spark, make_linear_fare_trips() + EDGE_CASE_TEST_TRIPS)


@pytest.fixture(scope="module")
def output(spark, source, tmp_path_factory):
    """Return the output directory of a modelling job stopped after its first model and then resumed."""
    output_dir = str(tmp_path_factory.mktemp("models"))
    modelling.run_modelling(spark, source, output_dir, stage="features")
    linear_entry = modelling.run_modelling(
        spark, source, output_dir, stage="linear"
    ).entries["linear"]
    assert (
        modelling.run_modelling(spark, source, output_dir).entries["linear"]
        == linear_entry
    )
    return output_dir


def test_saved_linear_model_recovers_per_mile_rate(spark, output):
    model = modelling.LINEAR.load(Store(spark, output).current()).stages[-1]
    assert model.coefficients[0] == pytest.approx(3, abs=0.02)


def test_metrics_match_stored_predictions(spark, output):
    version = Store(spark, output).current()
    predictions = version[modelling.PAIRED_PREDICTIONS].collect()
    assert (
        len({row.trip_id for row in predictions})
        == len(predictions)
        == 9 * 60 + len(EDGE_CASE_TEST_TRIPS)
    )
    assert all(
        math.isfinite(row.estimate) and 0 <= row.probability <= 1 for row in predictions
    )
    linear_metrics, logistic_metrics = sorted(version[modelling.METRICS].collect())
    assert (
        linear_metrics.train_rows,
        linear_metrics.validation_rows,
        linear_metrics.test_rows,
    ) == (8 * 60, 2 * 60, len(predictions))
    assert linear_metrics.mae == pytest.approx(
        sum(row.abs_error for row in predictions) / len(predictions)
    )
    assert logistic_metrics.tp == sum(
        row.actual_class * row.predicted_class for row in predictions
    )
    assert logistic_metrics.roc_auc > 0.99 and logistic_metrics.mae is None
    confusion_matrix = collect_sorted_rows(
        version[modelling.CONFUSION_MATRIX].drop("model")
    )
    assert confusion_matrix == [
        (0, logistic_metrics.tn, logistic_metrics.fp),
        (1, logistic_metrics.fn, logistic_metrics.tp),
    ]


def test_forecasts_and_experiments_leave_existing_models_intact(spark, source, output):
    entries_before = Store(spark, output).current().entries
    version = modelling.run_forecast(spark, source, output)
    assert collect_sorted_rows(
        version[modelling.FORECASTS], "history_trips", "target_trips"
    ) == [(420, 60), (420, 64)]
    assert version[modelling.FORECAST_ERRORS].count() == 3
    ranking = collect_sorted_rows(
        modelling.run_experiments(spark, source, output),
        "place",
        "mae",
        "l2",
        "train_rows",
    )
    assert [row[1] for row in ranking] == sorted(row[1] for row in ranking) and ranking[
        -1
    ][2:] == (1.0, 480)
    assert entries_before.items() <= Store(spark, output).current().entries.items()


def test_dashboard_views_have_one_row_per_test_day(spark, output):
    prediction_views.publish_views(spark, output)
    views = prediction_views.open_views(spark, output)
    daily_averages = collect_sorted_rows(
        views["daily_predictions"], "avg_fare", "avg_estimate"
    )
    assert (
        len(daily_averages)
        == views["rolling_rates"].count()
        == views["moving_means"].count()
        == 9
    )
    assert all(abs(fare - estimate) < 0.1 for fare, estimate in daily_averages)


def test_dashboard_matches_stored_predictions(spark, source, output):
    version_before = Store(spark, output).current()
    assert (
        modelling.run_scoring(spark, source, output).entries == version_before.entries
    )
    prediction_views.publish_views(spark, output)
    daily_rows = sorted(
        prediction_views.build_daily_overview(
            prediction_views.open_views(spark, output)
        ).collect()
    )
    last_week_rows = [
        row
        for row in version_before[modelling.PAIRED_PREDICTIONS].collect()
        if row.pickup_date >= daily_rows[-7].pickup_date
    ]
    last_day_rows = [
        row for row in last_week_rows if row.pickup_date == daily_rows[-1].pickup_date
    ]
    expected = {
        "trips": len(last_day_rows),
        "avg_probability": fmean(row.probability for row in last_day_rows),
        "accuracy": fmean(
            row.predicted_class == row.actual_class for row in last_day_rows
        ),
        "linear_rate": fmean(row.estimate >= 20 for row in last_day_rows),
        "logistic_ma7": fmean(row.predicted_class for row in last_week_rows),
        "probability_ma7": fmean(day.avg_probability for day in daily_rows[-7:]),
    }
    assert {name: float(daily_rows[-1][name]) for name in expected} == pytest.approx(
        expected, abs=5.1e-5
    )


def test_views_are_created_once_and_reflect_latest_predictions(spark, tmp_path):
    store = Store(spark, tmp_path)
    output_dir = str(tmp_path)

    def publish_predictions(*distances):
        rows = [
            (TEST_MONTH_PICKUP.date(), Decimal(10), 10.0, distance / (distance + 5))
            for distance in distances
        ]
        draft = store.draft()
        draft.replace(
            modelling.PAIRED_PREDICTIONS, create_df(spark, SCORED_SCHEMA, rows)
        )
        draft.publish()

    with pytest.raises(MissingOutputError, match=modelling.PAIRED_PREDICTIONS):
        prediction_views.publish_views(spark, output_dir)
    publish_predictions(1)
    assert len(prediction_views.publish_views(spark, output_dir)) == 3
    publish_predictions(2.5, 2.5, 2.5, 3)
    assert prediction_views.publish_views(spark, output_dir) == []
    # The mean of 1/3, 1/3, 1/3 and 3/8 is exactly 0.34375, a tie that must round half up.
    moving_means_df = prediction_views.open_views(spark, output_dir)["moving_means"]
    assert collect_sorted_rows(
        moving_means_df, "avg_probability", "probability_ma7"
    ) == [(Decimal("0.3438"),) * 2]

    store.draft().publish(
        views={"rolling_rates": store.current().properties["views"]["rolling_rates"]}
    )
    assert prediction_views.publish_views(spark, output_dir) == [
        "daily_predictions",
        "moving_means",
    ]
    store.draft().publish(views={"rolling_rates": "struct<other:int>"})
    with pytest.raises(DataQualityError, match="rolling_rates"):
        prediction_views.publish_views(spark, output_dir)


def test_all_training_zones_are_encoded_regardless_of_frequency(spark):
    rows = [
        make_trip(
            datetime(2022, 1, 1), fare=10 + 50 * (n == 7), pickup_location_id=f"z{n}"
        )
        for n in range(1_500)
    ]
    split_df = create_calendar_split(spark, rows)
    model, train_rows = learners.fit_linear(split_df, 1e-6)
    assert train_rows == len(model.stages[0].labelsArray[1]) == 1_500
    assert collect_sorted_rows(
        learners.with_estimates(model, split_df).filter("estimate > 30"),
        "pickup_location_id",
    ) == [("z7",)]


def test_stage_raises_when_inputs_are_missing(spark, source, tmp_path):
    with pytest.raises(MissingOutputError, match="features"):
        modelling.run_modelling(spark, source, str(tmp_path), stage="linear")


def test_holdout_fares_do_not_leak_into_boosted_trees(spark, tmp_path):
    def fit_and_predict(rows, run_name):
        scored_df = modelling.run_model(
            spark, trips(spark, rows), str(tmp_path / run_name), modelling.BOOSTED_TREES
        )
        return [
            estimate
            for _, estimate in collect_sorted_rows(
                scored_df, "pickup_datetime", "estimate"
            )
        ]

    repriced_trips = [
        (
            row | {"fare_amount": Decimal(99)}
            if row["pickup_datetime"].month == 11
            else row
        )
        for row in make_linear_fare_trips()
    ]
    assert fit_and_predict(repriced_trips, "repriced") == pytest.approx(
        fit_and_predict(make_linear_fare_trips(), "original")
    )


@pytest.mark.parametrize("vendor", [None, ""])
def test_models_handle_single_class_and_empty_categorical_feature(spark, vendor):
    split_df = create_calendar_split(
        spark,
        [
            make_trip(datetime(2022, month, 1), miles=month, vendor_id=vendor)
            for month in (1, 2, 3, 9)
        ],
    )
    classifier = learners.fit_logistic(split_df, 0.1).model
    assert (
        collect_sorted_rows(
            learners.with_probabilities(classifier, split_df), "predicted_class"
        )
        == [(0,)] * 4
    )
    for model, _ in (
        learners.fit_linear(split_df, 0.1),
        learners.fit_boosted_trees(split_df),
    ):
        assert (
            collect_sorted_rows(learners.with_estimates(model, split_df), "estimate")
            == [(pytest.approx(10),)] * 4
        )


def test_scoring_succeeds_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    split_df = create_calendar_split(spark, make_linear_fare_trips())
    assert (
        learners.with_probabilities(
            learners.fit_logistic(split_df, 0.1).model, split_df
        )
        .first()
        .probability
        > 0
    )


@pytest.mark.parametrize(
    "fit", [learners.fit_boosted_trees, partial(learners.fit_logistic, l2=0.1)]
)
def test_training_data_is_repartitioned_to_limit_rows_per_task(spark, fit, monkeypatch):
    train_size = 400 * spark.sparkContext.defaultParallelism
    rows = [
        make_trip(datetime(2022, 1 if n < train_size else 9, 1), miles=1 + n % 9)
        for n in range(train_size + 10)
    ]
    split_df = checkpoint(create_calendar_split(spark, rows).coalesce(1))
    fit_inputs, original_fit = [], Pipeline.fit
    monkeypatch.setattr(learners, "TRIPS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(
        Pipeline,
        "fit",
        lambda pipeline, df: fit_inputs.append(df) or original_fit(pipeline, df),
    )
    assert fit(split_df).train_rows == train_size
    train_df = fit_inputs[0].filter("NOT is_validation")
    partition_sizes = [
        count for _, count in train_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == train_size and max(partition_sizes) <= 100


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(SourceError, match="no trips"):
        learners.fit_linear(
            create_calendar_split(spark, [make_trip(TEST_MONTH_PICKUP)]), 0.1
        )


@pytest.mark.parametrize("query", [queries.fare_linear, queries.fare_boosted_trees])
def test_holdout_mae_is_comparable_to_distance_baseline(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    train_df = features.calendar_split(
        features.feature_rows(queries.base(spark, data_dir))
    ).filter("NOT is_validation")
    regression_columns = ("fare_amount", "trip_distance")
    slope, intercept = train_df.agg(
        regr_slope(*regression_columns), regr_intercept(*regression_columns)
    ).first()
    baseline_error = F.abs(
        col("trip_distance") * slope + intercept - col("fare_amount")
    )
    model_mae, baseline_mae = (
        query(spark, data_dir).agg(avg("abs_error"), avg(baseline_error)).first()
    )
    assert model_mae < 1.5 * baseline_mae


def test_holdout_roc_auc_is_comparable_to_distance_baseline(spark, data_root):
    scored_df = queries.high_fare_logistic(spark, str(data_root / "sf0.01"))
    model_auc, baseline_auc = (
        collect_single_row(
            probability_metrics(scored_df, "actual_class = 1", score_column)
        )["roc_auc"]
        for score_column in ("probability", "trip_distance")
    )
    assert model_auc > baseline_auc - 0.03


def test_dashboard_query_counts_each_test_month_trip_once(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    november_counts = (
        queries.base(spark, data_dir)
        .filter("month(pickup_date) = 11")
        .groupBy("pickup_date")
        .count()
    )
    assert collect_sorted_rows(
        queries.prediction_dashboard(spark, data_dir), "pickup_date", "trips"
    ) == collect_sorted_rows(november_counts)
