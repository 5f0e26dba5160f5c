"""Fare modelling jobs: single-model training, model comparison, regularization experiments and forecast backtesting.

Each job runs as stages that publish to the store in ``output``. Completed stages are skipped unless forced, so an
interrupted job resumes without retraining, and jobs with the same output directory reuse each other's models.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from starwright.functions.columns import alias_columns
from starwright.operators.breakdowns import top_k
from starwright.operators.joins import with_labels, union_by_name
from starwright.operators.metrics import (
    confusion_matrix,
    regression_metrics,
    log_loss_sql,
)
from starwright.plans.concurrency import map_concurrently, run_concurrently
from starwright.plans.stages import Stage, run_stages
from starwright.sources.store import Draft, Store, Version
from starwright.sources.tables import Source
from starwright.trips import evaluation, learners
from starwright.trips.base import build_base_trips, pickup_range_sql, read_trips
from starwright.trips.features import (
    TRAIN_VALIDATION_DATE_RANGE,
    TEST_DATE_RANGE,
    calendar_split,
    feature_rows,
    sequential_split,
    with_trip_ids,
)
from starwright.trips.tables import PARTITION_COLUMN, prepare_partitioned_write

logger = logging.getLogger(__name__)

FEATURES = "features"
PAIRED_PREDICTIONS = "paired_predictions"
METRICS = "model_metrics"
CONFUSION_MATRIX = "logistic_confusion_matrix"
EXPERIMENTS = "experiments"
FORECASTS = "forecasts"
FORECAST_ERRORS = "forecast_errors"

# Returns the feature rows for a date range, given the current store version.
FeatureLoader = Callable[[Version, date, date], DataFrame]


@dataclass(frozen=True)
class ModelSpec:
    """Training and scoring configuration for a named model. ``loss`` is a SQL expression for the per-trip loss."""

    name: str
    fit: Callable[[DataFrame], learners.FitResult]
    split: Callable[[DataFrame], DataFrame] = calendar_split
    score: Callable[[PipelineModel, DataFrame], DataFrame] = learners.with_estimates
    loss: str = "abs_error"

    @property
    def validation(self) -> str:
        """Name of the table with the model's training and validation row counts and validation loss."""
        return f"{self.name}_validation"

    @property
    def predictions(self) -> str:
        """Name of the table with the model's test set predictions."""
        return f"{self.name}_predictions"

    def load(self, version: Version) -> PipelineModel:
        """Load the saved pipeline model, including its feature encoding stages."""
        return PipelineModel.load(version.path(self.name))


LINEAR = ModelSpec("linear", partial(learners.fit_linear, l2=0.1))
STRONGER_L2 = ModelSpec("linear_stronger_l2", partial(learners.fit_linear, l2=1.0))
SEQUENTIAL = ModelSpec(
    "linear_sequential", partial(learners.fit_linear, l2=0.1), split=sequential_split
)
BOOSTED_TREES = ModelSpec(
    "boosted_trees", learners.fit_boosted_trees, split=sequential_split
)
LOGISTIC = ModelSpec(
    "logistic",
    partial(learners.fit_logistic, l2=0.1),
    score=learners.with_probabilities,
    loss=log_loss_sql("actual_class = 1", "probability"),
)

# Linear model variants, keyed by their label in the comparison table.
VARIANTS = {
    "LINEAL_ORIGINAL_CUSTOM_L2_0_1": LINEAR,
    "LINEAL_CUSTOM_L2_1_0": STRONGER_L2,
    "LINEAL_SEQ_EVAL20_L2_0_1": SEQUENTIAL,
}


def run_model(
    spark: SparkSession,
    source: Source,
    output: str,
    spec: ModelSpec,
    *,
    force: bool = False,
) -> DataFrame:
    """Train and save one model, write its predictions for the test month, and return them."""
    load_features = _build_feature_loader(spark, source)

    def predict(draft: Draft) -> None:
        draft.replace(
            spec.predictions,
            spec.score(spec.load(draft), load_features(draft, *TEST_DATE_RANGE)),
        )

    stages = [
        _build_training_stage(spec, load_features),
        Stage("predictions", (spec.predictions,), predict),
    ]
    return run_stages(Store(spark, output), stages, force=force)[spec.predictions]


def run_modelling(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    stage: str | None = None,
    force: bool = False,
) -> Version:
    """Run the features, linear, logistic, predictions and metrics stages, or only ``stage`` if given."""

    def write_features(draft: Draft) -> None:
        features_df = feature_rows(build_base_trips(read_trips(spark, source)))
        draft.replace(
            FEATURES,
            with_trip_ids(prepare_partitioned_write(features_df)),
            day_column=PARTITION_COLUMN,
        )

    stages = [
        Stage("features", (FEATURES,), write_features),
        *_build_scoring_stages(
            lambda version, start_date, end_date: version.read_days(
                FEATURES, start_date, end_date
            )
        ),
        Stage("metrics", (METRICS, CONFUSION_MATRIX), _write_metrics),
    ]
    return run_stages(Store(spark, output), stages, only=stage, force=force)


def run_experiments(
    spark: SparkSession, source: Source, output: str, *, force: bool = False
) -> DataFrame:
    """Train any missing linear variants and rank all variants on the same test month."""
    load_features = _build_feature_loader(spark, source)

    def compare_variants(draft: Draft) -> None:
        results = map_concurrently(
            spark,
            VARIANTS,
            lambda label: _evaluate_variant(
                draft, label, load_features(draft, *TEST_DATE_RANGE)
            ),
        )
        draft.replace(
            EXPERIMENTS,
            top_k(union_by_name(results.values()), ["mae", "model"], len(VARIANTS)),
        )

    stages = [
        [_build_training_stage(spec, load_features) for spec in VARIANTS.values()],
        Stage("compare", (EXPERIMENTS,), compare_variants),
    ]
    return run_stages(Store(spark, output), stages, force=force)[EXPERIMENTS]


def run_scoring(spark: SparkSession, source: Source, output: str) -> Version:
    """Write the paired linear and logistic test predictions, reusing existing models and predictions."""
    return run_stages(
        Store(spark, output),
        _build_scoring_stages(_build_feature_loader(spark, source)),
    )


def run_forecast(spark: SparkSession, source: Source, output: str) -> Version:
    """Backtest one-day-ahead forecasts over the test month, reusing existing models and outputs."""

    def write_forecasts(draft: Draft) -> None:
        draft.replace(FORECASTS, evaluation.rolling_forecast(draft[PAIRED_PREDICTIONS]))

    def write_forecast_errors(draft: Draft) -> None:
        draft.replace(FORECAST_ERRORS, evaluation.forecast_errors(draft[FORECASTS]))

    stages = [
        *_build_scoring_stages(_build_feature_loader(spark, source)),
        Stage("forecasts", (FORECASTS,), write_forecasts),
        Stage("forecast_errors", (FORECAST_ERRORS,), write_forecast_errors),
    ]
    return run_stages(Store(spark, output), stages)


def _build_feature_loader(spark: SparkSession, source: Source) -> FeatureLoader:
    features_df = feature_rows(build_base_trips(read_trips(spark, source)))
    return lambda _, start_date, end_date: features_df.filter(
        pickup_range_sql(start_date, end_date)
    )


def _build_training_stage(spec: ModelSpec, load_features: FeatureLoader) -> Stage:
    def train(draft: Draft) -> None:
        split_df = spec.split(load_features(draft, *TRAIN_VALIDATION_DATE_RANGE))
        model, train_count = spec.fit(split_df)
        report_df = spec.score(model, split_df.filter("is_validation")).agg(
            count("*").alias("validation_rows"),
            expr(f"avg({spec.loss}) AS validation_loss"),
        )
        run_concurrently(
            split_df.sparkSession,
            lambda: draft.save(spec.name, model.save),
            lambda: draft.replace(
                spec.validation,
                report_df.selectExpr(f"{train_count}L AS train_rows", "*"),
            ),
        )
        logger.info(
            "trained %s: %s", spec.name, draft[spec.validation].first().asDict()
        )

    return Stage(spec.name, (spec.name, spec.validation), train)


def _build_scoring_stages(load_features: FeatureLoader) -> list[Stage | list[Stage]]:
    def predict(draft: Draft) -> None:
        """Score the test set with both models in one pass, avoiding a join that would fan out on duplicate trips."""
        spark = draft.store.spark
        test_df = load_features(draft, *TEST_DATE_RANGE)
        linear_model, logistic_model = run_concurrently(
            spark, lambda: LINEAR.load(draft), lambda: LOGISTIC.load(draft)
        )
        draft.replace(
            PAIRED_PREDICTIONS,
            LOGISTIC.score(logistic_model, LINEAR.score(linear_model, test_df)),
        )
        linear_cols = ["estimate", "abs_error"]
        run_concurrently(
            spark,
            lambda: draft.replace(
                LINEAR.predictions,
                draft[PAIRED_PREDICTIONS].select(*test_df.columns, *linear_cols),
            ),
            lambda: draft.replace(
                LOGISTIC.predictions, draft[PAIRED_PREDICTIONS].drop(*linear_cols)
            ),
        )

    prediction_stage = Stage(
        "predictions",
        (PAIRED_PREDICTIONS, LINEAR.predictions, LOGISTIC.predictions),
        predict,
    )
    return [
        [
            _build_training_stage(LINEAR, load_features),
            _build_training_stage(LOGISTIC, load_features),
        ],
        prediction_stage,
    ]


def _write_metrics(draft: Draft) -> None:
    counts_df = union_by_name(
        with_labels(
            draft[spec.validation].select("train_rows", "validation_rows"),
            model=label,
            task=task,
        )
        for spec, label, task in [
            (LINEAR, "LINEAL", "REGRESION"),
            (LOGISTIC, "LOGISTICA", "CLASIFICACION"),
        ]
    )
    scores_df = evaluation.score_metrics(draft[PAIRED_PREDICTIONS]).drop("trips")
    classification_df = evaluation.classification_metrics(draft[PAIRED_PREDICTIONS])
    metrics_df = counts_df.join(scores_df, "model").join(classification_df, "model")
    draft.replace(
        METRICS,
        metrics_df.selectExpr(
            *counts_df.columns,
            "trips AS test_rows",
            "tp + fn AS positives",
            *scores_df.columns[1:],
            *classification_df.columns[2:],
        ),
    )
    draft.replace(
        CONFUSION_MATRIX, confusion_matrix(draft[METRICS].filter("model = 'LOGISTICA'"))
    )


def _evaluate_variant(version: Version, label: str, test_df: DataFrame) -> DataFrame:
    spec = VARIANTS[label]
    model = spec.load(version)
    predictions_df = spec.score(model, test_df)
    metrics_df = predictions_df.agg(
        count("*").alias("test_rows"), *regression_metrics("fare_amount", "estimate")
    )
    train_count = version[spec.validation].select("train_rows").scalar()
    metadata_cols = {
        "model": lit(label),
        "l2": lit(model.stages[-1].getRegParam()),
        "train_rows": train_count,
    }
    return metrics_df.select(
        *alias_columns(metadata_cols),
        "test_rows",
        *(F.round(name, 5).alias(name) for name in ("mae", "rmse", "r2")),
    )
