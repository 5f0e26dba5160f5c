"""Training and scoring for the fare models. Each model is a pipeline that includes its own feature encoding."""

import math
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starwright.errors import SourceError
from starwright.operators.breakdowns import aggregate_by_dimensions
from starwright.operators.sizing import repartition_small_scan
from starwright.sources.scratch import checkpoint
from starwright.trips.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

HIGH_FARE_THRESHOLD = 20

# Whether the L2 penalty applies to standardized coefficients, chosen per model by validation loss. Standardization
# leaves the one-hot features of rare zones effectively unregularized, which hurts the linear model overall.
STANDARDIZE_LINEAR = False
STANDARDIZE_LOGISTIC = True

# Training caches its input and rereads it on every iteration. For the tree model, this many rows take about 90 MB.
TRIPS_PER_TASK = 250_000

_INDEX_COLUMNS = [f"_{name}_index" for name in CATEGORICAL_FEATURES]
_ONE_HOT_COLUMNS = [f"_{name}_indicator" for name in CATEGORICAL_FEATURES]
_SEED = 2022


class FitResult(NamedTuple):
    """A fitted model and its training row count."""

    model: PipelineModel
    train_rows: int


def fit_linear(split: DataFrame, l2: float) -> FitResult:
    """Fit a ridge regression on the training set to predict the fare."""
    regression = LinearRegression(
        labelCol="fare_amount",
        regParam=l2,
        maxIter=30,
        standardization=STANDARDIZE_LINEAR,
    )
    return _fit_with_one_hot_encoding(regression, _filter_training_rows(split))


def fit_logistic(split: DataFrame, l2: float) -> FitResult:
    """Fit a logistic regression on the training set to predict whether the fare is high."""
    classifier = LogisticRegression(
        labelCol="actual_class",
        family="binomial",
        regParam=l2,
        maxIter=20,
        standardization=STANDARDIZE_LOGISTIC,
    )
    return _fit_with_one_hot_encoding(
        classifier, _with_actual_class(_filter_training_rows(split))
    )


def fit_boosted_trees(split: DataFrame) -> FitResult:
    """Fit gradient-boosted trees to predict the fare, with early stopping on the validation set."""
    indexer, train_count = _fit_category_indexer(_filter_training_rows(split))
    gbt = GBTRegressor(
        labelCol="fare_amount",
        maxDepth=5,
        maxIter=15,
        stepSize=0.2,
        validationIndicatorCol="is_validation",
        maxBins=max(256, *(len(labels) + 1 for labels in indexer.labelsArray)),
        seed=_SEED,
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, *_INDEX_COLUMNS], outputCol="features"
    )
    return FitResult(
        Pipeline(stages=[indexer, assembler, gbt]).fit(
            _repartition_by_trip_count(split, train_count)
        ),
        train_count,
    )


def with_estimates(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add a regression's ``estimate`` of the fare and its ``abs_error``."""
    scored = model.transform(trips)
    return scored.selectExpr(
        *trips.columns,
        "prediction AS estimate",
        "abs(prediction - fare_amount) AS abs_error",
    )


def with_probabilities(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add the ``actual_class``, a classifier's ``probability`` of a high fare and its ``predicted_class``."""
    scored = model.transform(_with_actual_class(trips)).withColumn(
        "probability", vector_to_array("probability")[1]
    )
    return scored.selectExpr(
        *trips.columns,
        "actual_class",
        "probability",
        "int(probability > 0.5) AS predicted_class",
    )


def _filter_training_rows(split: DataFrame) -> DataFrame:
    return split.filter("NOT is_validation")


def _repartition_by_trip_count(rows: DataFrame, train_count: int) -> DataFrame:
    """Repartition by row count. Scans size partitions by compressed bytes, which puts millions of trips in each."""
    num_partitions = math.ceil(train_count / TRIPS_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else repartition_small_scan(rows)
    )


def _with_actual_class(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "actual_class", (col("fare_amount") >= HIGH_FARE_THRESHOLD).cast("int")
    )


def _fit_with_one_hot_encoding(estimator: Estimator, train_df: DataFrame) -> FitResult:
    indexer, train_count = _fit_category_indexer(train_df)
    encoder = OneHotEncoder(
        inputCols=_INDEX_COLUMNS, outputCols=_ONE_HOT_COLUMNS, handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, *_ONE_HOT_COLUMNS], outputCol="features"
    )
    model = Pipeline(stages=[indexer, encoder, assembler, estimator]).fit(
        _repartition_by_trip_count(train_df, train_count)
    )
    # Clear the training summary: it holds the session, which Spark 4.1 cannot serialize once any job observes a metric.
    model.stages[-1]._java_obj.setSummary(
        train_df.sparkSession._jvm.scala.Option.empty()
    )
    return FitResult(model, train_count)


def _fit_category_indexer(train_df: DataFrame) -> tuple[StringIndexerModel, int]:
    """Fit an alphabetical ``StringIndexer`` on the categorical features and count training rows in the same pass.

    Null, empty and unseen values share one extra index.
    """
    counts = checkpoint(
        aggregate_by_dimensions(
            train_df,
            {name: name for name in CATEGORICAL_FEATURES},
            {"trips": "count(*)"},
        )
    )
    (train_count,) = counts.selectExpr(
        f"sum(trips) DIV {len(CATEGORICAL_FEATURES)}"
    ).first()
    if not train_count:
        raise SourceError("there are no trips to train on")
    category_exprs = [
        f"IF(dimension = '{name}', nullif(member, ''), NULL) AS {name}"
        for name in CATEGORICAL_FEATURES
    ]
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL_FEATURES),
        outputCols=_INDEX_COLUMNS,
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    return indexer.fit(counts.selectExpr(*category_exprs)), train_count
