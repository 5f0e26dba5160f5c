"""Dashboard views over the paired test predictions.

The views are not materialized. Publishing records each view's name and schema, and its rows are computed on read
from the current predictions.
"""

from pyspark.sql import DataFrame, SparkSession

from starwright.errors import DataQualityError
from starwright.plans.models import Catalog, Model
from starwright.sources.store import Store
from starwright.trips import evaluation
from starwright.trips.modelling import PAIRED_PREDICTIONS
from starwright.trips.tables import PARTITION_COLUMN

DAILY = "daily_predictions"
MOVING_MEANS = "moving_means"
ROLLING_RATES = "rolling_rates"
VIEWS = [
    Model(DAILY, (PAIRED_PREDICTIONS,), evaluation.daily_means, (PARTITION_COLUMN,)),
    Model(MOVING_MEANS, (DAILY,), evaluation.with_moving_means, (PARTITION_COLUMN,)),
    Model(
        ROLLING_RATES,
        (PAIRED_PREDICTIONS,),
        evaluation.rolling_rates,
        (PARTITION_COLUMN,),
    ),
]


def publish_views(spark: SparkSession, output: str) -> list[str]:
    """Publish missing views, check existing ones for schema drift, and return the names of the new views.

    Raises ``MissingOutputError`` if the modelling job's ``output`` directory has no paired predictions.
    """
    draft = Store(spark, output).draft()
    catalog = Catalog({PAIRED_PREDICTIONS: draft[PAIRED_PREDICTIONS]}, VIEWS)
    schemas = {view.name: catalog[view.name].schema.simpleString() for view in VIEWS}
    published_schemas = draft.properties.get("views", {})
    if changed := [
        name
        for name in schemas
        if published_schemas.get(name, schemas[name]) != schemas[name]
    ]:
        raise DataQualityError(
            f"{', '.join(changed)} in {output} no longer have the columns they were published with"
        )
    if missing := [name for name in schemas if name not in published_schemas]:
        draft.publish(views=published_schemas | schemas)
    return missing


def open_views(spark: SparkSession, output: str) -> Catalog:
    """Return a catalog of the published views over the current paired predictions."""
    version = Store(spark, output).current()
    published_views = [
        view for view in VIEWS if view.name in version.properties.get("views", {})
    ]
    return Catalog({PAIRED_PREDICTIONS: version[PAIRED_PREDICTIONS]}, published_views)


def build_daily_overview(views: Catalog) -> DataFrame:
    """Return one row per day with the columns of all three views."""
    return views[MOVING_MEANS].join(
        views[ROLLING_RATES].drop("trips"), PARTITION_COLUMN
    )
