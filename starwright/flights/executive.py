"""Build the dashboard's executive page from the stored star schema: KPI cards and four charts for one year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from starwright.flights.kpis import MEASURES, read_facts, with_date_hierarchy
from starwright.flights.warehouse import FlightWarehouse
from starwright.functions.text import map_codes
from starwright.operators.breakdowns import top_k
from starwright.operators.measures import Slicers
from starwright.sources.files import Folder
from starwright.sources.scratch import checkpoint

PAGE = "executive_page"
PAGE_MEASURES = (
    "records",
    "revenue_usd",
    "avg_delay_min",
    "punctuality",
    "cancellation",
    "target",
    "kpi_label",
)
TOP_DESTINATIONS = 5

# Maps each grouping column to its chart name.
_CHARTS = {
    "month": "month",
    "airline_code": "airline",
    "status": "status",
    "destination_airport": "destination",
}


def compute_page_measures(facts: DataFrame, slicers: Slicers) -> DataFrame:
    """Compute the page measures in a single scan, for every ``visual`` and ``member`` that has fact rows."""
    facts = facts.withColumn("month", expr("printf('%04d-%02d', anio, mes)"))
    measures_df = MEASURES.by_each(facts, PAGE_MEASURES, list(_CHARTS), slicers)
    visual = map_codes("dimension", _CHARTS, lit("cards")).alias("visual")
    return measures_df.select(
        visual, expr("IF(dimension IS NULL, 'ALL', member) AS member"), *PAGE_MEASURES
    )


def write_page(
    warehouse: FlightWarehouse, year: int, output: str, slicers: Slicers | None = None
) -> DataFrame:
    """Write the page as the Parquet table ``PAGE`` under ``output``, reading only the fact partitions for ``year``.

    The KPI cards are included even when no facts match. Destinations are limited to the top ``TOP_DESTINATIONS`` by
    record count, with ties broken by ascending airport code.
    """
    spark = warehouse.spark
    folder = Folder(warehouse.spark, output)
    folder.refuse_existing([PAGE])
    slicers = {**(slicers or {}), "anio": [year]}
    facts = with_date_hierarchy(
        read_facts(
            warehouse.loaded_star(), slicers, ["airline_code", "destination_airport"]
        )
    )
    measures_df = checkpoint(compute_page_measures(facts, slicers))
    if measures_df.isEmpty():
        cards = MEASURES.evaluate(facts, PAGE_MEASURES, slicers=slicers)
        page = cards.selectExpr("'cards' AS visual", "'ALL' AS member", "*")
    else:
        top_destinations = top_k(
            measures_df.filter("visual = 'destination'"),
            [desc("records"), "member"],
            TOP_DESTINATIONS,
        )
        page = measures_df.filter("visual <> 'destination'").union(
            top_destinations.drop("place")
        )
    page.write.parquet(folder.child(PAGE))
    return spark.read.schema(page.schema).parquet(folder.child(PAGE))
