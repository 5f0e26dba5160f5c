"""Retail job and report entry points. Each takes a SparkSession and a directory with one Parquet table per source.

Reports evaluate the models as views over the sources, so they need no warehouse. Jobs write to a scratch directory;
call the underlying job directly to choose the output location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starwright.operators.timeseries import find_date_gaps
from starwright.plans.models import Catalog
from starwright.retail import analytics, integrity, models, profile, raw, staging
from starwright.retail.calendar import build_validated_calendar
from starwright.retail.models import (
    BRANCHES,
    CUSTOMERS,
    HEADERS,
    INVENTORY,
    LINES,
    PRODUCTS,
    TARGETS,
)
from starwright.retail.tables import DATABASE_TABLES, FILES, REQUIRED, SOURCES
from starwright.retail.warehouse import RetailWarehouse, check_keys, stage_files
from starwright.sources.scratch import create_scratch_dir
from starwright.sources.store import Store
from starwright.sources.tables import read_table, read_tables


def _read_raw_tables(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    return {
        SOURCES[name].raw_name: df
        for name, df in read_tables(spark, data_dir, sources).items()
    }


def _views(spark: SparkSession, data_dir: str, *sources: str) -> Catalog:
    return Catalog(_read_raw_tables(spark, data_dir, *sources), models.MODELS)


def _extract_sources(spark: SparkSession, data_dir: str) -> raw.Extraction:
    return raw.extract(spark, read_tables(spark, data_dir, REQUIRED))


def _create_warehouse(spark: SparkSession) -> RetailWarehouse:
    return RetailWarehouse(spark, create_scratch_dir(spark, "retail"))


def _build_warehouse(spark: SparkSession, data_dir: str) -> RetailWarehouse:
    warehouse = _create_warehouse(spark)
    warehouse.raw.refresh(_extract_sources(spark, data_dir))
    warehouse.build_models()
    return warehouse


def _load_and_stage(spark: SparkSession, data_dir: str, source_name: str) -> DataFrame:
    raw_layer = _create_warehouse(spark).raw
    raw_layer.refresh(
        raw.extract(spark, {source_name: read_table(spark, data_dir, source_name)})
    )
    return stage_files(
        Store(spark, create_scratch_dir(spark, "staging")), raw_layer.tables()
    )[SOURCES[source_name].staged_name]


def elt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ELT pipeline and return each source's row counts by layer and its failed tests."""
    return _create_warehouse(spark).run(read_tables(spark, data_dir, REQUIRED))


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the raw layer and return the post-write counts for each table."""
    return _create_warehouse(spark).raw.refresh(_extract_sources(spark, data_dir))


def table_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check idempotency by loading the same input twice and comparing each table's row count and fingerprint."""
    raw_layer = _create_warehouse(spark).raw
    raw_layer.refresh(_extract_sources(spark, data_dir))
    first_load = raw_layer.tables()
    raw_layer.refresh(_extract_sources(spark, data_dir))
    return raw.compare_loads(first_load, raw_layer.tables())


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and return the grain, row count and key count of every intermediate and mart model."""
    return models.describe_models(_build_warehouse(spark, data_dir).tables())


def full_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and return the result of every declared test, with the overall suite status."""
    suite = _build_warehouse(spark, data_dir).check_models()
    return suite.results.withColumn("suite_passed", lit(suite.passed()))


def key_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null, uniqueness, relationship and format tests on the sources."""
    return check_keys(
        Store(spark, create_scratch_dir(spark, "tests")),
        _read_raw_tables(spark, data_dir, *REQUIRED),
    ).results


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged and rejected rows of the file sources, and return the rejected rows with their reasons."""
    staged = stage_files(
        Store(spark, create_scratch_dir(spark, "staging")),
        _read_raw_tables(spark, data_dir, *FILES),
    )
    return staging.list_rejected_rows(staged)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate inventory keys and whether their rows conflict."""
    return staging.duplicate_keys(
        SOURCES["inventario_bodega"], read_table(spark, data_dir, "inventario_bodega")
    )


def sale_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale line enriched with header and product attributes."""
    return _views(spark, data_dir, "venta_detalle", "venta", "producto")[
        models.ENRICHED_LINES
    ]


def inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lot in every snapshot, with product and branch names and expiry status."""
    return _views(spark, data_dir, "inventario_bodega", "producto", "sucursal")[
        models.SNAPSHOT
    ]


def returns_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every return with sale and product attributes."""
    return _views(spark, data_dir, "devoluciones", "venta", "producto")[
        models.ENRICHED_RETURNS
    ]


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recorded sales per month and branch."""
    return _views(spark, data_dir, "venta_detalle", "venta")[models.MONTHLY]


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a validated calendar that spans all sale dates and sales months."""
    views = _views(spark, data_dir, "venta", "venta_detalle")
    return build_validated_calendar(views[HEADERS], views[LINES])


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a branch had no sales."""
    return find_date_gaps(
        read_table(spark, data_dir, "venta"), "fecha", by=["id_sucursal"]
    )


def sales_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale count, line count, quantity and amount per branch."""
    views = _views(spark, data_dir, "venta_detalle", "venta", "sucursal")
    return analytics.sales_by_branch(views[LINES], views[HEADERS], views[BRANCHES])


def product_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity and line count per product."""
    views = _views(spark, data_dir, "venta_detalle", "producto")
    return analytics.product_quantities(views[LINES], views[PRODUCTS])


def stock_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock and lot counts per snapshot date and branch, with the expired portion."""
    views = _views(spark, data_dir, "inventario_bodega", "sucursal")
    return analytics.stock_by_snapshot(views[INVENTORY], views[BRANCHES])


def lots_by_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lots of each snapshot in order of expiry date."""
    return analytics.lots_by_expiry(
        _views(spark, data_dir, "inventario_bodega")[INVENTORY]
    )


def sales_vs_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly branch sales with their targets."""
    views = _views(spark, data_dir, "venta_detalle", "venta", "metas_ventas")
    return analytics.sales_vs_targets(views[models.MONTHLY], views[TARGETS])


def customers_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with no sales."""
    views = _views(spark, data_dir, "cliente", "venta")
    return analytics.customers_without_sales(views[CUSTOMERS], views[HEADERS])


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact foreign keys that match no parent row."""
    return integrity.find_orphans(
        _views(spark, data_dir, *DATABASE_TABLES, "inventario_bodega", "devoluciones")
    )


def fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sale lines that match each dimension."""
    return integrity.fact_coverage(_views(spark, data_dir, *DATABASE_TABLES))


def models_vs_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and compare each row-level model's row and key counts with its source."""
    return integrity.models_vs_sources(_build_warehouse(spark, data_dir).tables())


def supplier_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one staged price per supplier, product and effective date, with its source file row number."""
    prices = _load_and_stage(spark, data_dir, "proveedores_precios")
    return prices.selectExpr(
        *SOURCES["proveedores_precios"].columns, "_etl_row_number AS source_row"
    )


def promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged promotion with the number of overlapping promotions in its category."""
    staged = _load_and_stage(spark, data_dir, "promociones")
    return profile.promotion_overlaps(staged.select(*SOURCES["promociones"].columns))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subtotal mismatches, lots above maximum stock, expired lots and overlapping promotions."""
    raw_tables = _read_raw_tables(spark, data_dir, "inventario_bodega", "promociones")
    staged = stage_files(Store(spark, create_scratch_dir(spark, "staging")), raw_tables)
    lines = read_table(spark, data_dir, "venta_detalle")
    return profile.source_profile(
        lines, staged[INVENTORY], staged[SOURCES["promociones"].staged_name]
    )
