"""Data test suites for the retail warehouse: source keys, cross-layer reconciliation and model checks."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trim, trunc

from starwright.functions.columns import alias_columns
from starwright.functions.numbers import money_sum
from starwright.operators.checks import (
    Check,
    Tables,
    agrees_with,
    has_rows,
    joins_once,
    not_null,
    relationship,
    same_count,
    same_rows,
    same_totals,
    unique,
)
from starwright.operators.compare import multiset_diff
from starwright.operators.screens import COUNT_MISMATCH, Precheck
from starwright.retail import models
from starwright.retail.analytics import customers_without_sales
from starwright.retail.calendar import ATTRIBUTES, calendar_checks
from starwright.retail.integrity import MONTHLY_MEASURES, monthly_differences
from starwright.retail.models import (
    BRANCHES,
    CUSTOMERS,
    ENRICHED_LINES,
    ENRICHED_RETURNS,
    HEADERS,
    INVENTORY,
    LINES,
    MONTHLY,
    PRODUCTS,
    RETURNS,
    SALE_FACT,
    SNAPSHOT,
)
from starwright.retail.tables import SOURCES, SourceTable

_LOAD_LINEAGE = ("_etl_load_id", "_etl_loaded_at")
_DATABASE_LINEAGE = (*_LOAD_LINEAGE, "_etl_source_table", "_etl_extracted_at")
_FILE_LINEAGE = (*_LOAD_LINEAGE, "_etl_source_name", "_etl_row_number")
_OPTIONAL_ATTRIBUTES = {"cliente": ("municipio", "departamento")}
_LINE_TOTALS = (
    "count(*)",
    "count(DISTINCT id_detalle)",
    "sum(cantidad)",
    "sum(subtotal)",
)


def key_checks(table_names: Mapping[str, str]) -> list[Check]:
    """Build key, relationship and format checks. ``table_names`` maps each loaded source to its typed table."""
    checks = []
    for source, name in table_names.items():
        key = SOURCES[source].key
        checks += [
            not_null(name, *key, subject="key"),
            unique(name, *key, subject="key"),
        ]
        checks += _relationship_checks(name, SOURCES[source], table_names)
    return [
        *checks,
        not_null(table_names["producto"], "sku"),
        unique(table_names["producto"], "sku"),
        Check(
            table_names["metas_ventas"], "format", "periodo", _find_malformed_periods
        ),
    ]


def _relationship_checks(
    name: str, table: SourceTable, table_names: Mapping[str, str]
) -> list[Check]:
    return [
        relationship(name, key, table_names[parent])
        for key, parent in table.parents.items()
        if parent in table_names
    ]


def _find_malformed_periods(tables: Tables) -> DataFrame:
    raw_df = tables[SOURCES["metas_ventas"].raw_name]
    return raw_df.filter(~trim("periodo").rlike(r"^([0-9]{4}-(0[1-9]|1[0-2]))?\z"))


def reconciliation_checks(sources: Collection[str]) -> list[Check]:
    """Build checks that no row is lost, added or changed from source to raw, or from staging to the fact models."""
    tables = [SOURCES[source] for source in sources]
    return [
        *(same_rows(table.raw_name, table.name) for table in tables),
        *(_file_lineage_check(table) for table in tables if table.is_file),
        same_rows(SALE_FACT, LINES),
        same_rows(SNAPSHOT, INVENTORY),
        same_rows(ENRICHED_RETURNS, RETURNS),
    ]


def _file_lineage_check(table: SourceTable) -> Check:
    """Build a check that each file has a single hash and unique, consecutive row numbers starting at 2."""
    valid_expr = """min(_etl_row_number) = 2 AND max(_etl_row_number) = count(*) + 1
               AND count(DISTINCT _etl_row_number) = count(*) AND min(_etl_source_sha256) <=> max(_etl_source_sha256)"""

    def find_invalid_files(tables: Tables) -> DataFrame:
        files_df = (
            tables[table.raw_name]
            .groupBy("_etl_source_name")
            .agg(expr(valid_expr).alias("sound"))
        )
        return files_df.filter("sound IS NOT TRUE")

    return Check(table.raw_name, "lineage", "file", find_invalid_files)


def model_checks(
    sources: Collection[str], expected_rows: Mapping[str, int] | None = None
) -> list[Check]:
    """Build all staging, intermediate and mart checks. ``expected_rows`` adds raw row count checks by source."""
    staged_names = {source: SOURCES[source].staged_name for source in sources}
    count_precheck = Precheck(COUNT_MISMATCH, "dim_cliente", ("id_cliente",), CUSTOMERS)
    return [
        *key_checks(staged_names),
        *(_staging_count_check(SOURCES[source]) for source in sources),
        *(
            has_rows(SOURCES[source].raw_name, row_count)
            for source, row_count in (expected_rows or {}).items()
        ),
        *_sale_checks(),
        *_inventory_checks(),
        *_return_checks(),
        *_monthly_checks(),
        *(
            check
            for source in ("sucursal", "producto", "cliente")
            for check in _dimension_checks(source, staged_names)
        ),
        Check(
            "dim_cliente",
            "keeps",
            "customers_without_sales",
            _find_missing_inactive_customers,
            (count_precheck,),
        ),
        *_not_null_checks("dim_fecha", "fecha", *ATTRIBUTES),
        *calendar_checks("dim_fecha", models.SALE_DAYS),
    ]


def _not_null_checks(model: str, *columns: str) -> list[Check]:
    return [not_null(model, column) for column in columns]


def _staging_count_check(table: SourceTable) -> Check:
    return same_count(
        table.staged_name, table.raw_name, table.refused_name if table.is_file else None
    )


def _sale_checks() -> list[Check]:
    header_columns = {"fecha": "fecha", **models.HEADER_ATTRIBUTES}
    parents = {"id_venta": HEADERS, "id_producto": PRODUCTS}
    dimensions = {
        "id_cliente": CUSTOMERS,
        "id_sucursal": BRANCHES,
        "fecha": "dim_fecha",
    }
    return [
        *_not_null_checks(
            ENRICHED_LINES,
            "id_detalle",
            *parents,
            *header_columns,
            *models.PRODUCT_ATTRIBUTES,
        ),
        unique(ENRICHED_LINES, "id_detalle"),
        *(relationship(ENRICHED_LINES, key, parent) for key, parent in parents.items()),
        same_rows(ENRICHED_LINES, LINES),
        same_totals(ENRICHED_LINES, LINES, *_LINE_TOTALS),
        agrees_with(ENRICHED_LINES, HEADERS, "id_venta", header_columns),
        agrees_with(ENRICHED_LINES, PRODUCTS, "id_producto", models.PRODUCT_ATTRIBUTES),
        *_not_null_checks(
            SALE_FACT, *models.LINE_COLUMNS, *dimensions, *_DATABASE_LINEAGE
        ),
        unique(SALE_FACT, "id_detalle"),
        *(
            relationship(SALE_FACT, key, parent)
            for key, parent in (parents | dimensions).items()
        ),
        same_rows(SALE_FACT, ENRICHED_LINES),
        same_totals(SALE_FACT, ENRICHED_LINES, *_LINE_TOTALS),
    ]


def _inventory_checks() -> list[Check]:
    expiry_expr = """fecha_vencimiento <=> date_add(fecha_corte, dias_para_vencer)
                AND es_vencido_en_corte <=> (dias_para_vencer < 0)"""
    return [
        *_not_null_checks(
            SNAPSHOT, *models.INVENTORY_KEY, *models.PRODUCT_NAMES, *models.BRANCH_NAME
        ),
        unique(SNAPSHOT, *models.INVENTORY_KEY),
        relationship(SNAPSHOT, "id_sucursal", BRANCHES),
        relationship(SNAPSHOT, "id_producto", PRODUCTS),
        same_rows(SNAPSHOT, INVENTORY),
        same_totals(
            SNAPSHOT,
            INVENTORY,
            "count(*)",
            *(f"sum({column})" for column in models.STOCK_COLUMNS),
        ),
        agrees_with(SNAPSHOT, PRODUCTS, "id_producto", models.PRODUCT_NAMES),
        agrees_with(SNAPSHOT, BRANCHES, "id_sucursal", models.BRANCH_NAME),
        Check(SNAPSHOT, "derivation", "expiry", expiry_expr),
    ]


def _return_checks() -> list[Check]:
    header_columns = {"fecha_venta": "fecha", **models.HEADER_ATTRIBUTES}
    return [
        *_not_null_checks(
            ENRICHED_RETURNS, *SOURCES["devoluciones"].columns, *_FILE_LINEAGE
        ),
        *_not_null_checks(
            ENRICHED_RETURNS, *header_columns, *models.PRODUCT_ATTRIBUTES
        ),
        unique(ENRICHED_RETURNS, "id_devolucion"),
        relationship(ENRICHED_RETURNS, "id_venta", HEADERS),
        relationship(ENRICHED_RETURNS, "id_producto", PRODUCTS),
        same_rows(ENRICHED_RETURNS, RETURNS),
        same_totals(ENRICHED_RETURNS, RETURNS, "count(*)", "sum(cantidad)"),
        agrees_with(ENRICHED_RETURNS, HEADERS, "id_venta", header_columns),
        agrees_with(
            ENRICHED_RETURNS, PRODUCTS, "id_producto", models.PRODUCT_ATTRIBUTES
        ),
    ]


def _monthly_checks() -> list[Check]:
    return [
        *_not_null_checks(MONTHLY, *models.MONTH_KEY, *MONTHLY_MEASURES),
        unique(MONTHLY, *models.MONTH_KEY),
        relationship(MONTHLY, "id_sucursal", BRANCHES),
        relationship(MONTHLY, "periodo", "dim_fecha", "fecha"),
        Check(MONTHLY, "derivation", "periodo", "day(periodo) = 1"),
        Check(MONTHLY, "recomputed", ENRICHED_LINES, _find_monthly_mismatches),
    ]


def _find_monthly_mismatches(tables: Tables) -> DataFrame:
    """Compare the monthly model, which pre-aggregates by sale, with totals computed directly from enriched lines."""
    grouped = tables[ENRICHED_LINES].groupBy(
        trunc("fecha", "month").alias("periodo"), "id_sucursal"
    )
    measures = (
        "count(*)",
        "count(DISTINCT id_venta)",
        "sum(cantidad)",
        money_sum("subtotal"),
    )
    recomputed_df = grouped.agg(
        *alias_columns(dict(zip(MONTHLY_MEASURES, measures, strict=True)))
    )
    return monthly_differences(recomputed_df, tables[MONTHLY])


def _dimension_checks(source: str, staged_names: Mapping[str, str]) -> list[Check]:
    table = SOURCES[source]
    model = models.ROW_LEVEL_MODELS[source]
    key = table.key[0]
    required_columns = [
        name
        for name in table.columns
        if name not in _OPTIONAL_ATTRIBUTES.get(source, ())
    ]
    return [
        *_not_null_checks(model, *required_columns, *_DATABASE_LINEAGE),
        *(unique(model, name) for name in (key, "sku") if name in table.types),
        *_relationship_checks(model, table, staged_names),
        same_rows(model, table.staged_name),
        same_totals(model, table.staged_name, "count(*)", f"count(DISTINCT {key})"),
        joins_once(SALE_FACT, model, key),
    ]


def _find_missing_inactive_customers(tables: Tables) -> DataFrame:
    staged_df, dim_df = (
        customers_without_sales(tables[name], tables[HEADERS])
        for name in (CUSTOMERS, "dim_cliente")
    )
    return multiset_diff(staged_df.select("id_cliente"), dim_df)
