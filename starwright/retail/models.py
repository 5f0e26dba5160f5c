"""Staging, intermediate and mart models. Enrichment never adds or drops rows and leaves recorded amounts unchanged."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from starwright.functions.columns import ColumnLike, alias_columns
from starwright.functions.numbers import money_sum
from starwright.operators.compare import key_counts
from starwright.operators.joins import enrich
from starwright.operators.sizing import disable_broadcast
from starwright.plans.models import Catalog, Model
from starwright.retail.calendar import calendar, source_days
from starwright.retail.staging import get_lineage_columns, refused_rows, staged_rows
from starwright.retail.tables import SOURCES, SourceTable
from starwright.sources.literals import literal_table

BRANCHES = SOURCES["sucursal"].staged_name
PRODUCTS = SOURCES["producto"].staged_name
CUSTOMERS = SOURCES["cliente"].staged_name
HEADERS = SOURCES["venta"].staged_name
LINES = SOURCES["venta_detalle"].staged_name
INVENTORY = SOURCES["inventario_bodega"].staged_name
RETURNS = SOURCES["devoluciones"].staged_name
TARGETS = SOURCES["metas_ventas"].staged_name
SALE_DAYS = "stg_fechas_venta"
ENRICHED_LINES = "int_venta_detalle_enriquecida"
SNAPSHOT = "int_inventario_snapshot"
ENRICHED_RETURNS = "int_devoluciones_enriquecida"
MONTHLY = "int_ventas_mensuales_sucursal"
SALE_FACT = "fct_ventas_detalle"

# Attributes denormalized onto the facts, mapping each output column to its column in the parent table.
HEADER_ATTRIBUTES = {
    name: name
    for name in ("id_cliente", "id_sucursal", "canal", "metodo_pago", "estado")
}
PRODUCT_NAMES = {"sku": "sku", "nombre_producto": "nombre"}
PRODUCT_ATTRIBUTES = PRODUCT_NAMES | {
    name: name for name in ("id_categoria", "id_marca", "unidad_medida")
}
BRANCH_NAME = {"nombre_sucursal": "nombre"}

LINE_COLUMNS = SOURCES["venta_detalle"].columns
STOCK_COLUMNS = ("stock_disponible", "stock_minimo", "stock_maximo")
INVENTORY_KEY = SOURCES["inventario_bodega"].key
MONTH_KEY = ("periodo", "id_sucursal")


def sale_lines(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich each sale line with header and product attributes, which are null where there is no match."""
    return enrich(
        lines,
        {
            "id_venta": headers.select("id_venta", "fecha", *HEADER_ATTRIBUTES),
            "id_producto": products.select(
                "id_producto", *alias_columns(PRODUCT_ATTRIBUTES)
            ),
        },
        row_key=["id_detalle"],
    )


def sale_fact(enriched_df: DataFrame) -> DataFrame:
    """Select the keys, measures and lineage columns of each sale line."""
    return enriched_df.select(
        *LINE_COLUMNS,
        "fecha",
        "id_cliente",
        "id_sucursal",
        *get_lineage_columns(enriched_df)
    )


def with_expiry_status(lots: DataFrame) -> DataFrame:
    """Add each lot's expiry status as of its snapshot date. A lot is not considered expired on its expiry date."""
    return lots.selectExpr(
        "*",
        "fecha_vencimiento < fecha_corte AS es_vencido_en_corte",
        "datediff(fecha_vencimiento, fecha_corte) AS dias_para_vencer",
    )


def inventory_snapshot(
    inventory: DataFrame, products: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return one row per snapshot date, branch, product and lot, with product and branch names and expiry status."""
    lots = inventory.select(
        *INVENTORY_KEY,
        *STOCK_COLUMNS,
        "fecha_vencimiento",
        *get_lineage_columns(inventory)
    )
    lookups = {
        "id_producto": products.select("id_producto", *alias_columns(PRODUCT_NAMES)),
        "id_sucursal": branches.select("id_sucursal", *alias_columns(BRANCH_NAME)),
    }
    return with_expiry_status(enrich(lots, lookups, row_key=INVENTORY_KEY))


def enriched_returns(
    returns: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich each return with the attributes of its original sale and its product."""
    return enrich(
        returns.select(*SOURCES["devoluciones"].columns, *get_lineage_columns(returns)),
        {
            "id_venta": headers.selectExpr(
                "id_venta", "fecha AS fecha_venta", *HEADER_ATTRIBUTES
            ),
            "id_producto": products.select(
                "id_producto", *alias_columns(PRODUCT_ATTRIBUTES)
            ),
        },
        row_key=["id_devolucion"],
    )


def sales_totals(
    lines: DataFrame, headers: DataFrame, group_by: Mapping[str, ColumnLike]
) -> DataFrame:
    """Aggregate line count, distinct sale count, quantity and amount, grouped by expressions over the sale header.

    Lines are pre-aggregated per sale. This reduces the join to one row per sale on each side, however many lines a
    sale has, and turns the distinct count into a plain count.
    """
    per_sale_aggs = {
        "lines": "count(*)",
        "cantidad": "sum(cantidad)",
        "subtotal": "sum(subtotal)",
    }
    sales = (
        lines.groupBy("id_venta")
        .agg(*alias_columns(per_sale_aggs))
        .join(disable_broadcast(headers), "id_venta", "left")
    )
    total_aggs = {
        "line_count": "sum(lines)",
        "sale_count": "count(id_venta)",
        "quantity": "sum(cantidad)",
        "amount": money_sum("subtotal"),
    }
    return sales.groupBy(*alias_columns(group_by)).agg(*alias_columns(total_aggs))


def monthly_sales(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Aggregate sales by month and branch. Lines without a header are grouped under a null month and branch."""
    return sales_totals(
        lines,
        headers,
        {"periodo": "trunc(fecha, 'month')", "id_sucursal": "id_sucursal"},
    )


def _passthrough(rows: DataFrame) -> DataFrame:
    return rows


def _build_staging_models(table: SourceTable) -> list[Model]:
    staging_model = Model(
        table.staged_name,
        (table.raw_name,),
        partial(staged_rows, table),
        table.key,
        stored=table.is_file,
    )
    if not table.is_file:
        return [staging_model]
    inputs = (table.raw_name, table.staged_name)
    return [
        staging_model,
        Model(
            table.refused_name,
            inputs,
            partial(refused_rows, table),
            ("file_pos",),
            stored=True,
        ),
    ]


STAGING = [
    *(model for table in SOURCES.values() for model in _build_staging_models(table)),
    Model(SALE_DAYS, (HEADERS, LINES), source_days, ("fecha",), stored=True),
]
INTERMEDIATE = [
    Model(
        ENRICHED_LINES,
        (LINES, HEADERS, PRODUCTS),
        sale_lines,
        ("id_detalle",),
        stored=True,
    ),
    Model(
        SNAPSHOT,
        (INVENTORY, PRODUCTS, BRANCHES),
        inventory_snapshot,
        INVENTORY_KEY,
        stored=True,
    ),
    Model(
        ENRICHED_RETURNS,
        (RETURNS, HEADERS, PRODUCTS),
        enriched_returns,
        ("id_devolucion",),
        stored=True,
    ),
    Model(MONTHLY, (LINES, HEADERS), monthly_sales, MONTH_KEY, stored=True),
]
MARTS = [
    Model("dim_sucursal", (BRANCHES,), _passthrough, ("id_sucursal",)),
    Model("dim_cliente", (CUSTOMERS,), _passthrough, ("id_cliente",)),
    Model("dim_producto", (PRODUCTS,), _passthrough, ("id_producto",)),
    Model("dim_fecha", (SALE_DAYS,), calendar, ("fecha",), stored=True),
    Model(SALE_FACT, (ENRICHED_LINES,), sale_fact, ("id_detalle",)),
]
MODELS = [*STAGING, *INTERMEDIATE, *MARTS]

# Maps each source to the model that preserves its grain.
ROW_LEVEL_MODELS = {
    "sucursal": "dim_sucursal",
    "producto": "dim_producto",
    "cliente": "dim_cliente",
    "venta_detalle": SALE_FACT,
    "inventario_bodega": SNAPSHOT,
    "devoluciones": ENRICHED_RETURNS,
}


def describe_models(catalog: Catalog) -> DataFrame:
    """Return each intermediate and mart model's layer, grain, and row and distinct key counts, which should match."""
    layers = {"intermediate": INTERMEDIATE, "marts": MARTS}
    metadata = [
        (model.name, layer, ",".join(model.grain))
        for layer, models in layers.items()
        for model in models
    ]
    keys = {
        model.name: catalog[model.name].select(*model.grain)
        for model in INTERMEDIATE + MARTS
    }
    counts = key_counts(keys, "model")
    return literal_table(
        counts.sparkSession, metadata, "model string, layer string, grain string"
    ).join(counts, "model")
