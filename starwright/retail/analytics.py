"""Retail reports. Facts are aggregated before joining to dimensions, and facts of different grain are never joined."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starwright.functions.columns import alias_columns
from starwright.functions.numbers import money_sum
from starwright.operators.sizing import disable_broadcast
from starwright.retail.models import (
    BRANCH_NAME,
    INVENTORY_KEY,
    MONTH_KEY,
    sales_totals,
    with_expiry_status,
)


def sales_by_branch(
    lines: DataFrame, headers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return the recorded sale count, line count, quantity and amount for each known branch with sales."""
    totals_df = sales_totals(lines, headers, {"id_sucursal": "id_sucursal"}).join(
        branches, "id_sucursal"
    )
    return totals_df.select(
        "id_sucursal",
        *alias_columns(BRANCH_NAME),
        "sale_count",
        "line_count",
        "quantity",
        "amount",
    )


def product_quantities(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the recorded quantity and line count for each known product with sale lines."""
    totals_df = lines.groupBy("id_producto").agg(
        F.sum("cantidad").alias("quantity"), count("*").alias("line_count")
    )
    return totals_df.join(products, "id_producto").select(
        "id_producto", "sku", "nombre", "quantity", "line_count"
    )


def stock_by_snapshot(inventory: DataFrame, branches: DataFrame) -> DataFrame:
    """Return lot counts and stock per snapshot date and branch, both in total and expired as of that date."""
    aggregations = {
        "lots": "count(*)",
        "stock": money_sum("stock_disponible", scale=4),
        "expired_lots": "count_if(es_vencido_en_corte)",
        "expired_stock": money_sum(
            "IF(es_vencido_en_corte, nvl(stock_disponible, 0), 0)", scale=4
        ),
    }
    totals_df = (
        with_expiry_status(inventory)
        .groupBy("fecha_corte", "id_sucursal")
        .agg(*alias_columns(aggregations))
    )
    enriched_df = totals_df.join(branches, "id_sucursal", "left")
    return enriched_df.select(
        "fecha_corte", "id_sucursal", *alias_columns(BRANCH_NAME), *aggregations
    )


def lots_by_expiry(inventory: DataFrame) -> DataFrame:
    """Return the lots that have an expiry date, ordered by snapshot date and then by earliest expiry."""
    lots_df = with_expiry_status(inventory).filter("fecha_vencimiento IS NOT NULL")
    expiry_cols = ("fecha_vencimiento", "es_vencido_en_corte", "dias_para_vencer")
    report_df = lots_df.select(*INVENTORY_KEY, *expiry_cols, "stock_disponible")
    return report_df.orderBy("fecha_corte", "fecha_vencimiento", *INVENTORY_KEY[1:])


def sales_vs_targets(monthly_sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare sales to targets for each month and branch with either. Attainment is null for a missing or zero target."""
    joined_df = monthly_sales.filter("periodo IS NOT NULL").join(
        targets, list(MONTH_KEY), "full"
    )
    return joined_df.selectExpr(
        *MONTH_KEY,
        "nvl(amount, 0) AS amount",
        "nvl(quantity, 0) AS quantity",
        "meta_ventas",
        "meta_unidades",
        "try_divide(double(nvl(amount, 0)), double(meta_ventas)) AS amount_attainment",
        "try_divide(double(nvl(quantity, 0)), double(meta_unidades)) AS unit_attainment",
    )


def customers_without_sales(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """Return customers with no sales. Join keys are deduplicated first to avoid skew from a walk-in customer ID."""
    return customers.join(
        disable_broadcast(headers.select("id_cliente").distinct()),
        "id_cliente",
        "left_anti",
    )
