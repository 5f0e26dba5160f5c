"""Referential integrity checks and source-to-target reconciliation reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starwright.functions.columns import alias_columns
from starwright.operators.checks import Tables, require_passed
from starwright.operators.compare import key_counts, keyed_diff, combine_summaries
from starwright.operators.joins import (
    join_fanout,
    with_labels,
    union_by_name,
    with_match_flags,
)
from starwright.plans.concurrency import run_concurrently
from starwright.retail.models import (
    HEADERS,
    INVENTORY,
    LINE_COLUMNS,
    LINES,
    MONTH_KEY,
    RETURNS,
    ROW_LEVEL_MODELS,
    monthly_sales,
)
from starwright.retail.tables import SOURCES
from starwright.sources.literals import literal_table

MONTHLY_MEASURES = ("line_count", "sale_count", "quantity", "amount")
_HEADER_KEYS = ("fecha", "id_cliente", "id_sucursal")
# Aggregate templates evaluated per line id. ``copies`` is the column holding each distinct row's occurrence count.
_LINE_TOTALS = {
    "row_count": "sum({copies})",
    "distinct_ids": "int(id_detalle IS NOT NULL AND sum({copies}) > 0)",
    "cantidad_sum": "sum(cantidad * {copies})",
    "subtotal_sum": "sum(subtotal * {copies})",
}


def find_orphans(tables: Tables) -> DataFrame:
    """Return the orphan foreign keys in sale lines, inventory and returns, with a row count for each."""
    sales = (
        tables[LINES]
        .groupBy("id_venta")
        .agg(count("*").alias("lines"))
        .join(tables[HEADERS], "id_venta", "left")
    )
    foreign_keys = [
        _unpivot_foreign_keys(
            "venta_detalle", tables[LINES], {"id_producto": "producto"}
        ),
        _unpivot_foreign_keys(
            "venta_detalle", sales, SOURCES["venta"].parents, weight="lines"
        ),
        _unpivot_foreign_keys(
            "inventario_bodega", tables[INVENTORY], SOURCES["inventario_bodega"].parents
        ),
        _unpivot_foreign_keys(
            "devoluciones", tables[RETURNS], SOURCES["devoluciones"].parents
        ),
    ]
    fk_counts = (
        union_by_name(foreign_keys)
        .groupBy("child", "parent", "key_value")
        .agg(F.sum("weight").alias("orphan_rows"))
    )
    parents = [SOURCES[name] for name in ("sucursal", "producto", "cliente", "venta")]
    parent_keys = union_by_name(
        with_labels(
            tables[parent.staged_name].select(*parent.key).toDF("key_value"),
            parent=parent.name,
        )
        for parent in parents
    )
    return fk_counts.join(parent_keys, ["parent", "key_value"], "left_anti").select(
        *fk_counts.columns
    )


def _unpivot_foreign_keys(
    child: str, df: DataFrame, parents: Mapping[str, str], weight: str = "1L"
) -> DataFrame:
    """Unpivot to one row per child row and foreign key, so the child table is scanned once for all its parents."""
    keys = df.select(
        *alias_columns(
            {"weight": weight, **{parent: key for key, parent in parents.items()}}
        )
    )
    return with_labels(keys.unpivot("weight", None, "parent", "key_value"), child=child)


def fact_coverage(tables: Tables) -> DataFrame:
    """Return one row counting the sale lines that match each dimension (branch, product, customer, date) and all four."""
    dimensions = {
        "with_branch": (tables["dim_sucursal"], "id_sucursal"),
        "with_product": (tables["dim_producto"], "id_producto"),
        "with_customer": (tables["dim_cliente"], "id_cliente"),
        "with_date": (tables["dim_fecha"], "fecha"),
    }
    # Three of the four keys belong to the header, so they are looked up once per sale rather than once per line.
    header_dims = {
        flag: parent for flag, parent in dimensions.items() if parent[1] in _HEADER_KEYS
    }
    headers = with_match_flags(tables[HEADERS], header_dims, ["id_venta"]).select(
        "id_venta", *header_dims
    )
    lines = with_match_flags(
        tables[LINES], {"with_product": dimensions["with_product"]}, ["id_detalle"]
    )
    sales = (
        lines.groupBy("id_venta", "with_product")
        .count()
        .join(headers, "id_venta", "left")
    )
    conditions = {
        **{flag: flag for flag in dimensions},
        "with_all": " AND ".join(dimensions),
    }
    return combine_summaries(
        tables[LINES].selectExpr(
            "count(*) AS line_count", "count(DISTINCT id_detalle) AS distinct_lines"
        ),
        sales.agg(
            *alias_columns(
                {
                    name: f"nvl(sum(count) FILTER (WHERE {condition}), 0)"
                    for name, condition in conditions.items()
                }
            )
        ),
    )


def product_fanout(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the products whose lines a join would drop or duplicate, with the resulting change in each total."""
    measures = {
        "line": "count(*)",
        "quantity": "sum(cantidad)",
        "amount": "sum(subtotal)",
    }
    return join_fanout(lines, products, "id_producto", measures).selectExpr(
        "id_producto",
        "matches",
        "line AS line_count",
        "line_shift",
        "quantity_shift",
        "CAST(amount_shift AS decimal(28,2)) AS amount_shift",
    )


def monthly_differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each month and branch where the stored and recomputed summaries differ, with the measures from both."""
    measure_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in MONTHLY_MEASURES
        for side in ("expected", "stored")
    ]
    differences = keyed_diff(expected, stored, MONTH_KEY).withColumnRenamed(
        "actual", "stored"
    )
    return differences.selectExpr(*MONTH_KEY, "problem", *measure_exprs).replace(
        "changed", "different", "problem"
    )


def reconcile_monthly(
    lines: DataFrame, headers: DataFrame, stored: DataFrame
) -> DataFrame:
    """Recompute the monthly summary from the lines that have a header, and diff it against the stored summary."""
    return monthly_differences(
        monthly_sales(lines, headers).filter("periodo IS NOT NULL"), stored
    )


def models_vs_sources(tables: Tables) -> DataFrame:
    """Compare each row-level model's row and distinct key counts with its staged source. They must match."""

    def count_keys(side: str, table_names: Mapping[str, str]) -> DataFrame:
        keys = {
            model: tables[table_names[name]].select(*SOURCES[name].key)
            for name, model in ROW_LEVEL_MODELS.items()
        }
        return key_counts(keys, "model").toDF("model", f"{side}_rows", f"{side}_keys")

    staged_names = {source: SOURCES[source].staged_name for source in ROW_LEVEL_MODELS}
    counts = count_keys("model", ROW_LEVEL_MODELS).join(
        count_keys("source", staged_names), "model"
    )
    return counts.withColumn(
        "agree", expr("model_rows = source_rows AND model_keys = source_keys")
    )


def reconcile_sale_fact(
    fact: DataFrame, sources: Tables, *, strict: bool = False
) -> DataFrame:
    """Reconcile a sale fact with its source tables on counts, sums, row content and referential integrity.

    Returns one row per check and scans the fact twice. If ``strict``, raises all mismatches together after every
    check has run.
    """
    spark = fact.sparkSession
    content_row, parent_row = run_concurrently(
        spark,
        _content_metrics(fact, sources["venta_detalle"]).first,
        _parent_metrics(fact, sources).first,
    )
    metrics = {
        name: value or 0
        for name, value in (content_row.asDict() | parent_row.asDict()).items()
    }
    expected = {name: metrics.pop(f"source_{name}") for name in _LINE_TOTALS}
    checks = [(name, expected.get(name, 0), actual) for name, actual in metrics.items()]
    results = literal_table(
        spark, checks, "check_name string, expected decimal(28,2), actual decimal(28,2)"
    )
    results = results.withColumn("passed", expr("expected = actual"))
    if strict:
        require_passed(results, "reconciliation of the sale fact")
    return results


def _content_metrics(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row of source and fact totals and differences, based on each distinct row's occurrence counts."""
    source_df = lines.selectExpr(*LINE_COLUMNS, "1 AS in_source", "0 AS in_fact")
    combined_df = source_df.union(
        fact.selectExpr(*LINE_COLUMNS, "0 AS in_source", "1 AS in_fact")
    )
    row_counts = combined_df.groupBy(*LINE_COLUMNS).agg(
        *alias_columns({side: f"sum({side})" for side in ("in_source", "in_fact")})
    )
    per_id_aggs = {
        **{
            name: template.format(copies="in_fact")
            for name, template in _LINE_TOTALS.items()
        },
        **{
            f"source_{name}": template.format(copies="in_source")
            for name, template in _LINE_TOTALS.items()
        },
        "missing_rows": "sum(greatest(in_source - in_fact, 0))",
        "extra_rows": "sum(greatest(in_fact - in_source, 0))",
        "duplicate_ids": "int(sum(in_fact) > 1)",
    }
    return (
        row_counts.groupBy("id_detalle")
        .agg(*alias_columns(per_id_aggs))
        .agg(*alias_columns({name: f"sum({name})" for name in per_id_aggs}))
    )


def _parent_metrics(fact: DataFrame, sources: Tables) -> DataFrame:
    """Return one row counting the orphan fact rows per parent table and the rows that do not match their header."""
    parents = {
        "id_venta": "venta",
        "id_producto": "producto",
        **SOURCES["venta"].parents,
    }
    null_header = (
        f"CAST(NULL AS {sources['venta'].select(*_HEADER_KEYS).schema.simpleString()})"
    )
    header_exprs = {
        key: f"struct({', '.join(_HEADER_KEYS)})" if key == "id_venta" else null_header
        for key in parents
    }
    key_structs = {
        key: f"('{parents[key]}' AS parent, {key} AS key_value, {header_exprs[key]} AS header)"
        for key in parents
    }
    fk_groups = fact.selectExpr(
        f"inline(array({', '.join(key_structs.values())}))"
    ).groupBy("parent", "key_value", "header")
    parent_keys = union_by_name(
        sources[name].selectExpr(f"{key_structs[key]} AS known")
        for key, name in parents.items()
    )
    joined_df = fk_groups.count().join(
        parent_keys,
        expr("parent = known.parent AND key_value = known.key_value"),
        "left",
    )
    violations = {
        "missing_header": "parent = 'venta' AND known IS NULL",
        "header_mismatch": "header <> known.header",
        **{
            f"missing_{name}": f"parent = '{name}' AND known IS NULL"
            for name in parents.values()
            if name != "venta"
        },
    }
    return joined_df.agg(
        *alias_columns(
            {
                name: f"sum(count) FILTER (WHERE {condition})"
                for name, condition in violations.items()
            }
        )
    )
