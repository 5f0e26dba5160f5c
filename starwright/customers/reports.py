"""Reports on the customer data before and after cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, count, desc_nulls_last, expr, lit, when

from starwright.customers.cleaning import FIELDS, TEXT_FIELDS, UNSPECIFIED
from starwright.functions.columns import count_distinct_keys, alias_columns
from starwright.functions.text import null_to_empty, strip
from starwright.operators.breakdowns import Crosstab, aggregate_by_dimensions, crosstab
from starwright.operators.compare import combine_summaries
from starwright.operators.ordering import number_rows

# Labels that make empty, whitespace-only and padded values visible in a report.
EMPTY_LABEL = "<VACÍO>"
WHITE_SPACE_LABEL = "<ESPACIO EN BLANCO>"
PADDED_SUFFIX = " [con espacios]"

GENDER_COLUMNS = {
    "femenino": "Femenino",
    "masculino": "Masculino",
    "no_especificado": UNSPECIFIED,
}


def format_raw_label(col_name: str) -> Column:
    """Format a raw column so that empty, whitespace-only and padded values are distinguishable."""
    text = null_to_empty(col_name)
    stripped = strip(text)
    return (
        when(text == "", EMPTY_LABEL)
        .when(stripped == "", WHITE_SPACE_LABEL)
        .when(stripped != text, concat(stripped, lit(PADDED_SUFFIX)))
        .otherwise(text)
    )


def raw_crosstab(customers: DataFrame) -> Crosstab:
    """Cross-tabulate rows with a non-null id by their raw category and gender values."""
    labels = alias_columns(
        {name: format_raw_label(name) for name in ("categoria", "genero")}
    )
    return crosstab(
        customers.filter("id_cliente IS NOT NULL").select(*labels),
        "categoria",
        "genero",
    )


def clean_crosstab(cleaned: DataFrame) -> Crosstab:
    """Cross-tabulate cleaned customers with a non-null id by category and gender."""
    return crosstab(
        cleaned.filter("id_cliente IS NOT NULL"),
        "categoria",
        "genero",
        list(GENDER_COLUMNS.values()),
    )


def flatten_crosstab(table: Crosstab) -> DataFrame:
    """Return one row per category-by-gender cell. ``cell_kind`` distinguishes totals from a literal "Total" value."""
    cell_kind = """CASE WHEN all_rows AND all_columns THEN 'grand_total' WHEN all_rows THEN 'gender_total'
                   WHEN all_columns THEN 'category_total' ELSE 'cell' END"""
    return table.cells().selectExpr(
        f"{cell_kind} AS cell_kind", "categoria", "genero", "count AS customers"
    )


def cleaning_report(customers: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return 13 rows of ``indicator`` and ``amount``: six metrics before and after cleaning, plus rows removed."""
    combined = combine_summaries(
        _compute_indicators(customers, "before"), _compute_indicators(cleaned, "after")
    )
    return combined.withColumn(
        "rows_removed", expr("rows_before - rows_after")
    ).unpivot([], None, "indicator", "amount")


def _compute_indicators(df: DataFrame, suffix: str) -> DataFrame:
    """Compute data quality indicators. Empty strings are treated as null, which counts as one distinct value."""
    string_cols = [
        name
        for name, data_type in df.dtypes
        if name in TEXT_FIELDS and data_type == "string"
    ]
    distinct_rows = (
        df.replace("", None, string_cols)
        .groupBy(*FIELDS)
        .agg(count("*").alias("copies"))
    )
    row_count = "nvl(sum(copies), 0)"
    null_count = " + ".join(f"int({name} IS NULL)" for name in FIELDS)
    indicators = {
        "rows": row_count,
        "full_duplicates": f"{row_count} - count(*)",
        "repeated_ids": f"{row_count} - {count_distinct_keys(['id_cliente'])}",
        "empty_cells": f"nvl(sum(copies * ({null_count})), 0)",
        "categories": count_distinct_keys(["categoria"]),
        "genders": count_distinct_keys(["genero"]),
    }
    return distinct_rows.agg(
        *alias_columns(
            {f"{name}_{suffix}": value for name, value in indicators.items()}
        )
    )


def rank_segments(cleaned: DataFrame) -> DataFrame:
    """Return customer counts and average spend by category, city and gender, ranked by average spend."""
    measures = {
        "customers": "count(*)",
        "exact_mean": "try_divide(CAST(sum(gasto_q) AS decimal(38,18)), count(gasto_q))",
    }
    segments = aggregate_by_dimensions(
        cleaned, {name: name for name in ("categoria", "ciudad", "genero")}, measures
    )
    ranked = number_rows(
        segments, [desc_nulls_last("exact_mean"), "member"], "place", by=["dimension"]
    )
    return ranked.selectExpr(
        "dimension",
        "member",
        "customers",
        "double(exact_mean) AS avg_spend",
        "int(place) AS spend_place",
    )
