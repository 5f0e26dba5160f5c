"""Staging: an explicit schema for every source. File rows with invalid values or null or duplicate keys are rejected."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from starwright.errors import DataQualityError
from starwright.functions.columns import alias_columns
from starwright.functions.dates import parse_date, parse_month
from starwright.functions.numbers import parse_decimal, parse_integer
from starwright.operators.dedup import summarize_duplicates, keep_first
from starwright.operators.joins import with_labels, union_by_name
from starwright.operators.rules import filter_without_pushdown
from starwright.operators.sizing import disable_broadcast, repartition_small_scan
from starwright.retail.tables import (
    COUNT,
    DATE,
    ID,
    MONTH,
    QUANTITY,
    SOURCES,
    TEXT,
    SourceTable,
)

_PARSERS = {
    TEXT: col,
    COUNT: parse_integer,
    ID: partial(parse_integer, data_type=ID),
    DATE: parse_date,
    MONTH: parse_month,
    QUANTITY: partial(parse_decimal, precision=18, scale=4),
}


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return the names of the raw layer lineage columns in a DataFrame."""
    return [name for name in df.columns if name.startswith("_etl_")]


def _parse_columns(table: SourceTable, raw: DataFrame) -> DataFrame:
    """Parse file columns to their types. ``_bad_value`` and ``_null_key`` name the first failing column, or are null."""
    trimmed_df = raw.selectExpr(
        "*", *(f"nullif(trim({name}), '') AS _{name}" for name in table.columns)
    )
    parsed_df = trimmed_df.withColumns(
        {
            name: _PARSERS[data_type](f"_{name}")
            for name, data_type in table.types.items()
        }
    )
    bad_value_cases = (
        f"WHEN {name} IS NULL AND _{name} IS NOT NULL THEN '{name}'"
        for name in table.columns
    )
    null_key_cases = (
        f"WHEN {name} IS NULL THEN '{name}'"
        for name in table.columns
        if name in table.key
    )
    return parsed_df.selectExpr(
        *raw.columns,
        f"CASE {' '.join(bad_value_cases)} END AS _bad_value",
        f"CASE {' '.join(null_key_cases)} END AS _null_key",
    )


def get_parsed_rows(table: SourceTable, raw: DataFrame) -> DataFrame:
    """Return the typed file rows that have no parse errors. Spaces are trimmed and empty strings become null."""
    return filter_without_pushdown(
        _parse_columns(table, repartition_small_scan(raw)), "_bad_value IS NULL"
    ).select(*raw.columns)


def get_valid_rows(table: SourceTable, raw: DataFrame) -> DataFrame:
    """Return the successfully parsed rows that have no null key columns, including duplicates."""
    return filter_without_pushdown(
        _parse_columns(table, repartition_small_scan(raw)),
        "_bad_value IS NULL AND _null_key IS NULL",
    ).select(*raw.columns)


def staged_rows(table: SourceTable, raw: DataFrame) -> DataFrame:
    """Return a source's typed declared columns and lineage. File rows are deduplicated by key, keeping the first."""
    if table.is_file:
        return keep_first(get_valid_rows(table, raw), table.key, "file_pos")
    return raw.select(*table.columns, *get_lineage_columns(raw))


def refused_rows(table: SourceTable, raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the rejected file rows with their raw values, a ``reason`` and the failing ``column_name``.

    The anti join is on file position, which is unique, so a heavily duplicated key cannot cause skew.
    """
    staged_positions = disable_broadcast(staged.select("file_pos"))
    rejected_df = raw.join(staged_positions, "file_pos", "left_anti").withColumn(
        "_raw", struct(*raw.columns)
    )
    rejection_exprs = {
        "reason": """CASE WHEN _bad_value IS NOT NULL THEN 'bad_value'
                          WHEN _null_key IS NOT NULL THEN 'null_key' ELSE 'duplicate_key' END""",
        "column_name": "nvl(_bad_value, _null_key)",
    }
    return _parse_columns(table, rejected_df).select(
        "_raw.*", *alias_columns(rejection_exprs)
    )


def list_rejected_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``source``, ``file_pos``, ``reason`` and ``column_name`` for the rejected rows of all file sources."""
    return union_by_name(
        with_labels(
            tables[table.refused_name].select("file_pos", "reason", "column_name"),
            source=name,
        )
        for name, table in SOURCES.items()
        if table.refused_name in tables
    )


def require_no_rejected_rows(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``DataQualityError`` if staging rejected any row."""
    if (
        rejected_counts := list_rejected_rows(tables)
        .groupBy("source", "reason")
        .count()
        .collect()
    ):
        summary = ", ".join(
            f"{count} of {source} for {reason}"
            for source, reason, count in sorted(rejected_counts)
        )
        raise DataQualityError(f"staging refused rows: {summary}")


def duplicate_keys(table: SourceTable, raw: DataFrame) -> DataFrame:
    """Return a file source's duplicate keys after parsing. ``versions`` above 1 means the rows have conflicting values."""
    value_columns = [name for name in table.columns if name not in table.key]
    return summarize_duplicates(
        get_valid_rows(table, raw), table.key, value_columns, "file_pos"
    )
