"""Deduplication and duplicate detection. Map-side reduction means a hot key shuffles only one row per task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from starwright.functions.columns import ColumnLike, alias_columns, quoted
from starwright.operators.joins import lookup_join


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    extra_aggs: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_col`` and adding ``extra_aggs`` over the key's rows.

    Null counts as one key value, and ``order_col`` must be unique and non-null. Without ``extra_aggs`` this uses a
    ranking window, which Spark also reduces to one row per key before the shuffle and which is much faster than an
    aggregate on wide rows.
    """
    if not extra_aggs:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
        return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
    first_row = min_by(struct(*map(quoted, df.columns)), order_col).alias("_first")
    return (
        df.groupBy(*keys)
        .agg(first_row, *alias_columns(extra_aggs))
        .select("_first.*", *extra_aggs)
    )


def later_copies(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the rows that ``keep_first`` drops, each with the retained row's ``order_col`` value as ``kept_pos``."""
    # Wrap the keys in a struct for a null-safe join: unlike plain columns, null struct fields compare equal.
    keyed = df.withColumn("_key", struct(*keys))
    first_positions = repeated_keys(
        keyed, ["_key"], {"kept_pos": F.min(order_col)}
    ).drop("copies")
    duplicates = lookup_join(keyed, first_positions, ["_key"], "inner").filter(
        col(order_col) > col("kept_pos")
    )
    return duplicates.select(*df.columns, "kept_pos")


def repeated_keys(
    df: DataFrame,
    keys: Sequence[str],
    extra_aggs: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Return each duplicate key with its row count (``copies``) and any ``extra_aggs``."""
    return (
        df.groupBy(*keys)
        .agg(*alias_columns({"copies": "count(*)", **(extra_aggs or {})}))
        .filter("copies > 1")
    )


def summarize_duplicates(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return each duplicate key with its number of ``copies`` and distinct ``versions``, and first and last position."""
    versions = df.groupBy(*keys, *value_cols).agg(
        count("*").alias("copies"),
        F.min(order_col).alias("first_pos"),
        F.max(order_col).alias("last_pos"),
    )
    aggregates = {
        "copies": "sum(copies)",
        "versions": "count(*)",
        "first_pos": "min(first_pos)",
        "last_pos": "max(last_pos)",
    }
    return versions.groupBy(*keys).agg(*alias_columns(aggregates)).filter("copies > 1")
