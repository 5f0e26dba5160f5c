"""Table comparison: as multisets, by key, by totals and by fingerprint."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, isnull, lit, struct, when

from starwright.functions.columns import ColumnLike, as_column, alias_columns, quoted
from starwright.operators.joins import union_by_name
from starwright.sources.literals import literal_table


def multiset_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, using a null-safe comparison of the source's columns.

    ``direction`` is source_only or copy_only, and ``surplus`` is the absolute difference in counts. A signed count
    covers both directions in a single shuffle.
    """
    columns = source.columns
    signed = source.withColumn("_sign", lit(1)).union(target.select(*columns, lit(-1)))
    count_diffs = (
        signed.groupBy(*columns)
        .agg(F.sum("_sign").alias("_balance"))
        .filter("_balance <> 0")
    )
    direction = expr("IF(_balance > 0, 'source_only', 'copy_only') AS direction")
    return count_diffs.select(direction, *columns, F.abs("_balance").alias("surplus"))


def keyed_diff(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ under null-safe comparison. Both tables must have one row per key.

    ``problem`` is missing, unexpected or changed, and ``changed_columns`` lists the differing columns of a changed
    row. The ``expected`` and ``actual`` structs hold each side's values, or null if that side lacks the key.
    """
    value_cols = [name for name in expected.columns if name not in keys]

    def pack_structs(df: DataFrame, name: str) -> DataFrame:
        return df.select(struct(*keys).alias("_key"), struct(*value_cols).alias(name))

    mismatches = (
        pack_structs(expected, "expected")
        .join(pack_structs(actual, "actual"), "_key", "full")
        .filter("NOT expected <=> actual")
    )
    diff_type = (
        when(isnull("actual"), "missing")
        .when(isnull("expected"), "unexpected")
        .otherwise("changed")
    )
    changed_cols = concat_ws(
        ",",
        *(
            when(expr(f"NOT expected.`{name}` <=> actual.`{name}`"), name)
            for name in value_cols
        ),
    )
    return mismatches.select(
        "_key.*",
        diff_type.alias("problem"),
        when(diff_type == "changed", changed_cols).alias("changed_columns"),
        "expected",
        "actual",
    )


def compute_totals(
    df: DataFrame, measures: Mapping[str, ColumnLike], data_type: str = "decimal(38,4)"
) -> DataFrame:
    """Compute global aggregates in one pass, returning one row per ``measure`` with its ``amount``."""
    aggregates = [
        as_column(value).cast(data_type).alias(name) for name, value in measures.items()
    ]
    return df.agg(*aggregates).unpivot([], list(measures), "measure", "amount")


def totals_diff(
    expected: DataFrame, actual: DataFrame, measures: Mapping[str, ColumnLike]
) -> DataFrame:
    """Return each ``measure`` whose ``expected`` and ``actual`` aggregates differ."""
    differences = keyed_diff(
        compute_totals(expected, measures),
        compute_totals(actual, measures),
        ["measure"],
    )
    return differences.selectExpr(
        "measure", "expected.amount AS expected", "actual.amount AS actual"
    )


def row_counts(
    tables: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Count the rows of all tables, including empty ones, in a single stage.

    Returns each table's name in ``label_col`` and its row count in ``count_col``.
    """
    spark = next(iter(tables.values())).sparkSession
    zeros = literal_table(
        spark, [(name, 0) for name in tables], f"{label_col} string, {count_col} int"
    )
    labeled_dfs = (
        df.select(lit(name).alias(label_col), lit(1).alias(count_col))
        for name, df in tables.items()
    )
    return (
        union_by_name([zeros, *labeled_dfs])
        .groupBy(label_col)
        .agg(F.sum(count_col).alias(count_col))
    )


def key_counts(key_dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return ``row_count`` and ``distinct_keys`` for each DataFrame of key columns, with its name in ``label_col``.

    Null counts as a value and empty DataFrames are included. All inputs share one aggregation.
    """

    def normalize_keys(name: str, df: DataFrame) -> DataFrame:
        columns = [quoted(column) for column in df.columns]
        if [dtype for _, dtype in df.dtypes] == ["bigint"]:
            key_exprs = [columns[0], "CAST(NULL AS array<string>)"]
        else:
            key_exprs = [
                "bigint(NULL)",
                f"array({', '.join(f'string({column})' for column in columns)})",
            ]
        return df.selectExpr(f"'{name}'", *key_exprs, "1")

    schema = f"{label_col} string, number bigint, parts array<string>, copies int"
    zeros = literal_table(
        next(iter(key_dfs.values())).sparkSession,
        [(name, None, None, 0) for name in key_dfs],
        schema,
    )
    all_keys = reduce(
        DataFrame.union,
        (normalize_keys(name, df) for name, df in key_dfs.items()),
        zeros,
    )
    per_key = all_keys.groupBy(label_col, "number", "parts").agg(
        F.sum("copies").alias("copies")
    )
    return per_key.groupBy(label_col).agg(
        *alias_columns(
            {"row_count": "sum(copies)", "distinct_keys": "count_if(copies > 0)"}
        )
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = summaries[0]
    for summary in summaries[1:]:
        combined = combined.unionByName(summary, allowMissingColumns=True)
    return combined.selectExpr(
        *(f"max(`{name}`) AS `{name}`" for name in combined.columns)
    )


def row_hash_sql(columns: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash of the columns. ``xxhash64`` skips nulls, so null flags are hashed too."""
    return f"xxhash64({', '.join(f'{quoted(name)} IS NULL, {quoted(name)}' for name in columns) or 0})"


def fingerprint(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of a multiset of rows, independent of row order and partitioning.

    Row hashes are summed rather than XORed so that duplicate rows do not cancel out.
    """
    return expr(
        f"md5(concat_ws(':', count(*), sum(CAST({row_hash_sql(columns)} AS decimal(28,0)))))"
    )
