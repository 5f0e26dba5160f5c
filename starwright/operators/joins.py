"""Skew-resistant joins between large DataFrames and lookup tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starwright.errors import UsageError
from starwright.functions.columns import (
    ColumnLike,
    alias_columns,
    quoted,
    make_unique_column_name,
)
from starwright.operators.sizing import (
    prevent_auto_broadcast,
    fits_broadcast,
    fits_in_memory,
    has_small_inputs,
    disable_broadcast,
    get_shuffle_partitions,
)

# A key is salted once it accounts for this fraction of the rows. Milder skew is left to adaptive query execution.
HOT_KEY_SHARE = 0.01


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the rows' source after a union."""
    return df.select(*(lit(label).alias(name) for name, label in labels.items()), "*")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key; ``how`` is left, inner, left_semi or left_anti.

    ``lookup_df`` is broadcast if it is known to be small. If ``df`` is small instead, its keys prefilter ``lookup_df``,
    so the full table is scanned but not shuffled. Otherwise hot keys are detected in one pass and salted, which spreads
    their rows across tasks and replicates the matching lookup rows.

    The salt is a hash of ``row_key``, the columns that identify a row. It is deterministic, so it is safe under retries
    and allows predicate pushdown. Without ``row_key`` all non-map columns are hashed, which prevents column pruning.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise UsageError(f"a lookup cannot be a {how} join")
    return _join_lookup_tables(df, [(lookup_df, list(on))], how, row_key)


def enrich(
    df: DataFrame, lookups: Mapping[str, DataFrame], row_key: Sequence[str] = ()
) -> DataFrame:
    """Left join ``df`` to each table in ``lookups``, a mapping of join key to lookup table.

    Works like ``lookup_join``. A single pass detects the hot keys for all tables whose join key is already in ``df``.
    """
    enriched, pending = df, dict(lookups)
    while pending:
        available_keys = [key for key in pending if key in enriched.columns]
        if not available_keys:
            raise UsageError(f"the rows lack the key columns {', '.join(pending)}")
        enriched = _join_lookup_tables(
            enriched,
            [(pending.pop(key), [key]) for key in available_keys],
            "left",
            row_key,
        )
    return enriched.select(
        *df.columns, *(name for name in enriched.columns if name not in df.columns)
    )


def prefilter_by_keys(
    lookup_df: DataFrame, df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large ``lookup_df`` to the join keys of a small ``df``. Otherwise return it unfiltered."""
    if fits_broadcast(lookup_df):
        return lookup_df
    return (
        _broadcast_semi_join(lookup_df, df, on)
        if _can_broadcast_keys(df, on)
        else prevent_auto_broadcast(lookup_df)
    )


def _can_broadcast_keys(df: DataFrame, on: Sequence[str]) -> bool:
    return has_small_inputs(df) and fits_in_memory(df.select(*on))


def _broadcast_semi_join(
    lookup_df: DataFrame, df: DataFrame, on: Sequence[str]
) -> DataFrame:
    return lookup_df.join(broadcast(df.select(*on).distinct()), list(on), "left_semi")


def _join_lookup_tables(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, list[str]]],
    how: str,
    row_key: Sequence[str],
) -> DataFrame:
    large_indices = {
        i for i, (lookup_df, _) in enumerate(lookups) if not fits_broadcast(lookup_df)
    }
    salted_indices = {
        i for i in large_indices if not _can_broadcast_keys(df, lookups[i][1])
    }
    is_hot = _build_hot_key_predicates(
        df, {i: _key_hash(df, *lookups[i]) for i in salted_indices}
    )
    row_hash = xxhash64(
        *(row_key or [quoted(name) for name, dtype in df.dtypes if "map<" not in dtype])
    )
    joined = df
    for i, (lookup_df, on) in enumerate(lookups):
        if i in salted_indices:
            joined = _salted_join(
                joined, prevent_auto_broadcast(lookup_df), on, how, is_hot[i], row_hash
            )
        elif i in large_indices:
            joined = joined.join(
                prevent_auto_broadcast(_broadcast_semi_join(lookup_df, df, on)), on, how
            )
        else:
            joined = joined.join(broadcast(lookup_df), on, how)
    return joined


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str,
    is_hot: Column,
    row_hash: Column,
) -> DataFrame:
    num_salts = get_shuffle_partitions(df.sparkSession)
    salt_col = make_unique_column_name(df, "_salt", lookup_df)
    salted = df.withColumn(
        salt_col, when(is_hot, pmod(row_hash, lit(num_salts)).cast("int")).otherwise(0)
    )
    replicated = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def _key_hash(df: DataFrame, lookup_df: DataFrame, on: list[str]) -> Column:
    """Hash the join key after casting it to the common type of both sides, since hashes depend on the data type."""
    common_schema = df.select(*on).union(lookup_df.select(*on)).schema
    return xxhash64(*(col(field.name).cast(field.dataType) for field in common_schema))


def _build_hot_key_predicates(
    df: DataFrame, key_hashes: Mapping[int, Column]
) -> dict[int, Column]:
    """Build a predicate per join key that matches every value with a frequency above ``HOT_KEY_SHARE``.

    False positives are possible, but each predicate matches at most ``1 / HOT_KEY_SHARE`` values.
    """
    if not key_hashes:
        return {}
    hashes = df.select(
        *(key_hash.alias(f"key_{i}") for i, key_hash in key_hashes.items())
    )
    frequent_items = hashes.stat.freqItems(hashes.columns, HOT_KEY_SHARE).first()
    return {
        i: key_hashes[i].isin(values)
        for i, values in zip(key_hashes, frequent_items, strict=True)
    }


def orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return each child ``key_value`` missing from the parent, including null, with its ``orphan_rows`` count."""
    child_counts = child.groupBy(key).agg(count("*").alias("orphan_rows"))
    return child_counts.join(
        disable_broadcast(parent.select(key)), key, "left_anti"
    ).withColumnRenamed(key, "key_value")


def with_match_flags(
    df: DataFrame,
    parents: Mapping[str, tuple[DataFrame, str]],
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Add a boolean column per ``name: (parent, unique key)`` indicating whether the row's key exists in the parent."""
    flag_lookups = {
        key: parent.select(key, lit(True).alias(name))
        for name, (parent, key) in parents.items()
    }
    return enrich(df, flag_lookups, row_key).fillna(False, list(parents))


def join_fanout(
    facts: DataFrame, dimension: DataFrame, key: str, measures: Mapping[str, ColumnLike]
) -> DataFrame:
    """Find the fact keys that don't match exactly one dimension row, without running the fan-out join.

    Each key is returned with its number of ``matches``, the additive ``measures`` over its facts, and a
    ``<measure>_shift`` column showing how much an inner join would change each measure.
    """
    match_counts = disable_broadcast(
        dimension.groupBy(key).agg(count("*").alias("matches"))
    )
    per_key = (
        facts.groupBy(key)
        .agg(*alias_columns(measures))
        .join(match_counts, key, "left")
        .fillna({"matches": 0})
    )
    deltas = {f"{name}_shift": col(name) * (col("matches") - 1) for name in measures}
    return per_key.filter("matches <> 1").withColumns(deltas)
