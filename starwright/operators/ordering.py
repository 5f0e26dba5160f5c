"""Row numbers, running totals and exact order statistics, without sorting a table or a group in one task.

Rows are range-partitioned and checkpointed so that partition boundaries stay stable across retries. Each partition
is then processed independently and offset by the total of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from starwright.functions.columns import ColumnLike
from starwright.sources.scratch import checkpoint

_SLICE_KEYS = ["_group", "_range"]


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnLike], by: Sequence[str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    position_cols = {
        "_group": struct(*by) if by else lit(0),
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_cols))


def _aggregate_slices(
    sorted_df: DataFrame, by: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate per group and partition. Ungrouped results are tiny, so coalesce them to avoid another shuffle."""
    slices_df = sorted_df.groupBy(*_SLICE_KEYS).agg(*aggregations)
    return slices_df if by else slices_df.coalesce(1)


def _range_offset(weight_col: str) -> Column:
    return F.sum(weight_col).over(Window.partitionBy("_group").orderBy("_range")) - col(
        weight_col
    )


def _join_slices(
    sorted_df: DataFrame, slices_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join slice aggregates to the rows. Ungrouped ones have one row per partition, so they are safe to broadcast."""
    return sorted_df.join(slices_df if by else broadcast(slices_df), _SLICE_KEYS)


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, a 1-based row number in the given order within each ``by`` group."""
    sorted_df = _range_partition_and_sort(df, order_by, by)
    counts_df = _aggregate_slices(
        sorted_df, by, count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    offsets_df = counts_df.select(
        *_SLICE_KEYS, (_range_offset("_rows") - col("_first")).alias("_shift")
    )
    return _join_slices(sorted_df, offsets_df, by).select(
        *df.columns, expr("_place + _shift + 1").alias(output_col)
    )


def number_by_position(df: DataFrame, position_col: str, output_col: str) -> DataFrame:
    """Like ``number_rows`` for a unique integer ``position_col``, but with one shuffle of the rows and no checkpoint.

    Each 64-bit position is split into a region (22 bits), a slice (22 bits) and an offset (20 bits). This caps the
    region and slice windows at about 4 million rows and the row window at about 1 million, regardless of size or skew.
    """
    position = col(position_col).cast("bigint")
    bucketed_df = df.withColumns(
        {"_region": shiftright(position, 42), "_slice": shiftright(position, 20)}
    )
    # Count both levels directly from the position column so that neither waits for the other's shuffles.
    regions_df = bucketed_df.groupBy("_region").count().coalesce(1)
    regions_df = regions_df.selectExpr(
        "_region", "sum(count) OVER (ORDER BY _region) - count AS _before"
    )
    slices_df = bucketed_df.groupBy("_region", "_slice").count()
    slices_df = slices_df.selectExpr(
        "*", "sum(count) OVER (PARTITION BY _region ORDER BY _slice) - count AS _inside"
    )
    offsets_df = slices_df.join(regions_df, "_region").selectExpr(
        "_slice", "_before + _inside AS _shift"
    )
    ranked_df = bucketed_df.withColumn(
        "_place", row_number().over(Window.partitionBy("_slice").orderBy(position_col))
    )
    return ranked_df.join(offsets_df, "_slice", "left").select(
        *df.columns, expr("_shift + _place").alias(output_col)
    )


def running_total(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    weight_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight_col``, and its ``group_total``."""
    sorted_df = _range_partition_and_sort(df, order_by, by)
    totals_df = _aggregate_slices(sorted_df, by, F.sum(weight_col).alias("_weight"))
    offsets_df = totals_df.select(
        *_SLICE_KEYS,
        _range_offset("_weight").alias("_shift"),
        F.sum("_weight").over(Window.partitionBy("_group")).alias("group_total"),
    )
    window = (
        Window.partitionBy(*_SLICE_KEYS)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_sum = (col("_shift") + F.sum(weight_col).over(window)).alias(
        "running_total"
    )
    return _join_slices(sorted_df, offsets_df, by).select(
        *df.columns, cumulative_sum, "group_total"
    )


def values_at_ranks(
    df: DataFrame,
    value_col: str,
    ranks: dict[str, str],
    by: Sequence[str] = (),
    copies: str = "1",
) -> DataFrame:
    """Return each group's non-null values at the given 1-based ranks, in ascending order.

    Each rank is a SQL expression over ``group_total``, the number of values. Only distinct values are sorted.
    ``copies`` is a SQL expression for each row's frequency weight.
    """
    histogram_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(expr(f"sum({copies}) AS _copies"))
    )
    cumulative_df = running_total(histogram_df, [value_col], "_copies", by)
    return cumulative_df.groupBy(*by).agg(
        *(
            expr(f"min(`{value_col}`) FILTER (WHERE running_total >= {rank})").alias(
                name
            )
            for name, rank in ranks.items()
        )
    )


def exact_median(
    df: DataFrame, value_col: str, by: Sequence[str] = (), copies: str = "1"
) -> DataFrame:
    """Return the ``median`` of each group's non-null values. Decimal scale grows by one to keep the result exact."""
    ranks = {"low": "(group_total + 1) DIV 2", "high": "group_total DIV 2 + 1"}
    middle_values_df = values_at_ranks(df, value_col, ranks, by, copies)
    return middle_values_df.select(*by, expr("(low + high) * 0.5 AS median"))
