"""Size-based broadcast and partitioning decisions, using Spark's plan statistics where they are sufficient."""

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.columns import quoted

# Typical Parquet row group size. Each row group is read by a single task.
ROW_GROUP_BYTES = 128 * 1024 * 1024
# Below this input size per task, shuffling rows takes longer than parsing them in place.
MIN_TASK_BYTES = 256 * 1024
# A broadcast is fully materialized in one process, and a small heap can hold several of this size at once.
BROADCAST_MEMORY_BYTES = 32 * 1024 * 1024
# The in-memory size of keyed rows rarely exceeds this multiple of their on-disk size.
_MAX_EXPANSION_FACTOR = 32
# Hash table overhead per row, and fixed size per field excluding variable-length data.
_ROW_BYTES, _FIELD_BYTES = 40, 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``, and small in memory too."""
    return estimate_size_bytes(df) <= _broadcast_limit(
        df.sparkSession
    ) and fits_in_memory(df)


def fits_in_memory(df: DataFrame) -> bool:
    """Return whether a hash table of the rows fits in ``BROADCAST_MEMORY_BYTES``, or the broadcast threshold if higher.

    Spark's estimate is a fraction of the compressed file size and can be 100 times smaller than the hash table, so
    this runs a job to measure the rows unless the input files are tiny.
    """
    budget_bytes = max(_broadcast_limit(df.sparkSession), BROADCAST_MEMORY_BYTES)
    return (
        _input_bytes(df) * _MAX_EXPANSION_FACTOR <= budget_bytes
        or _bytes_in_memory(df) <= budget_bytes
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the DataFrame is shuffled regardless of its estimated size."""
    return df.hint("merge")


def prevent_auto_broadcast(df: DataFrame) -> DataFrame:
    """Disable broadcast for an oversized DataFrame if Spark's size estimate would otherwise trigger one.

    DataFrames estimated above the threshold are left to adaptive query execution, which uses the actual size.
    """
    return (
        disable_broadcast(df)
        if estimate_size_bytes(df) <= _broadcast_limit(df.sparkSession)
        else df
    )


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether the total size of all input tables, including unread columns, is within the broadcast threshold."""
    return _input_bytes(df) <= _broadcast_limit(df.sparkSession)


def _input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def _bytes_in_memory(df: DataFrame) -> int:
    size_exprs = [f"{_ROW_BYTES + _FIELD_BYTES * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"nvl(octet_length(string({quoted(name)})), 0)")
    return df.selectExpr(f"nvl(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few row groups to parallelize expensive work. Large scans are returned unchanged."""
    size_bytes = estimate_size_bytes(df)
    target_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    if (
        2 * size_bytes // ROW_GROUP_BYTES < target_partitions
        and 2 * len(df.inputFiles()) < target_partitions
    ):
        return df.repartition(target_partitions)
    return df
