"""Data clustering before writes, so that readers can skip most files and row groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starwright.operators.sizing import (
    ROW_GROUP_BYTES,
    estimate_size_bytes,
    get_shuffle_partitions,
)

# Even a small table has one file per day, and creating files sequentially is slow.
MIN_WRITE_TASKS = 32


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df`` by ``columns``, which should start with the partition column.

    A low-volume day gets one file, and a high-volume day gets several with disjoint key ranges. Ties are broken by
    row hash and then by input partition ID, so even identical rows can be spread across tasks, and task retries are
    deterministic.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partitions_by_size = min(
        estimate_size_bytes(df) // ROW_GROUP_BYTES,
        max(parallelism, get_shuffle_partitions(df.sparkSession)),
    )
    num_partitions = max(partitions_by_size, min(parallelism, MIN_WRITE_TASKS))
    tie_breakers = {"_content": F.hash(*df.columns), "_origin": spark_partition_id()}
    partitioned_df = df.withColumns(tie_breakers).repartitionByRange(
        num_partitions, *columns, *tie_breakers
    )
    return partitioned_df.drop(*tie_breakers).sortWithinPartitions(*columns)
