"""Intermediate results that outlive any executor, kept in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starwright.errors import StarwrightError
from starwright.sources.files import Folder

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a local temp directory."""
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        if context.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and context.master.partition("[")[0] != "local":
                raise StarwrightError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="starwright-")
            )
        return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return Folder(spark, get_checkpoint_dir(spark)).new_scratch(prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitions. Best for narrow or small results."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back. Best for wide results that benefit from column pruning."""
    return _materialize_to(create_scratch_dir(df.sparkSession, "table"), df)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on context exit so long-running streams do not accumulate files."""
    spark = df.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary("table") as scratch_dir:
        yield _materialize_to(scratch_dir, df)


@contextmanager
def temporary_buckets(df: DataFrame, key: str, num_buckets: int) -> Iterator[DataFrame]:
    """Like ``temporary_table``, but zstd-compressed and bucketed so that grouping by ``key`` avoids a shuffle.

    Spark stores bucketing metadata only in the catalog. The entry can be dropped once the DataFrame is resolved.
    """
    spark = df.sparkSession
    table_name = f"starwright_scratch_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with Folder(spark, get_checkpoint_dir(spark)).temporary("table") as scratch_dir:
        df.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=f"{scratch_dir}/rows", compression="zstd"
        )
        bucketed_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        yield bucketed_df


def _materialize_to(scratch_dir: str, df: DataFrame) -> DataFrame:
    df.write.parquet(f"{scratch_dir}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
