"""Exactly-once ingestion of incoming files into a store."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starwright.sources.csv_files import CSV_GLOB
from starwright.sources.store import Store

# Takes a micro-batch and the properties that must be published atomically with its data.
BatchLoader = Callable[[DataFrame, dict[str, Any]], Any]

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def make_idempotent_loader(
    store: Store, load_batch: BatchLoader
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that skips batches already committed to the store.

    Spark replays a batch if the query stopped between our publish and its own commit. The batch ID is published with
    the data, so replays can be detected. Batch IDs are tracked per query ID, which is stable across restarts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_batch_key = f"last_batch_of_{query_id}"
        if batch_id > store.current().properties.get(last_batch_key, -1):
            load_batch(batch_df, {last_batch_key: batch_id})

    return process_batch


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive under a folder, oldest file first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def read_csv_path_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each CSV file that arrives under a folder, for strict parsing downstream."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    return reader.load(
        folder, recursiveFileLookup=True, pathGlobFilter=CSV_GLOB
    ).select("path")


def start_streaming_load(
    store: Store,
    stream_df: DataFrame,
    load_batch: BatchLoader,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start loading a stream in micro-batches, resuming from the checkpoint in the store.

    The query stops after processing all available data, unless a ``trigger_interval`` such as "5 minutes" is set.
    """
    writer = stream_df.writeStream.foreachBatch(
        make_idempotent_loader(store, load_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=store.root.child("stream_progress"))
