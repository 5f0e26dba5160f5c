"""Streaming flight ingestion, with one audited load per micro-batch of incoming files.

The stored facts are the only state, so there is no watermark and late-arriving records are never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starwright.flights.conform import RAW_COLUMNS, RAW_SCHEMA
from starwright.flights.warehouse import FlightWarehouse
from starwright.sources.csv_files import read_csv
from starwright.streaming.arrivals import (
    read_csv_path_stream,
    read_parquet_stream,
    start_streaming_load,
)


def stream_flights(
    warehouse: FlightWarehouse,
    folder: str,
    airlines: DataFrame,
    *,
    csv: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest the Parquet files that arrive in a folder, or CSV files if ``csv`` is set.

    The ordering of a record's rows must not depend on batch boundaries, so each batch includes all pending files and
    CSV files are read in arrival order. A malformed CSV file fails the stream.
    """
    spark = warehouse.spark

    def load_batch(batch_df: DataFrame, properties: dict[str, int]) -> None:
        if csv and (paths := [row.path for row in batch_df.collect()]):
            batch_df = read_csv(spark, paths, RAW_COLUMNS, oldest_first=True)
        if not batch_df.isEmpty():
            warehouse.load(batch_df, airlines, properties=properties)

    stream_df = (
        read_csv_path_stream(spark, folder)
        if csv
        else read_parquet_stream(spark, folder, RAW_SCHEMA)
    )
    return start_streaming_load(warehouse.store, stream_df, load_batch, every)
