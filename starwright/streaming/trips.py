"""Incremental updates to the day-partitioned trip table and its daily totals as trip files arrive."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starwright.functions.columns import alias_columns
from starwright.functions.numbers import money_sum
from starwright.plans.concurrency import run_concurrently
from starwright.sources.store import Store
from starwright.streaming.arrivals import read_parquet_stream, start_streaming_load
from starwright.trips.base import RAW_SCHEMA, WHOLE_YEAR, build_base_trips
from starwright.trips.tables import (
    PARTITIONED_TABLE,
    DAILY_TOTALS,
    PARTITION_COLUMN,
    prepare_partitioned_write,
)

_SUMS = {
    "fare_sum": "fare_amount",
    "total_sum": "total_amount",
    "miles_sum": "trip_distance",
}


def append_trips(store: Store, trips: DataFrame, properties: dict[str, Any]) -> None:
    """Append the valid raw trips to ``PARTITIONED_TABLE`` and update ``DAILY_TOTALS`` in one atomic commit.

    Totals are additive, so they are updated incrementally from the new trips regardless of table size. Only the
    first batch after a bulk load scans the stored trips.
    """
    draft = store.draft()
    base_trips = build_base_trips(trips)
    measures_df = _select_trip_measures(base_trips)
    if DAILY_TOTALS in draft:
        measures_df = measures_df.unionByName(draft[DAILY_TOTALS])
    elif PARTITIONED_TABLE in draft:
        measures_df = measures_df.unionByName(
            _select_trip_measures(draft.read_days(PARTITIONED_TABLE, *WHOLE_YEAR))
        )
    sums = {"trips": "sum(trips)", **{name: money_sum(name) for name in _SUMS}}
    totals = measures_df.groupBy(PARTITION_COLUMN).agg(*alias_columns(sums))
    run_concurrently(
        store.spark,
        lambda: draft.append(
            PARTITIONED_TABLE,
            prepare_partitioned_write(base_trips),
            day_column=PARTITION_COLUMN,
        ),
        lambda: draft.replace(DAILY_TOTALS, totals),
    )
    draft.publish(**properties)


def _select_trip_measures(trips: DataFrame) -> DataFrame:
    return trips.selectExpr(
        PARTITION_COLUMN,
        "1L AS trips",
        *(f"{column} AS {name}" for name, column in _SUMS.items()),
    )


def stream_trips(
    store: Store,
    folder: str,
    *,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append incoming files exactly once. There is no watermark, so late trips still count toward their pickup date."""
    stream_df = read_parquet_stream(
        store.spark, folder, RAW_SCHEMA, max_files_per_batch
    )
    return start_streaming_load(store, stream_df, partial(append_trips, store), every)
