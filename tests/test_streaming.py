import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from starwright.flights.warehouse import FlightWarehouse
from starwright.sources.store import Draft, Store
from starwright.streaming.flights import stream_flights
from starwright.streaming.trips import stream_trips
from starwright.trips.base import WHOLE_YEAR
from starwright.trips.tables import PARTITIONED_TABLE, DAILY_TOTALS, build_tables
from tests.helpers import collect_sorted_rows
from tests.samples import airlines, flight, flights, make_trip, trips, write_flights_csv


def run_crashing_stream(monkeypatch, start_stream, *, after_publishing: bool) -> None:
    """Run a stream that fails at the publish step, before Spark commits the micro-batch."""
    original_publish = Draft.publish

    def fail_publish(draft, **properties):
        if after_publishing:
            original_publish(draft, **properties)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Draft, "publish", fail_publish)
        start_stream().awaitTermination()


def test_replayed_flight_batch_is_loaded_and_quarantined_exactly_once(
    spark, tmp_path, monkeypatch
):
    warehouse = FlightWarehouse(spark, tmp_path / "warehouse")
    landing_dir = str(tmp_path / "arrivals")

    def start_stream():
        return stream_flights(warehouse, landing_dir, airlines(spark))

    flights(spark, flight(1), flight(2, currency="?")).write.parquet(
        f"{landing_dir}/first"
    )
    run_crashing_stream(monkeypatch, start_stream, after_publishing=True)
    redelivered_df = flights(
        spark, flight(1, ticket_price="1"), flight(2, ticket_price="2"), first_pos=3
    )
    redelivered_df.write.parquet(f"{landing_dir}/second")
    start_stream().awaitTermination()
    start_stream().awaitTermination()
    assert collect_sorted_rows(warehouse.star().facts("record_id", "ticket_price")) == [
        (1, 100),
        (2, 2),
    ]
    assert collect_sorted_rows(warehouse.quarantined(), "file_pos") == [(2,)]
    assert warehouse.store.current().number == 2


def test_malformed_csv_blocks_stream_until_fixed(spark, tmp_path):
    warehouse = FlightWarehouse(spark, tmp_path / "warehouse")
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    write_flights_csv(landing_dir / "day 1.csv", flight(1))
    (landing_dir / "day 2.csv").write_text("not,the,header\n")
    with pytest.raises(StreamingQueryException, match="wrong header"):
        stream_flights(
            warehouse, str(landing_dir), airlines(spark), csv=True
        ).awaitTermination()
    write_flights_csv(
        landing_dir / "day 2.csv",
        flight(1, ticket_price="1"),
        flight(2, ticket_price="2"),
    )
    stream_flights(
        warehouse, str(landing_dir), airlines(spark), csv=True
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.star().facts("record_id", "ticket_price")) == [
        (1, 100),
        (2, 2),
    ]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_late_and_duplicate_trips_are_counted_and_batch_replay_is_idempotent(
    spark, tmp_path, monkeypatch, after_publishing
):
    store = Store(spark, tmp_path / "trips")
    landing_dir = str(tmp_path / "arrivals")
    january_trip = make_trip(datetime(2022, 1, 1))
    june_trip = make_trip(datetime(2022, 6, 1))
    trips(spark, [january_trip, june_trip]).write.parquet(f"{landing_dir}/first")
    run_crashing_stream(
        monkeypatch,
        lambda: stream_trips(store, landing_dir),
        after_publishing=after_publishing,
    )
    trips(
        spark, [january_trip, january_trip, make_trip(datetime(2022, 6, 1), fare=-1)]
    ).write.parquet(f"{landing_dir}/second")
    stream_trips(store, landing_dir, max_files_per_batch=2).awaitTermination()
    version = store.current()
    assert collect_sorted_rows(version[DAILY_TOTALS]) == [
        (date(2022, 1, 1), 3, 30, 33, 6),
        (date(2022, 6, 1), 1, 10, 11, 2),
    ]
    assert version.read_days(PARTITIONED_TABLE, *WHOLE_YEAR).count() == 4


@pytest.mark.parametrize("seconds_apart", [0, 60])
@pytest.mark.parametrize(
    "batch_after", [[10], [9, 10]], ids=["one_batch", "two_batches"]
)
def test_deduplication_prefers_earliest_csv_regardless_of_batch_boundaries(
    spark, tmp_path, batch_after, seconds_apart
):
    warehouse = FlightWarehouse(spark, tmp_path / "warehouse")
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    for day in (9, 10):
        file = write_flights_csv(
            landing_dir / f"day{day}.csv", flight(ticket_price=str(day))
        )
        os.utime(file, (0, 1 + day * seconds_apart))
        if day in batch_after:
            stream_flights(
                warehouse, str(landing_dir), airlines(spark), csv=True
            ).awaitTermination()
    assert collect_sorted_rows(warehouse.star().facts("ticket_price")) == [(9,)]


def test_streaming_totals_include_bulk_loaded_trips(spark, tmp_path):
    store = Store(spark, tmp_path / "trips")
    landing_dir = str(tmp_path / "arrivals")
    june_trip = make_trip(datetime(2022, 6, 1))
    for bulk_count in (5, 2):
        build_tables(
            spark, trips(spark, [june_trip] * bulk_count), store.root.path, force=True
        )
        assert DAILY_TOTALS not in store.current()
        trips(spark, [june_trip]).write.parquet(f"{landing_dir}/after_{bulk_count}")
        stream_trips(store, landing_dir).awaitTermination()
        assert collect_sorted_rows(store.current()[DAILY_TOTALS], "trips") == [
            (bulk_count + 1,)
        ]
        assert (
            store.current().read_days(PARTITIONED_TABLE, *WHOLE_YEAR).count()
            == bulk_count + 1
        )
