from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starwright.errors import DataQualityError, OutputExistsError, SourceError
from starwright.sources.store import Store
from starwright.trips import dashboard, features, tables
from starwright.trips.base import ZONES, build_base_trips
from tests.helpers import collect_single_row, collect_sorted_rows
from tests.samples import make_linear_fare_trips, make_trip, trips

NOON = datetime(2022, 6, 1, 12)


def test_base_trips_exclude_invalid_rows_and_preserve_local_times(spark):
    dst_gap_pickup = datetime(2022, 3, 13, 2, 30)
    valid_trip = make_trip(
        dst_gap_pickup,
        passenger_count=None,
        pickup_location_id=" ",
        dropoff_datetime=datetime(2022, 3, 13, 3, 30, 0, 999),
    )
    invalid_trips = [
        make_trip(datetime(2021, 12, 31, 23, 59)),
        make_trip(datetime(2023, 1, 1)),
        make_trip(NOON, dropoff_datetime=NOON),
        make_trip(NOON, miles=0),
        make_trip(NOON, fare=-5),
        make_trip(NOON, total_amount=None),
        make_trip(NOON, dropoff_location_id=""),
    ]
    base_df = build_base_trips(trips(spark, [valid_trip, valid_trip, *invalid_trips]))
    derived_values = collect_sorted_rows(
        base_df, "pickup_hour", "pickup_weekday", "passenger_count", "duration_seconds"
    )
    assert derived_values == [(2, 1, 0, 3600)] * 2


def test_layouts_match_and_are_overwritten_only_when_forced(spark, tmp_path):
    source_df = trips(spark, make_linear_fare_trips())
    comparison = collect_single_row(
        tables.build_tables(spark, source_df, str(tmp_path))
    )
    assert (
        comparison["base_rows"],
        comparison["day_partitions"],
        comparison["fares_equal"],
    ) == (1140, 19, True)
    for file in tmp_path.glob(f"{tables.PARTITIONED_TABLE}/*/*/*.parquet"):
        zones = [
            tuple(row.values())
            for row in pq.ParquetFile(file).read(list(ZONES)).to_pylist()
        ]
        assert zones == sorted(zones)

    version = Store(spark, tmp_path).current()
    june_range = (date(2022, 6, 1), date(2022, 6, 30))
    partitioned, unpartitioned = collect_sorted_rows(
        tables.summarize_zone_fares(version, "1", *june_range)
    )
    assert partitioned[1:] == unpartitioned[1:] and unpartitioned[1] > 0
    assert all(
        "=2022-06-" in file
        for file in tables.read_zone_trips(version, "1", *june_range)[
            "partitioned"
        ].inputFiles()
    )

    with pytest.raises(OutputExistsError):
        tables.build_tables(spark, source_df, str(tmp_path))
    empty_comparison = collect_single_row(
        tables.build_tables(spark, trips(spark, []), str(tmp_path), force=True)
    )
    assert (
        empty_comparison["base_rows"],
        empty_comparison["fare_sum"],
        empty_comparison["fares_equal"],
    ) == (0, None, True)


def test_build_tables_rejects_source_with_missing_columns(spark, tmp_path):
    with pytest.raises(SourceError, match="fare_amount"):
        tables.build_tables(spark, trips(spark, []).drop("fare_amount"), str(tmp_path))


def test_dashboard_reuses_and_validates_existing_summary(spark, tmp_path):
    source_df = trips(
        spark,
        [
            make_trip(NOON, fare=10),
            make_trip(NOON, fare=10.01),
            make_trip(datetime(2022, 12, 1)),
        ],
    )
    dashboard.build_dashboard(spark, source_df, str(tmp_path))
    views = dashboard.build_dashboard(spark, trips(spark, []), str(tmp_path))
    assert collect_sorted_rows(
        views["trips_by_hour"], "pickup_hour", "trips", "avg_fare"
    ) == [(12, 2, Decimal("10.01"))]
    assert all(
        dashboard.SUMMARY in file for file in views["trips_by_zone"].inputFiles()
    )

    draft = Store(spark, tmp_path).draft()
    draft.replace(dashboard.SUMMARY, views[dashboard.SUMMARY].filter("kind <> 'MES'"))
    draft.publish()
    with pytest.raises(DataQualityError, match="different numbers"):
        dashboard.build_dashboard(spark, source_df, str(tmp_path))


def test_duplicate_trips_are_sampled_together_with_unique_ids(spark, tmp_path):
    source_df = trips(spark, make_linear_fare_trips() * 2)
    sample_df = features.write_sample(spark, source_df, str(tmp_path), one_in=10)
    assert (
        150 < sample_df.count() == sample_df.select("trip_id").distinct().count() < 310
    )
    assert collect_sorted_rows(
        sample_df.groupBy("pickup_datetime").count().select("count").distinct()
    ) == [(2,)]
    with pytest.raises(OutputExistsError):
        features.write_sample(spark, source_df, str(tmp_path))


@pytest.mark.parametrize(
    ("flag", "other_trips"),
    [
        (
            "counts_equal",
            [make_trip(NOON, fare=5), make_trip(NOON, fare=5, total_amount=Decimal(5))],
        ),
        ("fares_equal", [make_trip(NOON, fare=9, total_amount=Decimal(11))]),
        ("totals_equal", [make_trip(NOON, total_amount=Decimal(12))]),
    ],
)
def test_layout_comparison_flags_only_the_mismatched_metric(
    spark, tmp_path, flag, other_trips
):
    draft = Store(spark, tmp_path).draft()
    tables.write_layouts(draft, build_base_trips(trips(spark, [make_trip(NOON)])))
    draft.replace(
        tables.UNPARTITIONED_TABLE, build_base_trips(trips(spark, other_trips))
    )
    comparison = collect_single_row(tables.compare_layouts(draft))
    assert [
        name
        for name, value in comparison.items()
        if name.endswith("_equal") and not value
    ] == [flag]
