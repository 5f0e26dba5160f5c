from datetime import datetime

import pytest

from starwright.cli import MAX_DISPLAY_ROWS, main
from starwright.flights.warehouse import FlightWarehouse
from tests.samples import airlines, flight, flights, make_trip, trips


def test_flights_load_kpis_and_page_commands(spark, tmp_path, capsys):
    source_path, airlines_path, warehouse_path = (
        str(tmp_path / name) for name in ("source", "airlines", "warehouse")
    )
    flights(spark, flight(1), flight(2, currency="?")).write.parquet(source_path)
    airlines(spark).write.parquet(airlines_path)
    assert (
        main(
            ["flights", "load", source_path, airlines_path, warehouse_path, "--strict"]
        )
        == 1
    )
    assert "currency (1)" in capsys.readouterr().err
    assert main(["flights", "load", source_path, airlines_path, warehouse_path]) == 0
    assert (
        main(
            [
                "flights",
                "kpis",
                warehouse_path,
                "--by",
                "airline_name",
                "--slicers",
                '{"anio": [2024]}',
            ]
        )
        == 0
    )
    assert "100.00 % - VERDE" in capsys.readouterr().out
    assert (
        main(["flights", "page", warehouse_path, "2024", str(tmp_path / "page")]) == 0
    )
    assert "destination" in capsys.readouterr().out


def test_written_output_is_not_truncated_to_display_limit(spark, tmp_path):
    warehouse_path = str(tmp_path / "warehouse")
    output_path = str(tmp_path / "out")
    FlightWarehouse(spark, warehouse_path).load(
        flights(spark, *map(flight, range(1, MAX_DISPLAY_ROWS + 9))), airlines(spark)
    )
    command = [
        "flights",
        "kpis",
        warehouse_path,
        "--by",
        "record_id",
        "--output",
        output_path,
    ]
    assert [main(command), main(command)] == [0, 1]
    assert spark.read.parquet(f"{output_path}/result").count() == MAX_DISPLAY_ROWS + 8


def test_existing_outputs_are_overwritten_only_with_force(spark, tmp_path):
    trips(spark, [make_trip(datetime(2022, 6, 1))]).write.parquet(
        str(tmp_path / "source")
    )
    command = ["trips", "tables", str(tmp_path / "source"), str(tmp_path / "out")]
    assert [main(command), main(command), main([*command, "--force"])] == [0, 1, 0]


def test_report_fails_when_warehouse_has_no_published_load(spark, tmp_path, capsys):
    assert (
        main(["flights", "report", str(tmp_path / "mistyped"), str(tmp_path / "out")])
        == 1
    )
    assert "no load has been published" in capsys.readouterr().err


@pytest.mark.parametrize("domain", ["customers", "flights", "retail", "trips"])
def test_each_domain_prints_help(domain, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([domain, "--help"])
    assert f"starwright {domain}" in capsys.readouterr().out
