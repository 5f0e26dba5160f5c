import hashlib
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest

from starwright.errors import DataQualityError, SourceError
from starwright.flights import kpis, transform
from starwright.flights.acceptance import validate_batch
from starwright.flights.conform import standardize_fields
from starwright.flights.constraints import check_raw_records
from starwright.flights.extract import extract_csv
from starwright.flights.profile import REPORTS, run_profile
from starwright.flights.times import TIME_COLUMNS, resolve_timestamps
from tests.helpers import create_df, collect_single_row, collect_sorted_rows
from tests.samples import CANCELLED, airlines, flight, flights, write_flights_csv

VALIDATION_CASES = [
    (flight(), []),
    (flight(**CANCELLED), []),
    (
        flight(
            passenger_age="\xa0",
            passenger_nationality="",
            sales_channel=None,
            seat=None,
            cabin_class=None,
        ),
        [],
    ),
    (flight("0"), ["record_id"]),
    (flight("1.0"), ["record_id"]),
    (flight(airline_name="Other"), ["airline"]),
    (flight(airline_code=None), ["airline", "flight_number"]),
    (flight(flight_number="B2100"), ["flight_number"]),
    (flight(destination_airport="aaa"), ["airports"]),
    (flight(origin_airport="AAAA"), ["airports"]),
    (flight(status="LANDED"), ["status"]),
    (flight(booking_datetime="20/03/2024 09:00"), ["times"]),
    (flight(**CANCELLED | {"delay_min": "n/a"}), ["times"]),
    (flight(duration_min="5", arrival_datetime="20/03/2024 09:59"), ["times"]),
    (flight(duration_min="0", arrival_datetime="20/03/2024 10:00"), ["duration"]),
    (flight(status="DELAYED"), ["delay"]),
    (flight(delay_min="5"), ["delay"]),
    (flight(passenger_id="123"), ["passenger_id"]),
    (flight(passenger_gender="?"), ["gender"]),
    (flight(passenger_age="121"), ["age"]),
    (flight(passenger_age="old"), ["age"]),
    (flight(passenger_nationality="GTM"), ["nationality"]),
    (flight(payment_method=" "), ["payment"]),
    (flight(ticket_price="-1", currency="$"), ["prices", "currency"]),
    (flight(bags_checked="2"), ["bags"]),
]


def test_invalid_rows_are_quarantined_with_their_violated_rules(spark, tmp_path):
    transformed_df = transform.transform(
        flights(spark, *(row for row, _ in VALIDATION_CASES)), airlines(spark)
    )
    assert [
        rules
        for _, rules in collect_sorted_rows(transformed_df, "file_pos", "broken_rules")
    ] == [rules for _, rules in VALIDATION_CASES]
    assert {rule for _, rules in VALIDATION_CASES for rule in rules} == set(
        transform.RECORD_RULES
    )
    rejected_df = transform.quarantine(transformed_df, str(tmp_path / "lenient"))
    assert collect_single_row(rejected_df.filter("file_pos = 5")) == {
        "file_pos": 5,
        **flight("1.0"),
        "broken_rules": ["record_id"],
    }
    with pytest.raises(DataQualityError, match=r"age \(2\), airline \(2\)"):
        transform.quarantine(transformed_df, str(tmp_path / "strict"), strict=True)


def test_values_are_standardized(spark):
    raw_record = flight(
        "\t007",
        airline_code=" a1",
        airline_name="ÑANDÚ AIR",
        passenger_gender="NoBinario",
        ticket_price="77,605",
    )
    row = collect_single_row(
        transform.facts(
            flights(spark, raw_record | {"sales_channel": " ", "aircraft_type": None}),
            airlines(spark),
        )
    )
    assert (row["record_id"], row["airline_name"], row["passenger_gender"]) == (
        7,
        "Ñandú Air",
        "X",
    )
    assert (row["ticket_price"], row["sales_channel"], row["aircraft_type"]) == (
        Decimal("77.60"),
        "DESCONOCIDO",
        "",
    )


def parse_datetime_candidates(text):
    candidates = {}
    for preference, fmt in [
        (0, "%d/%m/%Y %H:%M"),
        (1, "%m/%d/%Y %H:%M"),
        (0, "%m-%d-%Y %I:%M %p"),
    ]:
        try:
            candidates.setdefault(datetime.strptime(text, fmt), preference)
        except ValueError:
            continue
    return list(candidates.items())


def brute_force_resolve_datetimes(row):
    valid_combinations = []
    arrivals = (
        [(None, 0)]
        if row["status"] == "CANCELLED"
        else parse_datetime_candidates(row["arrival_datetime"])
    )
    departures = parse_datetime_candidates(row["departure_datetime"])
    bookings = parse_datetime_candidates(row["booking_datetime"])
    for (departure, dep_rank), (arrival, arr_rank), (booking, booking_rank) in product(
        departures, arrivals, bookings
    ):
        residual = (
            (arrival - departure) / timedelta(minutes=1) - int(row["duration_min"])
            if arrival
            else 0
        )
        if (
            -10 <= residual <= 25
            and 1 <= (departure - booking) / timedelta(days=1) <= 121
        ):
            valid_combinations.append(
                (
                    (
                        abs(residual),
                        dep_rank + arr_rank + booking_rank,
                        dep_rank,
                        booking_rank,
                        arr_rank,
                    ),
                    (departure, arrival, booking),
                )
            )
    return (
        (*min(valid_combinations)[1], len(valid_combinations))
        if valid_combinations
        else (None, None, None, 0)
    )


def test_timestamp_resolution_matches_brute_force(spark):
    rng, rows = random.Random(8), []

    def format_randomly(timestamp):
        return timestamp.strftime(
            rng.choice(["%d/%m/%Y %H:%M", "%m/%d/%Y %H:%M"] * 2 + ["%m-%d-%Y %I:%M %p"])
        )

    for _ in range(1500):
        departure = datetime(
            2024, rng.randint(1, 12), rng.randint(1, 14), rng.randrange(24), 30
        )
        timestamp_fields = {
            "departure_datetime": format_randomly(departure),
            "arrival_datetime": format_randomly(
                departure
                + timedelta(minutes=120 + rng.choice([-11, -10, 0, 5, 25, 26]))
            ),
            "booking_datetime": format_randomly(
                departure - timedelta(days=rng.choice([0.99, 1, 30, 61, 121, 121.01]))
            ),
        }
        rows.append(
            flight(**timestamp_fields | (CANCELLED if rng.random() < 0.3 else {}))
        )
    resolved_df = resolve_timestamps(
        standardize_fields(flights(spark, *rows).repartition(2))
    )
    expected = [
        (pos, *brute_force_resolve_datetimes(row))
        for pos, row in enumerate(rows, start=1)
    ]
    assert (
        collect_sorted_rows(resolved_df, "file_pos", *TIME_COLUMNS, "candidates")
        == expected
    )
    assert {0, 1, 2, 3} <= {candidate_count for *_, candidate_count in expected}


def test_batch_validation_reports_every_failed_check(spark, tmp_path):
    source_path = write_flights_csv(
        tmp_path / "flights.csv", flight(1), flight(2, **CANCELLED)
    )
    digest = hashlib.sha256((tmp_path / "flights.csv").read_bytes()).hexdigest()
    accepted_result = validate_batch(
        spark,
        source_path,
        airlines(spark),
        {"received": 2, "status_CANCELLED": 1},
        digest.upper(),
    )
    assert (
        collect_single_row(accepted_result.figures)["accepted"]
        and accepted_result.checks.filter("NOT passed").isEmpty()
    )
    source_path = write_flights_csv(tmp_path / "repeats.csv", flight(1), flight("01"))
    rejected_result = validate_batch(
        spark, source_path, airlines(spark), {"gender_F": 1}, digest
    )
    assert collect_sorted_rows(
        rejected_result.checks.filter("NOT passed"), "check_name"
    ) == [
        ("accepted",),
        ("gender_F",),
        ("source_sha256",),
    ]


def test_extraction_reports_file_hashes_and_rejects_empty_batch(spark, tmp_path):
    extract = extract_csv(spark, write_flights_csv(tmp_path / "one.csv", flight()))
    assert collect_single_row(extract.records) == {"file_pos": 1, **flight()}
    assert (
        collect_single_row(extract.files)["source_sha256"]
        == hashlib.sha256((tmp_path / "one.csv").read_bytes()).hexdigest()
    )
    with pytest.raises(SourceError, match="no records"):
        extract_csv(spark, write_flights_csv(tmp_path / "none.csv"))


def test_profile_job_writes_every_report(spark, tmp_path):
    reports = run_profile(
        spark,
        write_flights_csv(tmp_path / "one.csv", flight(**CANCELLED)),
        str(tmp_path / "out"),
    )
    assert {report_dir.name for report_dir in (tmp_path / "out").iterdir()} == set(
        REPORTS
    )
    assert reports["column_profile"].filter("blanks_cancelled = 1").count() == 4


def test_constraints_pass_null_predicates_and_write_violating_rows(spark, tmp_path):
    raw_df = flights(
        spark,
        flight(ticket_price=None),
        flight(ticket_price=None, ticket_price_usd_est="-1"),
    )
    counts_df = check_raw_records(raw_df, str(tmp_path / "rows"))
    assert (
        counts_df.count(),
        collect_sorted_rows(counts_df.filter("violations > 0")),
    ) == (9, [("Precios", 2, 1, 2)])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rows" / "constraint_name=Precios")),
        "file_pos",
    ) == [(2,)]


def test_kpi_status_changes_exactly_at_thresholds(spark):
    flight_counts = {"a": (4, 5), "b": (7, 10), "c": (2, 3), "d": (1, 32), "e": (0, 1)}
    rows = [
        (airline, "ON_TIME" if n < on_time else "DELAYED")
        for airline, (on_time, total) in flight_counts.items()
        for n in range(total)
    ]
    kpi_df = kpis.MEASURES.evaluate(
        create_df(spark, "airline string, status string", rows),
        ["kpi_label", "colour"],
        ["airline"],
    )
    assert [row[1:] for row in collect_sorted_rows(kpi_df)] == [
        ("80.00 % - VERDE", "#2E7D32"),
        ("70.00 % - AMARILLO", "#F9A825"),
        ("66.67 % - ROJO", "#C62828"),
        ("3.13 % - ROJO", "#C62828"),
        ("0.00 % - ROJO", "#C62828"),
    ]
