import re
import shutil
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr, lit

from starwright.errors import DataQualityError, OutputExistsError, SourceError
from starwright.flights import analytics, executive, kpis, transform
from starwright.flights.constraints import (
    STAR_CHECKS,
    TABLE_CONSTRAINTS,
    check_star,
    run_fault_injection,
    get_star_tables,
)
from starwright.flights.reconciliation import reconcile
from starwright.flights.report import write_report
from starwright.flights.star import SCHEMAS
from starwright.flights.warehouse import FlightWarehouse, LoadReport
from starwright.operators.checks import find_violations
from starwright.operators.joins import union_by_name
from starwright.operators.rules import violations
from tests.helpers import collect_single_row, get_physical_plan, collect_sorted_rows
from tests.samples import CANCELLED, airlines, flight, flights

FIRST_BATCH = [
    flight(1, passenger=9, passenger_age=""),
    flight(2, currency="?"),
    flight("01", ticket_price="5"),
]
SECOND_BATCH = [
    flight(1, ticket_price="7"),
    flight(2, passenger=9),
    flight(3, passenger=2, origin_airport="AA0", **CANCELLED),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load two overlapping batches and return the warehouse and both load reports."""
    warehouse = FlightWarehouse(spark, tmp_path_factory.mktemp("flights"))
    return warehouse, [
        warehouse.load(flights(spark, *batch), airlines(spark))
        for batch in (FIRST_BATCH, SECOND_BATCH)
    ]


@pytest.fixture
def warehouse(loaded):
    return loaded[0]


def test_every_source_row_is_accounted_for(loaded):
    warehouse, reports = loaded
    assert reports == [
        LoadReport(
            run_id=1, extracted=3, rejected=1, existing=0, inserted=1, repeated=1
        ),
        LoadReport(
            run_id=2, extracted=3, rejected=0, existing=1, inserted=2, repeated=0
        ),
    ]
    assert collect_sorted_rows(
        warehouse.quarantined(), "run_id", "currency", "broken_rules"
    ) == [(1, "?", ["currency"])]
    assert collect_sorted_rows(warehouse.staging(1), "run_id", "record_id") == [
        (1, "01"),
        (1, "1"),
        (1, "2"),
    ]
    assert collect_sorted_rows(
        warehouse.audit.runs(), "run_id", "state", "transformed", "loaded"
    ) == [
        (1, "EXITOSO", 2, 1),
        (2, "EXITOSO", 3, 2),
    ]


def test_existing_facts_and_passengers_are_never_updated(warehouse):
    facts_df = warehouse.star().facts(
        "record_id", "run_id", "ticket_price", "passenger_key", "passenger_age"
    )
    assert collect_sorted_rows(facts_df) == [
        (1, 1, 100, 1, None),
        (2, 2, 100, 1, None),
        (3, 2, 100, 2, 30),
    ]


def test_surrogate_keys_are_stable_and_unknown_channel_is_seeded_once(warehouse):
    star = warehouse.star()
    columns = ("surrogate_key", "member", "first_run")
    assert collect_sorted_rows(star.codes("airport"), *columns) == [
        (1, "AAA", 1),
        (2, "BBB", 1),
        (3, "AA0", 2),
    ]
    assert collect_sorted_rows(star.codes("sales_channel"), *columns) == [
        (1, "DESCONOCIDO", 0),
        (2, "WEB", 1),
    ]


def test_only_requested_dimensions_are_joined(warehouse):
    assert (
        get_physical_plan(warehouse.star().facts("status", "bags_total")).count("Join")
        == 1
    )


def test_missing_surrogate_key_fails_fact_write(spark, warehouse):
    unmatched_df = transform.facts(
        flights(spark, flight(8, currency="XXX")), airlines(spark)
    )
    with pytest.raises(SparkRuntimeException, match="no currency_key for XXX"):
        warehouse.star().keyed_facts(unmatched_df, run_id=9).collect()


def test_reconciliation_counts_only_staging_from_last_successful_run(warehouse):
    metrics = collect_single_row(reconcile(warehouse))
    assert (
        metrics["staging_rows"],
        metrics["staging_without_fact"],
        metrics["facts_without_staging"],
    ) == (3, 0, 0)
    assert (
        metrics["cancelled_consistent"],
        metrics["null_ages"],
        metrics["dim_airport"],
    ) == (1, 1, 3)


def test_loaded_star_schema_passes_all_constraints(warehouse, tmp_path):
    suite = check_star(warehouse, str(tmp_path))
    assert suite.passed() and suite.results.count() == len(STAR_CHECKS)


def test_each_invalid_fact_violates_only_the_expected_constraint(warehouse):
    faults = {
        "RecordId": ("record_id", "0"),
        "Aeropuertos": ("origin_airport_key", "destination_airport_key"),
        "Duracion": ("duration_min", "0"),
        "Retraso": ("delay_min", "-1"),
        "Precios": ("ticket_price", "-1"),
        "Equipaje": ("bags_checked", "9"),
        "OrdenVuelo": ("arrival_ts", "booking_ts"),
        "OrdenReserva": ("booking_ts", "arrival_ts"),
        "Cantidad": ("record_count", "2"),
        "ConsistenciaLlegada": ("arrival_date_key", "NULL"),
    }
    valid_df = warehouse.star().table("fact_flight").filter("record_id = 1")
    invalid_df = union_by_name(
        valid_df.withColumns({column: expr(expression), "aim": lit(name)})
        for name, (column, expression) in faults.items()
    )
    constraints = TABLE_CONSTRAINTS["fact_flight"]
    violations_df = violations(invalid_df, constraints, unknown_passes=True)
    assert collect_sorted_rows(violations_df, "aim", "rule_name") == sorted(
        (name, name) for name in constraints
    )


def test_detects_orphaned_foreign_key_and_invalid_passengers(warehouse):
    tables = get_star_tables(warehouse)
    tables["fact_flight"] = tables["fact_flight"].withColumn(
        "airline_code_key", lit(99)
    )
    tables["dim_passenger"] = tables["dim_passenger"].withColumns(
        {"passenger_gender": lit("Z"), "passenger_age": lit(150)}
    )
    violations_df = find_violations(
        tables, [check for check in STAR_CHECKS if check.test_name != "unique"]
    )
    assert collect_sorted_rows(violations_df.select("subject").distinct()) == [
        ("Aerolinea",),
        ("Edad",),
        ("Genero",),
    ]


def test_report_writes_24_tables(warehouse, tmp_path):
    tables = write_report(warehouse.star(), str(tmp_path))
    assert len(list(tmp_path.glob("*/*.csv"))) == len(tables) == 24
    assert collect_sorted_rows(tables["07_airline_volume"]) == [
        ("A1", "Ñandú Air", 3, 100)
    ]
    assert collect_sorted_rows(tables["21_age_bands"]) == [
        ("00. DESCONOCIDA", 2, Decimal("66.67")),
        ("03. 26-35", 1, Decimal("33.33")),
    ]
    assert tables["09_airline_delays"].isEmpty()
    (status_file,) = tmp_path.glob("03_status_shares/*.csv")
    assert status_file.read_text().splitlines() == [
        "status,records,pct",
        "ON_TIME,2,66.67",
        "CANCELLED,1,33.33",
    ]
    with pytest.raises(OutputExistsError):
        write_report(warehouse.star(), str(tmp_path))


def test_failed_runs_publish_nothing_and_retry_succeeds(spark, tmp_path, monkeypatch):
    warehouse = FlightWarehouse(spark, tmp_path)
    raw_df = flights(spark, *FIRST_BATCH)
    with pytest.raises(SourceError, match="columns"):
        warehouse.load(raw_df.drop("seat"), airlines(spark))
    with pytest.raises(SourceError, match="no records"):
        warehouse.load(flights(spark), airlines(spark))
    with pytest.raises(DataQualityError, match="currency"):
        warehouse.load(raw_df, airlines(spark), strict=True)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "write_facts", lambda *_: 1 / 0)
        warehouse.load(raw_df, airlines(spark))
    assert [warehouse.star().table(name).count() for name in SCHEMAS] == [0] * 4
    assert warehouse.staging(4).count() == 3
    assert (warehouse.quarantined(3).count(), warehouse.quarantined().count()) == (1, 0)
    phases = [
        phase
        for _, phase in collect_sorted_rows(warehouse.audit.errors(), "run_id", "phase")
    ]
    assert phases == ["EXTRACCION", "EXTRACCION", "TRANSFORMACION", "CARGA"]

    assert warehouse.load(raw_df, airlines(spark)).inserted == 1
    entries_before_rerun = warehouse.store.current().entries
    assert warehouse.load(raw_df, airlines(spark)).inserted == 0
    assert warehouse.store.current().entries == entries_before_rerun


def test_injected_faults_are_reported_by_constraint_without_modifying_star_schema(
    warehouse, tmp_path
):
    facts_df = warehouse.star().table("fact_flight")
    corrupted_df = facts_df.union(
        facts_df.filter("record_id = 1").withColumn("delay_min", lit(-1))
    )
    report_df = run_fault_injection(
        warehouse, {"fact_flight": corrupted_df}, str(tmp_path)
    )
    assert report_df.filter("control_violations = 0").count() == 14
    assert collect_sorted_rows(report_df.filter("violations > 0")) == [
        ("RecordIdFuente", 4, 2, 0),
        ("Retraso", 4, 1, 0),
    ]


def test_each_fault_counter_matches_injected_row_count(spark, warehouse, tmp_path):
    faults = {
        "arrival_before_departure": ("arrival_ts", "booking_ts"),
        "booking_after_departure": ("booking_ts", "arrival_ts"),
        "same_airports": ("origin_airport_key", "destination_airport_key"),
        "checked_above_total": ("bags_checked", "9"),
        "negative_prices": ("ticket_price_usd_est", "-ticket_price_usd_est"),
        "flown_with_nulls": ("seat", "string(NULL)"),
    }
    expected = {fault: count for count, fault in enumerate(faults, start=1)}
    warehouse_copy = FlightWarehouse(
        spark, shutil.copytree(warehouse.store.root.path, tmp_path / "copy")
    )
    valid_df = warehouse_copy.star().table("fact_flight").filter("record_id = 1")
    draft = warehouse_copy.store.draft()
    dfs_by_fault = {
        fault: valid_df.withColumn(column, expr(expression))
        for fault, (column, expression) in faults.items()
    }
    invalid_dfs = [
        dfs_by_fault[fault] for fault, count in expected.items() for _ in range(count)
    ]
    draft.replace(
        "fact_flight",
        union_by_name([*invalid_dfs, valid_df.withColumn("record_id", lit(77))]),
    )
    draft.publish()
    reconciliation_metrics = collect_single_row(reconcile(warehouse_copy))
    quality_metrics = collect_single_row(
        analytics.quality_control(warehouse_copy.star().facts())
    )
    assert {fault: reconciliation_metrics[fault] for fault in faults} == expected
    assert (
        reconciliation_metrics["staging_without_fact"],
        reconciliation_metrics["facts_without_staging"],
    ) == (2, 1)
    assert all(
        quality_metrics[fault] == expected[fault] for fault in analytics.FAULT_COUNTS
    )


def test_executive_page_prunes_partitions_by_year(spark, tmp_path):
    warehouse = FlightWarehouse(spark, tmp_path / "warehouse")
    next_year_flight = {
        name: value.replace("2024", "2025") for name, value in flight(4).items()
    }
    warehouse.load(flights(spark, *SECOND_BATCH, next_year_flight), airlines(spark))
    for file in tmp_path.glob(
        "warehouse/fact_flight/*/departure_month=2025*/*.parquet"
    ):
        file.write_bytes(b"deliberately unreadable")
    page_df = executive.write_page(
        warehouse, 2024, str(tmp_path / "page"), {"cabin_class": ["ECO"]}
    )
    assert collect_sorted_rows(page_df, "visual", "member", "records", "kpi_label") == [
        (visual, member, record_count, "66.67 % - ROJO")
        for visual, member, record_count in [
            ("airline", "A1", 3),
            ("cards", "ALL", 3),
            ("destination", "BBB", 3),
            ("month", "2024-03", 3),
            ("status", "CANCELLED", 1),
            ("status", "ON_TIME", 2),
        ]
    ]
    empty_page_df = executive.write_page(warehouse, 1999, str(tmp_path / "empty"))
    assert collect_sorted_rows(empty_page_df) == [
        ("cards", "ALL", 0, None, None, 0, 0, 0.8, "0.00 % - ROJO")
    ]


def test_month_slicer_becomes_partition_filter(warehouse, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    kpi_df = kpis.aggregate_measures(
        kpis.read_facts(warehouse.star(), {"mes": [3]}),
        ["trimestre"],
        {"mes": [3]},
        ["passengers"],
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*departure_month#\d+ % 100",
        get_physical_plan(kpi_df),
    )
    assert collect_sorted_rows(kpi_df) == [(1, 2)]
