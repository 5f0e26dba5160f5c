"""Compare each query's output with its reference SQL on full tables."""

import json
from collections import defaultdict
from decimal import Decimal

import pytest

from starwright.customers import queries as customers
from starwright.flights import queries as flights
from starwright.retail import queries as retail
from starwright.sql_files import load_sql
from starwright.trips import queries as trips
from tests.helpers import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

SQL_BY_QUERY = {
    customers.cleaning_job: "cleaned",
    customers.standardize: "standardized",
    customers.duplicates: "dropped_rows",
    customers.pivot_before: "raw_crosstab",
    customers.pivot_after: "clean_crosstab",
    customers.cleaning_report: "cleaning_report",
    customers.segments: "segments",
    flights.profile_job: "column_profile",
    flights.value_counts: "value_counts",
    flights.airline_variants: "airline_variants",
    flights.date_ambiguity: "date_ambiguity",
    flights.timing_profile: "timing_profile",
    flights.conformed: "conformed",
    flights.date_readings: "readings",
    flights.resolved_times: "resolved_times",
    flights.rule_violations: "rule_violations",
    flights.constraint_checks: "constraint_checks",
    flights.transform_acceptance: "acceptance_figures",
    flights.warehouse_load: "readable_facts",
    flights.load_reconciliation: "load_reconciliation",
    flights.dim_date: "date_dimension",
    flights.summary: "summary",
    flights.shares: "shares",
    flights.top_airports: "top_airports",
    flights.top_routes: "top_routes",
    flights.airline_punctuality: "airline_punctuality",
    flights.revenue: "revenue",
    flights.monthly_trend: "monthly_trend",
    flights.booking_lead: "booking_lead",
    flights.baggage: "baggage",
    flights.passenger_mix: "passenger_mix",
    flights.aircraft_usage: "aircraft_usage",
    flights.quality_control: "quality_control",
    flights.kpi_dashboard: "kpi_dashboard",
    flights.kpi_drilldown: "kpi_drilldown",
    flights.kpi_irregular_flights: "kpi_irregular_flights",
    flights.executive_page: "executive_page",
    retail.source_profile: "source_profile",
    retail.supplier_prices: "supplier_prices",
    retail.promotions: "promotions",
    retail.elt_job: "layer_counts",
    retail.model_build: "model_sizes",
    retail.staging_rejects: "staging_rejects",
    retail.sale_fact: "sale_fact",
    retail.inventory_snapshot: "inventory_snapshot",
    retail.returns_enriched: "returns_enriched",
    retail.monthly_sales: "monthly_sales",
    retail.calendar: "calendar",
    retail.calendar_gaps: "calendar_gaps",
    retail.sales_by_branch: "sales_by_branch",
    retail.product_quantities: "product_quantities",
    retail.stock_by_snapshot: "stock_by_snapshot",
    retail.lots_by_expiry: "lots_by_expiry",
    retail.sales_vs_targets: "sales_vs_targets",
    retail.customers_without_sales: "customers_without_sales",
    retail.key_tests: "key_tests",
    retail.duplicate_keys: "duplicate_keys",
    retail.orphan_keys: "orphan_keys",
    retail.fact_coverage: "fact_coverage",
    retail.models_vs_sources: "models_vs_sources",
    trips.quality_counters: "quality_counters",
    trips.base: "base",
    trips.payment_summary: "payment_summary",
    trips.tables_job: "layout_comparison",
    trips.june_fares_of_zone: "june_fares_of_zone",
    trips.dashboard_job: "dashboard_summary",
    trips.split_report: "split_report",
    trips.sequential_split: "sequential_split",
}
JOIN_QUERIES = [
    customers.cleaning_job,
    customers.duplicates,
    customers.pivot_before,
    flights.warehouse_load,
    flights.executive_page,
    retail.sale_fact,
    retail.inventory_snapshot,
    retail.returns_enriched,
    retail.key_tests,
    retail.fact_coverage,
    retail.supplier_prices,
    retail.promotions,
]


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.mark.parametrize(
    "query",
    SQL_BY_QUERY,
    ids=lambda query: f"{query.__module__.split('.')[1]}-{query.__name__}",
)
def test_query_matches_sql_without_cross_joins_or_python_udfs(spark, data_dir, query):
    result_df = query(spark, str(data_dir))
    assert_matches_sql(
        result_df,
        data_dir,
        load_sql(query.__module__.removesuffix(".queries"), SQL_BY_QUERY[query]),
    )
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Python")
        if operator in get_physical_plan(result_df)
    ]


@pytest.mark.parametrize("query", JOIN_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_with_broadcast_disabled(
    spark, data_root, as_if_large, query
):
    sql = load_sql(query.__module__.removesuffix(".queries"), SQL_BY_QUERY[query])
    assert_matches_sql(
        query(spark, str(data_root / "sf0.001")), data_root / "sf0.001", sql
    )


def test_hash_sample_contains_expected_trips(spark, data_dir):
    sample_df = trips.hash_sample(spark, str(data_dir))
    assert_matches_sql(
        sample_df.drop("trip_id"),
        data_dir,
        load_sql("starwright.trips", "sampled_trips"),
    )


def test_monthly_means_are_exact_and_median_is_within_bounds(spark, data_dir):
    _, expected = run_sql(data_dir, load_sql("starwright.trips", "monthly_means"))
    for actual_row, expected_row in zip(
        collect_sorted_rows(trips.monthly_metrics(spark, str(data_dir))),
        sorted(expected),
        strict=True,
    ):
        lower_bound, upper_bound = expected_row[-1]
        assert (
            actual_row[:-1] == expected_row[:-1]
            and lower_bound <= actual_row[-1] <= upper_bound
        )


def test_two_raw_loads_give_identical_fingerprints(spark, data_dir):
    assert (
        collect_sorted_rows(
            retail.table_fingerprints(spark, str(data_dir)), "identical"
        )
        == [(True,)] * 8
    )


def test_raw_load_reports_row_count_for_every_table(spark, data_dir):
    report_df = retail.raw_load(spark, str(data_dir))
    assert_matches_sql(
        report_df.drop("load_id"), data_dir, load_sql("starwright.retail", "raw_counts")
    )
    assert report_df.select("load_id").distinct().count() == 1


def test_cardinality_estimates_are_within_five_percent(spark, data_dir):
    columns, profile_rows = run_sql(
        data_dir, load_sql("starwright.flights", "column_profile")
    )
    exact_stats = [dict(zip(columns, row, strict=True)) for row in sorted(profile_rows)]
    assert collect_sorted_rows(flights.cardinality_approx(spark, str(data_dir))) == [
        (
            row["column_name"],
            row["total_rows"] - row["blanks"],
            pytest.approx(row["distinct_values"], rel=0.05),
        )
        for row in exact_stats
    ]


def test_report_from_persisted_star_schema_matches_sql(spark, data_dir):
    report = defaultdict(list)
    for section, _, line in collect_sorted_rows(
        flights.analytics_report(spark, str(data_dir))
    ):
        report[section].append(tuple(json.loads(line, parse_float=Decimal).values()))
    assert len(report) == 24
    for section in (
        "06_top_routes",
        "16_monthly_trend",
        "17_booking_lead",
        "18_baggage",
        "24_quality_control",
    ):
        _, expected = run_sql(
            data_dir, load_sql("starwright.flights", section.partition("_")[2])
        )
        assert report[section] == sorted(expected)
    _, passenger_mix = run_sql(
        data_dir, load_sql("starwright.flights", "passenger_mix")
    )
    assert report["21_age_bands"] == sorted(
        row[1:] for row in passenger_mix if row[0] == "age"
    )


def test_star_schema_loaded_from_dirty_records_passes_constraints(spark, data_dir):
    assert collect_sorted_rows(
        flights.star_checks(spark, str(data_dir)).select("passed").distinct()
    ) == [(True,)]


def test_full_suite_fails_only_on_source_data_issues(spark, data_dir):
    failed_df = retail.full_test_suite(spark, str(data_dir)).filter("NOT passed")
    assert collect_sorted_rows(failed_df.select("test_name").distinct()) == [
        ("format",),
        ("not_null",),
        ("relationships",),
    ]
    _, source_tests = run_sql(data_dir, load_sql("starwright.retail", "key_tests"))
    format_failures = [
        (failures,)
        for _, test_name, _, failures, _ in source_tests
        if test_name == "format"
    ]
    assert (
        collect_sorted_rows(failed_df.filter("test_name = 'format'"), "failures")
        == format_failures
    )
    _, orphans = run_sql(data_dir, load_sql("starwright.retail", "orphan_keys"))
    relationship_tests = failed_df.filter(
        "source = 'int_inventario_snapshot' AND test_name = 'relationships'"
    ).collect()
    assert (
        sum(test.failures for test in relationship_tests)
        == sum(row[-1] for row in orphans if row[0] == "inventario_bodega")
        > 0
    )
