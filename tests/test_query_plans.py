"""Test the physical plan properties that queries need to run at scale."""

import re

import pytest

from starwright.flights import queries as flights
from starwright.operators import breakdowns
from starwright.operators.joins import join_fanout, orphan_keys
from starwright.retail import analytics, calendar, models, staging
from starwright.retail import queries as retail
from starwright.retail.tables import SOURCES
from starwright.sources.scratch import checkpoint
from starwright.sources.tables import read_tables
from starwright.trips import queries as trips
from tests.helpers import get_physical_plan

JIT_METHOD_LIMIT = 8000


@pytest.fixture
def data_dir(data_root, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    return str(data_root / "sf0.001")


def test_trip_filters_are_pushed_down_and_unused_columns_are_pruned(spark, data_dir):
    plan = get_physical_plan(trips.split_report(spark, data_dir))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert (
        "LessThan(pickup_datetime,2022-12-01" in pushed_filters
        and "GreaterThan(fare_amount" in pushed_filters
    )
    assert "tip_amount" not in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [flights.conformed, flights.resolved_times, flights.date_readings, trips.base],
)
def test_row_transforms_do_not_shuffle(spark, data_dir, query):
    assert " Exchange" not in get_physical_plan(query(spark, data_dir))


def test_flight_facts_parse_each_field_once_and_shuffle_only_required_columns(
    spark, data_dir, settings
):
    settings({"spark.sql.debug.maxToStringFields": 200})
    plan = get_physical_plan(flights.baggage(spark, data_dir))
    assert plan.count("RLIKE(record_id") == 1
    shuffled_columns = re.search(
        r"row_number\(\), 1, Partial\n.*Sort.*\n.*Project \[(.*)\]", plan
    )[1]
    assert re.findall(r"(\w+)#", shuffled_columns) == [
        "file_pos",
        "record_id",
        "bags_total",
        "bags_checked",
    ]


def test_flight_transform_codegen_stays_below_jit_method_limit(
    spark, data_dir, settings, capsys
):
    settings({"spark.sql.adaptive.enabled": False})
    flights.summary(spark, data_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_LIMIT
    )


@pytest.mark.parametrize(
    "query",
    [
        flights.shares,
        flights.top_airports,
        flights.kpi_drilldown,
        flights.kpi_irregular_flights,
    ],
)
def test_multiple_breakdowns_and_filter_contexts_share_one_scan(
    spark, data_dir, query, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        breakdowns,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    plans.append(get_physical_plan(query(spark, data_dir)))
    assert "".join(plans).count("flight_records.parquet") == 1


def test_salted_joins_preserve_predicate_pushdown_and_column_pruning(
    spark, data_dir, as_if_large
):
    plan = get_physical_plan(
        retail.sale_fact(spark, data_dir)
        .filter("id_detalle = 5")
        .select("fecha", "sku")
    )
    assert (
        "_salt" in plan
        and "EqualTo(id_detalle,5)" in plan
        and "precio_unitario" not in plan
    )


def test_sale_lines_are_aggregated_before_join(spark, data_dir, as_if_large):
    join_subplan = get_physical_plan(retail.monthly_sales(spark, data_dir)).partition(
        "SortMergeJoin"
    )[2]
    assert "HashAggregate(keys=[id_venta" in join_subplan


def test_tables_that_scale_with_sales_are_not_broadcast_despite_small_file_size(
    spark, data_dir
):
    table_names = ["venta_detalle", "venta", "cliente", "devoluciones"]
    lines_df, headers_df, customers_df, returns_df = read_tables(
        spark, data_dir, table_names
    ).values()
    joins = {
        "monthly_sales": models.monthly_sales(lines_df, headers_df),
        "source_days": calendar.source_days(headers_df, lines_df),
        "refused_rows": staging.refused_rows(
            SOURCES["devoluciones"], returns_df, returns_df
        ),
        "customers_without_sales": analytics.customers_without_sales(
            customers_df, headers_df
        ),
        "orphan_keys": orphan_keys(lines_df, headers_df, "id_venta"),
        "join_fanout": join_fanout(
            headers_df, customers_df, "id_cliente", {"rows": "count(*)"}
        ),
    }
    assert [
        name
        for name, joined_df in joins.items()
        if "Broadcast" in get_physical_plan(joined_df)
    ] == []
