from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from starwright.errors import DataQualityError
from starwright.operators.checks import find_violations
from starwright.plans.models import Catalog
from starwright.retail import analytics, integrity, models, profile, staging
from starwright.retail.calendar import calendar, calendar_checks
from starwright.retail.tables import SOURCES
from starwright.retail.warehouse import stage_files
from starwright.sources.store import Store
from tests.helpers import create_df, collect_single_row, collect_sorted_rows
from tests.samples import create_retail_sources, create_retail_table

ORPHAN_SALE_LINES = [
    (4, 99, 1, 3, Decimal(1), Decimal(0), Decimal(3)),
    (5, 4, 77, 1, Decimal(1), Decimal(0), Decimal(1)),
]
ORPHAN_SALES = [(4, date(2021, 1, 5), 88, 66, "Web", "Cash", "CERRADA")]


@pytest.fixture
def sources(spark):
    """Return sources with a sale line that has no header, and a sale with an unknown customer, branch and product."""
    return create_retail_sources(
        spark, venta_detalle=ORPHAN_SALE_LINES, venta=ORPHAN_SALES
    )


@pytest.fixture
def views(sources):
    return Catalog(
        {SOURCES[name].raw_name: df for name, df in sources.items()}, models.MODELS
    )


def test_staging_rejects_rows_with_first_matching_reason(spark, tmp_path):
    rows = [
        ("2024-01", "7", "many", "1,5"),
        (" 2024-01 ", "07", "1.00005", ""),
        ("2024-01", "+7", "2", "2"),
        ("2024-13", None, "1", "1"),
        ("", "", "1", "1"),
        ("2024-02", "\t7", "1", "1"),
    ]
    raw_tables = {"csv_metas_ventas": create_retail_table(spark, "metas_ventas", rows)}
    store = Store(spark, tmp_path)
    with pytest.raises(DataQualityError, match="3 of metas_ventas for bad_value"):
        stage_files(store, raw_tables, strict=True)
    assert not store.current()
    staged_tables = stage_files(store, raw_tables)
    assert collect_sorted_rows(staged_tables["stg_csv_metas_ventas"]) == [
        (20, date(2024, 1, 1), 7, Decimal("1.0001"), None)
    ]
    assert collect_sorted_rows(staged_tables["refused_csv_metas_ventas"])[0] == (
        10,
        *rows[0],
        "bad_value",
        "meta_ventas",
    )
    assert collect_sorted_rows(
        staging.list_rejected_rows(staged_tables).drop("source")
    )[1:] == [
        (30, "duplicate_key", None),
        (40, "bad_value", "periodo"),
        (50, "null_key", "periodo"),
        (60, "bad_value", "id_sucursal"),
    ]


def test_orphan_lines_are_retained_in_fact_and_monthly_totals(views):
    enriched_df = views["int_venta_detalle_enriquecida"].filter("id_detalle > 3")
    assert collect_sorted_rows(enriched_df, "id_detalle", "id_sucursal", "sku") == [
        (4, None, "SKU1"),
        (5, 66, None),
    ]
    assert collect_sorted_rows(views["int_ventas_mensuales_sucursal"])[:2] == [
        (None, None, 1, 1, 3, 3),
        (date(2020, 12, 1), 1, 2, 1, 4, Decimal("20.02")),
    ]
    branch_sales_df = analytics.sales_by_branch(
        views[models.LINES], views[models.HEADERS], views[models.BRANCHES]
    )
    assert collect_sorted_rows(branch_sales_df) == [
        (1, "Centro", 2, 3, 6, Decimal("30.03"))
    ]


def test_orphan_and_coverage_checks_treat_null_keys_as_unmatched(views):
    assert collect_sorted_rows(integrity.find_orphans(views).drop("child")) == [
        ("cliente", None, 1),
        ("cliente", 88, 1),
        ("producto", 77, 1),
        ("sucursal", None, 1),
        ("sucursal", 66, 1),
    ]
    assert collect_sorted_rows(integrity.fact_coverage(views)) == [
        (5, 5, 3, 4, 3, 4, 3)
    ]


def test_lot_is_not_expired_on_its_expiry_date(views):
    snapshot_df = views["int_inventario_snapshot"]
    assert collect_sorted_rows(
        snapshot_df, "dias_para_vencer", "es_vencido_en_corte"
    ) == [(None, None), (-1, True), (0, False)]
    stock_df = analytics.stock_by_snapshot(
        views[models.INVENTORY], views[models.BRANCHES]
    )
    assert collect_sorted_rows(
        stock_df, "lots", "stock", "expired_lots", "expired_stock"
    ) == [(3, 12, 1, 5)]


def test_attainment_handles_missing_sales_and_zero_targets(views):
    attainment_df = analytics.sales_vs_targets(
        views["int_ventas_mensuales_sucursal"], views[models.TARGETS]
    )
    assert collect_sorted_rows(
        attainment_df.filter("meta_ventas IS NOT NULL"),
        "id_sucursal",
        "amount_attainment",
        "unit_attainment",
    ) == [
        (1, 0.5, None),
        (2, 0, 0),
    ]


def test_calendar_handles_iso_years_and_leap_days(spark):
    calendar_df = calendar(
        create_df(spark, "fecha date", [(date(2021, 1, 1),), (date(2024, 12, 30),)])
    )
    iso_weeks = collect_sorted_rows(
        calendar_df.filter("fecha IN ('2021-01-01', '2024-12-30')"),
        "anio_iso",
        "numero_semana",
        "dia_semana",
    )
    assert iso_weeks == [(2020, 53, 5), (2025, 1, 1)]
    assert collect_single_row(calendar_df.filter("fecha = '2024-02-10'"))[
        "fin_mes"
    ] == date(2024, 2, 29)


def test_calendar_checks_detect_gaps_and_incorrect_attributes(views):
    corrupted_df = (
        views["dim_fecha"]
        .filter("fecha <> '2021-01-04'")
        .withColumn("anio_iso", col("anio"))
    )
    violations_df = find_violations(
        {"days": views[models.SALE_DAYS], "calendar": corrupted_df},
        calendar_checks("calendar", "days"),
    )
    assert collect_sorted_rows(violations_df.groupBy("test_name").count()) == [
        ("attributes", 3),
        ("covers", 1),
        ("gapless", 1),
        ("same_range", 2),
    ]


def test_reconciliation_reports_all_mismatches(sources, views):
    fact_df = views["fct_ventas_detalle"]
    corrupted_df = fact_df.filter("id_detalle <> 1").union(
        fact_df.filter("id_detalle = 3").withColumn("id_cliente", lit(None))
    )
    results_df = integrity.reconcile_sale_fact(corrupted_df, sources)
    assert collect_sorted_rows(results_df.filter("NOT passed").drop("passed")) == [
        ("distinct_ids", 5, 4),
        ("duplicate_ids", 0, 1),
        ("extra_rows", 0, 1),
        ("header_mismatch", 0, 1),
        ("missing_cliente", 0, 3),
        ("missing_header", 0, 1),
        ("missing_producto", 0, 1),
        ("missing_rows", 0, 1),
        ("missing_sucursal", 0, 2),
    ]
    with pytest.raises(
        DataQualityError,
        match=r"(?s)9 failed.*distinct_ids, expected=5.00, actual=4.00",
    ):
        integrity.reconcile_sale_fact(corrupted_df, sources, strict=True)


def test_profile_distinguishes_rounding_modes_and_expiry_reference_dates(spark):
    half_cent_lines = [
        (n, 1, 1, 1, Decimal("0.25"), Decimal("0.5"), Decimal("0.13")) for n in (4, 5)
    ]
    later_snapshot = [("2021-02-28", "1", "1", "9.0001", "1", "9", "L1", "2021-02-28")]
    promotions = [("2", "Touching", "2021-01-31", "2021-02-05", "1", "")]
    promotions += [("3", "Adjoining", "2021-02-06", "2021-02-07", "1", "")]
    sources = create_retail_sources(
        spark,
        venta_detalle=half_cent_lines,
        inventario_bodega=later_snapshot,
        promociones=promotions,
    )
    catalog = Catalog(
        {SOURCES[name].raw_name: df for name, df in sources.items()}, models.STAGING
    )
    profile_df = profile.source_profile(
        catalog[models.LINES], catalog[models.INVENTORY], catalog["stg_csv_promociones"]
    )
    assert collect_sorted_rows(profile_df) == [
        ("expired_at_last_snapshot", 4, 2),
        ("expired_at_own_snapshot", 4, 1),
        ("promotion_overlaps", 3, 1),
        ("stock_above_maximum", 4, 1),
        ("subtotal_half_even", 5, 5),
        ("subtotal_half_up", 5, 3),
    ]
