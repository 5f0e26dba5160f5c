import hashlib

import pytest
from pyspark.sql.functions import current_timestamp, expr, get_json_object, lit

from starwright.errors import DataQualityError, MissingOutputError, SourceError
from starwright.operators.checks import find_violations, prescreen_checks
from starwright.retail import integrity, raw
from starwright.retail.suites import model_checks
from starwright.retail.tables import SOURCES
from starwright.retail.warehouse import GATED_MODELS, RetailWarehouse
from tests.helpers import collect_sorted_rows
from tests.samples import RETAIL_ROWS, create_retail_sources, create_retail_table


@pytest.fixture
def layer(spark, tmp_path):
    return raw.RawLayer(spark, tmp_path / "raw")


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = RetailWarehouse(spark, tmp_path_factory.mktemp("retail"))
    return warehouse, warehouse.run(create_retail_sources(spark), strict=True)


def extract_sources(spark, **extra_rows):
    sources = create_retail_sources(spark, **extra_rows)
    return raw.extract(
        spark, {name: sources[name] for name in ("sucursal", "metas_ventas")}
    )


def test_run_loads_all_sources_through_every_layer(spark, built):
    warehouse, summary = built
    expected = sorted(
        (name, len(rows), len(rows), 0) for name, rows in RETAIL_ROWS.items()
    )
    assert (
        collect_sorted_rows(
            summary, "source", "raw_rows", "staged_rows", "failed_tests"
        )
        == expected
    )
    warehouse.tables().register_views()
    lineage_df = spark.sql(
        "SELECT DISTINCT _etl_load_id, _etl_source_table FROM fct_ventas_detalle"
    )
    assert collect_sorted_rows(lineage_df) == [
        (warehouse.raw.tables().properties["load_id"], "venta_detalle")
    ]
    assert collect_sorted_rows(
        spark.sql("SELECT plazo_dias, _etl_row_number FROM stg_csv_proveedores_precios")
    ) == [(30, 2)]
    assert warehouse.audit.last_success() == 1


def test_valid_sources_pass_all_model_checks(built):
    suite = built[0].check_models({"venta": 3})
    assert collect_sorted_rows(suite.violations) == []
    assert suite.passed() and suite.results.count() > 200


def test_model_checks_detect_drift_from_inputs(built):
    tables = dict(built[0].tables())
    overrides = {
        "int_inventario_snapshot": ("dias_para_vencer", 3),
        "int_ventas_mensuales_sucursal": ("sale_count", 9),
    }
    overrides |= {
        "int_devoluciones_enriquecida": ("canal", "Other"),
        "dim_cliente": ("id_cliente", 1),
    }
    for name, (column, value) in overrides.items():
        tables[name] = tables[name].withColumn(
            column, lit(value).cast(tables[name].schema[column].dataType)
        )
    check_types = {"derivation", "recomputed", "agrees_with", "keeps", "joins_once"}
    checks = [
        check for check in model_checks(SOURCES) if check.test_name in check_types
    ]
    violations = find_violations(tables, prescreen_checks(tables, checks))
    assert {
        check_type for (check_type,) in collect_sorted_rows(violations, "test_name")
    } == check_types


def test_model_checks_have_no_duplicates():
    check_keys = [
        (check.source, check.test_name, check.subject)
        for check in model_checks(SOURCES)
    ]
    assert len(check_keys) == len(set(check_keys))


def test_precheck_rejects_invalid_sources_before_writing(spark, tmp_path):
    warehouse = RetailWarehouse(spark, tmp_path)
    sources = create_retail_sources(spark)
    with pytest.raises(SourceError, match="missing sources: venta$"):
        warehouse.run({name: df for name, df in sources.items() if name != "venta"})
    with pytest.raises(SourceError, match="fecha:date"):
        warehouse.run(
            sources | {"venta": sources["venta"].withColumn("fecha", lit("today"))}
        )
    assert not list(tmp_path.iterdir())


def test_models_are_not_published_when_reconciliation_fails(
    spark, tmp_path, monkeypatch
):
    warehouse = RetailWarehouse(spark, tmp_path)

    def write_corrupted_table(draft, table, df):
        draft.replace(table.raw_name, df.replace("Centro", "Sur"))

    monkeypatch.setattr(warehouse.raw, "write_table", write_corrupted_table)
    with pytest.raises(
        DataQualityError, match="(?s)reconciliation: 1 failed.*oltp_sucursal"
    ):
        warehouse.run(create_retail_sources(spark))
    assert warehouse.audit.last_success() is None
    with pytest.raises(MissingOutputError):
        warehouse.tables()


def test_reload_changes_load_id_and_preserves_fingerprints_of_unchanged_sources(
    spark, layer, caplog
):
    layer.refresh(extract_sources(spark), expected_rows={"sucursal": 6})
    assert "sucursal has 2 rows, not the expected 6" in caplog.text
    first_load = layer.tables()
    layer.refresh(extract_sources(spark, sucursal=[(3, "Sur", "C", "D")]))
    assert layer.tables().properties["load_id"] != first_load.properties["load_id"]
    assert collect_sorted_rows(
        raw.compare_loads(first_load, layer.tables()), "source", "identical"
    ) == [
        ("metas_ventas", True),
        ("sucursal", False),
    ]


def test_failed_refresh_preserves_published_version(spark, layer, monkeypatch):
    sources_with_duplicates = extract_sources(
        spark, metas_ventas=[("2021-01", "1", None, None)]
    )
    assert collect_sorted_rows(
        layer.refresh(sources_with_duplicates), "repeated_keys", "last_row_number"
    ) == [(0, None), (1, 4)]
    with pytest.raises(DataQualityError, match="metas_ventas repeats"):
        layer.refresh(sources_with_duplicates, strict=True)

    def write_first_branch_only(draft, table, df):
        draft.replace(table.raw_name, df.filter("id_sucursal = 1"))

    monkeypatch.setattr(layer, "write_table", write_first_branch_only)
    with pytest.raises(DataQualityError, match="holds 1 of 2 rows"):
        layer.refresh(sources_with_duplicates)
    assert layer.tables().number == 1


def test_extra_target_columns_must_be_nullable(spark, layer):
    layer.refresh(extract_sources(spark))
    original_df = layer.tables()["oltp_sucursal"]

    def refresh_with_target(target_df):
        draft = layer.store.draft()
        draft.replace("oltp_sucursal", target_df)
        draft.publish()
        layer.refresh(extract_sources(spark))

    refresh_with_target(original_df.withColumn("note", expr("string(NULL)")))
    assert layer.tables()["oltp_sucursal"].columns[-1] == "note"
    with pytest.raises(SourceError, match="cannot be left null: note"):
        refresh_with_target(original_df.withColumn("note", lit("required")))
    with pytest.raises(SourceError, match="starts with the columns"):
        refresh_with_target(original_df.select(*reversed(original_df.columns)))


def test_csv_ingestion_records_file_name_row_number_and_hash(layer, tmp_path):
    header = ",".join(SOURCES["devoluciones"].columns)
    files = {
        "a.csv": f'{header}\r\n1,,,,,"two\r\nlines"\r\n1 ,,,,,\r\n1,,,,,\r\n',
        "b.csv": f"{header}\n1,,,,,NULL\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    with pytest.raises(DataQualityError, match="row 4 of a.csv"):
        raw.ingest_csv(layer, "devoluciones", str(tmp_path / "in"), strict=True)
    assert not layer.tables()
    records = raw.ingest_csv(layer, "devoluciones", str(tmp_path / "in"))
    assert collect_sorted_rows(
        records, "source_name", "source_row", "motivo", "repeated_key"
    ) == [
        ("a.csv", 2, "two\r\nlines", False),
        ("a.csv", 3, "", False),
        ("a.csv", 4, "", True),
        ("b.csv", 2, "NULL", False),
    ]
    file_hashes_df = layer.tables()["csv_devoluciones"].select(
        "_etl_source_name", "_etl_source_sha256"
    )
    assert dict(file_hashes_df.collect()) == {
        name: hashlib.sha256(text.encode()).hexdigest() for name, text in files.items()
    }


def test_refresh_drops_omitted_sources_but_replace_tables_keeps_them(spark, layer):
    sources = create_retail_sources(spark)
    layer.refresh(
        raw.extract(spark, {name: sources[name] for name in ("marca", "sucursal")})
    )
    layer.refresh(extract_sources(spark))
    assert set(layer.tables()) == {"oltp_sucursal", "csv_metas_ventas", raw.LOAD_REPORT}
    layer.replace_tables(raw.extract(spark, {"marca": sources["marca"]}))
    assert set(layer.tables()) == {
        "oltp_marca",
        "oltp_sucursal",
        "csv_metas_ventas",
        raw.LOAD_REPORT,
    }


def test_drift_counts_added_removed_and_changed_rows(spark, layer):
    layer.refresh(extract_sources(spark))
    branches_df = create_retail_table(
        spark,
        "sucursal",
        [(1, "Centro", "C", None), (3, "Sur", "C", "D"), (3, "Sur", "C", "D")],
    )
    live_sources = {
        "sucursal": branches_df,
        "metas_ventas": create_retail_sources(spark)["metas_ventas"],
    }
    assert collect_sorted_rows(
        raw.detect_source_drift(layer.tables(), live_sources)
    ) == [("metas_ventas", 2, 2, 0, 0), ("sucursal", 2, 2, 3, 2)]


def test_failed_model_checks_block_publishing_but_failed_source_checks_do_not(
    spark, tmp_path
):
    warehouse = RetailWarehouse(spark, tmp_path)
    orphan_lot_sources = create_retail_sources(
        spark, inventario_bodega=[("2021-01-31", "1", "99", "5", "1", "9", "L1", None)]
    )
    invalid_sales_target_sources = create_retail_sources(
        spark, metas_ventas=[("2021-13", "1", "1", "1"), ("2021-03", "99", "1", "1")]
    )
    # Simulate a live database by returning different values on every read.
    invalid_sales_target_sources["marca"] = invalid_sales_target_sources[
        "marca"
    ].withColumn("nombre", current_timestamp().cast("string"))

    def get_inventory_report(run_id):
        report = warehouse.release_report(run_id)
        assert report.count() == len(GATED_MODELS) == 9
        return collect_sorted_rows(
            report.filter("model = 'int_inventario_snapshot'").drop("model")
        )

    with pytest.raises(
        DataQualityError,
        match="(?s)model tests: 3 failed.*nombre_producto.*sku.*id_producto",
    ):
        warehouse.run(orphan_lot_sources, gated=True)
    assert get_inventory_report(1) == [(4, 3, "withheld", None, None)]
    warehouse.run(invalid_sales_target_sources, gated=True)
    assert get_inventory_report(2) == [(3, 0, "published", 3, 2)]
    with pytest.raises(DataQualityError):
        warehouse.run(orphan_lot_sources, strict=True)
    assert get_inventory_report(3) == [(4, 3, "withheld", 3, 2)]
    assert warehouse.audit.last_success() == 2
    violations = warehouse.suite_store("models", 1).current()["violations"]
    violation_counts = violations.groupBy(
        "source", get_json_object("row", "$.id_producto")
    ).count()
    assert collect_sorted_rows(violation_counts) == [
        ("int_inventario_snapshot", "99", 3),
        ("stg_csv_inventario_bodega", "99", 1),
    ]


def test_count_comparison_detects_missing_and_duplicate_keys(built):
    tables = dict(built[0].tables())
    tables["dim_cliente"] = tables["dim_cliente"].withColumn("id_cliente", lit(1))
    tables["fct_ventas_detalle"] = tables["fct_ventas_detalle"].filter("id_detalle > 1")
    assert collect_sorted_rows(
        integrity.models_vs_sources(tables).filter("NOT agree")
    ) == [
        ("dim_cliente", 2, 1, 2, 2, False),
        ("fct_ventas_detalle", 2, 2, 3, 3, False),
    ]
