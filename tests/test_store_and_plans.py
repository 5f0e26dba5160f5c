from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from starwright.errors import (
    ConcurrentWriteError,
    MissingOutputError,
    SourceError,
    StarwrightError,
)
from starwright.plans.audit import MAX_ERROR_DETAIL, AuditLog, RunPhase
from starwright.plans.concurrency import run_concurrently
from starwright.plans.models import Catalog, Model
from starwright.plans.stages import Stage, run_stages
from starwright.sources.files import Folder
from starwright.sources.layouts import cluster_by_range
from starwright.sources.scratch import materialize, get_checkpoint_dir, temporary_table
from starwright.sources.store import Store
from tests.helpers import create_df, collect_single_row, collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def publish(store, **tables):
    draft = store.draft()
    for name, df in tables.items():
        draft.replace(name, df)
    return draft.publish()


def test_draft_is_not_visible_until_published(spark, store):
    first_version = publish(store, a=spark.range(1), b=spark.range(2))
    draft = store.draft()
    draft.replace("a", spark.range(10))
    draft.append("b", spark.range(3))
    assert [df.count() for df in store.current().values()] == [1, 2]
    draft.publish(note="second")
    assert [df.count() for df in store.current().values()] == [10, 5]
    assert store.current().properties == {"note": "second"}
    assert store.version(first_version.number)["a"].count() == 1


def test_publishing_stale_draft_raises_concurrent_write_error(spark, store):
    stale_draft = store.draft()
    publish(store, a=spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_draft.publish()
    assert list(store.current()) == ["a"]


def test_appending_mismatched_schema_and_reading_missing_table_raise(spark, store):
    publish(store, a=spark.range(1))
    with pytest.raises(SourceError):
        store.draft().append("a", spark.range(1).toDF("other"))
    with pytest.raises(MissingOutputError):
        store.current()["b"]


def test_reading_date_partitioned_table_requires_date_range(spark, store):
    draft = store.draft()
    for batch in (1, 2):
        draft.append(
            "t",
            create_df(
                spark, "d date, n int", [(date(2022, 1, d), batch) for d in (1, 2, 3)]
            ),
            day_column="d",
        )
    version = draft.publish()
    second_day_df = version.read_days("t", date(2022, 1, 2), date(2022, 1, 2))
    assert collect_sorted_rows(second_day_df) == [
        (date(2022, 1, 2), 1),
        (date(2022, 1, 2), 2),
    ]
    assert all("d=2022-01-02" in file for file in second_day_df.inputFiles())
    assert version.read_days("t", date(2030, 1, 1), date(2030, 2, 1)).count() == 0
    with pytest.raises(ValueError, match="date range"):
        version["t"]
    with pytest.raises(ValueError, match="first and a last"):
        version.read_days("t", None, None)


@pytest.mark.parametrize(
    ("inputs", "detail"), [(1, "id"), (64, "0")], ids=["one_input", "identical_rows"]
)
def test_clustering_splits_hot_key_across_partitions(spark, inputs, detail):
    skewed_df = spark.range(0, 8_000, numPartitions=inputs).selectExpr(
        "IF(id < 4000, -1, id) AS key", f"{detail} AS detail"
    )
    partition_sizes = [
        size
        for _, size in cluster_by_range(skewed_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 2 * 8_000 / len(partition_sizes)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_table_cleans_up_only_its_own_files(spark):
    materialized_df = materialize(spark.range(2))
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    tables_before = checkpoint_dir.names("table-*")
    with temporary_table(spark.range(3)) as temp_df:
        assert temp_df.count() == 3
    assert (
        checkpoint_dir.names("table-*") == tables_before
        and materialized_df.count() == 2
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(StarwrightError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_stages_resume_after_failure_and_rerun_only_when_forced(spark, store):
    completed_stages, failing_stages = [], {"b"}

    def make_stage(name):
        def build(draft):
            draft.replace(name, spark.range(1))
            if name in failing_stages:
                raise RuntimeError("stopped")
            completed_stages.append(name)

        return Stage(name, (name,), build)

    stages = [make_stage("a"), make_stage("b")]
    with pytest.raises(RuntimeError):
        run_stages(store, stages)
    failing_stages.clear()
    run_stages(store, stages)
    run_stages(store, stages)
    run_stages(store, stages, only="b", force=True)
    assert completed_stages == ["a", "b", "b"]
    with pytest.raises(ValueError, match="choose from a, b"):
        run_stages(store, stages, only="c")


def test_stage_adds_missing_outputs_and_preserves_existing_ones(spark, store):
    publish(store, a=spark.range(1))

    def build(draft):
        for name in "ab":
            draft.replace(name, spark.range(5))

    concurrent_stages = [
        Stage("both", ("a", "b"), build),
        Stage("c", ("c",), lambda draft: draft.replace("c", draft["a"])),
    ]
    assert {
        name: df.count() for name, df in run_stages(store, [concurrent_stages]).items()
    } == {"a": 1, "b": 5, "c": 1}


def test_catalog_materializes_models_in_dependency_order_and_skips_views(spark, store):
    def make_doubling_model(name, source, materialized):
        return Model(
            name,
            (source,),
            lambda df: df.selectExpr("2 * id AS id"),
            ("id",),
            materialized,
        )

    models = [
        make_doubling_model("m1", "raw", True),
        make_doubling_model("m2", "m1", False),
        make_doubling_model("m3", "m2", True),
        make_doubling_model("m4", "absent", True),
    ]
    catalog = Catalog({"raw": spark.range(1, 2)}, models)
    draft = store.draft()
    catalog.store(draft)
    catalog.register_views()
    assert (list(draft), list(catalog)) == (["m1", "m3"], ["raw", "m1", "m2", "m3"])
    assert collect_sorted_rows(spark.sql("SELECT id FROM m3")) == [(8,)]


def test_concurrent_step_failure_does_not_cancel_other_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_audit_log_records_run_start_success_and_failure(spark, tmp_path):
    log = AuditLog(spark, tmp_path / "audit")
    assert log.runs().isEmpty() and log.last_success() is None
    with log.run("first") as run:
        assert collect_sorted_rows(log.runs(), "run_id", "state") == [(1, "INICIADO")]
        run.loaded = 3
    with pytest.raises(ValueError), log.run("second") as run:
        run.phase = RunPhase.LOAD
        raise ValueError("x" * 5000)
    assert collect_sorted_rows(log.runs(), "run_id", "state", "phase", "loaded") == [
        (1, "EXITOSO", None, 3),
        (2, "ERROR", "CARGA", 0),
    ]
    error = collect_single_row(log.errors())
    assert (error["error_type"], len(error["detail"]), log.last_success()) == (
        "ValueError",
        MAX_ERROR_DETAIL,
        1,
    )
    assert log.runs().filter("finished_at >= started_at").count() == 2


def test_replacing_output_invalidates_downstream_outputs(spark, store):
    def make_derived_stage(name, source):
        return Stage(name, (name,), lambda draft: draft.replace(name, draft[source]))

    def make_root_stage(name, row_count):
        return Stage(
            name, (name,), lambda draft: draft.replace(name, spark.range(row_count))
        )

    run_stages(
        store,
        [
            make_root_stage("model", 1),
            make_root_stage("unrelated", 1),
            make_derived_stage("scores", "model"),
        ],
    )
    run_stages(store, [make_derived_stage("of_another_job", "scores")])
    stages = [
        make_root_stage("model", 2),
        make_root_stage("unrelated", 2),
        make_derived_stage("scores", "model"),
    ]
    assert set(run_stages(store, stages, only="model", force=True)) == {
        "model",
        "unrelated",
    }
    row_counts = {name: df.count() for name, df in run_stages(store, stages).items()}
    assert row_counts == {"model": 2, "unrelated": 1, "scores": 2}


def test_store_supports_special_column_names(spark, store):
    assert collect_sorted_rows(
        publish(store, a=create_df(spark, "`x.y` int, write string", [(1, "own")]))["a"]
    ) == [(1, "own")]
