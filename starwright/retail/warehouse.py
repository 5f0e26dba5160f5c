"""End-to-end retail warehouse pipeline: precheck, raw load, models, data tests and reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starwright.errors import MissingOutputError, SourceError
from starwright.functions.text import map_codes
from starwright.operators.checks import Tables, require_passed
from starwright.operators.compare import row_counts
from starwright.plans.audit import AuditLog, RunPhase, RunState
from starwright.plans.concurrency import map_concurrently, run_concurrently
from starwright.plans.data_tests import SuiteResult, run_suite
from starwright.plans.models import Catalog
from starwright.retail.models import (
    INTERMEDIATE,
    MARTS,
    MODELS,
    ROW_LEVEL_MODELS,
    STAGING,
)
from starwright.retail.raw import LOAD_REPORT, Extraction, RawLayer, extract
from starwright.retail.staging import get_parsed_rows, require_no_rejected_rows
from starwright.retail.suites import key_checks, model_checks, reconciliation_checks
from starwright.retail.tables import REQUIRED, SOURCES
from starwright.sources.files import Folder
from starwright.sources.scratch import materialize, get_checkpoint_dir
from starwright.sources.store import Draft, Store
from starwright.sources.tables import Source

RUN_SUMMARY = "run_summary"
# Row count and failed test count for each gated model, stored with the run's model test results.
BUILT_MODELS = "built_models"
GATED_MODELS = [model.name for model in INTERMEDIATE + MARTS]


def find_sources(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Return the path of each declared source found in ``source_dir`` as ``<name>.parquet`` or ``<name>.csv``."""
    folder = Folder(spark, source_dir)
    file_names = {name: folder.last_name(f"{name}.{{csv,parquet}}") for name in SOURCES}
    return {
        name: folder.child(file_name)
        for name, file_name in file_names.items()
        if file_name
    }


def _list_loaded_sources(raw_tables: Tables) -> list[str]:
    return [name for name, table in SOURCES.items() if table.raw_name in raw_tables]


def stage_files(store: Store, raw_tables: Tables, *, strict: bool = False) -> Catalog:
    """Publish the typed and rejected rows of the raw file tables. If ``strict``, raise on any rejected row instead."""
    draft = store.draft()
    staging = Catalog(raw_tables, STAGING)
    staging.store(draft)
    if strict:
        require_no_rejected_rows(staging)
    draft.publish()
    return staging


def check_keys(store: Store, raw_tables: Tables) -> SuiteResult:
    """Run the source key checks. Files are parsed but not yet deduplicated, so key violations are still detected."""

    def get_typed_table(source: str) -> DataFrame:
        table = SOURCES[source]
        return (
            materialize(get_parsed_rows(table, raw_tables[table.raw_name]))
            if table.is_file
            else raw_tables[table.raw_name]
        )

    typed_tables = map_concurrently(
        store.spark, _list_loaded_sources(raw_tables), get_typed_table
    )
    return run_suite(
        store,
        {**raw_tables, **typed_tables},
        key_checks({source: source for source in typed_tables}),
    )


class RetailWarehouse:
    """A warehouse directory containing ``raw``, ``models``, ``tests`` and ``audit``.

    Published models record the raw version they were built from, so readers see a consistent snapshot even when the
    models for a newer raw load have not been published yet.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.raw = RawLayer(spark, f"{self.root}/raw")
        self.audit = AuditLog(spark, f"{self.root}/audit")
        self._models = Store(spark, f"{self.root}/models")

    def tables(self) -> Catalog:
        """Return a catalog of the published models and the raw tables they were built from."""
        models = self._models.current()
        if not models:
            raise MissingOutputError(f"no models have been published in {self.root}")
        return Catalog(
            {**self.raw.store.version(models.properties["raw_version"]), **models},
            MODELS,
        )

    def suite_store(self, suite: str, run_id: int | None = None) -> Store:
        """Return the store for a run's ``keys``, ``models`` or ``reconciliation`` test results.

        Results are kept even if the run publishes no models. Without ``run_id``, return the store for on-demand tests.
        """
        return Store(
            self.spark,
            f"{self.root}/tests/{suite}/{'on_demand' if run_id is None else f'run_{run_id}'}",
        )

    def build_models(self) -> Catalog:
        """Build and publish all models from the current raw layer, without testing them."""
        draft, catalog = self._draft_models()
        draft.publish()
        return catalog

    def check_models(
        self, expected_rows: Mapping[str, int] | None = None
    ) -> SuiteResult:
        """Run the full model test suite on the published models."""
        tables = self.tables()
        return run_suite(
            self.suite_store("models"),
            tables,
            model_checks(_list_loaded_sources(tables), expected_rows),
        )

    def run(
        self,
        sources: Mapping[str, Source],
        *,
        expected_rows: Mapping[str, int] | None = None,
        gated: bool = False,
        strict: bool = False,
    ) -> DataFrame:
        """Rebuild the warehouse from a single extraction and return ``RUN_SUMMARY``: row counts by source and layer.

        The new models are tested and reconciled, then published atomically. By default, rejected rows and failed key
        or model tests are only reported. With ``gated``, a failed test on an intermediate or mart model blocks
        publishing of all models. With ``strict``, any rejected row or failed test does. A failed run is safe to retry.
        """
        extraction = self.precheck(sources)
        with self.audit.run(extraction.load_id) as run:
            extraction = extraction.pinned(self.spark)
            load_report_df = self.raw.refresh(
                extraction, expected_rows=expected_rows, strict=strict
            )
            (run.extracted,) = load_report_df.agg(F.sum("source_rows")).first()

            run.phase = RunPhase.TRANSFORM
            draft, catalog = self._draft_models()
            key_tests, model_tests = run_concurrently(
                self.spark,
                lambda: check_keys(
                    self.suite_store("keys", run.run_id), self.raw.tables()
                ),
                lambda: self._test_new_models(catalog, run.run_id),
            )
            if strict:
                require_no_rejected_rows(catalog)
                require_passed(key_tests.results, "key tests")
                require_passed(model_tests.results, "model tests")
            elif gated:
                require_passed(
                    model_tests.results.filter(col("source").isin(GATED_MODELS)),
                    "model tests",
                )

            run.phase = RunPhase.LOAD
            run_concurrently(
                self.spark,
                lambda: self.reconcile(extraction, catalog, run.run_id),
                lambda: draft.replace(
                    RUN_SUMMARY, _summarize_run(catalog, key_tests.results)
                ),
            )
            run.rejected, run.transformed = (
                draft[RUN_SUMMARY]
                .agg(F.sum("rejected_rows"), F.sum("staged_rows"))
                .first()
            )
            published = draft.publish(run_id=run.run_id)
            run.loaded = run.transformed
        return published[RUN_SUMMARY]

    def release_report(self, run_id: int) -> DataFrame:
        """Report each gated model's row count and failed test count for a run, and its currently published row count.

        ``outcome`` is published or withheld. ``visible_rows`` and ``visible_run`` are null while nothing is published.
        """
        succeeded = self.audit.state(run_id) == RunState.SUCCEEDED
        report_df = self.suite_store("models", run_id).current()[BUILT_MODELS]
        report_df = report_df.withColumn(
            "outcome", lit("published" if succeeded else "withheld")
        )
        if not (published := self._models.current()):
            return report_df.selectExpr(
                "*", "bigint(NULL) AS visible_rows", "int(NULL) AS visible_run"
            )
        joined_df = report_df.join(
            _count_gated_model_rows(self.tables(), "visible_rows"), "model"
        )
        return joined_df.withColumn(
            "visible_run", lit(published.properties["run_id"]).cast("int")
        )

    def precheck(self, sources: Mapping[str, Source]) -> Extraction:
        """Verify that a checkpoint directory is set and that each required source exists and matches its definition."""
        get_checkpoint_dir(self.spark)
        if missing := [name for name in REQUIRED if name not in sources]:
            raise SourceError(f"missing sources: {', '.join(missing)}")
        return extract(self.spark, sources)

    def reconcile(self, extraction: Extraction, catalog: Catalog, run_id: int) -> None:
        """Raise unless the raw tables match the sources and the fact models contain exactly the staged rows."""
        tables = {**extraction.tables, **catalog}
        suite = run_suite(
            self.suite_store("reconciliation", run_id),
            tables,
            reconciliation_checks(extraction.tables),
        )
        require_passed(suite.results, "reconciliation")

    def _test_new_models(self, catalog: Catalog, run_id: int) -> SuiteResult:
        store = self.suite_store("models", run_id)
        suite = run_suite(store, catalog, model_checks(_list_loaded_sources(catalog)))
        failure_counts_df = _count_failed_tests(suite.results).withColumnRenamed(
            "source", "model"
        )
        draft = store.draft()
        draft.replace(
            BUILT_MODELS,
            _count_gated_model_rows(catalog, "built_rows").join(
                failure_counts_df, "model"
            ),
        )
        draft.publish()
        return suite

    def _draft_models(self) -> tuple[Draft, Catalog]:
        raw_tables = self.raw.tables()
        if not raw_tables:
            raise MissingOutputError(f"no raw layer has been published in {self.root}")
        draft = self._models.draft()
        draft.unlist(RUN_SUMMARY)
        draft.properties.update(raw_version=raw_tables.number, run_id=None)
        catalog = Catalog(raw_tables, MODELS)
        catalog.store(draft)
        return draft, catalog


def _count_gated_model_rows(catalog: Catalog, count_column: str) -> DataFrame:
    return row_counts(
        {name: catalog[name] for name in GATED_MODELS}, "model", count_column
    )


def _count_failed_tests(results_df: DataFrame) -> DataFrame:
    return results_df.groupBy("source").agg(
        expr("count_if(NOT passed) AS failed_tests")
    )


def _summarize_run(catalog: Catalog, key_results_df: DataFrame) -> DataFrame:
    """Return one row per source with its row count in each layer and its number of failed key tests."""
    tables = [SOURCES[source] for source in _list_loaded_sources(catalog)]
    layers = {
        "rejected_rows": {
            table.name: catalog[table.refused_name] for table in tables if table.is_file
        },
        "staged_rows": {table.name: catalog[table.staged_name] for table in tables},
        "model_rows": {
            source: catalog[model] for source, model in ROW_LEVEL_MODELS.items()
        },
    }
    summary_df = catalog[LOAD_REPORT].selectExpr(
        "source", "source_rows", "loaded_rows AS raw_rows"
    )
    for count_column, layer_tables in layers.items():
        summary_df = summary_df.join(
            row_counts(layer_tables, "source", count_column), "source", "left"
        )
    model = map_codes("source", ROW_LEVEL_MODELS).alias("model")
    counts_df = summary_df.select(
        "source",
        "source_rows",
        "raw_rows",
        "rejected_rows",
        "staged_rows",
        model,
        "model_rows",
    )
    return counts_df.fillna({"rejected_rows": 0}).join(
        _count_failed_tests(key_results_df), "source"
    )
