"""Audited, incremental, atomic loading of flight batches into the star schema."""

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from starwright.errors import DataQualityError, MissingOutputError, SourceError
from starwright.flights.conform import RAW_COLUMNS, RAW_SCHEMA, standardize_fields
from starwright.flights.star import (
    MONTH_PARTITION_COLUMN,
    Star,
    extend_dimensions,
    seed_dimensions,
)
from starwright.flights.times import RESOLUTION_COLUMNS
from starwright.flights.transform import (
    FACT_COLUMNS,
    IS_VALID,
    quarantine,
    require_no_rejects,
    transform,
)
from starwright.functions.columns import alias_columns
from starwright.operators.dedup import keep_first
from starwright.operators.joins import prefilter_by_keys
from starwright.operators.sizing import repartition_small_scan
from starwright.plans.audit import AuditLog, RunPhase, Run
from starwright.plans.concurrency import run_concurrently
from starwright.sources.scratch import temporary_table
from starwright.sources.store import Draft, Store
from starwright.sources.tables import Source, read_delivery, require_columns

_IS_NEW = f"{IS_VALID} AND is_stored IS NULL"
_LOAD_METRICS = {
    "rejected": f"count_if(NOT {IS_VALID})",
    "existing": "sum(IF(is_stored, copies, 0))",
    "inserted": f"count_if({_IS_NEW})",
    "repeated": f"sum(IF({_IS_NEW}, copies - 1, 0))",
}


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one load: ``extracted = rejected + existing + inserted + repeated``.

    ``existing`` counts rows whose record ID was already in the fact table. ``repeated`` counts duplicates of an earlier
    row in the same batch.
    """

    run_id: int
    extracted: int
    rejected: int
    existing: int
    inserted: int
    repeated: int


class FlightWarehouse:
    """A warehouse directory with the versioned star schema and per-run ``audit``, ``staging`` and ``quarantine`` data.

    Per-run data is written as the run progresses and retained on failure. The star schema changes only in the final step.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = Store(spark, root)
        self.audit = AuditLog(spark, self.store.root.child("audit"))

    def star(self) -> Star:
        """Return the currently published version of the star schema."""
        return Star(self.store.current())

    def loaded_star(self) -> Star:
        """Like ``star``, but raise if no load was published, so a mistyped path does not produce an empty report."""
        star = self.star()
        if not star.version:
            raise MissingOutputError(
                f"no load has been published in {self.store.root.path}"
            )
        return star

    def staging(self, run_id: int) -> DataFrame:
        """Read the raw rows staged by a run."""
        return self._read_runs("staging", RAW_SCHEMA, [run_id])

    def quarantined(self, run_id: int | None = None) -> DataFrame:
        """Read the rejected rows and their ``broken_rules`` for one run, or for all published runs by default."""
        run_ids = (
            self.store.current().properties.get("runs", [])
            if run_id is None
            else [run_id]
        )
        return self._read_runs(
            "quarantine", f"{RAW_SCHEMA}, broken_rules array<string>", run_ids
        )

    def load(
        self,
        source: Source,
        airlines_df: DataFrame,
        *,
        strict: bool = False,
        properties: Mapping[str, Any] | None = None,
    ) -> LoadReport:
        """Insert a batch's new facts and dimension members into the star schema.

        Invalid rows are quarantined and, if ``strict``, fail the run. Failures are recorded in the audit log and
        re-raised, and the load is safe to retry. ``properties`` are published atomically with the data.
        """
        with self.audit.run(
            source if isinstance(source, str) else "DataFrame"
        ) as run, ExitStack() as stack:
            staged_df = self.extract(run, source)

            run.phase = RunPhase.TRANSFORM
            draft = self.store.draft()
            classified_df = stack.enter_context(
                temporary_table(
                    _classify_staged_rows(staged_df, airlines_df, Star(draft))
                )
            )
            report = self._account_for(run, classified_df, strict)

            run.phase = RunPhase.LOAD
            seed_dimensions(draft)
            if report.inserted:
                new_facts_df = classified_df.filter(_IS_NEW).selectExpr(*FACT_COLUMNS)
                extend_dimensions(draft, new_facts_df, run.run_id)
                self.write_facts(draft, new_facts_df, run.run_id)
            draft.publish(
                runs=[*draft.properties.get("runs", []), run.run_id],
                **(properties or {}),
            )
            run.loaded = report.inserted
        return report

    def extract(self, run: Run, source: Source) -> DataFrame:
        """Copy the source to staging in a single read and verify the row count. Later steps read the staged copy."""
        raw_df = read_delivery(self.spark, source, RAW_COLUMNS)
        require_columns(
            "the flight source", raw_df.schema, StructType.fromDDL(RAW_SCHEMA)
        )
        observation = Observation()
        observed_df = repartition_small_scan(raw_df).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.parquet(self._run_folder("staging", run.run_id))
        run.extracted = observation.get["rows"]
        if not run.extracted:
            raise SourceError("the flight source has no records")
        staged_df = self.staging(run.run_id)
        if (staged_count := staged_df.count()) != run.extracted:
            raise DataQualityError(
                f"staging holds {staged_count} of {run.extracted} extracted rows"
            )
        return staged_df

    def write_facts(self, draft: Draft, new_facts_df: DataFrame, run_id: int) -> None:
        """Append facts to a draft that already has their dimension members. Large month partitions span several files."""
        rebalanced_df = (
            Star(draft)
            .keyed_facts(new_facts_df, run_id)
            .hint("rebalance", MONTH_PARTITION_COLUMN)
        )
        draft.append(
            "fact_flight", rebalanced_df, partition_column=MONTH_PARTITION_COLUMN
        )

    def _account_for(
        self, run: Run, classified_df: DataFrame, strict: bool
    ) -> LoadReport:
        """Quarantine invalid rows and compute the load metrics."""
        metrics, rejected_df = run_concurrently(
            self.spark,
            classified_df.agg(*alias_columns(_LOAD_METRICS)).first,
            lambda: quarantine(
                classified_df, self._run_folder("quarantine", run.run_id)
            ),
        )
        run.rejected = metrics.rejected
        if strict:
            require_no_rejects(rejected_df)
        run.transformed = run.extracted - run.rejected
        return LoadReport(run.run_id, run.extracted, **metrics.asDict())

    def _run_folder(self, table: str, run_id: int) -> str:
        return self.store.root.child(f"{table}/run_id={run_id}")

    def _read_runs(self, table: str, schema: str, run_ids: list[int]) -> DataFrame:
        existing_partitions = set(self.store.root.names(f"{table}/run_id=*"))
        paths = [
            self._run_folder(table, run_id)
            for run_id in run_ids
            if f"run_id={run_id}" in existing_partitions
        ]
        reader = self.spark.read.schema(f"{schema}, run_id int").option(
            "basePath", self.store.root.child(table)
        )
        return reader.parquet(*paths)


def _classify_staged_rows(
    staged_df: DataFrame, airlines_df: DataFrame, star: Star
) -> DataFrame:
    """Return all invalid rows and the first valid row per record ID, with a ``copies`` count and ``is_stored`` flag.

    Valid and invalid rows share one DataFrame so the transform runs only once. Each invalid row has a unique dedup key.
    """
    transformed_df = transform(staged_df, airlines_df).drop(*RESOLUTION_COLUMNS)
    dedup_keys = {
        "is_valid": IS_VALID,
        "number": f"IF({IS_VALID}, record_id, file_pos)",
    }
    keyed_df = transformed_df.select("*", *alias_columns(dedup_keys))
    existing_ids_df = prefilter_by_keys(
        star.facts("record_id"), standardize_fields(staged_df), ["record_id"]
    )
    existing_keys_df = existing_ids_df.selectExpr(
        "true AS is_valid", "record_id AS number", "true AS is_stored"
    )
    deduplicated_df = keep_first(
        keyed_df, list(dedup_keys), "file_pos", {"copies": "count(*)"}
    )
    return deduplicated_df.join(existing_keys_df, list(dedup_keys), "left").drop(
        *dedup_keys
    )
