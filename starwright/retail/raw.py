"""The raw layer: unmodified copies of every source with lineage columns added, replaced atomically."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from starwright.errors import DataQualityError, SourceError
from starwright.functions.columns import alias_columns
from starwright.operators.compare import fingerprint, key_counts, multiset_diff
from starwright.operators.dedup import later_copies
from starwright.operators.joins import with_labels, lookup_join, union_by_name
from starwright.operators.ordering import number_by_position
from starwright.plans.concurrency import map_concurrently, run_concurrently
from starwright.retail.tables import SOURCES, SourceTable
from starwright.sources.csv_files import FIRST_RECORD_ROW, read_csv
from starwright.sources.digests import compute_file_digests
from starwright.sources.literals import literal_table
from starwright.sources.scratch import materialize
from starwright.sources.store import Draft, Store, Version
from starwright.sources.tables import (
    Source,
    is_csv,
    read_delivery,
    read_parquet,
    require_columns,
    require_structure,
)

logger = logging.getLogger(__name__)

# Published with every refresh: one row per table, with its post-write counts.
LOAD_REPORT = "load_report"
_REPORT_SCHEMA = """source string, raw_table string, source_rows bigint, loaded_rows bigint, repeated_keys bigint,
                    last_row_number bigint, load_id string"""


@dataclass(frozen=True)
class TableLoad:
    """Load metrics for one table: the source row count and the counts measured after writing."""

    source: str
    raw_table: str
    source_rows: int
    loaded_rows: int
    repeated_keys: int
    last_row_number: int | None


@dataclass(frozen=True)
class Extraction:
    """Schema-validated source DataFrames by name, with the load id and extraction time used for lineage."""

    tables: Mapping[str, DataFrame]
    load_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    extracted_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def pinned(self, spark: SparkSession) -> "Extraction":
        """Return a copy with live sources, such as database tables, materialized so that reads are repeatable.

        File-based sources need no materialization, because Spark reuses its initial file listing.
        """

        def materialize_if_live(name: str) -> DataFrame:
            return (
                self.tables[name]
                if self.tables[name].inputFiles()
                else materialize(self.tables[name])
            )

        return replace(
            self, tables=map_concurrently(spark, self.tables, materialize_if_live)
        )


def extract(spark: SparkSession, sources: Mapping[str, Source]) -> Extraction:
    """Read the declared columns of every source, raising if a column is missing or has the wrong type."""
    if unknown := sources.keys() - SOURCES.keys():
        raise SourceError(f"undeclared sources: {', '.join(sorted(unknown))}")
    return Extraction(
        map_concurrently(
            spark,
            sources,
            lambda name: _read_source(spark, SOURCES[name], sources[name]),
        )
    )


def _read_source(spark: SparkSession, table: SourceTable, source: Source) -> DataFrame:
    if table.is_file and isinstance(source, str) and is_csv(spark, source):
        records = read_csv(spark, source, table.columns)
        return lookup_join(
            records,
            materialize(compute_file_digests(spark, source)),
            ["source_path"],
            row_key=["file_pos"],
        )
    df = read_parquet(spark, source) if isinstance(source, str) else source
    require_columns(table.name, df.schema, table.delivered_schema)
    return (
        read_delivery(spark, df, table.columns).fillna("")
        if table.is_file
        else df.select(*table.columns)
    )


def _with_lineage(
    extraction: Extraction, table: SourceTable, loaded_at: datetime
) -> DataFrame:
    """Append lineage columns. A file source supplied as a table has no bytes to hash, so its SHA-256 is null."""
    df = extraction.tables[table.name]
    lineage = {
        "_etl_load_id": lit(extraction.load_id),
        "_etl_loaded_at": lit(loaded_at),
    }
    if not table.is_file:
        lineage |= {
            "_etl_source_table": lit(table.name),
            "_etl_extracted_at": lit(extraction.extracted_at),
        }
        return df.withColumns(lineage)
    if "source_row" not in df.columns:
        df = number_by_position(df, "file_pos", "_number").selectExpr(
            "*",
            f"'{table.name}' AS source_name",
            "string(NULL) AS source_sha256",
            f"_number - 1 + {FIRST_RECORD_ROW} AS source_row",
        )
    lineage |= {
        "_etl_source_name": col("source_name"),
        "_etl_source_sha256": col("source_sha256"),
        "_etl_row_number": col("source_row"),
    }
    return df.withColumns(lineage).select(*table.columns, "file_pos", *lineage)


class RawLayer:
    """A raw layer stored in a directory. Loads are atomic: readers see all tables of a load or none of them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = Store(spark, root)

    def tables(self) -> Version:
        """Return the raw tables as of the last successful load. The version's properties include its ``load_id``."""
        return self.store.current()

    def refresh(
        self,
        extraction: Extraction,
        *,
        expected_rows: Mapping[str, int] | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Atomically replace the entire raw layer with the extracted sources and return the ``LOAD_REPORT``.

        Tables of other sources are removed from the new version, so all rows share one load id. Each database table
        is read exactly once and counted during the write. A count that differs from ``expected_rows`` only logs a
        warning. If ``strict``, a duplicate natural key fails the load.
        """
        draft = self.store.draft()
        for omitted in SOURCES.keys() - extraction.tables.keys():
            draft.unlist(SOURCES[omitted].raw_name)
        return self._load(draft, extraction, expected_rows or {}, strict)

    def replace_tables(self, extraction: Extraction) -> DataFrame:
        """Like ``refresh``, but replace only the extracted tables and leave the others unchanged."""
        return self._load(self.store.draft(), extraction, {}, strict=False)

    def write_table(self, draft: Draft, table: SourceTable, df: DataFrame) -> None:
        """Write one source, including its lineage columns, to the draft version."""
        draft.replace(table.raw_name, df)

    def recount(self, draft: Draft, source_rows: Mapping[str, int]) -> list[TableLoad]:
        """Compute load metrics for all written tables together, without rereading their sources."""
        tables = [SOURCES[name] for name in source_rows]
        counts_df = key_counts(
            {table.name: draft[table.raw_name].select(*table.key) for table in tables},
            "source",
        )
        counts, last_rows = run_concurrently(
            self.spark, counts_df.collect, lambda: _last_row_numbers(draft, tables)
        )
        return [
            TableLoad(
                name,
                SOURCES[name].raw_name,
                source_rows[name],
                row_count,
                row_count - key_count,
                last_rows.get(name),
            )
            for name, row_count, key_count in sorted(counts)
        ]

    def _load(
        self,
        draft: Draft,
        extraction: Extraction,
        expected_rows: Mapping[str, int],
        strict: bool,
    ) -> DataFrame:
        loaded_at = datetime.now(UTC)

        def prepare_table(name: str) -> DataFrame:
            return _align_to_target_schema(
                _with_lineage(extraction, SOURCES[name], loaded_at),
                SOURCES[name],
                draft,
            )

        def write_and_count(name: str) -> int:
            observation = Observation()
            self.write_table(
                draft,
                SOURCES[name],
                prepared[name].observe(observation, count("*").alias("rows")),
            )
            return observation.get["rows"]

        prepared = map_concurrently(self.spark, extraction.tables, prepare_table)
        loads = self.recount(
            draft, map_concurrently(self.spark, prepared, write_and_count)
        )
        _validate_loads(loads, expected_rows, strict)
        report = [(*astuple(load), extraction.load_id) for load in loads]
        draft.replace(LOAD_REPORT, literal_table(self.spark, report, _REPORT_SCHEMA))
        return draft.publish(load_id=extraction.load_id)[LOAD_REPORT]


def _align_to_target_schema(
    df: DataFrame, table: SourceTable, draft: Draft
) -> DataFrame:
    """Validate the schema of the table being replaced, and add its extra nullable columns to ``df`` as nulls."""
    if table.raw_name not in draft:
        return df
    target_schema = draft.entries[table.raw_name].schema
    require_structure(table.raw_name, target_schema, df.schema)
    return df.withColumns(
        {
            extra.name: lit(None).cast(extra.dataType)
            for extra in target_schema[len(df.columns) :]
        }
    )


def _last_row_numbers(draft: Draft, tables: Sequence[SourceTable]) -> dict[str, int]:
    file_tables = [table for table in tables if table.is_file]
    row_numbers = [
        with_labels(draft[table.raw_name].select("_etl_row_number"), source=table.name)
        for table in file_tables
    ]
    return (
        dict(union_by_name(row_numbers).groupBy("source").max().collect())
        if file_tables
        else {}
    )


def _validate_loads(
    loads: Sequence[TableLoad], expected_rows: Mapping[str, int], strict: bool
) -> None:
    errors = []
    for load in loads:
        expected = expected_rows.get(load.source, load.source_rows)
        if load.source_rows != expected:
            logger.warning(
                "%s has %d rows, not the expected %d",
                load.source,
                load.source_rows,
                expected,
            )
        if load.loaded_rows != load.source_rows:
            errors.append(
                f"{load.raw_table} holds {load.loaded_rows} of {load.source_rows} rows"
            )
        if strict and load.repeated_keys:
            errors.append(
                f"{load.source} repeats its natural key on {load.repeated_keys} rows"
            )
    if errors:
        raise DataQualityError("the raw load is refused: " + "; ".join(errors))


def ingest_csv(
    raw_layer: RawLayer, name: str, source: str, *, strict: bool = False
) -> DataFrame:
    """Replace one raw table from CSV files, and return the records with their file name, row number and file hash.

    ``repeated_key`` flags records whose unparsed key duplicates an earlier record's in the same file. If ``strict``,
    any such duplicate fails the load.
    """
    table = SOURCES[name]
    extraction = extract(raw_layer.spark, {name: source})
    records = extraction.tables[name]
    duplicates = later_copies(records, ["source_path", *table.key], "file_pos")
    if strict and (duplicate := duplicates.first()):
        raise DataQualityError(
            f"row {duplicate.source_row} of {duplicate.source_name} repeats an earlier key"
        )
    raw_layer.replace_tables(extraction)
    flagged_df = records.join(
        duplicates.selectExpr("file_pos", "true AS repeated_key"), "file_pos", "left"
    )
    return flagged_df.fillna(False).select(
        "source_name", "source_row", *table.columns, "repeated_key", "source_sha256"
    )


def detect_source_drift(
    tables: Version, live_sources: Mapping[str, Source]
) -> DataFrame:
    """Measure each source's drift since it was loaded, using a multiset diff over all its columns. Read-only.

    Returns the load's ``extracted_rows`` and ``raw_rows`` with the ``live_only`` and ``raw_only`` row counts. An
    updated row counts as both.
    """
    directions = {"live_only": "source_only", "raw_only": "copy_only"}
    drift_aggs = alias_columns(
        {
            side: f"sum(IF(direction = '{direction}', surplus, 0))"
            for side, direction in directions.items()
        }
    )
    differences = union_by_name(
        with_labels(
            multiset_diff(
                df.select(*SOURCES[name].columns), tables[SOURCES[name].raw_name]
            ),
            source=name,
        ).select("source", "direction", "surplus")
        for name, df in extract(tables.store.spark, live_sources).tables.items()
    )
    loads = tables[LOAD_REPORT].filter(col("source").isin(list(live_sources)))
    loads = loads.selectExpr(
        "source", "source_rows AS extracted_rows", "loaded_rows AS raw_rows"
    )
    return loads.join(
        differences.groupBy("source").agg(*drift_aggs), "source", "left"
    ).fillna(0)


def compute_fingerprints(tables: Version) -> DataFrame:
    """Return the row count (``rows``) and business column ``fingerprint`` of each ``source`` in a raw version."""
    return union_by_name(
        tables[table.raw_name].agg(
            lit(name).alias("source"),
            count("*").alias("rows"),
            fingerprint(table.columns).alias("fingerprint"),
        )
        for name, table in SOURCES.items()
        if table.raw_name in tables
    )


def compare_loads(first: Version, second: Version) -> DataFrame:
    """Report per source whether two raw versions have ``identical`` content, ignoring lineage columns."""
    before = compute_fingerprints(first).toDF(
        "source", "first_rows", "first_fingerprint"
    )
    after = compute_fingerprints(second).toDF(
        "source", "second_rows", "second_fingerprint"
    )
    identical_expr = "first_rows <=> second_rows AND first_fingerprint <=> second_fingerprint AS identical"
    return before.join(after, "source", "full").selectExpr(
        "source",
        "first_rows",
        "second_rows",
        "first_fingerprint",
        "second_fingerprint",
        identical_expr,
    )
