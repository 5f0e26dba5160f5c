"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so each run writes to its own folders and then publishes a small JSON manifest
that lists the folders of every table::

    <root>/<table>/write=<id>/...     immutable data files
    <root>/_versions/00000007.json    manifest for version 7

Readers use the latest manifest. A failed run leaves only unreferenced folders behind, so a restart needs no
cleanup, and overwriting a table never deletes files that a running query is reading.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starwright.errors import (
    ConcurrentWriteError,
    MissingOutputError,
    OutputExistsError,
    SourceError,
    UsageError,
)
from starwright.functions.columns import quoted
from starwright.sources.files import Folder


@dataclass(frozen=True)
class ManifestEntry:
    """The location of a table or saved model. Folders are relative to the store's root.

    A table with a ``day_column`` lists each daily partition folder, so readers do not have to discover them.
    """

    folders: tuple[str, ...]
    schema_json: str | None = None
    day_column: str | None = None
    partition_column: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))


class Store:
    """A versioned set of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.versions = Folder(spark, self.root.child("_versions"))
        self._opened: dict[ManifestEntry, DataFrame] = {}

    def current(self) -> Version:
        """Return the latest published version, or an empty version 0 if there is none."""
        name = self.versions.last_name("*.json")
        return (
            self.version(int(name.removesuffix(".json")))
            if name
            else Version(self, 0, {}, {})
        )

    def version(self, number: int) -> Version:
        """Load a published version by number."""
        manifest = json.loads(self.versions.read_text(f"{number:08d}.json"))
        entries = {
            table: ManifestEntry(**{**entry, "folders": tuple(entry["folders"])})
            for table, entry in manifest["tables"].items()
        }
        return Version(self, number, entries, manifest["properties"])

    def draft(self) -> Draft:
        """Start a draft of the next version, based on the current one."""
        return Draft(self.current())

    def open(self, name: str, entry: ManifestEntry) -> DataFrame:
        """Read a manifest entry's folders. They are immutable, so the DataFrame is reused to avoid relisting files."""
        if entry not in self._opened:
            reader = self.spark.read.schema(entry.schema)
            if entry.day_column or entry.partition_column:
                reader = reader.option("basePath", self.root.child(name))
            df = reader.parquet(*map(self.root.child, entry.folders))
            self._opened[entry] = df.select(*map(quoted, entry.schema.names))
        return self._opened[entry]


class Version(Mapping[str, DataFrame]):
    """A consistent snapshot of a store: its tables by name, and the properties it was published with.

    ``consulted`` tracks the names of the tables and models accessed so far.
    """

    def __init__(
        self,
        store: Store,
        number: int,
        entries: Mapping[str, ManifestEntry],
        properties: Mapping[str, Any],
    ):
        self.store = store
        self.number = number
        self.entries = dict(entries)
        self.properties = dict(properties)
        self.consulted: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        entry = self._entry(name)
        if entry.day_column:
            raise UsageError(
                f"{name} is partitioned by {entry.day_column}; read it with a date range"
            )
        return self.store.open(name, entry)

    def __contains__(self, name: object) -> bool:
        return name in self.entries

    def __iter__(self) -> Iterator[str]:
        return iter(self.entries)

    def __len__(self) -> int:
        return len(self.entries)

    def read_days(self, name: str, start: date, end: date) -> DataFrame:
        """Read a day-partitioned table from ``start`` to ``end`` inclusive, pruning partitions before listing files.

        This is the only way to read such a table, which prevents accidental full scans from a missing filter.
        """
        entry = self._entry(name)
        if not entry.day_column:
            raise UsageError(f"{name} is not partitioned by day")
        if start is None or end is None:
            raise UsageError(
                f"reading {name} needs a first and a last {entry.day_column}"
            )
        partitions = tuple(
            path
            for path in entry.folders
            if start.isoformat() <= path.rpartition("=")[2] <= end.isoformat()
        )
        df = self.store.open(
            name, ManifestEntry(partitions, entry.schema_json, entry.day_column)
        )
        return df.filter(col(entry.day_column).between(start, end))

    def path(self, name: str) -> str:
        """Return the path of an artifact written by ``Draft.save``."""
        return self.store.root.child(self._entry(name).folders[0])

    def refuse_existing(self, *names: str) -> None:
        """Raise if any of these outputs exists."""
        if existing := [name for name in names if name in self]:
            raise OutputExistsError(
                f"{', '.join(existing)} already in {self.store.root.path}; force to replace"
            )

    def _entry(self, name: str) -> ManifestEntry:
        if name not in self.entries:
            raise MissingOutputError(
                f"{name} has not been published in {self.store.root.path}"
            )
        self.consulted.add(name)
        return self.entries[name]


class Draft(Version):
    """An uncommitted version. It reads its own writes, which are invisible to other readers until ``publish``.

    Multiple threads may write to it concurrently.
    """

    def __init__(self, base: Version):
        super().__init__(base.store, base.number + 1, base.entries, base.properties)
        self._appending = threading.Lock()

    def replace(
        self, name: str, df: DataFrame, *, day_column: str | None = None
    ) -> None:
        """Overwrite a table with ``df``, optionally partitioned by a date column."""
        self.entries[name] = self._write(name, df, day_column, None)

    def append(
        self,
        name: str,
        df: DataFrame,
        *,
        day_column: str | None = None,
        partition_column: str | None = None,
    ) -> None:
        """Append ``df`` to a table, creating the table if it does not exist.

        Like ``day_column``, ``partition_column`` enables partition pruning, but filtering on it is optional.
        """
        existing = self.entries.get(name)
        layout = (df.schema.simpleString(), day_column, partition_column)
        if (
            existing
            and (
                existing.schema.simpleString(),
                existing.day_column,
                existing.partition_column,
            )
            != layout
        ):
            raise SourceError(
                f"the rows offered to {name} differ from it in columns, types or partitioning"
            )
        added = self._write(name, df, day_column, partition_column)
        with self._appending:
            existing_folders = self.entries[name].folders if name in self else ()
            self.entries[name] = ManifestEntry(
                existing_folders + added.folders,
                added.schema_json,
                day_column,
                partition_column,
            )

    def unlist(self, name: str) -> None:
        """Remove a table from this version's manifest. Its files are retained for readers of earlier versions."""
        self.entries.pop(name, None)

    def save(self, name: str, writer: Callable[[str], None]) -> None:
        """Save a non-table artifact, such as a model. ``writer`` is called with the path to create."""
        folder = self._new_folder(name)
        writer(self.store.root.child(folder))
        self.entries[name] = ManifestEntry((folder,))

    def publish(self, **properties: Any) -> Version:
        """Commit this draft atomically, making all of its changes visible to readers."""
        self.properties.update(properties)
        tables = {name: asdict(entry) for name, entry in self.entries.items()}
        manifest_json = json.dumps({"properties": self.properties, "tables": tables})
        if not self.store.versions.create_text(
            f"{self.number:08d}.json", manifest_json
        ):
            raise ConcurrentWriteError(
                f"another run published version {self.number} of {self.store.root.path}"
            )
        return Version(self.store, self.number, self.entries, self.properties)

    def _write(
        self,
        name: str,
        df: DataFrame,
        day_column: str | None,
        partition_column: str | None,
    ) -> ManifestEntry:
        folder = self._new_folder(name)
        df.write.parquet(
            self.store.root.child(folder), partitionBy=day_column or partition_column
        )
        folders = [folder]
        if day_column:
            folders = [
                f"{folder}/{partition}"
                for partition in self.store.root.names(f"{folder}/{day_column}=*")
            ]
        return ManifestEntry(
            tuple(folders), df.schema.json(), day_column, partition_column
        )

    @staticmethod
    def _new_folder(name: str) -> str:
        return f"{name}/write={uuid.uuid4()}"
