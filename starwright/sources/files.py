"""Small-file I/O and directory listings on any file system Spark supports (local, HDFS, object stores)."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starwright.errors import OutputExistsError


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists. If ``name`` is omitted, check the directory itself."""
        return self._fs.exists(self._at(name))

    def refuse_existing(self, names: Iterable[str]) -> None:
        """Raise if any of these entries exists, so that a job fails fast instead of overwriting output."""
        if existing := [name for name in names if self.exists(name)]:
            raise OutputExistsError(
                f"{', '.join(existing)} already in {self.path}; choose a new output folder"
            )

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a glob, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name that matches a glob, or None, without fetching the other names from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Encode ``text`` as UTF-8 and write it with ``create_bytes``."""
        return self.create_bytes(name, text.encode("utf-8"))

    def create_bytes(self, name: str, content: bytes) -> bool:
        """Create a file atomically by writing and renaming a temporary file. Return False if it already exists."""
        if self.exists(name):
            return False
        temp_name = f"_pending-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> bool:
        """Rename an entry. Return False if ``new_name`` already exists."""
        return not self.exists(new_name) and self._fs.rename(
            self._at(name), self._at(new_name)
        )

    def new_scratch(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its path."""
        name = self._make_unique(prefix)
        self._fs.deleteOnExit(self._at(name))
        return self.child(name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new, uniquely named subdirectory and delete it when the context exits."""
        name = self._make_unique(prefix)
        try:
            yield self.child(name)
        finally:
            self._fs.delete(self._at(name), True)

    def _make_unique(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        return name

    def _at(self, name: str):
        return self._hadoop_path(self.child(name))

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._at(pattern)) or []
