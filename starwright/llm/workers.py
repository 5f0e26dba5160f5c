"""Utilities for processing text in Spark's Python workers with bounded memory."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import AnyStr
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

import starwright
from starwright.functions.columns import ColumnLike, as_column
from starwright.sources.files import Folder
from starwright.sources.scratch import create_scratch_dir

# Text bytes per NumPy batch; a single long text can exceed this. Working arrays are tens of times the batch size.
BATCH_BYTES = 1 << 20

_shipped_contexts = WeakSet()
_ship_lock = threading.Lock()


class TokenCache(dict):
    """A lazily populated cache of packed token ids per word. Only short words are cached, up to about 100 MB."""

    MOST_WORDS = 650_000
    LONGEST_WORD = 32

    def __init__(self, compute: Callable[[AnyStr], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, word: AnyStr) -> bytes:
        ids = self.compute(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self.MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def joined(self, words: Iterable[AnyStr]) -> bytes:
        """Return the concatenated token ids of ``words``."""
        return b"".join(map(self.__getitem__, words))


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors once per application, so it does not need to be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package = Path(starwright.__file__).parent
        # If the library was imported from an archive, spark-submit has already distributed it.
        if package.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in sorted(package.rglob("*.py")):
                    archive.writestr(
                        module.relative_to(package.parent).as_posix(),
                        module.read_bytes(),
                    )
            folder = Folder(spark, create_scratch_dir(spark, "library"))
            folder.create_bytes("starwright-modules.zip", buffer.getvalue())
            spark.sparkContext.addPyFile(folder.child("starwright-modules.zip"))
        _shipped_contexts.add(spark.sparkContext)


def encode_utf8(text: ColumnLike) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def iter_text_batches(
    texts: pa.Array | pa.ChunkedArray, size: int = BATCH_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield consecutive (row slice, texts) batches of about ``size`` bytes, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    start = 0
    while start < len(texts):
        consumed_bytes = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, consumed_bytes + size, "right"))
        )
        yield slice(start, stop), texts[start:stop].to_pylist()
        start = stop
    # Workers are reused, so Arrow would otherwise retain its peak memory allocation across tasks.
    pa.default_memory_pool().release_unused()


def map_text_batches(
    spark: SparkSession,
    batch_fn: Callable[[list[bytes]], pa.Array],
    text: ColumnLike,
    result_type: str,
    slice_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``batch_fn`` to non-empty batches of UTF-8 encoded texts using an Arrow UDF."""
    ship_library(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                batch_fn(batch) for _, batch in iter_text_batches(texts, slice_bytes)
            )

    return arrow_udf(apply, result_type)(encode_utf8(text))


def to_struct_array(fields: dict[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
