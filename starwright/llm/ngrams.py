"""Byte n-grams packed losslessly into integers, which avoids hash collisions.

Packing is big-endian: the predicted byte is the least significant, with its context in the higher bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, shiftright

from starwright.errors import UsageError
from starwright.functions.columns import ColumnLike, as_column
from starwright.llm.workers import sizes_to_offsets

# Sentinel bytes that never occur in UTF-8. START left-pads the context; END is predicted after a text's last byte.
START, END = b"\xfe", b"\xff"
MAX_ORDER = 7


@dataclass(frozen=True)
class ByteNgrams:
    """Extracts one n-gram per byte of a text plus one for the end marker, with optional ASCII lowercasing."""

    order: int
    lower_case: bool = False

    sql_type = "bigint"
    arrow_type = pa.int64()

    def __post_init__(self):
        if not 1 <= self.order <= MAX_ORDER:
            raise UsageError(f"a byte n-gram holds between 1 and {MAX_ORDER} bytes")

    def split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all n-grams in order, and the n-gram count for each text."""
        content = b"".join(part for text in texts for part in (START * 7, text, END))
        windows = np.ndarray(
            len(content) - 7,
            ">i8",
            content.lower() if self.lower_case else content,
            strides=1,
        )
        sizes = np.array([len(text) + 1 for text in texts])
        text_windows = [
            windows[start : start + size]
            for start, size in zip(sizes_to_offsets(sizes + 7), sizes, strict=False)
        ]
        ngrams = np.concatenate(text_windows, dtype=np.int64)
        ngrams &= 256**self.order - 1
        return pa.array(ngrams), sizes


def ngram_suffix(ngram: ColumnLike, num_bytes: int) -> Column:
    """Return the last ``num_bytes`` bytes of a packed n-gram."""
    return as_column(ngram).bitwiseAND(256**num_bytes - 1)


def join_contexts(
    ngrams: DataFrame, contexts: DataFrame, context_length: int
) -> DataFrame:
    """Left-join ``contexts`` on ``context``, the ``context_length`` bytes before the last byte of each ``unit``.

    Contexts of up to one byte are broadcast, since there are at most 256 of them, each with at most 256 entries.
    """
    keyed = ngrams.withColumn(
        "context", ngram_suffix(shiftright("unit", 8), context_length)
    )
    return keyed.join(
        broadcast(contexts) if context_length <= 1 else contexts, "context", "left"
    )
