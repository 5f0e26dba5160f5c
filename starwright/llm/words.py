"""Whitespace tokenization of UTF-8 bytes with NumPy. Words are delimited by the six ASCII whitespace characters."""

import numpy as np
import pyarrow as pa

from starwright.llm.workers import sizes_to_offsets


def is_word_byte(content: np.ndarray) -> np.ndarray:
    """Return a mask that is false for space, tab, line feed, vertical tab, form feed and carriage return."""
    return (content != 0x20) & ((content < 0x09) | (content > 0x0D))


def find_word_boundaries(word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start positions in the original bytes, and word offsets with whitespace removed."""
    starts, ends = (
        np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .T.copy()
    )
    return starts, sizes_to_offsets(ends - starts)


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array of the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
