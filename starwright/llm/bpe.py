"""Byte-level BPE encoding and decoding from a token rank file, matching the output of tiktoken."""

import base64
import re
from array import array
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starwright.errors import SourceError
from starwright.functions.columns import ColumnLike, as_column
from starwright.llm.workers import (
    TokenCache,
    sizes_to_offsets,
    map_text_batches,
    ship_library,
    to_struct_array,
)

# The pre-tokenization pattern published with the GPT-2 vocabulary.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The regex module recognizes them, but tiktoken does not.
NEWER_UNICODE_CHARACTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)

# The leading range is a cheap prefilter that skips most text without checking the full character class.
_NEWER_UNICODE_PATTERN = re.compile(
    rf"[\u0558-\U0010FFFF](?<=[{NEWER_UNICODE_CHARACTERS}])"
)
_UNICODE_NONCHARACTER = "\uffff"
_NO_PAIR = 1 << 62


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Leaf ``i`` of a segment tree stores ``rank * num_leaves + i`` for the pair starting at byte ``i``. Each internal
    node stores the minimum of its children, so the root identifies the next merge. A merge updates three leaves,
    giving O(n log n) time per piece.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    num_leaves = 1 << (size - 1).bit_length()
    tree = [_NO_PAIR] * (2 * num_leaves)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))

    def update_rank(start: int, rank: int | None) -> None:
        node = num_leaves + start
        min_key = _NO_PAIR if rank is None else rank * num_leaves + start
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    for start in range(size - 1):
        update_rank(start, ranks.get(piece[start : start + 2]))
    while tree[1] != _NO_PAIR:
        start = tree[1] % num_leaves
        right_start = next_start[start]
        end = next_start[start] = next_start[right_start]
        prev_start[end] = start
        update_rank(right_start, None)
        if start:
            update_rank(prev_start[start], ranks.get(piece[prev_start[start] : end]))
        update_rank(
            start, ranks.get(piece[start : next_start[end]]) if end < size else None
        )
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


class _Codec:
    """Batch encoder and decoder for a parsed vocabulary."""

    def __init__(self, rank_file: bytes, pattern: str):
        lines = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise SourceError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.pattern = regex.compile(pattern)
        self.piece_ids = TokenCache(
            lambda piece: array("i", merge_piece(piece.encode(), ranks)).tobytes()
        )
        self.tokens = pa.array(list(ranks), pa.binary())
        self.token_ids = pa.array(list(ranks.values()), pa.int32())

    def split(self, text: str) -> list[str]:
        """Pre-tokenize the text, treating ``NEWER_UNICODE_CHARACTERS`` as unassigned code points."""
        masked_text, num_replaced = _NEWER_UNICODE_PATTERN.subn(
            _UNICODE_NONCHARACTER, text
        )
        if not num_replaced:
            return self.pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self.pattern.finditer(masked_text)
        ]

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        packed_ids = [
            self.piece_ids.joined(self.split(text.decode(errors="replace")))
            for text in texts
        ]
        offsets = sizes_to_offsets([len(ids) // 4 for ids in packed_ids])
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self.tokens.take(pc.index_in(ids.flatten(), self.token_ids))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def round_trip(self, texts: list[bytes]) -> pa.StructArray:
        ids = self.encode(texts)
        return to_struct_array({"ids": ids, "decoded": self.decode(ids)})


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes, pattern: str) -> _Codec:
    """Return the codec, cached per worker process so that its token cache is reused across tasks."""
    return _Codec(rank_file, pattern)


class BytePairEncoding:
    """BPE tokenizer defined by a rank file (one ``<base64 token> <rank>`` per line) and a pre-tokenization pattern.

    All methods add columns row by row, without a shuffle. Duplicate rows get identical results, and empty input gives
    empty output. Existing columns are preserved unless they share a name with an output column, which overwrites them.
    """

    def __init__(self, rank_path: str, pattern: str = GPT2_PATTERN):
        self._vocabulary = (Path(rank_path).read_bytes(), pattern)
        _get_codec(*self._vocabulary)

    def encode(self, docs: DataFrame, text: ColumnLike = "text") -> DataFrame:
        """Add an ``ids`` column of token ids, without truncation. Null or empty text gives an empty array.

        Special tokens are not recognized. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        ids = map_text_batches(
            docs.sparkSession,
            lambda texts: _get_codec(*self._vocabulary).encode(texts),
            text,
            "array<int>",
        )
        return docs.withColumn("ids", ids)

    def decode(self, df: DataFrame, ids: ColumnLike = "ids") -> DataFrame:
        """Decode ids into a binary ``decoded`` column; null if the array is null or contains a null or unknown id."""
        ship_library(df.sparkSession)

        def decode_batch(batch: pa.Array) -> pa.Array:
            return _get_codec(*self._vocabulary).decode(batch)

        return df.withColumn(
            "decoded",
            arrow_udf(decode_batch, "binary")(as_column(ids).try_cast("array<int>")),
        )

    def round_trip(self, docs: DataFrame, text: ColumnLike = "text") -> DataFrame:
        """Run ``encode`` and ``decode`` in a single Python UDF, so callers can verify that encoding is lossless."""
        schema = "ids array<int>, decoded binary"
        result = map_text_batches(
            docs.sparkSession,
            lambda texts: _get_codec(*self._vocabulary).round_trip(texts),
            text,
            schema,
        )
        return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
