"""Tokenize documents and split the token ids into chunks that each fit in a training sequence."""

import os
from functools import lru_cache, partial
from pathlib import Path
from string import ascii_letters, punctuation
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer
from tokenizers import Tokenizer

from starwright.functions.columns import ColumnLike, as_column
from starwright.llm.words import to_binary_array, is_word_byte, find_word_boundaries
from starwright.llm.workers import TokenCache, sizes_to_offsets, map_text_batches

ID_BYTES = 4

# Use larger slices than usual to amortize the Python overhead paid for each distinct word in a slice.
_SLICE_BYTES = 2 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_token_id: int,
    *,
    word_by_word: bool = False,
    doc_id: ColumnLike = "doc_id",
    text: ColumnLike = "text",
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, zero-based ``piece``, ``start`` token offset, ``length`` and ``ids``.

    Each document is encoded using a ``tokenizers`` JSON file and terminated with ``eos_token_id``. Only documents
    longer than ``max_tokens`` are split, into full chunks and a remainder. ``ids`` holds little-endian unsigned 32-bit
    integers.

    ``word_by_word`` tokenizes each distinct word only once per worker, which is several times faster. It produces the
    same ids provided the tokenizer discards whitespace and encodes each word independently.

    Null or empty text produces one chunk containing only ``eos_token_id``. Duplicate rows and rows with a null id each
    produce their own chunks. Other columns are ignored, and empty input returns an empty result.
    """
    tokenize_batch = partial(
        _tokenize_and_split,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        word_by_word,
        max_tokens,
        eos_token_id,
    )
    chunks = map_text_batches(
        docs.sparkSession, tokenize_batch, text, "array<binary>", _SLICE_BYTES
    )
    return docs.select(
        as_column(doc_id).alias("doc_id"),
        posexplode_outer(chunks).alias("piece", "ids"),
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


class _Encoder:
    """Tokenizer wrapper that returns token ids serialized as bytes."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.of_any_word = TokenCache(self._encode)
        self.of_letters = TokenCache(
            lambda letters: _pack_ids(
                [token.id for token in self.model.tokenize(letters)]
            )
        )
        self.has_shortcut = self._shortcut_is_sound()

    def whole(self, texts: list[bytes]) -> list[bytes]:
        return [self._encode(text) for text in texts]

    def word_by_word(self, texts: list[bytes]) -> list[bytes]:
        buffer = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        word_mask = is_word_byte(buffer)
        starts, offsets = find_word_boundaries(word_mask)
        words = to_binary_array(buffer[word_mask], offsets).dictionary_encode()
        ids = (
            self._by_shortcut(words.dictionary)
            if self.has_shortcut
            else _lookup_cached_ids(self.of_any_word, words.dictionary)
        )
        first_word_indices = np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(first_word_indices, ids.take(words.indices)), b""
        ).to_pylist()

    def _encode(self, text: bytes) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return _pack_ids(encoding.ids)

    def _by_shortcut(self, words: pa.Array) -> pa.Array:
        """Encode words with a fast path for the common case of ASCII letters and optional trailing punctuation.

        The letters are passed directly to the model, bypassing the normalizer and pre-tokenizer.
        """
        words = words.view(pa.large_string())
        normalized = pc.ascii_lower(pc.ascii_rtrim(words, punctuation))
        is_alpha = pc.ascii_is_alpha(normalized)
        prefixes = pc.if_else(is_alpha, normalized, "")
        remainders = pc.if_else(
            is_alpha, pc.ascii_ltrim(words, ascii_letters), words
        ).cast(pa.large_binary())
        return pc.binary_join_element_wise(
            _lookup_cached_ids(self.of_letters, prefixes),
            _lookup_cached_ids(self.of_any_word, remainders),
            b"",
        )

    def _shortcut_is_sound(self) -> bool:
        """Check that the tokenizer preprocesses fast-path words only by lowercasing and splitting off punctuation."""
        normalizer = self.tokenizer.normalizer
        if (
            normalizer is None
            or normalizer.normalize_str(ascii_letters) != ascii_letters.lower()
        ):
            return False
        if any(
            token.content[0].isalpha()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ):
            return False
        sample_words = pa.array(
            [ascii_letters + char for char in punctuation], pa.large_binary()
        )
        return self._by_shortcut(sample_words) == _lookup_cached_ids(
            self.of_any_word, sample_words
        )


def _lookup_cached_ids(cache: TokenCache, words: pa.Array) -> pa.Array:
    dict_encoded = words.dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    return pa.array([cache[word] for word in distinct_words], pa.binary()).take(
        dict_encoded.indices
    )


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> _Encoder:
    """Return one encoder per worker process, so its token caches are reused across tasks."""
    return _Encoder(tokenizer_json)


def _tokenize_and_split(
    tokenizer_json: str,
    word_by_word: bool,
    max_tokens: int,
    eos_token_id: int,
    texts: list[bytes],
) -> pa.Array:
    encoder = _get_encoder(tokenizer_json)
    chunk_bytes = max_tokens * ID_BYTES
    encode = encoder.word_by_word if word_by_word else encoder.whole
    encoded_docs = [ids + _pack_ids([eos_token_id]) for ids in encode(texts)]
    chunks = [
        [ids[start : start + chunk_bytes] for start in range(0, len(ids), chunk_bytes)]
        for ids in encoded_docs
    ]
    return pa.array(chunks, pa.list_(pa.binary()))
