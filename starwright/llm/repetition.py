"""Quality rules that reject documents consisting largely of repeated words and lines.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return. All
``*_share`` metrics are fractions of the code points in words, so whitespace is never counted.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from starwright.functions.columns import ColumnLike
from starwright.llm.words import to_binary_array, is_word_byte, find_word_boundaries
from starwright.llm.workers import sizes_to_offsets, map_text_batches, to_struct_array

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Thresholds by n-gram length, from Table A1 of the Gopher paper (Rae et al., 2021).
TOP_NGRAM_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
DUPLICATE_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the word-level base rule and for the fraction of characters in repeated lines and n-grams."""

    min_words: int = 20
    window_words: int = 8
    max_repeated_word_percent: int = 30
    duplicate_line_limit: float = 0.20
    top_ngram_limits: Mapping[int, float] = field(default_factory=TOP_NGRAM_LIMITS.copy)
    duplicate_ngram_limits: Mapping[int, float] = field(
        default_factory=DUPLICATE_NGRAM_LIMITS.copy
    )

    @property
    def limits(self) -> dict[str, float]:
        """The threshold for each ``*_share`` metric, keyed by column name."""
        return {
            "dup_line_share": self.duplicate_line_limit,
            **{
                f"top_{n}gram_share": limit
                for n, limit in self.top_ngram_limits.items()
            },
            **{
                f"dup_{n}gram_share": limit
                for n, limit in self.duplicate_ngram_limits.items()
            },
        }


def with_repetition_metrics(
    docs: DataFrame, rules: RepetitionRules | None = None, text: ColumnLike = "text"
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to every row, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols`` (characters in ``SYMBOLS``) and ``n_lines`` (non-blank lines).
    - ``n_dup_lines`` and ``dup_line_share``: count and character fraction of lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any repeated window of ``window_words`` words, including its first occurrence.
    - ``top_<n>gram_share``: character fraction of the most frequent repeated n-gram; ties go to the highest coverage.
    - ``dup_<n>gram_share``: combined character fraction of n-grams that duplicate an earlier one.
    - ``base_failed``: too few words or too many repeated words. ``kept``: passes the base rule and every threshold.

    Null, empty or blank text has all-zero metrics and fails the base rule. Thresholds are inclusive. Texts are never
    truncated and rows are processed independently, so duplicate rows get identical results and empty input returns an
    empty result. Other columns pass through, including nulls, but existing output columns are overwritten.
    """
    return docs.withColumns(
        _build_repetition_columns(docs, rules or RepetitionRules(), text)
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules | None = None, text: ColumnLike = "text"
) -> DataFrame:
    """Return the rows that ``with_repetition_metrics`` flags as ``kept``, with all columns unchanged."""
    return docs.filter(
        _build_repetition_columns(docs, rules or RepetitionRules(), text)["kept"]
    )


def _build_repetition_columns(
    docs: DataFrame, rules: RepetitionRules, text: ColumnLike
) -> dict[str, Column]:
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in COUNT_COLUMNS),
            *(f"{name} double" for name in rules.limits),
        ]
    )
    metrics = map_text_batches(
        docs.sparkSession, partial(_compute_metrics, rules=rules), text, schema
    )
    word_count = metrics["n_words"]
    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeated_word_percent * word_count
    )
    base_failed = (word_count < rules.min_words) | too_repetitive
    passes_rules = reduce(
        and_,
        (metrics[name] <= lit(limit) for name, limit in rules.limits.items()),
        ~base_failed,
    )
    return {
        **{name: metrics[name] for name in (*COUNT_COLUMNS, *rules.limits)},
        "base_failed": base_failed,
        "kept": passes_rules,
    }


class _WordBatch:
    """The words of a batch of texts, stored in flat arrays."""

    def __init__(self, texts: list[bytes]):
        self.bytes = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        word_mask = is_word_byte(self.bytes)
        self.starts, offsets = find_word_boundaries(word_mask)
        self.per_text = np.diff(np.searchsorted(self.starts, self.text_offsets))
        self.owner = np.repeat(np.arange(len(texts)), self.per_text)
        word_bytes = self.bytes[word_mask]
        self.hashes = _splitmix64_finalize(
            _factorize_byte_spans(word_bytes, offsets, self.owner)
        )
        continuation_bytes = np.flatnonzero((word_bytes & 0xC0) == 0x80)
        self.chars_before = offsets - np.searchsorted(continuation_bytes, offsets)

    def total(self, text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` grouped by text index."""
        return np.bincount(text_indices, values, len(self.per_text)).astype(np.int64)


def _compute_metrics(texts: list[bytes], rules: RepetitionRules) -> pa.StructArray:
    words = _WordBatch(texts)
    counts = {
        "n_words": words.per_text,
        "word_chars": words.total(words.owner, np.diff(words.chars_before)),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts], np.int64
        ),
    }
    covered_chars = {}
    counts["n_lines"], counts["n_dup_lines"], covered_chars["dup_line_share"] = (
        _count_duplicate_lines(words)
    )
    max_n = max(
        rules.window_words, *rules.top_ngram_limits, *rules.duplicate_ngram_limits, 1
    )
    for n, starts, ngram_ids in _find_repeated_ngrams(words, max_n):
        if n in rules.top_ngram_limits:
            covered_chars[f"top_{n}gram_share"] = _count_top_ngram_chars(
                words, starts, ngram_ids, n
            )
        if n in rules.duplicate_ngram_limits:
            dup_starts = starts[_flag_duplicates(ngram_ids)]
            char_counts = (
                words.chars_before[_non_overlapping_ends(dup_starts, n)]
                - words.chars_before[dup_starts]
            )
            covered_chars[f"dup_{n}gram_share"] = words.total(
                words.owner[dup_starts], char_counts
            )
        if n == rules.window_words:
            counts["n_repeat_words"] = words.total(
                words.owner[starts], _non_overlapping_ends(starts, n) - starts
            )
    fractions = {
        name: covered_chars[name] / np.maximum(counts["word_chars"], 1)
        for name in rules.limits
    }
    return to_struct_array(
        {**{name: counts[name] for name in COUNT_COLUMNS}, **fractions}
    )


def _find_repeated_ngrams(
    words: _WordBatch, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n, yield ``(n, starts, ngram_ids)`` for n-grams repeated within a text. Equal n-grams share an id.

    Each n-gram's 64-bit rolling hash extends the hash of its first n - 1 words. Only a repeated n-gram can be the
    prefix of a longer repeated one, so the candidate positions are pruned at each length.
    """
    starts = np.arange(len(words.hashes))
    hashes = np.zeros(len(starts), np.uint64)
    for n in range(1, max_n + 1):
        num_in_bounds = np.searchsorted(starts, len(words.hashes) - n, "right")
        starts = starts[:num_in_bounds]
        hashes = (
            hashes[:num_in_bounds] * _ROLLING_HASH_BASE + words.hashes[starts + n - 1]
        )
        ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        repeated_indices = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        starts = starts[repeated_indices]
        hashes = hashes[repeated_indices]
        yield n, starts, ngram_ids[repeated_indices]


def _count_top_ngram_chars(
    words: _WordBatch, starts: np.ndarray, ngram_ids: np.ndarray, n: int
) -> np.ndarray:
    order = np.argsort(ngram_ids, kind="stable")
    starts = starts[order]
    ngram_ids = ngram_ids[order]
    ends = starts + n
    non_last_indices = np.flatnonzero(ngram_ids[:-1] == ngram_ids[1:])
    ends[non_last_indices] = np.minimum(
        ends[non_last_indices], starts[non_last_indices + 1]
    )
    char_counts = np.bincount(
        ngram_ids, words.chars_before[ends] - words.chars_before[starts]
    ).astype(np.int64)
    max_packed_counts = np.zeros(len(words.per_text), np.int64)
    np.maximum.at(
        max_packed_counts,
        words.owner[starts],
        (np.bincount(ngram_ids) << 32 | char_counts)[ngram_ids],
    )
    return max_packed_counts & 0xFFFFFFFF


def _count_duplicate_lines(
    words: _WordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text counts of non-blank lines, duplicates among them, and word characters in those duplicates."""
    offsets = np.append(0, np.flatnonzero(words.bytes == 0x0A) + 1)
    text_indices = np.searchsorted(words.text_offsets, offsets[:-1], "right") - 1
    char_counts = np.diff(words.chars_before[np.searchsorted(words.starts, offsets)])
    is_duplicate = (char_counts > 0) & _flag_duplicates(
        _factorize_byte_spans(words.bytes, offsets, text_indices)
    )
    return (
        words.total(text_indices, char_counts > 0),
        words.total(text_indices, is_duplicate),
        words.total(text_indices, char_counts * is_duplicate),
    )


def _flag_duplicates(values: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.unique(values, return_index=True)[1]] = False
    return is_duplicate


def _non_overlapping_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the end of each n-word window, clipped to the next window's start. ``starts`` must be ascending."""
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends


def _factorize_byte_spans(
    buffer: np.ndarray, offsets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return an integer id per byte span. Spans share an id if and only if they are equal and in the same text."""
    return (
        text_indices << 32
        | to_binary_array(buffer, offsets).dictionary_encode().indices.to_numpy()
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer, which keeps different numbers different and removes their regularity."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31
