"""Language identification with a byte-level recurrent network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from starwright.functions.columns import ColumnLike, as_column
from starwright.llm import gru
from starwright.llm.workers import map_text_batches, to_struct_array, encode_utf8
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize

UNDETERMINED = "und"
# Texts are split into consecutive windows of this size, so that one numpy call can process thousands of them.
WINDOW_BYTES = 64
WINDOWS_PER_SAMPLED_DOCUMENT = 8

_WINDOW_BATCH_SIZE = 512
_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label for each output. Both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    network: gru.ByteGru | None = None

    def predict(self, docs: DataFrame, text: ColumnLike = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns, computed from the text alone and without a shuffle.

        The network classifies every byte of the text, and ``score`` is the highest mean probability of any language.
        Ties go to the language that sorts first. Text that is null or has no letters gets ``und`` with score 0, as
        does all text if the model is untrained. Duplicate rows get identical results, and empty input gives empty
        output. Existing columns are preserved unless they share a name with an output column, which overwrites them.
        """
        if self.network is None:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        prediction = map_text_batches(
            docs.sparkSession, self._best, text, "language string, score double"
        )
        has_letter = _has_letter(text)
        return docs.withColumns(
            {
                "lang_pred": when(has_letter, prediction["language"]).otherwise(
                    UNDETERMINED
                ),
                "score": when(has_letter, prediction["score"]).otherwise(0.0),
            }
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return (text, language) probabilities, averaged over each text's bytes. Empty texts get zeros."""
        windows, text_indices = _split_into_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            np.add.at(
                totals,
                text_indices[batch],
                self.network.label_positions(windows[batch]).sum(axis=1).T,
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-30)

    def _best(self, texts: list[bytes]) -> pa.StructArray:
        scores = self.probabilities(texts)
        return to_struct_array(
            {
                "language": pa.array(self.languages).take(scores.argmax(1)),
                "score": scores.max(1),
            }
        )


def train_identifier(
    docs: DataFrame,
    *,
    sample_documents: int = 8000,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
    doc_id: ColumnLike = "doc_id",
    text: ColumnLike = "text",
    lang: ColumnLike = "lang",
) -> LanguageIdentifier:
    """Train a language identifier on rows with a non-null language and at least one letter in their text.

    Training uses a stratified sample of at most ``sample_documents`` rows, roughly balanced across languages, with
    ``WINDOWS_PER_SAMPLED_DOCUMENT`` random windows from each: 4 MB by default, regardless of corpus size.
    Rows and windows are sampled by a hash of id and text, so the model does not depend on partitioning or retries.
    """
    labelled = docs.filter(as_column(lang).isNotNull() & _has_letter(text)).select(
        as_column(lang).cast("string").alias("lang"),
        encode_utf8(text).alias("text"),
        pmod(
            xxhash64(as_column(doc_id), encode_utf8(text), lit(seed)), lit(_HASH_RANGE)
        ).alias("draw"),
    )
    sample = _sample_windows(labelled, sample_documents)
    if not sample:
        return LanguageIdentifier()
    languages, labels = np.unique(
        [language for language, _ in sample], return_inverse=True
    )
    windows, _ = _split_into_windows([window for _, window in sample])
    return LanguageIdentifier(
        tuple(languages.tolist()), gru.train(windows, labels, units, steps, seed)
    )


def _sample_windows(labelled: DataFrame, max_documents: int) -> list[tuple[str, bytes]]:
    lang_counts = materialize(labelled.groupBy("lang").count())
    docs_per_lang = max_documents / max(1, lang_counts.count())
    # Scaling the hash by the language's row count approximates the row's rank within that language.
    ranked = lookup_join(labelled, lang_counts, ["lang"], "inner").withColumn(
        "place", expr(f"draw / {_HASH_RANGE} * count")
    )
    windows = expr(
        f"""transform(sequence(1, {WINDOWS_PER_SAMPLED_DOCUMENT}), n -> substring(
                text, int(pmod(xxhash64(draw, n), ceil(length(text) / {WINDOW_BYTES}))) * {WINDOW_BYTES} + 1,
                {WINDOW_BYTES}))"""
    )
    candidates = ranked.filter(col("place") < docs_per_lang).select(
        "place", "lang", windows.alias("windows")
    )
    sample = candidates.orderBy("place", "lang").limit(max_documents).collect()
    return [(row.lang, bytes(window)) for row in sample for window in row.windows]


def _has_letter(text: ColumnLike) -> Column:
    return as_column(text).cast("string").rlike(r"\p{L}")


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded fixed-width windows, and return them with each window's source text index."""
    padded = [
        text + bytes([gru.PADDING]) * (-len(text) % WINDOW_BYTES) for text in texts
    ]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text) // WINDOW_BYTES for text in padded]
    )
    return (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES),
        text_indices,
    )
