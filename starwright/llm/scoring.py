"""Score documents with language models trained on the corpus: context-tree weighting and a word unigram baseline."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starwright.functions.columns import ColumnLike, as_column
from starwright.llm.blocks import (
    BLOCK_BYTES,
    BlockedCorpus,
    blocked_corpus,
    aggregate_corpus_counts,
)
from starwright.llm.context_tree import ContextTree
from starwright.llm.ngrams import ByteNgrams
from starwright.llm.words import to_binary_array, is_word_byte, find_word_boundaries
from starwright.llm.workers import sizes_to_offsets
from starwright.sources.scratch import materialize


class WordTokenizer:
    """Split text into ASCII-lowercased words and append an end-of-text token: a line feed, which no word can equal."""

    sql_type = "binary"
    arrow_type = pa.binary()

    def split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all tokens in order, and the token count for each text."""
        buffer = np.frombuffer(b" \n ".join([*texts, b""]).lower(), np.uint8)
        text_offsets = sizes_to_offsets([len(text) + 3 for text in texts])
        token_mask = is_word_byte(buffer)
        token_mask[text_offsets[1:] - 2] = True
        starts, offsets = find_word_boundaries(token_mask)
        return to_binary_array(buffer[token_mask], offsets), np.diff(
            np.searchsorted(starts, text_offsets)
        )


def score_documents(
    docs: DataFrame,
    held_out: ColumnLike,
    *,
    depth: int = 4,
    block_bytes: int = BLOCK_BYTES,
    doc_id: ColumnLike = "doc_id",
    text: ColumnLike = "text",
) -> DataFrame:
    """Score every document with two models trained on the documents where ``held_out`` is false or null.

    Both models lowercase ASCII letters. Each output row has ``doc_id``, ``held_out`` and:

    - ``base_score``: the log10 probability of its ``n_tokens`` tokens under a unigram model with add-0.5 smoothing.
      ``n_known`` of them occur in the training set, which contains ``train_tokens`` tokens.
    - ``score``: the log10 probability of its bytes and end-of-text marker under context trees of ``depth`` bytes, also
      reported as a code length in ``bits_per_byte``. The trees are frozen after training, so scoring one document does
      not affect another.

    Null text is treated as empty, so only its end-of-text marker is scored. Long texts are not truncated. Duplicate
    rows and rows with a null id are each counted and returned. Without training text, every byte costs eight bits.
    Other columns are ignored, and empty input returns an empty result.
    """
    columns = {
        "doc_id": as_column(doc_id),
        "held_out": as_column(held_out).eqNullSafe(True),
    }
    with blocked_corpus(docs, columns, text, block_bytes) as corpus:
        training_docs = corpus.documents.filter("NOT held_out")
        word_scores = _compute_word_scores(corpus, training_docs)
        byte_scores = _compute_byte_scores(corpus, training_docs, depth)
        return materialize(
            corpus.documents.join(word_scores, "row")
            .join(byte_scores, "row")
            .drop("row", "block")
        )


def _compute_word_scores(corpus: BlockedCorpus, training_docs: DataFrame) -> DataFrame:
    tokenizer = WordTokenizer()
    block_counts = corpus.tally(tokenizer, training_docs)
    corpus_counts = aggregate_corpus_counts(block_counts).filter("count > 0")
    total_tokens, vocab_size = corpus_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    tokens_with_counts = block_counts.select("block", "unit").join(
        corpus_counts, "unit", "left"
    )
    weights = tokens_with_counts.selectExpr(
        "block",
        "unit",
        "int(count IS NOT NULL) AS known",
        "log10(coalesce(count, 0) + 0.5d) AS log_count",
    )
    return corpus.sum_weights(tokenizer, weights).select(
        "row",
        col("n_units").alias("n_tokens"),
        col("known").cast("bigint").alias("n_known"),
        lit(total_tokens).cast("bigint").alias("train_tokens"),
        (
            col("log_count")
            - col("n_units") * math.log10(total_tokens + 0.5 * (vocab_size + 1))
        ).alias("base_score"),
    )


def _compute_byte_scores(
    corpus: BlockedCorpus, training_docs: DataFrame, depth: int
) -> DataFrame:
    ngrams = ByteNgrams(depth + 1, lower_case=True)
    block_counts = corpus.tally(ngrams, training_docs)
    corpus_counts = aggregate_corpus_counts(block_counts)
    code_lengths = ContextTree(corpus_counts.filter("count > 0"), depth).code_lengths(
        corpus_counts
    )
    doc_totals = corpus.sum_weights(
        ngrams, block_counts.select("block", "unit").join(code_lengths, "unit")
    )
    return doc_totals.selectExpr(
        "row", "-bits * log10(2) AS score", "bits / n_units AS bits_per_byte"
    )
