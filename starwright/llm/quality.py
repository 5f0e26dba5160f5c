"""Filter out documents whose perplexity under a model trained on trusted text is unusually high for their language."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    log2,
    percentile,
    struct,
    xxhash64,
)

from starwright.functions.columns import ColumnLike, as_column, make_unique_column_name
from starwright.llm.blocks import (
    BLOCK_BYTES,
    BlockedCorpus,
    blocked_corpus,
    aggregate_corpus_counts,
)
from starwright.llm.kneser_ney import KneserNey
from starwright.llm.ngrams import ByteNgrams
from starwright.llm.workers import encode_utf8
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize

# Histogram bins per unit of log2 perplexity. Quantiles are computed exactly over this histogram of all documents.
BINS_PER_BIT = 1000


@dataclass(frozen=True)
class PerplexityFilter:
    """Settings for the byte n-gram order and the per-language perplexity threshold.

    The threshold is ``margin`` times the larger of two quantiles over the language's distinct texts:
    ``corpus_quantile`` of all texts and ``trusted_quantile`` of the trusted ones. The first handles small trusted sets,
    which the model overfits; the second handles corpora dominated by near duplicates. Unlike a plain quantile cutoff,
    this avoids dropping documents from a clean corpus.
    """

    order: int = 5
    corpus_quantile: float = 0.5
    trusted_quantile: float = 0.9
    margin: float = 1.4
    block_bytes: int = BLOCK_BYTES


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    method: PerplexityFilter | None = None,
    *,
    doc_id: ColumnLike = "doc_id",
    text: ColumnLike = "text",
    lang: ColumnLike = "lang",
) -> DataFrame:
    """Score each document by perplexity and flag whether it passes its language's threshold.

    Returns one row per document with ``doc_id``, ``lang``, per-byte ``perplexity``, ``max_perplexity`` and ``kept``.
    The Kneser-Ney model is trained on all distinct texts with an id in ``trusted_ids``, a single-column DataFrame.

    Null text is treated as empty, and empty text is rejected and excluded from the quantiles. Long texts are not
    truncated. Null languages form their own group, and a null id is never trusted. The threshold is inclusive, so
    without trusted text, when all perplexities are equal, every non-empty text is kept. Duplicate rows are counted
    once, but each appears in the output. Other columns are ignored, and empty input returns an empty result.
    """
    scored_docs = _score_and_flag(
        docs,
        trusted_ids,
        method or PerplexityFilter(),
        _document_key_columns(doc_id, text, lang),
        text,
    )
    return scored_docs.select("doc_id", "lang", "perplexity", "max_perplexity", "kept")


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    method: PerplexityFilter | None = None,
    *,
    doc_id: ColumnLike = "doc_id",
    text: ColumnLike = "text",
    lang: ColumnLike = "lang",
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``kept``, with all columns unchanged."""
    key_columns = _document_key_columns(doc_id, text, lang)
    join_key = make_unique_column_name(docs, "identity")
    scored_docs = _score_and_flag(
        docs, trusted_ids, method or PerplexityFilter(), key_columns, text
    )
    rejected_keys = materialize(
        scored_docs.filter("NOT kept")
        .select(struct(*key_columns).alias(join_key))
        .distinct()
    )
    keyed_docs = docs.withColumn(
        join_key, struct(*(column.alias(name) for name, column in key_columns.items()))
    )
    return keyed_docs.join(rejected_keys, join_key, "left_anti").drop(join_key)


def _document_key_columns(
    doc_id: ColumnLike, text: ColumnLike, lang: ColumnLike
) -> dict[str, Column]:
    """Return the composite key columns that identify a document even if its id is null or duplicated."""
    return {
        "doc_id": as_column(doc_id),
        "lang": as_column(lang).cast("string"),
        "text_hash": xxhash64(encode_utf8(text)),
    }


def _score_and_flag(
    docs: DataFrame,
    trusted_ids: DataFrame,
    method: PerplexityFilter,
    key_columns: dict[str, Column],
    text: ColumnLike,
) -> DataFrame:
    with blocked_corpus(docs, key_columns, text, method.block_bytes) as corpus:
        scored_docs = materialize(_with_perplexity(corpus, trusted_ids, method.order))
    with_thresholds = lookup_join(
        scored_docs,
        materialize(
            _compute_perplexity_thresholds(scored_docs.filter("has_text"), method)
        ),
        ["language"],
        row_key=["row"],
    )
    return with_thresholds.withColumn(
        "kept", expr("has_text AND perplexity <= max_perplexity")
    )


def _with_perplexity(
    corpus: BlockedCorpus, trusted_ids: DataFrame, order: int
) -> DataFrame:
    """Return the corpus documents with ``trusted``, ``has_text``, ``perplexity`` and a ``language`` join key."""
    ngrams = ByteNgrams(order)
    trusted_flags = (
        trusted_ids.toDF("doc_id").distinct().withColumn("trusted", lit(True))
    )
    documents = materialize(corpus.documents.join(trusted_flags, "doc_id", "left"))
    training_docs = (
        documents.filter("trusted")
        .groupBy("text_hash")
        .agg(expr("min(struct(block, row)) AS first"))
    )
    block_counts = corpus.tally(ngrams, training_docs.select("first.*"))
    corpus_counts = aggregate_corpus_counts(block_counts)
    code_lengths = KneserNey(corpus_counts.filter("count > 0"), order).code_lengths(
        corpus_counts
    )
    doc_totals = corpus.sum_weights(
        ngrams, block_counts.select("block", "unit").join(code_lengths, "unit")
    )
    scores = doc_totals.selectExpr(
        "row", "n_units > 1 AS has_text", "pow(2, bits / n_units) AS perplexity"
    )
    # Wrap the language in a struct to make it a null-safe join key.
    return documents.join(scores, "row").withColumn("language", struct("lang"))


def _compute_perplexity_thresholds(
    scored_docs: DataFrame, method: PerplexityFilter
) -> DataFrame:
    binned_docs = scored_docs.withColumn("bin", ceil(log2("perplexity") * BINS_PER_BIT))
    distinct_texts = binned_docs.groupBy("language", "bin", "text_hash").agg(
        expr("any(trusted) AS trusted")
    )
    histogram = distinct_texts.groupBy("language", "bin").agg(
        count("*").alias("texts"), count("trusted").alias("trusted")
    )
    baseline_bin = greatest(
        percentile("bin", method.corpus_quantile, col("texts")),
        percentile("bin", method.trusted_quantile, col("trusted")),
    )
    return histogram.groupBy("language").agg(
        (method.margin * F.pow(2.0, baseline_bin / BINS_PER_BIT)).alias(
            "max_perplexity"
        )
    )
