"""Queries that run each corpus operator with production settings, given a SparkSession and a Parquet data directory."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from starwright.llm import settings
from starwright.llm.bpe import BytePairEncoding
from starwright.llm.language import train_identifier
from starwright.llm.packing import pack_pieces
from starwright.llm.quality import score_quality
from starwright.llm.repetition import RepetitionRules, with_repetition_metrics
from starwright.llm.scoring import score_documents
from starwright.llm.search import quantize, top_inner_products
from starwright.llm.secret_scan import BASE_RULES, FORMAT_RULES, SecretScanStore
from starwright.llm.simhash import cluster_near_duplicates
from starwright.llm.urls import classify_urls, mine_rules
from starwright.operators.sizing import repartition_small_scan
from starwright.sources.literals import literal_table
from starwright.sources.scratch import create_scratch_dir
from starwright.sources.tables import read_table


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    rules = RepetitionRules()
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics = with_repetition_metrics(_read_documents(spark, data_dir), rules)
    return metrics.select(
        "doc_id", *count_columns, "base_failed", "kept", *rules.limits
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's training sequence and offset, with a checksum in place of its token ids."""
    chunks = settings.build_training_chunks(
        _read_documents(spark, data_dir), tokenizer_dir
    )
    return pack_pieces(chunks.drop("ids"), settings.SEQUENCE_TOKENS)


def simhash_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a neural network trained with one of four folds held out."""
    held_out = _in_fold(2, of=4)
    model = train_identifier(read_table(spark, data_dir, "documents").filter(~held_out))
    predictions = model.predict(_read_documents(spark, data_dir))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_filter_results(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Classify pages as allowed or blocked by the host rules, falling back to rules mined from ``labelled_urls``.

    ``labelled_urls`` must have ``url`` and ``blocked`` columns.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    host_rules = literal_table(
        spark, settings.HOST_RULES, "host string, path string, verdict string"
    )
    return classify_urls(pages, host_rules, mine_rules(labelled_urls)).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for every fiftieth embedding, excluding self-matches.

    Vectors are quantized to eight fractional bits.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-likelihood under language models trained with one of five folds held out."""
    return score_documents(_read_documents(spark, data_dir), held_out=_in_fold(1, of=5))


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on documents labelled good, and its ``kept`` flag."""
    return score_quality(
        _read_documents(spark, data_dir), settings.read_trusted_ids(spark, data_dir)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    encoding = BytePairEncoding(
        settings.get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return encoding.round_trip(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_spans(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the base-rule matches.

    Base-rule spans cover the full match, so the span of an assignment starts at the variable name. With a persistent
    ``store_dir``, later calls are incremental and scan only new content.
    """
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    store = SecretScanStore(
        spark, store_dir or create_scratch_dir(spark, "ledger"), rules
    )
    base_kinds = [rule.kind for rule in BASE_RULES]
    return store.scan(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind([kind])).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(_filter_spans_by_kind(base_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC32 of its id. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _filter_spans_by_kind(kinds: list[str]) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(kinds))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
