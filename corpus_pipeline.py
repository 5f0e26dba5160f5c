"""From raw documents to packed training sequences: filter, deduplicate, mask secrets, tokenize and pack.

Every stage takes a session, the previous stage's output, and the input table directory. See each stage's operator for
how it handles nulls, empty and very long texts, duplicate rows, extra columns and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starwright.functions.columns import make_unique_column_name
from starwright.llm import settings
from starwright.llm.packing import pack_pieces
from starwright.llm.quality import drop_low_quality
from starwright.llm.repetition import drop_repetitive
from starwright.llm.secret_scan import SecretScanStore
from starwright.llm.simhash import drop_near_duplicates
from starwright.operators.sizing import repartition_small_scan
from starwright.session import build_session
from starwright.sources.scratch import create_scratch_dir
from starwright.sources.store import Store
from starwright.sources.tables import read_table


def filter_by_perplexity(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop null and empty texts and, if trusted labels exist, texts that are unlike the trusted documents."""
    return drop_low_quality(
        repartition_small_scan(docs), settings.read_trusted_ids(spark, sf_dir)
    )


def filter_by_repetition(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, shorter than twenty words, or mostly repeated words and lines."""
    return drop_repetitive(repartition_small_scan(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id from each group."""
    return drop_near_duplicates(repartition_small_scan(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping rows. Adjust ``n_chars`` by the change in length; a null value stays null."""
    length = coalesce(F.length("text"), lit(0))
    original_length_col = make_unique_column_name(docs, "length_before")
    masked = SecretScanStore(spark, create_scratch_dir(spark, "ledger")).redact(
        repartition_small_scan(docs).withColumn(original_length_col, length)
    )
    return masked.withColumn(
        "n_chars", col("n_chars") + (length - col(original_length_col))
    ).drop(original_length_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and sequence offset. Null text yields only an end-of-document token."""
    packed = pack_pieces(
        settings.build_training_chunks(repartition_small_scan(docs)),
        settings.SEQUENCE_TOKENS,
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_by_perplexity),
    ("quality_rules", filter_by_repetition),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back by the next stage.

    Results are stored in ``work_dir``, or in shared scratch space by default. Reusing the directory of an interrupted
    run resumes after its last completed stage, so use a new directory for each new input.
    """
    store = Store(spark, work_dir or create_scratch_dir(spark, "pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    completed_stages = store.current()
    for name, stage in STAGES:
        if name not in completed_stages:
            draft = store.draft()
            draft.replace(name, stage(spark, docs, sf_dir))
            completed_stages = draft.publish()
        docs = completed_stages[name]
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--work-dir",
        help="folder that keeps every stage's result, so that a run can be resumed",
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables, args.work_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
