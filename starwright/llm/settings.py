"""Production settings shared by the corpus queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from starwright.llm.pieces import tokenize_into_pieces
from starwright.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

# (host, path, verdict) rules that take precedence over mined rules.
HOST_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of word-level BPE ids, each with an ``ids_crc32`` checksum."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, word_by_word=True
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))
