"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "kept",
    "score",
    "ids",
    "row",
    "block",
    "unit",
    "count",
    "identity",
    "copy",
    "item",
    "blob",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "ÄÖÜ İstanbul ΟΔΟΣ 漢字 🙂🙂 no\xa0break\u2003space \x1c \x85 e\u0301 \u0301x",
    "nul\0inside it's we'll 12345 <|endoftext|>  trailing   ",
]


def generate_text(
    seed: int, num_words: int = 120, syllables: str = "ka ro mi tu len sa or ve di an"
) -> str:
    """Generate sentences of random words. Each set of ``syllables`` defines a synthetic language."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + ".\n" * (i % 13 == 12) for i, word in enumerate(words))


def documents(
    spark: SparkSession, texts: list[str | None], lang: str | None = "aa"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ``doc_id`` values starting at 0."""
    return create_labelled_documents(
        spark, [(doc_id, text, lang) for doc_id, text in enumerate(texts)]
    )


def create_labelled_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(
        spark, "doc_id bigint, text string, lang string", rows
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
