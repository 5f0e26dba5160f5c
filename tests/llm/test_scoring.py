import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import median

from starwright.llm import queries
from starwright.llm.blocks import blocked_corpus
from starwright.llm.ngrams import END, START, ByteNgrams
from starwright.llm.scoring import score_documents
from starwright.sql_files import load_sql
from tests.helpers import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_labelled_documents,
    generate_text,
    with_conflicting_columns,
)

CONTEXT_DEPTH = 2


def extract_bit_contexts(text: str | None) -> list[tuple[str, bytes, str]]:
    """Return (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    padded = START * CONTEXT_DEPTH + (text or "").encode().lower() + END
    return [
        (
            f"{padded[byte_pos]:08b}"[:bit_pos],
            padded[byte_pos - CONTEXT_DEPTH : byte_pos][::-1],
            f"{padded[byte_pos]:08b}"[bit_pos],
        )
        for byte_pos in range(CONTEXT_DEPTH, len(padded))
        for bit_pos in range(8)
    ]


def weighted_probability(events: list[tuple[bytes, str]], depth: int = 0) -> Fraction:
    """Compute the exact context tree weighting probability using the sequential Krichevsky-Trofimov estimator."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if depth == CONTEXT_DEPTH:
        return kt_estimate
    context_bytes = {context[depth] for context, _ in events}
    branches = (
        [(context, bit) for context, bit in events if context[depth] == byte]
        for byte in context_bytes
    )
    return (
        kt_estimate
        + math.prod(weighted_probability(branch, depth + 1) for branch in branches)
    ) / 2


def reference_score(text: str | None, training_texts: list[str | None]) -> float:
    training_events = [
        event
        for training_text in training_texts
        for event in extract_bit_contexts(training_text)
    ]
    score = 0
    for prefix, context, bit in extract_bit_contexts(text):
        events = [
            (train_context, train_bit)
            for train_prefix, train_context, train_bit in training_events
            if train_prefix == prefix
        ]
        score += math.log10(
            weighted_probability([*events, (context, bit)])
            / weighted_probability(events)
        )
    return score


def test_scores_match_reference_implementation_across_blocks(spark, as_if_large):
    training_texts = ["abab abba", "ABAB cab", "abab abba", None, "é b"]
    held_out_texts = ["abba cab", "", "zzÉ"]
    rows = [(None, text, "train") for text in training_texts] + [
        (7, text, "test") for text in held_out_texts
    ]
    docs_df = with_conflicting_columns(create_labelled_documents(spark, rows))
    scored_df = score_documents(
        docs_df, "nullif(lang, 'train') = 'test'", depth=CONTEXT_DEPTH, block_bytes=20
    )
    expected = [
        (split == "test", reference_score(text, training_texts))
        for _, text, split in rows
    ]
    assert collect_sorted_rows(scored_df, "held_out", "score") == [
        (held_out, pytest.approx(score)) for held_out, score in sorted(expected)
    ]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400_000)]
    scored_df = score_documents(documents(spark, texts), "true", depth=1)
    for text, row in zip(texts, sorted(scored_df.collect()), strict=True):
        encoded = (text or "").encode()
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(encoded.split()) + 1,
            0,
            0,
        )
        assert (row.base_score, row.bits_per_byte) == pytest.approx((0, 8), abs=1e-6)
        assert row.score == pytest.approx(-(len(encoded) + 1) * math.log10(256))


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), "false", depth=1).collect() == []


def test_sum_weights_does_not_shuffle_bucketed_text(spark):
    with blocked_corpus(documents(spark, ["ab", "b"]), {}, "text") as corpus:
        weights_df = corpus.tally(ByteNgrams(1), corpus.documents).selectExpr(
            "block", "unit", "unit AS value"
        )
        sums_df = corpus.sum_weights(ByteNgrams(1), weights_df)
        assert get_physical_plan(sums_df).count(
            "Exchange"
        ) == 1 and "Bucketed: true" in get_physical_plan(sums_df)
        assert collect_sorted_rows(sums_df, "n_units", "value") == [
            (2, 98 + 255),
            (3, 97 + 98 + 255),
        ]


def test_query_matches_reference_sql_and_compresses_held_out_text(spark, data_dir):
    scored_df = queries.language_model_scores(spark, str(data_dir))
    assert_matches_sql(
        scored_df.drop("score", "bits_per_byte"),
        data_dir,
        load_sql("starwright.llm", "word_scores"),
    )
    (_, training_median), (_, held_out_median) = collect_sorted_rows(
        scored_df.groupBy("held_out").agg(median("bits_per_byte"))
    )
    assert training_median < held_out_median < 2.6
