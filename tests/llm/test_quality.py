import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from starwright.llm import queries
from starwright.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey, estimate_discounts
from starwright.llm.ngrams import END, START
from starwright.llm.quality import PerplexityFilter, drop_low_quality, score_quality
from starwright.sources.tables import read_table
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_labelled_documents,
    generate_text,
    with_conflicting_columns,
)

TRIGRAM_FILTER = PerplexityFilter(order=3, block_bytes=4000)


def extract_trigrams(text: str | None) -> list[bytes]:
    padded = START * 2 + (text or "").encode() + END
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def reference_probability(ngram: bytes, counts: Counter) -> float:
    if not ngram:
        return 1 / 256
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    discounts = (0, *estimate_discounts(Counter(counts.values())))
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
    return (
        (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def generate_gibberish(seed: int) -> str:
    """Generate random characters to use as a low-quality document."""
    return "".join(random.Random(seed).choices("#%$|QZX!0189 ", k=400))


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert estimate_discounts({1: 5, 2: 0, 3: 1, 4: 1}) == FALLBACK_DISCOUNTS
    assert estimate_discounts({1: 9, 2: 1, 3: 9, 4: 1}) == FALLBACK_DISCOUNTS


def test_perplexity_matches_reference_implementation(spark, as_if_large):
    training_texts = [generate_text(1, 60), generate_text(2, 30, "xo pe qua li")]
    texts = [*training_texts, training_texts[0], generate_text(3, 20), *EDGE_CASE_TEXTS]
    counts = Counter(
        ngram for text in training_texts for ngram in extract_trigrams(text)
    )
    assert estimate_discounts(Counter(counts.values())) != FALLBACK_DISCOUNTS
    scored_df = score_quality(documents(spark, texts), spark.range(3), TRIGRAM_FILTER)
    for text, (_, perplexity) in zip(
        texts, collect_sorted_rows(scored_df, "doc_id", "perplexity"), strict=True
    ):
        neg_log_probs = [
            -math.log(reference_probability(ngram, counts))
            for ngram in extract_trigrams(text)
        ]
        assert perplexity == pytest.approx(
            math.exp(sum(neg_log_probs) / len(neg_log_probs))
        )


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark):
    counts = Counter(
        int.from_bytes(ngram) for ngram in extract_trigrams(generate_text(1))
    )
    query_ngrams = [
        (int.from_bytes(context + bytes([byte])),)
        for context in (b"ka", b"?a", b"??")
        for byte in range(256)
    ]
    model = KneserNey(create_df(spark, "unit bigint, count bigint", counts.items()), 3)
    code_lengths_df = model.code_lengths(create_df(spark, "unit bigint", query_ngrams))
    totals_df = code_lengths_df.groupBy(expr("unit DIV 256")).agg(
        expr("sum(pow(2, -bits)) AS total")
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([1, 1, 1])


def test_threshold_is_per_language_and_unaffected_by_duplicates(spark):
    clean_rows = [(n, generate_text(n), "aa") for n in range(30)] + [
        (n, generate_text(0), "aa") for n in range(100, 400)
    ]
    clean_rows += [
        (n, generate_text(n, syllables="xo pe qua li"), None) for n in range(30, 50)
    ]
    clean_rows += [
        (None, generate_text(50), "aa"),
        (51, generate_text(51, 400_000), "aa"),
        (1, generate_text(1), "aa"),
    ]
    low_quality_rows = [
        (60, generate_gibberish(1), "aa"),
        (20, generate_gibberish(2), "aa"),
        (None, generate_gibberish(3), "aa"),
        (61, None, "aa"),
        (62, "", "only"),
    ]
    low_quality_rows += [(63, generate_text(30, syllables="xo pe qua li"), "aa")]
    docs_df = with_conflicting_columns(
        create_labelled_documents(spark, clean_rows + low_quality_rows)
    )
    filtered_df = drop_low_quality(
        docs_df,
        create_df(spark, "id bigint", [(n % 15,) for n in range(30)] + [(None,)]),
        TRIGRAM_FILTER,
    )
    assert filtered_df.columns == docs_df.columns
    assert Counter(
        collect_sorted_rows(filtered_df, "doc_id", "text", "lang")
    ) == Counter(clean_rows)


def test_keeps_valid_documents_when_near_duplicates_dominate_a_language(spark):
    texts = [generate_text(n) for n in range(30)] + [
        "karomi tulen. " * 60 + generate_text(n, 2) for n in range(120)
    ]
    scored_df = score_quality(
        documents(spark, [*texts, generate_gibberish(1)]),
        spark.range(0, 150, 2),
        TRIGRAM_FILTER,
    )
    assert collect_sorted_rows(scored_df.filter("NOT kept"), "doc_id") == [(150,)]


def test_drops_only_empty_texts_without_training_data(spark):
    docs_df = documents(spark, [generate_text(1), generate_gibberish(1), "", None])
    unigram_filter = PerplexityFilter(order=1)
    assert collect_sorted_rows(
        drop_low_quality(docs_df, spark.range(0), unigram_filter), "doc_id"
    ) == [(0,), (1,)]
    assert (
        score_quality(documents(spark, []), spark.range(3), unigram_filter).collect()
        == []
    )


def test_predicts_most_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs_df, labels_df.filter("quality = 1 AND doc_id % 2 = 0").select("doc_id")
    )
    pass_rates_df = (
        scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    (_, low_quality_pass_rate), (_, high_quality_pass_rate) = collect_sorted_rows(
        pass_rates_df
    )
    assert low_quality_pass_rate < 0.3 and high_quality_pass_rate > 0.98


def test_query_scores_every_document(spark, data_root):
    scored_df = queries.quality_filter_results(spark, str(data_root / "sf0.001"))
    docs_df = read_table(spark, data_root / "sf0.001", "documents")
    assert collect_sorted_rows(scored_df.dropna(), "doc_id") == collect_sorted_rows(
        docs_df, "doc_id"
    )
