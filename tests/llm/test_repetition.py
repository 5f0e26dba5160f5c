import random
import re
from collections import defaultdict

import pytest

from starwright.llm import queries
from starwright.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    with_repetition_metrics,
)
from starwright.sql_files import load_sql
from tests.helpers import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_repetition_metrics(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    word_chars = sum(map(len, words))
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    duplicate_lines = [line for pos, line in enumerate(lines) if line in lines[:pos]]

    def find_repeated_ngram_starts(n):
        starts_by_ngram = defaultdict(list)
        for start in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[start : start + n])].append(start)
        return [starts for starts in starts_by_ngram.values() if len(starts) > 1]

    def get_covered_positions(starts, n):
        return {start + offset for start in starts for offset in range(n)}

    def get_char_fraction(starts, n):
        return sum(len(words[pos]) for pos in get_covered_positions(starts, n)) / max(
            word_chars, 1
        )

    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(
            get_covered_positions(
                [start for starts in find_repeated_ngram_starts(8) for start in starts],
                8,
            )
        ),
        "dup_line_share": sum(map(len, WORD_PATTERN.findall(" ".join(duplicate_lines))))
        / max(word_chars, 1),
        **{
            f"top_{n}gram_share": max(
                [
                    (0, 0),
                    *(
                        (len(s), get_char_fraction(s, n))
                        for s in find_repeated_ngram_starts(n)
                    ),
                ]
            )[1]
            for n in (2, 3, 4)
        },
        **{
            f"dup_{n}gram_share": get_char_fraction(
                [
                    start
                    for starts in find_repeated_ngram_starts(n)
                    for start in starts[1:]
                ],
                n,
            )
            for n in range(5, 11)
        },
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    phrases = [
        "a",
        "a",
        "b",
        "é#",
        "a b c d e",
        "x <y> z\n",
        "\n",
        "\r\n",
        "p q r s t u v w\n",
    ]
    texts = [
        " ".join(rng.choices(phrases, k=rng.randrange(40))) for _ in range(200)
    ] + EDGE_CASE_TEXTS * 2
    for row in with_repetition_metrics(documents(spark, texts)).collect():
        expected = reference_repetition_metrics(row.text or "")
        assert {name: row[name] for name in expected} == pytest.approx(
            expected
        ), row.text


def test_base_rule_boundaries_are_exact_and_ngram_limits_reject_more(spark):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    nine_words = "a b c d e f g h i"
    texts = [
        make_distinct_words(19),
        make_distinct_words(20),
        f"{nine_words} {make_distinct_words(42)} {nine_words}",
        f"{nine_words} {make_distinct_words(41)} {nine_words}",
    ]
    texts += [" ".join(f"buy now {i}" for i in range(30)), None]
    metrics_df = with_repetition_metrics(documents(spark, texts))
    assert collect_sorted_rows(metrics_df.filter("base_failed"), "doc_id") == [
        (0,),
        (3,),
        (5,),
    ]
    assert collect_sorted_rows(metrics_df.filter("kept"), "doc_id") == [(1,), (2,)]
    lenient_rules = RepetitionRules(top_ngram_limits={})
    assert collect_sorted_rows(
        drop_repetitive(documents(spark, texts), lenient_rules), "doc_id"
    ) == [(1,), (2,), (4,)]


def test_detects_repetition_at_end_of_very_long_text(spark):
    text = " ".join(map(str, [*range(400_000), *range(8)]))
    metrics_df = with_repetition_metrics(documents(spark, [text, "x"]))
    assert collect_sorted_rows(metrics_df, "n_words", "n_repeat_words") == [
        (1, 0),
        (400_008, 16),
    ]


def test_filter_preserves_conflicting_columns_and_evaluates_udf_once(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [generate_text(1), "spam " * 50])
    )
    filtered_df = drop_repetitive(docs_df)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.filter("doc_id = 0")
    )
    assert (
        get_physical_plan(with_repetition_metrics(docs_df)).count("ArrowEvalPython")
        == 1
    )
    assert collect_sorted_rows(with_repetition_metrics(docs_df), "doc_id", "kept") == [
        (0, True),
        (1, False),
    ]
    assert with_repetition_metrics(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    metrics_df = queries.repetition_rules(spark, str(data_dir))
    assert_matches_sql(
        metrics_df.select(metrics_df.columns[:7]),
        data_dir,
        load_sql("starwright.llm", "repetition_counts"),
    )
