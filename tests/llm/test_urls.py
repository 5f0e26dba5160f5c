"""Tests for URL filtering. All URLs are synthetic."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest

from starwright.llm import queries
from starwright.llm.settings import HOST_RULES
from starwright.llm.urls import RuleMiningConfig, classify_urls, mine_rules
from starwright.sql_files import load_sql
from tests.helpers import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"
MINING_CONFIG = RuleMiningConfig(min_support=0.02, min_confidence=0.8)


def tokenize_url(url: str) -> list[str]:
    parts = re.match("[a-z]+://(?P<host>[^/]*)(?P<path>.*)", url).groupdict()
    return sorted(
        {
            f"{part}:{word}"
            for part, text in parts.items()
            for word in re.findall("[a-z]+", text)
        }
    )


def generate_labelled_urls() -> list[tuple[str, bool]]:
    """Generate URLs, labelling host token "spam" or host "free" with path "prize" as blocked, with 2% label noise."""
    rng, rows = random.Random(4), []
    for i in range(600):
        host_token = rng.choice(["free", "news", "shop", "spam"])
        path_token = rng.choice(["prize", "help", "blog"])
        blocked = host_token == "spam" or (host_token, path_token) == ("free", "prize")
        rows.append(
            (
                f"http://{host_token}.{rng.choice('abc')}.test/{path_token}/{i}",
                blocked != (i % 50 == 0),
            )
        )
    return rows


def brute_force_rules(rows: list[tuple[str, bool]]) -> list[tuple]:
    counts = Counter()
    for url, blocked in rows:
        tokens = tokenize_url(url)
        counts.update(
            (itemset, blocked)
            for size in range(len(tokens))
            for itemset in combinations(tokens, size + 1)
        )
    metrics = {
        itemset: (n / len(rows), n / (n + counts[itemset, False]))
        for (itemset, blocked), n in counts.items()
        if blocked
    }
    strong_rules = [
        itemset
        for itemset, (support, confidence) in metrics.items()
        if support >= 0.02 and confidence >= 0.8
    ]
    return sorted(
        (list(itemset), *metrics[itemset])
        for itemset in strong_rules
        if not any(set(other) < set(itemset) for other in strong_rules)
    )


@pytest.fixture(scope="module")
def mined(spark):
    duplicate_rows = [
        (generate_labelled_urls()[1][0], generate_labelled_urls()[1][1])
    ] * 300
    return mine_rules(
        create_df(
            spark,
            LABELLED_URL_SCHEMA,
            [*generate_labelled_urls(), *duplicate_rows, (None, True), ("x://y", None)],
        ),
        MINING_CONFIG,
    )


@pytest.fixture
def listed(spark):
    extra_rules = [
        ("tie.test", "/", "allow"),
        ("tie.test", "/", "block"),
        (None, "/", "block"),
    ]
    return create_df(
        spark, "host string, path string, verdict string", [*HOST_RULES, *extra_rules]
    )


def test_mined_rules_match_brute_force(mined):
    assert collect_sorted_rows(
        mined, "tokens", "support", "confidence"
    ) == brute_force_rules(generate_labelled_urls())
    assert collect_sorted_rows(mined, "tokens") == [
        (["host:free", "path:prize"],),
        (["host:spam"],),
    ]


def test_mines_urls_with_many_frequent_tokens_in_bounded_time(spark):
    shared_path = "/".join(
        first + second for first in "abcdefgh" for second in "abcdefgh"
    )
    rows = [
        (f"x://{'bad' if n % 2 else 'good'}.test/{shared_path}/{n}", bool(n % 2))
        for n in range(40)
    ]
    rules_df = mine_rules(
        create_df(spark, LABELLED_URL_SCHEMA, rows), RuleMiningConfig(basket_tokens=5)
    )
    assert collect_sorted_rows(rules_df, "tokens", "support", "confidence") == [
        (["host:bad"], 0.5, 1)
    ]


@pytest.mark.parametrize("basket_tokens", [0, 4, 10])
def test_mined_rules_are_independent_of_basket_token_limit(spark, basket_tokens):
    rng, rows = random.Random(7), []
    for i in range(400):
        words = {word for word in "abcdefg" if rng.random() < 0.55}
        blocked = words >= set("abc") or words >= set("defg")
        rows.append(
            (f"x://site/{'/'.join(sorted(words))}/{i}", blocked != (i % 40 == 0))
        )
    rules_df = mine_rules(
        create_df(spark, LABELLED_URL_SCHEMA, rows),
        replace(MINING_CONFIG, basket_tokens=basket_tokens),
    )
    expected = brute_force_rules(rows)
    assert {3, 4} <= {len(tokens) for tokens, _, _ in expected}
    assert collect_sorted_rows(rules_df, "tokens", "support", "confidence") == expected


def test_mines_pair_of_low_confidence_tokens_despite_higher_confidence_decoys(spark):
    decoys = "/".join(f"decoy{letter}" for letter in "abcdefghijklmnopqrst")
    paths = [
        (f"{decoys}/x/y", True),
        (f"{decoys}/x", False),
        (f"{decoys}/y", False),
        *[("x", False), ("y", False)] * 3,
    ]
    rows = [
        (f"x://site/{path}/{i}", blocked) for i, (path, blocked) in enumerate(paths * 6)
    ]
    assert collect_sorted_rows(
        mine_rules(create_df(spark, LABELLED_URL_SCHEMA, rows)), "tokens", "confidence"
    ) == [(["path:x", "path:y"], 1)]


@pytest.mark.parametrize("broadcasts", ["10m", "-1"])
def test_applies_longest_matching_host_rule_and_falls_back_to_mined_rules(
    spark, settings, listed, mined, broadcasts
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcasts})
    long_path = "/x" * 2_000 + "/prize"
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "spam.net/a": ("", "", None, "allow"),
        "x://NET/": ("net", "/", "net/", "block"),
        "x://a.net?p=/": ("a.net", "", None, "allow"),
        "x://planet/": ("planet", "/", None, "allow"),
        "x://SPAM.Example.net/en/a#/b": (
            "spam.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "x://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://myexample.com/de/?u=y://a.net/": ("myexample.com", "/de/", None, "allow"),
        "x://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "x://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        "x://spam.other/": ("spam.other", "/", None, "block"),
        "x://prize.test/free": ("prize.test", "/free", None, "allow"),
        f"x://free{long_path}": ("free", long_path, None, "block"),
    }
    pages_df = create_df(
        spark,
        "url string, host int, by_list int",
        [(url, 1, 2) for url in expected] * 2,
    )
    classified_df = classify_urls(with_conflicting_columns(pages_df), listed, mined)
    actual = collect_sorted_rows(
        classified_df, "url", "host", "path", "rule", "verdict", "by_list"
    )
    assert Counter(actual) == {(url, *result, 2): 2 for url, result in expected.items()}
    assert not re.search(
        "Python|Cartesian|NestedLoop", get_physical_plan(classified_df)
    )


def test_empty_input_returns_no_verdicts(spark, listed, mined):
    assert (
        classify_urls(create_df(spark, "url string", []), listed, mined).collect() == []
    )


def test_query_applies_only_host_rules_without_labels(spark, data_dir):
    classified_df = queries.url_filter_results(
        spark, str(data_dir), create_df(spark, LABELLED_URL_SCHEMA, [])
    )
    assert_matches_sql(
        classified_df.drop("mined_rule"),
        data_dir,
        load_sql("starwright.llm", "listed_verdicts"),
    )
