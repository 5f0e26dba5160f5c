"""URL filtering with explicit host rules and association rules mined from labelled URLs.

All processing runs in the JVM. Both rule types are tables joined to URLs through an inverted index, so either can be
any size. Every step deduplicates URLs or aggregates first, which avoids shuffling a whole host into one task.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    translate,
    when,
)

from starwright.functions.columns import ColumnLike, as_column, make_unique_column_name
from starwright.operators.joins import lookup_join, union_by_name
from starwright.operators.sizing import get_shuffle_partitions
from starwright.sources.scratch import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Basket item representing the label. It cannot collide with URL tokens, which all contain a colon.
_BLOCKED = "blocked"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds that a token itemset must meet to become a blocking rule.

    The blocked URLs containing it must number at least ``min_urls`` and make up at least ``min_support`` of all
    labelled URLs. At least ``min_confidence`` of the labelled URLs containing it must be blocked.

    FP-growth enumerates all 2 ** n itemsets of a URL with n frequent tokens, so URLs with more than ``basket_tokens``
    are mined level-wise instead, which allows early pruning. That setting does not affect the resulting rules.
    """

    min_support: float = 0.002
    min_urls: int = 5
    min_confidence: float = 0.9
    basket_tokens: int = 10


def url_host(url: ColumnLike) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: ColumnLike) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without ``://``."""
    return _extract_url_part(url, 2)


def url_tokens(url: ColumnLike) -> Column:
    """Split a URL into distinct lowercase alphabetic tokens such as ``host:shop``, ``path:en`` and ``query:id``."""

    def extract_tokens(group: int, prefix: str) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            extract_tokens(1, "host"),
            extract_tokens(2, "path"),
            extract_tokens(3, "query"),
        )
    )


def mine_rules(
    labelled: DataFrame,
    config: RuleMiningConfig | None = None,
    url: ColumnLike = "url",
    blocked: ColumnLike = "blocked",
) -> DataFrame:
    """Mine blocking rules with FP-growth: sorted ``tokens``, ``anchor`` (rarest token), ``support`` and ``confidence``.

    Supersets of another rule are redundant and are dropped. Rows with a null URL or label are ignored, and the rest are
    deduplicated so that repeated crawls of one URL cannot create a rule. Input without labels produces no rules.
    """
    config = config or RuleMiningConfig()
    examples = (
        labelled.select(
            as_column(url).alias("url"), as_column(blocked).alias("blocked")
        )
        .dropna()
        .distinct()
    )
    examples = materialize(examples.withColumn("url_tokens", url_tokens("url")))
    total = max(1, examples.count())
    min_count = max(1, config.min_urls, math.ceil(config.min_support * total))
    occurrences = examples.select(
        "url", "blocked", explode("url_tokens").alias("token")
    )
    frequent_tokens = materialize(
        _with_label_counts(occurrences, "token").filter(
            col("blocked_urls") >= min_count
        )
    )

    baskets = materialize(
        _build_baskets(occurrences, frequent_tokens).withColumn(
            "wide", size("url_tokens") > config.basket_tokens
        )
    )
    candidates = [
        _mine_fp_growth_candidates(baskets, min_count, config),
        *_mine_levelwise_candidates(baskets, min_count, config),
    ]
    indexed = materialize(
        _with_anchor_token(
            union_by_name(candidates).select(sort_array("tokens").alias("tokens")),
            frequent_tokens,
        )
    )

    counts = _with_label_counts(_matches(examples, indexed), "tokens", "anchor")
    valid_rules = counts.filter(
        (col("blocked_urls") >= min_count)
        & (col("confidence") >= config.min_confidence)
    )
    rules = materialize(
        valid_rules.selectExpr(
            "tokens", "anchor", f"blocked_urls / {total} AS support", "confidence"
        )
    )
    redundant = _matches(rules.selectExpr("tokens AS url_tokens"), rules).filter(
        "tokens <> url_tokens"
    )
    return materialize(
        rules.join(redundant.selectExpr("url_tokens AS tokens"), "tokens", "left_anti")
    )


def classify_urls(
    pages: DataFrame,
    host_rules: DataFrame,
    mined_rules: DataFrame,
    url: ColumnLike = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching host ``rule``, the ``verdict`` and the matching ``mined_rule``.

    ``host_rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains
    by path prefix. The longest match takes precedence, and ties resolve to block. If none matches, a URL is blocked
    when it contains all tokens of a rule from ``mine_rules``; the highest-confidence rule is reported.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. Long URLs are not truncated.
    All rows are preserved, including duplicates, and empty input stays empty. Host rules with a null field are ignored.
    Other columns pass through, but any with the same name as an output column are overwritten.
    """
    key_col, host_rule_col, mined_rule_col = (
        make_unique_column_name(pages, name)
        for name in ("whole_url", "by_list", "by_mining")
    )
    keyed = pages.withColumn(key_col, coalesce(as_column(url), lit("")))
    urls = materialize(keyed.select(col(key_col).alias("url")).distinct())
    mined_matches = _matches(
        urls.withColumn("url_tokens", url_tokens("url")), mined_rules
    )
    best_mined = mined_matches.groupBy("url").agg(
        expr("max(struct(confidence, support, tokens))").alias(mined_rule_col)
    )
    matches = (
        _find_longest_match(urls, host_rules)
        .withColumnRenamed("rule", host_rule_col)
        .join(best_mined, "url", "full")
    )
    joined = lookup_join(
        keyed, materialize(matches.withColumnRenamed("url", key_col)), [key_col]
    )
    mined_verdict = when(col(mined_rule_col).isNull(), "allow").otherwise("block")
    output_cols = {
        "host": url_host(key_col),
        "path": url_path(key_col),
        "rule": col(host_rule_col)["rule"],
        "verdict": coalesce(col(host_rule_col)["verdict"], mined_verdict),
        "mined_rule": array_join(col(mined_rule_col)["tokens"], " "),
    }
    return joined.withColumns(output_cols).drop(key_col, host_rule_col, mined_rule_col)


def _extract_url_part(url: ColumnLike, group: int) -> Column:
    return coalesce(regexp_extract(as_column(url), _URL_PATTERN, group), lit(""))


def _with_label_counts(examples: DataFrame, *group_cols: str) -> DataFrame:
    counts = examples.groupBy(*group_cols).agg(
        count("*").alias("urls"), count_if("blocked").alias("blocked_urls")
    )
    return counts.withColumn("confidence", expr("blocked_urls / urls"))


def _build_baskets(occurrences: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Build one basket per labelled URL with its frequent ``url_tokens``, rarest first, and its ``blocked`` label."""
    sorted_tokens = expr(
        "sort_array(collect_list(struct(urls, token))).token AS url_tokens"
    )
    return (
        lookup_join(occurrences, frequent_tokens, ["token"], "inner")
        .groupBy("url", "blocked")
        .agg(sorted_tokens)
        .drop("url")
    )


def _mine_fp_growth_candidates(
    baskets: DataFrame, min_count: int, config: RuleMiningConfig
) -> DataFrame:
    """Return candidate itemsets (``tokens``), including every rule that matches no ``wide`` blocked URL.

    Excluding wide URLs preserves the support of these rules and can only increase their confidence.
    """
    items = when(col("blocked"), array_append("url_tokens", _BLOCKED)).otherwise(
        col("url_tokens")
    )
    narrow_baskets = baskets.filter("NOT wide").select(items.alias("items"))
    fp_growth = FPGrowth(
        minSupport=min(1.0, (min_count - 0.5) / max(1, narrow_baskets.count())),
        minConfidence=config.min_confidence,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    blocking_rules = fp_growth.fit(narrow_baskets).associationRules.filter(
        array_contains("consequent", _BLOCKED)
    )
    return blocking_rules.selectExpr("antecedent AS tokens")


def _mine_levelwise_candidates(
    baskets: DataFrame, min_count: int, config: RuleMiningConfig
) -> Iterator[DataFrame]:
    """Yield candidate itemsets (``tokens``) by size, including every minimal rule that matches a ``wide`` blocked URL.

    An itemset is not extended once it qualifies as a rule or falls below ``min_count``. It is also pruned if its last
    token excludes no allowed URL, since any extension would be at least as good without that token.
    """
    candidates = baskets.withColumn("anchor", explode("url_tokens"))
    candidates = candidates.selectExpr(
        "*", "array(anchor) AS tokens", "bigint(NULL) AS allowed_before"
    )
    is_confident = (
        expr("blocked_urls / (blocked_urls + allowed)") >= config.min_confidence
    )
    remaining_tokens_sql = "slice(url_tokens, int(array_position(url_tokens, element_at(tokens, -1))) + 1, size(url_tokens))"
    frontier = baskets.filter("wide AND blocked")
    while not frontier.isEmpty():
        counts = candidates.groupBy("tokens", "anchor", "allowed_before").agg(
            expr("count_if(blocked) AS blocked_urls"),
            expr("count_if(NOT blocked) AS allowed"),
            expr("any(wide AND blocked) AS wanted"),
        )
        itemsets = materialize(
            counts.filter(
                f"wanted AND blocked_urls >= {min_count} AND NOT allowed <=> allowed_before"
            )
        )
        yield itemsets.filter(is_confident).select("tokens")
        frontier = itemsets.filter(~is_confident).selectExpr(
            "tokens", "anchor", "allowed AS allowed_before"
        )
        candidates = _matches(baskets, frontier).withColumn(
            "token", explode(expr(remaining_tokens_sql))
        )
        candidates = candidates.withColumn(
            "tokens", array_append("tokens", col("token"))
        )


def _with_anchor_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest token (``anchor``) to avoid evaluating it against most URLs."""
    rule_tokens = lookup_join(
        rules.withColumn("token", explode("tokens")),
        frequent_tokens,
        ["token"],
        "inner",
    )
    return rule_tokens.groupBy("tokens").agg(
        expr("min_by(token, (urls, token)) AS anchor")
    )


def _matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of its ``url_tokens``."""
    candidates = lookup_join(
        urls.withColumn("anchor", explode_outer("url_tokens")),
        rules,
        ["anchor"],
        "inner",
    )
    return candidates.filter("size(array_except(tokens, url_tokens)) = 0")


def _find_longest_match(urls: DataFrame, host_rules: DataFrame) -> DataFrame:
    """Return the longest matching host ``rule`` for each ``url``, omitting unmatched URLs."""
    rules = (
        host_rules.selectExpr("lower(host) AS domain", "path AS prefix", "verdict")
        .dropna()
        .filter("domain <> ''")
    )
    max_labels = rules.selectExpr(
        r"coalesce(max(size(split(domain, '\\.'))), 1)"
    ).first()[0]
    # Deduplicate because substring_index returns the full host once n exceeds its number of labels.
    domains = expr(
        f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    )
    parsed_urls = urls.select(
        "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    domain_matches = lookup_join(
        parsed_urls.withColumn("domain", explode(domains)), rules, ["domain"], "inner"
    )
    longest_match_sql = "max(struct(length(domain || prefix) AS size, verdict, domain || prefix AS rule)) AS rule"
    return (
        domain_matches.filter("startswith(path, prefix)")
        .groupBy("url")
        .agg(expr(longest_match_sql))
    )
