"""A byte-level interpolated modified Kneser-Ney model (Chen and Goodman, 1998), stored in distributed tables."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    least,
    lit,
    map_from_entries,
    shiftright,
    struct,
)

from starwright.llm.ngrams import join_contexts, ngram_suffix
from starwright.sources.scratch import materialize

# Discounts for n-gram counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def estimate_discounts(count_freqs: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from the number of n-grams with counts 1, 2, 3 and 4."""
    if not all(count_freqs[k] for k in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
    discounts = tuple(
        k - (k + 1) * ratio * count_freqs[k + 1] / count_freqs[k] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


class KneserNey:
    """Kneser-Ney model built from ``counts``: one row per packed ``order``-byte n-gram (``unit``, ``count``).

    Lower orders use continuation counts (the number of distinct preceding bytes), and the lowest order is interpolated
    with the uniform distribution. No pruning is applied. If ``counts`` is empty, the model is uniform.
    """

    def __init__(self, counts: DataFrame, order: int):
        self._contexts = {}
        for context_length in reversed(range(order)):
            counts = materialize(counts)
            count_freqs = (
                counts.filter("count <= 4").groupBy("count").agg(count("*")).collect()
            )
            discounts = estimate_discounts(Counter(dict(count_freqs)))
            self._contexts[context_length] = _aggregate_by_context(counts, discounts)
            counts = counts.groupBy(
                ngram_suffix("unit", context_length).alias("unit")
            ).count()

    def code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """Return each ``unit`` with ``bits``, the code length of its last byte in context. Uses one join per order."""
        scored = ngrams.select("unit", lit(1 / 256).alias("probability"))
        for context_length, contexts in sorted(self._contexts.items()):
            scored = join_contexts(scored, contexts, context_length).selectExpr(
                "unit",
                """coalesce(
                    (coalesce(try_element_at(discounted, unit & 255), 0) + reserved * probability) / total, probability
                ) AS probability""",
            )
        return scored.selectExpr("unit", "-log2(probability) AS bits")


def _aggregate_by_context(counts: DataFrame, discounts: tuple[float, ...]) -> DataFrame:
    """Compute each context's ``total`` count, ``discounted`` next-byte counts and backoff mass (``reserved``)."""
    discount = get(lit(list(discounts)), least("count", lit(3)).cast("int") - 1)
    next_byte_entry = struct(ngram_suffix("unit", 1), col("count") - discount)
    return counts.groupBy(shiftright("unit", 8).alias("context")).agg(
        F.sum("count").alias("total"),
        map_from_entries(collect_list(next_byte_entry)).alias("discounted"),
        F.sum(discount).alias("reserved"),
    )
