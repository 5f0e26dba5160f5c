"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), stored in distributed tables.

Each byte is decomposed into eight binary decisions, most significant bit first. A decision is keyed by a leading 1
followed by the bits already known, and has its own tree over the preceding bytes. Each node stores the
Krichevsky-Trofimov probability ``Pe`` of its observed bits and the weighted probability
``Pw = (Pe + product of the children's Pw) / 2``. Both depend only on counts, not on text order, so the trees are built
by aggregation, one depth at a time.
"""

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    expr,
    lit,
    log,
    map_from_entries,
    struct,
)

from starwright.llm.ngrams import join_contexts, ngram_suffix
from starwright.sources.scratch import materialize

# The eight decision keys for the last byte of ``unit``, each with the observed bit appended.
_BIT_DECISIONS_SQL = f"array({', '.join(f'shiftright((unit & 255) + 256, {shift})' for shift in reversed(range(8)))})"

_MIX_WITH_CHILDREN_SQL = f"""zip_with(
    transform({_BIT_DECISIONS_SQL}, choice -> named_struct('bit', choice & 1, 'node', try_element_at(nodes, choice DIV 2))),
    probabilities,
    (seen, deeper) -> coalesce(if(seen.bit = 1, seen.node.one, seen.node.zero) + seen.node.rest * deeper, deeper)
) AS probabilities"""


class ContextTree:
    """Context trees built from ``counts``: one row per packed ``depth + 1``-byte n-gram (``unit``, ``count``)."""

    def __init__(self, counts: DataFrame, depth: int):
        nodes = counts.selectExpr(
            "*", f"explode({_BIT_DECISIONS_SQL}) AS choice"
        ).selectExpr(
            "shiftright(unit, 8) AS context",
            "choice DIV 2 AS decision",
            "count * (1 - choice % 2) AS zeros",
            "count * (choice % 2) AS ones",
            "double(NULL) AS log_weighted",
        )
        self._contexts = {}
        for context_length in reversed(range(depth + 1)):
            nodes = materialize(_build_parent_nodes(nodes, context_length))
            self._contexts[context_length] = _aggregate_by_context(nodes)

    def code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """Return each ``unit`` with ``bits``, the code length of its last byte given the preceding bytes.

        This is the decrease in the roots' ``log2(Pw)`` if the byte were added to the training text. Nodes unseen in
        training predict 0.5. Requires one join per depth.
        """
        scored = ngrams.selectExpr("unit", "array_repeat(0.5d, 8) AS probabilities")
        for context_length, contexts in self._contexts.items():
            scored = join_contexts(scored, contexts, context_length).selectExpr(
                "unit", _MIX_WITH_CHILDREN_SQL
            )
        return scored.selectExpr(
            "unit",
            "aggregate(probabilities, 0d, (bits, one) -> bits - log2(one)) AS bits",
        )


def _build_parent_nodes(children: DataFrame, context_length: int) -> DataFrame:
    """Build the nodes at depth ``context_length``. ``log_odds`` is in favour of the children, and null for leaves."""
    nodes = children.groupBy(
        ngram_suffix("context", context_length).alias("context"), "decision"
    ).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("log_children"),
    )
    zeros, ones = col("zeros"), col("ones")
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    with_odds = nodes.withColumn("log_own", log_kt).withColumn(
        "log_odds", expr("log_children - log_own")
    )
    mixture_sql = "log_own + coalesce(greatest(log_odds, 0) + log1p(exp(-abs(log_odds))) - ln(2), 0)"
    return with_odds.selectExpr(
        "context",
        "decision",
        "zeros",
        "ones",
        "log_odds",
        f"{mixture_sql} AS log_weighted",
    )


def _aggregate_by_context(nodes: DataFrame) -> DataFrame:
    """For each context, map decisions to their weighted ``zero`` and ``one`` estimates and child weight (``rest``)."""
    node_weight = coalesce(1 / (1 + exp("log_odds")), lit(1.0))
    scale = node_weight / expr("zeros + ones + 1")
    node = struct(
        (scale * (col("zeros") + 0.5)).alias("zero"),
        (scale * (col("ones") + 0.5)).alias("one"),
        (1 - node_weight).alias("rest"),
    )
    return nodes.groupBy("context").agg(
        map_from_entries(collect_list(struct("decision", node))).alias("nodes")
    )


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument by 8 for nine-digit accuracy."""
    shifted = value + 8
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5)
    rising_factorial = reduce(mul, (value + offset for offset in range(8)))
    return (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
