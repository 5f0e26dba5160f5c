"""Named row-level validation rules, each a SQL predicate that valid rows satisfy."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

Rules = Mapping[str, str]


def _violation_sql(predicate: str, unknown_passes: bool) -> str:
    return f"({predicate}) IS {'FALSE' if unknown_passes else 'NOT TRUE'}"


def broken_rules(rules: Rules, *, unknown_passes: bool = False) -> Column:
    """Return an array of the names of the rules a row violates, in declaration order.

    A predicate that evaluates to NULL is a violation. With ``unknown_passes`` it passes, as in a SQL CHECK constraint.
    """
    names = [
        when(expr(_violation_sql(rule, unknown_passes)), name).otherwise("")
        for name, rule in rules.items()
    ]
    return array_remove(array(*names), "")


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns while preventing predicate pushdown.

    Spark pushes an ordinary filter below projections by inlining their expressions, which would parse each field
    once per reference. A filter on a generator's output is not pushed down.
    """
    return (
        df.withColumn("_keep", expr(f"explode(array({condition}))"))
        .filter("_keep")
        .drop("_keep")
    )


def violations(
    df: DataFrame, rules: Rules, *, unknown_passes: bool = False
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule's name in ``rule_name``."""
    return df.withColumn(
        "rule_name", explode(broken_rules(rules, unknown_passes=unknown_passes))
    )


def count_violations(
    df: DataFrame, rules: Rules, position_col: str, *, unknown_passes: bool = False
) -> DataFrame:
    """Summarize each rule in a single pass: rows ``checked``, ``violations`` and the ``first_pos`` of a violation."""
    rule_stats = [
        struct(
            lit(name).alias("rule_name"),
            expr("count(*) AS checked"),
            expr(f"count_if({_violation_sql(rule, unknown_passes)}) AS violations"),
            expr(
                f"min({position_col}) FILTER (WHERE {_violation_sql(rule, unknown_passes)}) AS first_pos"
            ),
        )
        for name, rule in rules.items()
    ]
    return df.agg(array(*rule_stats).alias("outcomes")).select(inline("outcomes"))
