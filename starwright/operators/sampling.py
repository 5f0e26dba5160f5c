"""Reproducible samples and splits."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, conv, lit, md5, substring

from starwright.operators.ordering import values_at_ranks


def hash_sample(df: DataFrame, sample_key: Column, modulus: int) -> DataFrame:
    """Keep the rows for which the first 32 bits of the MD5 of ``sample_key`` are divisible by ``modulus``.

    Membership depends only on the row, so it is stable across reruns, repartitioning and new data, and can be
    reproduced in any engine with MD5.
    """
    return df.filter(
        conv(substring(md5(sample_key), 1, 8), 16, 10).cast("bigint") % modulus == 0
    )


def tail_fraction_predicate(
    df: DataFrame, order_col: str, fraction: Fraction
) -> Column:
    """Return a predicate that selects the last ``fraction`` of the rows ordered by ``order_col``.

    The cutoff is exact: the value at rank ``ceil(n * (1 - fraction))``. Rows equal to the cutoff are excluded.
    """
    quantile = 1 - fraction
    rank = f"(group_total * {quantile.numerator} + {quantile.denominator - 1}) DIV {quantile.denominator}"
    # Collect the cutoff as a string to avoid any time zone conversion of TIMESTAMP_NTZ values.
    cutoff = (
        values_at_ranks(df, order_col, {"cut": rank})
        .selectExpr("string(cut)")
        .first()[0]
    )
    return col(order_col) > lit(cutoff).cast(df.schema[order_col].dataType)
