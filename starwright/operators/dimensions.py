"""Dimension maintenance: insert-only members with stable surrogate keys, and date dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, sequence, to_date

from starwright.operators.joins import prefilter_by_keys
from starwright.operators.ordering import number_rows


def missing_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in ``existing``. Both sides have unique keys, so the join cannot skew."""
    return incoming.join(
        prefilter_by_keys(existing.select(*keys), incoming, keys),
        list(keys),
        "left_anti",
    )


def build_new_members(
    incoming: DataFrame,
    existing: DataFrame,
    natural_key: str,
    surrogate_key: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the members to insert, assigning surrogate keys in natural key order after the current maximum.

    Existing members are never updated, so their keys and attributes stay as first loaded. With ``by``, one table
    holds several dimensions, each with its own key sequence.
    """
    numbered = number_rows(
        missing_rows(incoming, existing, [*by, natural_key]),
        [natural_key],
        "_number",
        by,
    )
    max_keys = existing.groupBy(*by).agg(F.max(surrogate_key).alias("_highest"))
    numbered = (
        numbered.join(max_keys, list(by), "left")
        if by
        else numbered.withColumn("_highest", max_keys.scalar())
    )
    return numbered.select(
        *incoming.columns, expr("nvl(_highest, 0) + _number").alias(surrogate_key)
    )


def get_distinct_dates(
    df: DataFrame, date_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return the distinct non-null dates across the given date or timestamp columns."""
    dates = explode(array(*(to_date(column) for column in date_cols))).alias(output_col)
    return df.select(dates).dropna().distinct()


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return every date from the minimum to the maximum of ``date_col``, or no rows if it has no values."""
    return df.agg(sequence(F.min(date_col), F.max(date_col)).alias("days")).select(
        explode("days").alias(date_col)
    )
