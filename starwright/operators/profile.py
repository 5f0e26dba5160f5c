"""Single-scan profiling of string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, theta_sketch_agg, theta_sketch_estimate

from starwright.functions.columns import alias_columns
from starwright.functions.text import is_blank
from starwright.sources.literals import literal_table

# A sketch with 2**14 entries is exact up to that many distinct values, with a standard error of 0.8% beyond that.
SKETCH_SIZE_LOG2 = 14


def profile_columns(
    df: DataFrame, columns: Sequence[str], blanks_expected: Column
) -> DataFrame:
    """Count blanks, exact distinct values, non-uppercase values and values with a comma per ``column_name``.

    ``expected_blanks`` counts the blanks in rows where ``blanks_expected`` is true. Values are pre-aggregated, so each
    distinct value is shuffled once per task and inspected once.
    """
    flagged_df = df.select(*columns, blanks_expected.alias("expected"))
    long_df = flagged_df.unpivot("expected", list(columns), "column_name", "value")
    counts_df = long_df.groupBy("column_name", "value").agg(
        *alias_columns({"n": "count(*)", "n_expected": "count_if(expected)"})
    )
    aggregations = {
        "total_rows": "sum(n)",
        "blanks": "sum(n) FILTER (WHERE blank)",
        "expected_blanks": "sum(n_expected) FILTER (WHERE blank)",
        "other_blanks": "sum(n - n_expected) FILTER (WHERE blank)",
        "distinct_values": "count_if(NOT blank)",
        "not_upper": "sum(n) FILTER (WHERE value <> upper(value))",
        "with_comma": "sum(n) FILTER (WHERE contains(value, ','))",
    }
    profile_df = (
        counts_df.withColumn("blank", is_blank("value"))
        .groupBy("column_name")
        .agg(*alias_columns(aggregations))
    )
    return _fill_missing_column_counts(profile_df, columns)


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``non_blank`` count and a ``distinct_estimate`` per ``column_name``, shuffling only sketches.

    A theta sketch depends only on the set of values, so duplicates and partitioning do not affect the estimate.
    """
    long_df = df.unpivot([], list(columns), "column_name", "value").filter(
        ~is_blank("value")
    )
    estimate = theta_sketch_estimate(theta_sketch_agg("value", SKETCH_SIZE_LOG2))
    estimates_df = long_df.groupBy("column_name").agg(
        count("*").alias("non_blank"), estimate.alias("distinct_estimate")
    )
    return _fill_missing_column_counts(estimates_df, columns)


def _fill_missing_column_counts(
    counts_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    names_df = literal_table(
        counts_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(counts_df, "column_name", "left").fillna(0)
