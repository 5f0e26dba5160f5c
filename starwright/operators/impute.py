"""Missing value imputation from a column's non-null values. If there are none, nulls are left unchanged.

Each function reads its input twice, so pass a stored table or a materialized DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, isnull, lit, struct

from starwright.operators.joins import lookup_join
from starwright.operators.ordering import exact_median
from starwright.sources.scratch import materialize


def fill_with_mode(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls with the most frequent value, breaking ties by the lowest value."""
    frequencies = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("_copies"))
    )
    mode = frequencies.orderBy(desc("_copies"), column).limit(1).select(column)
    return df.withColumn(column, coalesce(column, mode.scalar()))


def fill_with_median(
    df: DataFrame, column: str, by: Sequence[str] = (), *, then_overall: bool = False
) -> DataFrame:
    """Fill nulls with the exact median of the row's ``by`` group, or of all rows. Null keys form their own group.

    With ``then_overall``, all-null groups fall back to the overall median, which includes the values just imputed.
    Both medians come from one histogram, and the overall median is computed only if a group needs it.
    """
    if not by:
        return df.withColumn(
            column, coalesce(column, exact_median(df, column).scalar())
        )
    keyed = df.withColumn("_of", struct(*by))
    histogram = materialize(keyed.groupBy("_of", column).agg(count("*").alias("_rows")))
    # Materialize the medians so that lookup_join knows their size and can decide whether to broadcast them.
    medians = materialize(
        exact_median(histogram, column, ["_of"], "_rows").withColumnRenamed(
            "median", "_fill"
        )
    )

    def impute_by_group(input_df: DataFrame) -> DataFrame:
        return lookup_join(input_df, medians, ["_of"]).withColumn(
            column, coalesce(column, "_fill")
        )

    imputed = impute_by_group(keyed).select(*df.columns)
    if (
        then_overall
        and not (imputed_histogram := impute_by_group(histogram))
        .filter(isnull(column))
        .isEmpty()
    ):
        overall_median = exact_median(imputed_histogram, column, copies="_rows")
        fill_value = lit(overall_median.first().median).cast(
            overall_median.schema["median"].dataType
        )
        return imputed.withColumn(column, coalesce(column, fill_value))
    return imputed
