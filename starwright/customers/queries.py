"""Customer job entry points that take a session and a directory containing ``dirty_customers.parquet``.

Outputs are written to a scratch directory; call the underlying job to choose the location.
"""

from pyspark.sql import DataFrame, SparkSession

from starwright.customers import cleaning, reports
from starwright.customers.job import run_cleaning
from starwright.operators.sizing import repartition_small_scan
from starwright.sources.csv_files import write_csv_lines
from starwright.sources.scratch import create_scratch_dir
from starwright.sources.tables import read_table


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dirty_customers")


def cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned customers and their reports, and return the cleaned rows."""
    return run_cleaning(
        spark, _read_customers(spark, data_dir), create_scratch_dir(spark, "customers")
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with normalized text and parsed dates and amounts."""
    return cleaning.standardize(
        repartition_small_scan(_read_customers(spark, data_dir))
    )


def duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows dropped by deduplication, with the reason for each."""
    return cleaning.dropped_rows(_read_customers(spark, data_dir))


def pivot_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw category-by-gender crosstab as CSV and return one row per cell."""
    table = reports.raw_crosstab(_read_customers(spark, data_dir))
    write_csv_lines(
        table.sheet(), f"{create_scratch_dir(spark, 'customers')}/crosstab_before"
    )
    return reports.flatten_crosstab(table)


def pivot_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned category-by-gender crosstab. Imputation affects neither column, so it is skipped."""
    deduplicated = cleaning.deduplicate_customers(_read_customers(spark, data_dir))
    return reports.clean_crosstab(deduplicated).wide(list(reports.GENDER_COLUMNS))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality indicators before and after cleaning."""
    customers = _read_customers(spark, data_dir)
    return reports.cleaning_report(customers, cleaning.clean(customers))


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts and ranked average spend by category, city and gender."""
    return reports.rank_segments(cleaning.clean(_read_customers(spark, data_dir)))
