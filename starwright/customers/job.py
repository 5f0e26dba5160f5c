"""The customer cleaning job, which reads one source and writes the cleaned data and its reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from starwright.customers.cleaning import FIELDS, clean
from starwright.customers.reports import clean_crosstab, cleaning_report, raw_crosstab
from starwright.errors import SourceError
from starwright.functions.numbers import parse_integer
from starwright.functions.text import is_blank, strip
from starwright.plans.concurrency import run_concurrently
from starwright.sources.csv_files import write_csv, write_csv_lines
from starwright.sources.files import Folder
from starwright.sources.scratch import materialize
from starwright.sources.tables import Source, read_delivery

OUTPUTS = ("clean_customers", "cleaning_report", "crosstab_before", "crosstab_after")


def read_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Read customers with a numeric id. Raise on an unparseable id, since a null would merge distinct customers."""
    customers = read_delivery(spark, source, FIELDS)
    if dict(customers.dtypes)["id_cliente"] != "string":
        return customers
    parsed_id = parse_integer(strip("id_cliente"), "bigint")
    if invalid_row := customers.filter(
        isnull(parsed_id) & ~is_blank("id_cliente")
    ).first():
        raise SourceError(
            f"id_cliente {invalid_row.id_cliente!r} in record {invalid_row.file_pos} is not an integer"
        )
    return customers.withColumn("id_cliente", parsed_id)


def run_cleaning(spark: SparkSession, source: Source, output_dir: str) -> DataFrame:
    """Clean the customer file, write ``OUTPUTS`` as CSV under ``output_dir``, and return the cleaned rows."""
    folder = Folder(spark, output_dir)
    folder.refuse_existing(OUTPUTS)
    clean_path, report_path, before_path, after_path = map(folder.child, OUTPUTS)
    customers = read_customers(spark, source)
    cleaned, _ = run_concurrently(
        spark,
        lambda: materialize(clean(customers)),
        lambda: write_csv_lines(raw_crosstab(customers).sheet(), before_path),
    )
    run_concurrently(
        spark,
        lambda: write_csv(cleaned.orderBy("file_pos").select(*FIELDS), clean_path),
        lambda: write_csv(cleaning_report(customers, cleaned), report_path),
        lambda: write_csv_lines(clean_crosstab(cleaned).sheet(), after_path),
    )
    return cleaned
