"""Extract flight CSV files as raw string columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starwright.errors import SourceError
from starwright.flights.conform import RAW_COLUMNS
from starwright.sources.csv_files import read_csv
from starwright.sources.digests import compute_file_digests
from starwright.sources.scratch import checkpoint


@dataclass(frozen=True)
class ExtractResult:
    """``records`` has ``file_pos`` and the 26 string columns; ``files`` has each file's path, size and SHA-256."""

    records: DataFrame
    files: DataFrame


def extract_csv(spark: SparkSession, source: str) -> ExtractResult:
    """Read a CSV batch, raising an error if it is missing, malformed or empty, or has an unexpected header."""
    records = read_csv(spark, source, RAW_COLUMNS).select("file_pos", *RAW_COLUMNS)
    if records.isEmpty():
        raise SourceError(f"{source} has no records")
    return ExtractResult(records, checkpoint(compute_file_digests(spark, source)))
