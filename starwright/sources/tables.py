"""Readers and schema validation for job sources."""

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwright.errors import SourceError
from starwright.plans.concurrency import map_concurrently
from starwright.sources.csv_files import CSV_GLOB, read_csv
from starwright.sources.files import Folder

# A DataFrame, or a path to a Parquet table or CSV files.
Source = DataFrame | str

_CSV_LINEAGE = ("source_path", "source_name", "source_row")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, raising ``SourceError`` if it is missing."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise SourceError(f"cannot read {path}: {error.getCondition()}") from error


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables from ``data_dir`` concurrently and return them keyed by name."""
    return map_concurrently(
        spark, names, lambda name: read_table(spark, data_dir, name)
    )


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path points to CSV files or a folder containing them."""
    return (
        path.endswith((".csv", ".csv.gz"))
        or Folder(spark, path).last_name(CSV_GLOB) is not None
    )


def read_delivery(
    spark: SparkSession, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Read a CSV, Parquet or DataFrame source and validate that it has ``file_pos`` followed by ``columns``."""
    if isinstance(source, str):
        source = (
            read_csv(spark, source, columns)
            if is_csv(spark, source)
            else read_parquet(spark, source)
        )
    actual_columns = [name for name in source.columns if name not in _CSV_LINEAGE]
    if actual_columns != ["file_pos", *columns]:
        raise SourceError(
            f"the source has the columns {actual_columns}, not {['file_pos', *columns]}"
        )
    return source.select(*actual_columns)


def require_columns(name: str, actual: StructType, expected: StructType) -> None:
    """Raise unless every expected column is present with its expected type."""
    actual_types = {field.name: field.dataType for field in actual}
    if mismatched := [
        field.simpleString()
        for field in expected
        if actual_types.get(field.name) != field.dataType
    ]:
        raise SourceError(f"{name} lacks the declared columns {', '.join(mismatched)}")


def require_structure(name: str, actual: StructType, expected: StructType) -> None:
    """Raise unless the leading columns match ``expected`` in name, type and order, and extra columns are nullable."""
    leading_fields = [field.simpleString() for field in actual.fields[: len(expected)]]
    expected_fields = [field.simpleString() for field in expected]
    if leading_fields != expected_fields:
        raise SourceError(
            f"{name} starts with the columns {leading_fields}, not {expected_fields}"
        )
    if non_nullable := [
        field.name for field in actual.fields[len(expected) :] if not field.nullable
    ]:
        raise SourceError(
            f"{name} has extra columns that cannot be left null: {', '.join(non_nullable)}"
        )
