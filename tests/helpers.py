"""Helpers for creating test DataFrames and comparing them with Python values and SQL results."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, using Arrow so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_single_row(df: DataFrame) -> dict:
    (row,) = df.collect()
    return row.asDict()


def apply_column_function(
    spark: SparkSession, column_fn, texts: Iterable[str | None]
) -> dict:
    """Apply a column function to each text and return a mapping from input to result."""
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(df.repartition(1).select("text", column_fn("text")).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for table_path in data_dir.glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: Path, sql: str) -> None:
    """Assert that ``df`` has the same columns and multiset of rows as the DuckDB query, within float tolerance."""
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    actual = collect_sorted_rows(df)
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert len(actual) == len(
        expected
    ), f"surplus {list(extra)[:3]}, lacking {list(missing)[:3]}"
    for actual_row, expected_row in zip(
        _sort_rows(extra.elements()), _sort_rows(missing.elements()), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
