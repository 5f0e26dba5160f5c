"""Small DataFrames built from literals. Unlike ``createDataFrame``, this does not start a Python worker."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL ``schema``. If empty, it is optimized out of any plan that uses it."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    parsed = from_json(
        lit(json.dumps(records, default=str)),
        ArrayType(struct_type),
        {"mode": "FAILFAST"},
    )
    df = spark.range(0, 1, numPartitions=1).select(inline(parsed))
    return df if records else df.limit(0)
