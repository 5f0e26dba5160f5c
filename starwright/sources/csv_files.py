"""Strict, lossless CSV I/O. Values are read as unmodified strings, and any malformed file fails the entire read."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length
from pyspark.sql.types import StringType, StructField, StructType

from starwright.errors import SourceError
from starwright.functions.columns import alias_columns
from starwright.operators.joins import lookup_join, union_by_name
from starwright.operators.ordering import running_total
from starwright.plans.concurrency import map_concurrently
from starwright.sources.files import Folder
from starwright.sources.scratch import checkpoint, materialize

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
FIRST_RECORD_ROW = 2
CSV_GLOB = "*.{csv,csv.gz}"

# A file, directory or glob, or a list of them.
Paths = str | list[str]

# RFC 4180: quotes inside a quoted field are doubled, backslashes are literal, and surrounding whitespace is preserved.
# Unless charToEscapeQuoteEscaping is set to the quote character, the parser uses NUL and strips it from values.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    source: Paths,
    columns: Sequence[str],
    *,
    oldest_first: bool = False,
) -> DataFrame:
    """Read UTF-8 CSV files into string columns. Empty fields are read as empty strings.

    In addition to ``columns``, each record has ``source_path``, ``source_name``, ``source_row`` (the header is row 1,
    and a multiline record counts as one row) and ``file_pos``, its position across all input files.
    Files are ordered by path. With ``oldest_first``, they are ordered by modification time, then by path length (so
    that ``day9`` precedes ``day10``), then by path.

    Raises ``SourceError`` for a missing source, a header other than ``columns``, invalid UTF-8, an unescaped or
    unterminated quote, or a record with the wrong number of fields.
    """
    files_df = _inspect_files(spark, source, columns)
    line_seps = _validate_files(files_df, source, columns)
    parsed_df = union_by_name(
        _parse_records(spark, source, columns, *file_group)
        for file_group in _file_filters(files_df, line_seps).items()
    )
    try:
        records_df = materialize(parsed_df)
    except (Py4JJavaError, PySparkException) as error:
        if not any(
            marker in str(error) for marker in ("MALFORMED_", "TextParsingException")
        ):
            raise
        raise SourceError(
            f"{source} has a record with a stray quote or without {len(columns)} fields"
        ) from error
    order_by = ["_modified", length("source_path")] if oldest_first else []
    return _with_row_numbers(records_df, order_by).select(
        "file_pos", "source_path", "source_name", "source_row", *columns
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with ISO dates to a new directory, in the dialect that ``read_csv`` expects."""
    df.write.options(**DIALECT).csv(path, header=True, dateFormat="yyyy-MM-dd")


def write_csv_lines(lines_df: DataFrame, path: str) -> None:
    """Write a single column of preformatted CSV lines to a new directory, then rename the .txt files to .csv."""
    lines_df.write.text(path)
    folder = Folder(lines_df.sparkSession, path)
    map_concurrently(
        folder.spark,
        folder.names("*.txt"),
        lambda name: folder.rename(name, name.removesuffix("txt") + "csv"),
    )


def _inspect_files(
    spark: SparkSession, source: Paths, columns: Sequence[str]
) -> DataFrame:
    """Detect each file's validation ``problem`` and, for multiline files, its ``line_end`` in one splittable scan."""
    try:
        lines_df = spark.read.text(source, lineSep="\n")
    except AnalysisException as error:
        raise SourceError(f"cannot read {source}: {error.getCondition()}") from error
    annotated_df = lines_df.selectExpr(
        "_metadata.file_path AS source_path",
        "value",
        "_metadata.file_block_start = 0 AS in_first_block",
        "monotonically_increasing_id() AS place",
        "(octet_length(value) - octet_length(replace(value, '\"'))) % 2 AS open_quotes",
    ).withColumn(
        "is_header",
        col("in_first_block") & col("value").rlike(_header_pattern(columns)),
    )
    aggregations = {
        "problem": """
            CASE WHEN NOT bool_and(is_valid_utf8(value)) THEN 'invalid UTF-8'
                 WHEN NOT min(IF(is_header, place, NULL)) <=> min(IF(in_first_block, place, NULL)) THEN 'a wrong header'
                 WHEN sum(open_quotes) % 2 = 1 THEN 'an unterminated quote' END""",
        "line_end": r"""
            CASE WHEN bool_or(open_quotes = 1 OR contains(rtrim('\r', value), '\r'))
                 THEN IF(min_by(endswith(value, '\r'), IF(is_header, place, NULL)), '\r\n', '\n') END""",
    }
    # Zero-byte files produce no lines, so they only appear in the file listing.
    input_file_count = len(lines_df.inputFiles())
    files_df = checkpoint(
        annotated_df.groupBy("source_path").agg(*alias_columns(aggregations))
    )
    if not input_file_count or files_df.count() < input_file_count:
        raise SourceError(
            f"refused {source}: there is no file, or one without even a header"
        )
    return files_df


def _header_pattern(columns: Sequence[str]) -> str:
    columns_pattern = ",".join(rf'(?:\Q{name}\E|"\Q{name}\E")' for name in columns)
    return rf"^{BYTE_ORDER_MARK}?{columns_pattern}\r?\z"


def _validate_files(
    files_df: DataFrame, source: Paths, columns: Sequence[str]
) -> list[str | None]:
    """Raise if any file is invalid; otherwise return the distinct line separators, from least to most common."""
    groups = (
        files_df.groupBy("problem", "line_end")
        .agg(*alias_columns({"example": "min(source_path)", "n": "count(*)"}))
        .collect()
    )
    if errors := [
        f"{group.example} has {group.problem}" for group in groups if group.problem
    ]:
        raise SourceError(
            f"{source} is not UTF-8 CSV headed {','.join(columns)}: "
            + "; ".join(errors)
        )
    return [group.line_end for group in sorted(groups, key=lambda group: group.n)]


def _file_filters(
    files_df: DataFrame, line_seps: list[str | None]
) -> dict[str | None, Column]:
    """Map each line separator to a filter that prunes the files with a different separator from the scan.

    Only paths of files that differ from the most common separator are collected, so uniform input collects none.
    """
    *other_seps, most_common_sep = line_seps
    other_files = (
        files_df.filter(~col("line_end").eqNullSafe(most_common_sep)).collect()
        if other_seps
        else []
    )
    path = col("_metadata.file_path")
    filters = {
        sep: path.isin(
            [file.source_path for file in other_files if file.line_end == sep]
        )
        for sep in other_seps
    }
    return filters | {
        most_common_sep: ~path.isin([file.source_path for file in other_files])
    }


def _parse_records(
    spark: SparkSession,
    source: Paths,
    columns: Sequence[str],
    line_sep: str | None,
    file_filter: Column,
) -> DataFrame:
    """Parse the files matching ``file_filter``. A multiline file is read by one task; others are split into blocks."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    reader = spark.read.options(
        **DIALECT, header=True, mode="FAILFAST", unescapedQuoteHandling="RAISE_ERROR"
    )
    # An explicit lineSep prevents the parser from normalizing line breaks inside quoted fields.
    records_df = reader.csv(
        source, schema, multiLine=line_sep is not None, lineSep=line_sep
    )
    return records_df.filter(file_filter).selectExpr(
        "_metadata.file_path AS source_path",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS source_name",
        "_metadata.file_modification_time AS _modified",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _place",
        *(f"nvl(`{name}`, '') AS `{name}`" for name in columns),
    )


def _with_row_numbers(
    records_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add per-file and global row numbers, using per-block offsets to avoid sorting the records."""
    block_key = ["source_path", "_block"]
    blocks_df = records_df.groupBy(*block_key, "_modified").agg(
        count("*").alias("size"), F.min("_place").alias("first")
    )
    block_end_id = col("size") + col("first")
    offsets_df = running_total(blocks_df, [*order_by, *block_key], "size").select(
        *block_key,
        (
            F.sum("size").over(Window.partitionBy("source_path").orderBy("_block"))
            - block_end_id
        ).alias("_in_file"),
        (col("running_total") - block_end_id).alias("_in_delivery"),
    )
    return lookup_join(
        records_df, materialize(offsets_df), block_key, "inner", row_key=["_place"]
    ).selectExpr(
        "*",
        f"_place + _in_file + {FIRST_RECORD_ROW} AS source_row",
        "_place + _in_delivery + 1 AS file_pos",
    )
