"""SHA-256 digests of source files of any size, streamed through Spark's built-in readers on the executors."""

import codecs
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.sources.scratch import create_scratch_dir

_DIGEST_SCHEMA = "source_path string, source_sha256 string"
# Make Hadoop read gzip files without decompressing them. The shaded Hadoop client renames the second setting.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}


def compute_file_digests(spark: SparkSession, source: str) -> DataFrame:
    """Return ``source_path``, ``source_bytes`` and ``source_sha256`` for each non-empty plain or gzip source file.

    Each file is read line by line in a single task because hashing is sequential. The line reader strips any leading
    byte-order mark (BOM) and trailing newline, so both are inferred from the file size.
    """

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain_hash = hashlib.sha256()
        bom_hash = hashlib.sha256(codecs.BOM_UTF8)
        bytes_read = 0
        metadata = None
        for batch in batches:
            content = (b"\n" if metadata else b"") + b"\n".join(
                batch["line"].to_pylist()
            )
            plain_hash.update(content)
            bom_hash.update(content)
            bytes_read += len(content)
            metadata = batch["file"][0].as_py()
        if metadata:
            has_bom, has_trailing_newline = divmod(
                metadata["file_size"] - bytes_read, len(codecs.BOM_UTF8)
            )
            if not {has_bom, has_trailing_newline} <= {0, 1}:
                raise ValueError(
                    f"{metadata['file_path']} changed while it was read, or is compressed but not by gzip"
                )
            digest = bom_hash if has_bom else plain_hash
            digest.update(b"\n" * has_trailing_newline)
            yield pa.record_batch(
                {
                    "source_path": [metadata["file_path"]],
                    "source_sha256": [digest.hexdigest()],
                }
            )

    files_df = spark.read.format("binaryFile").load(source)
    files_df = files_df.selectExpr(
        "_metadata.file_path AS source_path", "length AS source_bytes"
    )
    reader = _create_file_per_task_session(
        spark, files_df.agg(F.max("source_bytes")).first()[0] or 1
    ).read
    lines_df = reader.options(**_PASSTHROUGH_CODEC_OPTIONS).text(source, lineSep="\n")
    lines_df = lines_df.selectExpr(
        "(_metadata.file_path, _metadata.file_size) AS file", "binary(value) AS line"
    )
    path = f"{create_scratch_dir(spark, 'digests')}/rows"
    lines_df.mapInArrow(hash_partition, _DIGEST_SCHEMA).write.parquet(path)
    digests_df = files_df.join(
        spark.read.schema(_DIGEST_SCHEMA).parquet(path), "source_path", "left"
    )
    # A non-empty file with no lines contains only a BOM.
    return digests_df.fillna(
        {"source_sha256": hashlib.sha256(codecs.BOM_UTF8).hexdigest()}
    )


def _create_file_per_task_session(
    spark: SparkSession, max_file_bytes: int
) -> SparkSession:
    """Create a session with the same configuration, except that scans neither split nor combine files."""
    session = spark.newSession()
    overrides = {
        "spark.sql.files.maxPartitionBytes": max_file_bytes,
        "spark.sql.files.openCostInBytes": max_file_bytes,
    }
    for name, value in (
        dict(spark.conf.getAll.items() - session.conf.getAll.items()) | overrides
    ).items():
        session.conf.set(name, value)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session
