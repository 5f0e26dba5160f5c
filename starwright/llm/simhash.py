"""Near-duplicate document detection and deduplication with SimHash (Charikar, 2002)."""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct, xxhash64
from xxhash import xxh64_intdigest

from starwright.functions.columns import ColumnLike, as_column, make_unique_column_name
from starwright.llm.components import find_connected_components
from starwright.llm.hamming import find_spanning_edges
from starwright.llm.workers import map_text_batches, encode_utf8
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize

_SHINGLE_BATCH_SIZE = 65_535


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching settings. ``bucket_rows`` limits the work per task and does not affect results."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    bucket_rows: int = 4096

    def fingerprint(self, text: bytes) -> int:
        """Return a signed 64-bit fingerprint of the bits set in more than half of the shingles' XXH64 hashes.

        Shingles are ASCII-lowercased, space-joined word n-grams; every occurrence of a shingle counts.
        Text with fewer than ``shingle_words`` words forms a single shingle, and text with no words returns zero.
        """
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words)))),
            strict=False,
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed))
        votes = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bit_counts = (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            votes += 2 * bit_counts.astype(np.int64) - len(batch)
        return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)


def cluster_near_duplicates(
    docs: DataFrame,
    method: SimHash | None = None,
    doc_id: ColumnLike = "doc_id",
    text: ColumnLike = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Clusters are connected components of fingerprints linked by a Hamming distance of at most ``max_distance``.
    Fingerprints are deduplicated before the search, so exact duplicates generate no candidate pairs.

    Null, empty and blank texts have fingerprint zero and are clustered normally. Long texts are not truncated.
    Duplicate rows are preserved. Rows with null ids are clustered too, but ``component_id`` is null only if every id in
    the cluster is null. Other columns are ignored, and empty input produces an empty result.
    """
    method = method or SimHash()
    hashed = materialize(
        docs.select(
            as_column(doc_id).alias("doc_id"), _fingerprint_column(docs, method, text)
        )
    )
    clusters = _min_per_cluster(hashed, "doc_id", method).withColumnRenamed(
        "first", "component_id"
    )
    return lookup_join(hashed, clusters, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: SimHash | None = None,
    doc_id: ColumnLike = "doc_id",
    text: ColumnLike = "text",
) -> DataFrame:
    """Keep exactly one row per cluster from ``cluster_near_duplicates``, with all columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Other rows with the same id and text are dropped too.
    """
    method = method or SimHash()
    row_key = struct(
        as_column(doc_id).isNull().alias("unnamed"),
        as_column(doc_id).alias("id"),
        xxhash64(encode_utf8(text)).alias("text"),
    )
    hashed = materialize(
        docs.select(row_key.alias("identity"), _fingerprint_column(docs, method, text))
    )
    key_col = make_unique_column_name(docs, "identity")
    row_num_col = make_unique_column_name(docs, "copy")
    # Cast the join key to string on both sides so the types match and the window and join share a single shuffle.
    retained_keys = (
        _min_per_cluster(hashed, "identity", method)
        .select(col("first").cast("string").alias(key_col))
        .distinct()
    )
    row_num = row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    numbered = docs.withColumn(key_col, row_key.cast("string")).withColumn(
        row_num_col, row_num
    )
    return (
        numbered.filter(col(row_num_col) == 1)
        .join(retained_keys, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )


def _fingerprint_column(docs: DataFrame, method: SimHash, text: ColumnLike) -> Column:
    return map_text_batches(
        docs.sparkSession, partial(_compute_fingerprints, method=method), text, "bigint"
    ).alias("fingerprint")


def _compute_fingerprints(texts: list[bytes], method: SimHash) -> pa.Array:
    return pa.array([method.fingerprint(text) for text in texts], pa.int64())


def _min_per_cluster(hashed: DataFrame, order_col: str, method: SimHash) -> DataFrame:
    """Return each distinct ``fingerprint`` with ``first``, the minimum of ``order_col`` in its cluster."""
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min(order_col).alias("first"))
    )
    components = find_connected_components(
        find_spanning_edges(fingerprints, method.max_distance, method.bucket_rows)
    )
    clustered = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered = materialize(
        clustered.withColumn("root", coalesce("root", "fingerprint"))
    )
    cluster_mins = clustered.groupBy("root").agg(F.min("first").alias("first"))
    return lookup_join(clustered.drop("first"), cluster_mins, ["root"], "inner").drop(
        "root"
    )
