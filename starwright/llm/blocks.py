"""Count the tokens (n-grams or words) in a corpus and score its documents against a table too large to broadcast.

Joining every token occurrence to such a table would shuffle many times the size of the corpus. Instead, documents are
grouped into blocks and stored bucketed by block. Only the distinct tokens of each block are joined to their weights, so
even the most frequent token contributes one row per block, and the text itself is never shuffled.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from starwright.functions.columns import ColumnLike, alias_columns
from starwright.llm.workers import (
    sizes_to_offsets,
    ship_library,
    iter_text_batches,
    encode_utf8,
)
from starwright.operators.sizing import estimate_size_bytes, get_shuffle_partitions
from starwright.sources.scratch import materialize, temporary_buckets

# Each task holds one block in memory at a time. Larger blocks reduce token duplication across blocks.
BLOCK_BYTES = 32 << 20
_SLICE_BYTES = 2 << 20


class UnitTokenizer(Protocol):
    """Interface for splitting texts into the tokens (units) that a model counts."""

    sql_type: str
    arrow_type: pa.DataType

    def split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all tokens in order, and the token count per text, which is always at least one."""


class BlockedCorpus:
    """A corpus stored in blocks on shared storage. ``documents`` lists each document's unique ``row`` and ``block``."""

    def __init__(self, df: DataFrame):
        self._table = df
        self.documents = df.drop("text")

    def tally(self, tokenizer: UnitTokenizer, training_df: DataFrame) -> DataFrame:
        """Return one row per ``block`` and distinct ``unit``, with its ``count`` in the training subset of ``documents``."""
        training_ids_df = training_df.selectExpr(
            "block AS of_block", "row AS training_row"
        )
        cogrouped = (
            self._table.select("block", "row", "text")
            .groupBy("block")
            .cogroup(training_ids_df.groupBy("of_block"))
        )
        schema = f"block bigint, unit {tokenizer.sql_type}, count bigint"
        return materialize(
            cogrouped.applyInArrow(
                lambda block, training_ids: _count_block_units(
                    tokenizer, block, training_ids
                ),
                schema,
            )
        )

    def sum_weights(self, tokenizer: UnitTokenizer, weights_df: DataFrame) -> DataFrame:
        """Return the token count (``n_units``) of each ``row`` and the sum of each weight column over its tokens.

        ``weights_df`` must contain every ``block`` and ``unit`` pair from ``tally``, plus any number of numeric columns.
        """
        weight_columns = [
            name for name in weights_df.columns if name not in ("block", "unit")
        ]
        grouped_weights = weights_df.withColumnRenamed("block", "of_block").groupBy(
            "of_block"
        )
        cogrouped = (
            self._table.select("block", "row", "text")
            .groupBy("block")
            .cogroup(grouped_weights)
        )
        schema = ", ".join(
            [
                "row bigint",
                "n_units bigint",
                *(f"{name} double" for name in weight_columns),
            ]
        )
        return cogrouped.applyInArrow(
            lambda block, weights: _sum_weights(
                tokenizer, weight_columns, block, weights
            ),
            schema,
        )


@contextmanager
def blocked_corpus(
    docs_df: DataFrame,
    columns: Mapping[str, ColumnLike],
    text: ColumnLike,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[BlockedCorpus]:
    """Yield a temporary copy of the text and the given ``columns``, split into blocks of about ``block_bytes``.

    The copy is deleted when the context exits, so materialize any results before then.
    """
    ship_library(docs_df.sparkSession)
    indexed_df = docs_df.select(
        *alias_columns(
            {**columns, "text": encode_utf8(text), "row": monotonically_increasing_id()}
        )
    )
    schema = indexed_df.withColumn("block", col("row")).schema
    blocked_df = indexed_df.mapInArrow(
        partial(_assign_block_ids, block_bytes=block_bytes), schema
    )
    with temporary_buckets(
        blocked_df, "block", _bucket_count(docs_df, block_bytes)
    ) as bucketed_df:
        yield BlockedCorpus(bucketed_df)


def aggregate_corpus_counts(block_counts_df: DataFrame) -> DataFrame:
    """Sum the ``count`` of each ``unit`` across blocks. Tokens absent from the training subset have a count of 0."""
    return materialize(
        block_counts_df.groupBy("unit").agg(F.sum("count").alias("count"))
    )


def _bucket_count(docs_df: DataFrame, block_bytes: int) -> int:
    """Choose one bucket per shuffle partition, or fewer if the corpus has too few blocks for that many tasks."""
    spark = docs_df.sparkSession
    estimated_buckets = max(
        16 * estimate_size_bytes(docs_df) // block_bytes,
        2 * spark.sparkContext.defaultParallelism,
    )
    return min(estimated_buckets, get_shuffle_partitions(spark))


def _assign_block_ids(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows into blocks. A block's ID is its first row ID, which keeps IDs unique across tasks."""
    block_id, remaining_bytes = None, 0
    for batch in batches:
        block_ids = []
        for row_id, text_bytes in zip(
            batch["row"].to_pylist(),
            pc.binary_length(batch["text"]).to_pylist(),
            strict=True,
        ):
            if text_bytes >= remaining_bytes:
                block_id, remaining_bytes = row_id, block_bytes
            # Include the 8-byte row ID so that a block of empty texts stays bounded.
            remaining_bytes -= text_bytes + 8
            block_ids.append(block_id)
        yield batch.append_column("block", pa.array(block_ids, pa.int64()))


def _count_block_units(
    tokenizer: UnitTokenizer, block: pa.Table, training_ids: pa.Table
) -> pa.Table:
    is_training = np.isin(block["row"], training_ids["training_row"])
    partial_counts = []
    for row_slice, texts in iter_text_batches(block["text"], _SLICE_BYTES):
        tokens, doc_lengths = tokenizer.split(texts)
        encoded = tokens.dictionary_encode()
        training_indices = encoded.indices.to_numpy()[
            np.repeat(is_training[row_slice], doc_lengths)
        ]
        partial_counts.append(
            pa.table(
                {
                    "unit": encoded.dictionary,
                    "n": np.bincount(
                        training_indices, minlength=len(encoded.dictionary)
                    ),
                }
            )
        )
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("unit", use_threads=False)
        .aggregate([("n", "sum")])
    )
    block_ids = pa.repeat(block["block"][0], len(totals))
    return pa.table(
        {
            "block": block_ids,
            "unit": totals["unit"].cast(tokenizer.arrow_type),
            "count": totals["n_sum"],
        }
    )


def _sum_weights(
    tokenizer: UnitTokenizer,
    weight_columns: list[str],
    block: pa.Table,
    weights: pa.Table,
) -> pa.Table:
    weights, batch_results = weights.combine_chunks(), []
    for row_slice, texts in iter_text_batches(block["text"], _SLICE_BYTES):
        tokens, doc_lengths = tokenizer.split(texts)
        weight_indices = pc.index_in(
            tokens, weights["unit"].cast(tokens.type)
        ).to_numpy()
        doc_offsets = sizes_to_offsets(doc_lengths)[:-1]
        sums = {
            name: np.add.reduceat(
                weights[name].to_numpy()[weight_indices], doc_offsets, dtype=float
            )
            for name in weight_columns
        }
        batch_results.append(
            pa.table({"row": block["row"][row_slice], "n_units": doc_lengths, **sums})
        )
    return pa.concat_tables(batch_results)
