"""Match 64-bit fingerprints within a Hamming radius using covering locality-sensitive hashing (Pagh, 2016).

Every bit position is labelled with a non-zero vector of ``radius + 1`` bits. Each such vector ``v`` also defines a
mask: the positions whose label has an odd inner product with ``v``. The labels of up to ``radius`` differing positions
cannot span the whole space, so some ``v`` is orthogonal to all of them, and its mask excludes every differing bit. Two
fingerprints within the radius therefore always share a bucket.
"""

import random
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    col,
    explode,
    lit,
    map_from_arrays,
)

from starwright.errors import UsageError
from starwright.llm.workers import ship_library
from starwright.operators.joins import lookup_join, union_by_name
from starwright.sources.scratch import materialize

ALL_BITS = -1
# Increasing the radius by one doubles the number of masks.
MAX_RADIUS = 6


def covering_masks(radius: int, free_bits: int = ALL_BITS) -> list[int]:
    """Return ``2 ** (radius + 1) - 1`` signed masks over ``free_bits``; any ``radius`` bits lie outside some mask."""
    vectors = range(1, 2 ** (radius + 1))
    positions = [position for position in range(64) if free_bits >> position & 1]
    random.Random(free_bits).shuffle(positions)
    labels = {
        position: vectors[index % len(vectors)]
        for index, position in enumerate(positions)
    }
    masks = [
        sum(1 << bit for bit, label in labels.items() if (label & v).bit_count() % 2)
        for v in vectors
    ]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the components formed by distinct ``fingerprint`` pairs within ``radius``.

    Each bucket emits fewer edges than it has members, rather than all pairs. A bucket larger than ``max_bucket_rows``
    is split by a covering family over the bits outside its mask, which also preserves every matching pair. Each split
    roughly halves those free bits, and a bucket with ``f`` free bits has at most ``2 ** f`` members, so splitting
    terminates quickly.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise UsageError(f"the bit distance must be between 0 and {MAX_RADIUS}")
    ship_library(fingerprints.sparkSession)
    members = _assign_buckets(fingerprints, lit(covering_masks(radius)))
    finalized = []
    while True:
        oversized_buckets = materialize(
            _find_oversized_buckets(members, radius, max_bucket_rows)
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            break
        finalized.append(
            lookup_join(members, oversized_buckets, ["mask", "bucket"], "left_anti")
        )
        refined_masks = [
            lit([mask | extra_bits for extra_bits in covering_masks(radius, ~mask)])
            for mask in masks
        ]
        refined_by_mask = map_from_arrays(
            lit(masks).cast("array<bigint>"), array(*refined_masks)
        )
        members_to_split = lookup_join(
            members, oversized_buckets, ["mask", "bucket"], "left_semi"
        )
        members = materialize(
            _assign_buckets(members_to_split, refined_by_mask[col("mask")]).distinct()
        )
    buckets = (
        union_by_name([*finalized, members])
        .repartition("mask", "bucket")
        .sortWithinPartitions("mask", "bucket")
    )
    build_edges = partial(_build_bucket_edges, radius=radius)
    return buckets.select("mask", "bucket", "fingerprint").mapInArrow(
        build_edges, "a bigint, b bigint"
    )


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select(
        "fingerprint", explode(masks.cast("array<bigint>")).alias("mask")
    )
    return exploded.selectExpr("mask", "fingerprint & mask AS bucket", "fingerprint")


def _find_oversized_buckets(
    members: DataFrame, radius: int, max_bucket_rows: int
) -> DataFrame:
    """Find oversized buckets with at least ``2 ** radius`` free bits; with fewer, a refined mask equals the original."""
    splittable = members.filter(bit_count(bitwise_not("mask")) >= 2**radius)
    return (
        splittable.groupBy("mask", "bucket")
        .count()
        .filter(col("count") > max_bucket_rows)
        .drop("count")
    )


def _build_bucket_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for bucket_ids, fingerprints in _iter_complete_buckets(batches):
        parents = np.arange(len(bucket_ids))
        left, offset = parents[:-1].copy(), 1
        while len(left := left[bucket_ids[left] == bucket_ids[left + offset]]):
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
                )
                <= radius
            ]
            _union(parents, matches, matches + offset)
            offset += 1
            left = left[left + offset < len(bucket_ids)]
        non_roots = np.flatnonzero(parents != np.arange(len(bucket_ids)))
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[_find(parents, non_roots)]}
        )


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and their ascending fingerprints from sorted batches, buffering buckets that span batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        bucket_ids = np.cumsum(
            np.append(False, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        )
        last_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        pending = rows[:, last_start:]
        yield bucket_ids[:last_start], rows[
            2, np.lexsort((rows[2, :last_start], bucket_ids[:last_start]))
        ]
    yield np.zeros(pending.shape[1], np.int64), np.sort(pending[2])


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        is_disjoint = left != right
        left, right = (
            np.minimum(left, right)[is_disjoint],
            np.maximum(left, right)[is_disjoint],
        )
        np.minimum.at(parents, right, left)
