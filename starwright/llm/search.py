"""Exact top-k search by integer inner product, pruned by norms and partial inner products (Li et al., 2017).

Candidates are sorted by descending norm and partitioned into bands. All queries first search the band with the largest
norms, which gives each a score threshold. A query then searches only the bands whose norms are large enough to meet it.
Each task cogroups one query block with one band, so nothing that grows with the input is broadcast or collected.

Within a task, vectors are rotated onto the candidates' singular vectors, which concentrates their energy in the leading
dimensions. The inner product over those dimensions, plus the Cauchy-Schwarz bound on the residual, prunes nearly every
pair. The remaining pairs are scored in exact integer arithmetic.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from starwright.errors import UsageError
from starwright.functions.columns import ColumnLike, as_column
from starwright.llm.workers import ship_library
from starwright.operators.ordering import number_rows
from starwright.sources.scratch import materialize

# Upper bounds are widened by this fraction of the product of the norms, which far exceeds any rounding error.
BOUND_TOLERANCE = 1e-9
# Maximum number of evenly spaced bands whose largest norm is collected to the driver for band pruning.
_KNOWN_BANDS = 1024
_QUERIES_AT_ONCE = 256
_FIRST_TILE = 32
_LARGEST_TILE = 512
_LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class SearchConfig:
    """Rows per task and the fraction of energy covered by the leading dimensions. These do not affect results."""

    band_rows: int = 16_384
    query_rows: int = 8_192
    leading_energy: float = 0.85


def quantize(vector: ColumnLike, scale: int) -> Column:
    """Apply ``floor(scale * x)`` elementwise. Return null for a null vector or any null or non-finite component."""
    vector = as_column(vector).cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    config: SearchConfig | None = None,
    *,
    vec_id: ColumnLike = "vec_id",
    vector: ColumnLike = "vector",
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors contain integers. Ties are broken by the smaller id, and candidates with the query's own id are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are zero-padded.
    Scores are clamped to 64 bits. Duplicate candidates are ranked separately; queries with the same id share a ranking.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise UsageError("k must be at least 1")
    config = config or SearchConfig()
    ship_library(candidates.sparkSession)
    ordered = number_rows(
        _prepare_vectors(candidates, vec_id, vector), [desc("norm"), "vec_id"], "place"
    )
    banded = materialize(
        ordered.withColumn("band", expr(f"(place - 1) DIV {config.band_rows}"))
    )
    query_vectors = materialize(
        _prepare_vectors(queries, vec_id, vector)
        .withColumnRenamed("vec_id", "query_id")
        .distinct()
    )
    num_blocks = max(1, -(-query_vectors.count() // config.query_rows))
    query_vectors = query_vectors.withColumn(
        "block", pmod(xxhash64("query_id", "vector"), lit(num_blocks))
    )
    num_bands, width = banded.selectExpr(
        "coalesce(max(band), 0) + 1", "greatest(max(size(vector)), 1)"
    ).first()
    search_fn = partial(
        _search_band, k, *_compute_svd_rotation(banded, width, config.leading_energy)
    )

    def search_bands(band_queries: DataFrame, band_candidates: DataFrame) -> DataFrame:
        replicated = band_candidates.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
        )
        cogrouped = band_queries.groupBy("band", "block").cogroup(
            replicated.groupBy("band", "block")
        )
        return cogrouped.applyInArrow(
            search_fn, "query_id bigint, vec_id bigint, score bigint"
        )

    matches = search_bands(
        query_vectors.selectExpr("*", "0L AS band", "double('-inf') AS to_beat"),
        banded.filter("band = 0"),
    )
    if num_bands > 1:
        matches = materialize(matches)
        thresholds = (
            _rank_top_k(matches, k)
            .filter(col("rank") == k)
            .selectExpr("query_id", "double(score) AS to_beat")
        )
        active_queries = query_vectors.join(thresholds, "query_id", "left").fillna(
            {"to_beat": float("-inf")}
        )
        active_queries = materialize(
            active_queries.withColumn(
                "reach", _count_candidate_bands(banded, num_bands)
            ).filter("reach > 1")
        )
        max_bands = active_queries.selectExpr("coalesce(max(reach), 1)").first()[0]
        band_queries = active_queries.selectExpr(
            "*", "explode(sequence(1L, reach - 1)) AS band"
        )
        matches = matches.union(
            search_bands(
                band_queries, banded.filter(col("band").between(1, max_bands - 1))
            )
        )
    return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(
    df: DataFrame, vec_id: ColumnLike, vector: ColumnLike
) -> DataFrame:
    typed = df.select(
        as_column(vec_id).cast("bigint").alias("vec_id"),
        as_column(vector).cast("array<bigint>").alias("vector"),
    )
    norm = expr("sqrt(aggregate(vector, 0d, (total, x) -> total + double(x) * x))")
    return typed.withColumn("norm", norm).dropna(subset=["vec_id", "norm"])


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _count_candidate_bands(banded: DataFrame, num_bands: int) -> Column:
    """Return an upper bound on how many leading bands a query must search, given its ``norm`` and ``to_beat``."""
    step = -(-num_bands // _KNOWN_BANDS)
    max_norms = [
        row[1]
        for row in banded.filter(col("band") % step == 0)
        .groupBy("band")
        .max("norm")
        .collect()
    ]
    eligible_norms = F.filter(
        lit(max_norms),
        lambda norm: norm * col("norm") * (1 + BOUND_TOLERANCE) >= col("to_beat"),
    )
    return least(size(eligible_norms).cast("bigint") * step, lit(num_bands))


def _compute_svd_rotation(
    vectors: DataFrame, width: int, energy_ratio: float
) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, via the Gram matrix, and the number needed to cover ``energy_ratio``."""
    partial_grams = vectors.select("vector").mapInArrow(
        partial(_compute_gram_entries, width=width), "cell bigint, value double"
    )
    entries = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(width * width)
    gram[entries["cell"].to_numpy()] = entries["value"].to_numpy()
    singular_vectors, energies, _ = np.linalg.svd(gram.reshape(width, width))
    return (
        singular_vectors,
        int(np.searchsorted(np.cumsum(energies), energy_ratio * energies.sum())) + 1,
    )


def _compute_gram_entries(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((width, width))
    for batch in batches:
        vectors = _to_matrix(batch["vector"], width).astype(float)
        gram += vectors.T @ vectors
    yield pa.record_batch({"cell": np.flatnonzero(gram), "value": gram[gram != 0]})


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width``. Truncation is safe as no candidate is wider."""
    sizes = pc.list_value_length(vectors).to_numpy()
    mask = np.arange(sizes.max(initial=width)) < sizes[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :width]


@dataclass
class _Vectors:
    """A batch of vectors with ``bounding`` vectors, whose inner products are upper bounds on the exact ones.

    A bounding vector contains the leading rotated dimensions, the residual norm and a tolerance term, in that order.
    """

    ids: np.ndarray
    exact: np.ndarray
    norms: np.ndarray
    bounding: np.ndarray

    @classmethod
    def of(
        cls, table: pa.Table, id_column: str, rotation: np.ndarray, leading_dims: int
    ) -> "_Vectors":
        exact = _to_matrix(table["vector"], len(rotation))
        norms = table["norm"].to_numpy()
        rotated = exact @ rotation
        residual_norms = np.linalg.norm(rotated[:, leading_dims:], axis=1)
        bounding = np.column_stack(
            [rotated[:, :leading_dims], residual_norms, norms * BOUND_TOLERANCE**0.5]
        )
        return cls(table[id_column].to_numpy(), exact, norms, bounding)

    def __getitem__(self, rows: slice) -> "_Vectors":
        return _Vectors(
            self.ids[rows], self.exact[rows], self.norms[rows], self.bounding[rows]
        )


def _search_band(
    k: int,
    rotation: np.ndarray,
    leading_dims: int,
    query_block: pa.Table,
    band: pa.Table,
) -> pa.Table:
    queries = _Vectors.of(query_block, "query_id", rotation, leading_dims)
    candidates = _Vectors.of(band.sort_by("place"), "vec_id", rotation, leading_dims)
    matches = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_block), _QUERIES_AT_ONCE):
        batch = slice(start, start + _QUERIES_AT_ONCE)
        matches.append(
            _scan_top_k(
                queries[batch],
                query_block["to_beat"][batch].to_numpy().copy(),
                candidates,
                k,
            )
        )
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def _scan_top_k(
    queries: _Vectors, thresholds: np.ndarray, candidates: _Vectors, k: int
) -> np.ndarray:
    """Scan candidates by descending norm in growing tiles and return the top-k query ids, candidate ids and scores."""
    top_k = np.empty((3, 0), np.int64)
    start, tile_size = 0, _FIRST_TILE
    while start < len(candidates.ids):
        tile = candidates[start : start + tile_size]
        active = np.flatnonzero(
            queries.norms * tile.norms[0] * (1 + BOUND_TOLERANCE) >= thresholds
        )
        if not len(active):
            break
        query_idx, candidate_idx = np.nonzero(
            queries.bounding[active] @ tile.bounding.T >= thresholds[active, None]
        )
        query_idx = active[query_idx]
        scores = _exact_products(queries.exact, query_idx, tile.exact, candidate_idx)
        hits = np.stack([query_idx, tile.ids[candidate_idx], scores])
        top_k = np.hstack(
            [
                top_k,
                hits[
                    :,
                    (scores >= thresholds[query_idx])
                    & (hits[1] != queries.ids[query_idx]),
                ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k = top_k[:, rank < k]
        start = start + tile_size
        tile_size = min(2 * tile_size, _LARGEST_TILE)
    top_k[0] = queries.ids[top_k[0]]
    return top_k


def _exact_products(
    queries: np.ndarray,
    query_idx: np.ndarray,
    tile: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute each indexed pair's inner product, clamped to 64 bits, in batches of about a million components."""
    scores = np.empty(len(query_idx), np.int64)
    step = max(1, (1 << 20) // tile.shape[1])
    for start in range(0, len(query_idx), step):
        left = queries[query_idx[start : start + step]]
        right = tile[candidate_idx[start : start + step]]
        exact = np.einsum("ij,ij->i", left, right)
        approx = np.einsum("ij,ij->i", left, right, dtype=float)
        overflowed = np.abs(approx - exact) > _LONG.max
        scores[start : start + step] = np.where(
            overflowed, np.where(approx > 0, _LONG.max, _LONG.min), exact
        )
    return scores
