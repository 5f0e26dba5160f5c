"""Bin-pack document chunks into as few fixed-size training sequences as possible, without splitting them further.

Chunks are hash-partitioned into shards of bounded size. Each shard is packed by an island-model grouping genetic
algorithm whose islands evolve in separate tasks. Between epochs, a shuffle migrates each island's best packing to the
next island in a ring topology. The algorithm uses only chunk lengths, never token ids.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from starwright.errors import UsageError
from starwright.functions.columns import make_unique_column_name
from starwright.llm.genetic import Island
from starwright.llm.workers import ship_library
from starwright.operators.sizing import get_shuffle_partitions
from starwright.sources.scratch import materialize

_POPULATION_SCHEMA = "shard bigint, island int, rank int, lengths array<int>, packing array<int>, cost array<bigint>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for each shard of about ``shard_pieces`` chunks.

    ``births`` is the number of offspring per island per epoch.
    """

    shard_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 4
    births: int = 200
    seed: int = 0


def pack_pieces(
    chunks: DataFrame, capacity: int, config: EvolutionConfig | None = None
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``. Each sequence is contiguous from offset 0.

    No shard uses more sequences than best-fit-decreasing would. All randomness is seeded, so task retries are
    deterministic. Every row is packed, including duplicates, and rows of equal length keep their input order. A null
    length is treated as 0; a negative length or one above ``capacity`` raises ``UsageError``. Empty input returns an
    empty result. Other columns pass through, including nulls, but existing output columns are overwritten.
    """
    config = config or EvolutionConfig()
    item_id_col = make_unique_column_name(chunks, "item")
    indexed_chunks = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            item_id_col, monotonically_increasing_id()
        )
    )
    items = indexed_chunks.select(
        col(item_id_col).alias("item"), coalesce("length", lit(0)).alias("length")
    )
    num_items, num_invalid = items.select(
        count("*"), count_if(~col("length").between(0, capacity))
    ).first()
    if num_invalid:
        raise UsageError(f"{num_invalid} pieces have a length outside 0 to {capacity}")
    num_shards = max(1, -(-num_items // config.shard_pieces))
    items = items.withColumn("shard", pmod(xxhash64("item"), lit(num_shards)))

    position = (
        row_number().over(Window.partitionBy("shard").orderBy(desc("length"), "item"))
        - 1
    )
    bins = _find_best_packings(items, num_shards, capacity, config).selectExpr(
        "shard", "posexplode(packing) AS (place, bin)"
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("shard", "bin").orderBy("place")
    )
    assignments = items.withColumn("place", position).join(bins, ["shard", "place"])
    assignments = assignments.select(
        col("item").alias(item_id_col),
        (col("bin").cast("bigint") * num_shards + col("shard")).alias("sequence_id"),
        (cumulative_length - col("length")).alias("offset"),
    )
    return indexed_chunks.join(assignments, item_id_col).drop(item_id_col)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, total ``length`` and chunk ``offsets``."""
    grouped_chunks = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
    )
    concat_ids_expr = (
        "aggregate(pieces.ids, binary(''), (before, ids) -> concat(before, ids))"
    )
    return grouped_chunks.selectExpr(
        "sequence_id", f"{concat_ids_expr} AS ids", "length", "pieces.offset AS offsets"
    )


def _find_best_packings(
    items: DataFrame, num_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the best ``packing`` per ``shard``: the bin of each chunk, in descending order of chunk length."""
    ship_library(items.sparkSession)
    shard_lengths = items.groupBy("shard").agg(
        expr("sort_array(collect_list(int(length)), false) AS lengths")
    )
    population = shard_lengths.selectExpr(
        "*", f"explode(sequence(0, {config.islands - 1})) AS island", "0 AS rank"
    )
    # An explicit partition count prevents AQE from coalescing these small but CPU-heavy partitions.
    num_partitions = min(
        num_shards * config.islands, get_shuffle_partitions(items.sparkSession)
    )

    def run_epoch(individuals: pa.Table) -> pa.Table:
        return _run_epoch(individuals, capacity, config)

    for epoch in range(config.epochs):
        islands = population.repartition(num_partitions, "shard", "island").withColumn(
            "epoch", lit(epoch)
        )
        population = islands.groupBy("shard", "island").applyInArrow(
            run_epoch, _POPULATION_SCHEMA
        )
    return (
        population.filter("rank = 0")
        .groupBy("shard")
        .agg(expr("min_by(packing, (cost, island)) AS packing"))
    )


def _run_epoch(
    individuals: pa.Table, capacity: int, config: EvolutionConfig
) -> pa.Table:
    """Evolve an island and return its ranked survivors, plus a copy of the best that migrates to the next island."""
    individuals = individuals.sort_by("rank")
    shard, island_id, epoch, lengths = (
        individuals[name][0].as_py() for name in ("shard", "island", "epoch", "lengths")
    )
    island = Island(
        np.array(lengths),
        capacity,
        np.random.default_rng([config.seed, shard, island_id, epoch]),
    )
    if epoch:
        population = [packing.values.to_numpy() for packing in individuals["packing"]]
    else:
        population = island.founders(config.population)
    survivors = island.evolve(population, config.population, config.births)
    packings = [*survivors, survivors[0]]
    return pa.table(
        {
            "shard": pa.array([shard] * len(packings), pa.int64()),
            "island": pa.array(
                [island_id] * len(survivors) + [(island_id + 1) % config.islands],
                pa.int32(),
            ),
            "rank": pa.array(range(len(packings)), pa.int32()),
            "lengths": pa.array(
                [lengths] + [None] * len(survivors), pa.list_(pa.int32())
            ),
            "packing": pa.array(
                [packing.astype(np.int32) for packing in packings], pa.list_(pa.int32())
            ),
            "cost": pa.array(
                [island.cost(packing) for packing in packings], pa.list_(pa.int64())
            ),
        }
    )
