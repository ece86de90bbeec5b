"""Bin packing of documents into as few training sequences as possible, splitting only those that exceed capacity."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.errors import InvalidInput
from tabwright.functions.hashing import bucket, explode_buckets
from tabwright.llm import arrays
from tabwright.llm.bin_evolution import Island
from tabwright.llm.corpus import build_corpus
from tabwright.llm.tokens import DocumentEncoder
from tabwright.runtime import SEED, staged

# Full-length pieces need no search, so a pool can hold this many times more of them.
FULL_PIECES_FACTOR = 8

# Noise applied to the best-fit decreasing order for each packing in the initial population.
INITIAL_NOISE_LEVELS = (0.0, 0.02, 0.1)

ISLANDS_SCHEMA = (
    "pool int, island int, sizes array<int>, population array<array<int>>, n_bins int"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the island-model evolutionary search.

    Pieces are hash-partitioned into pools. Each pool evolves on a ring of islands, and each island's best packing
    migrates to the next island after every epoch.
    """

    pool_size: int = 8192
    n_islands: int = 3
    n_epochs: int = 3
    children_per_epoch: int = 40
    seed: int = SEED


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Documents longer than ``capacity`` are split
    into pieces of that length, except that the first may be shorter. A null or empty text produces one piece
    containing only ``end_id``. Null and duplicate ids are handled by ``build_corpus``.
    """
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_path, end_id)

    def chunk_batches(batches):
        for doc_ids, ids, offsets in encoder.encode(batches):
            n_pieces = -(-np.diff(offsets) // capacity)
            row = arrays.parent_indices(n_pieces)
            piece = arrays.concat_ranges(0, n_pieces)
            bounds = np.append(
                0, offsets[1:][row] - (n_pieces[row] - 1 - piece) * capacity
            )
            metadata = {
                "doc_id": doc_ids.take(row),
                "piece": piece.astype(np.int32),
                "start": bounds[:-1] - offsets[row],
            }
            yield pa.record_batch(
                {
                    **metadata,
                    "length": np.diff(bounds),
                    "ids": arrays.to_binary_array(ids, bounds),
                }
            )

    texts = build_corpus(docs.select("doc_id", "text")).texts
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to rows with a ``length``, keyed by ``doc_id`` and ``piece``.

    Each pool starts from best-fit decreasing and never does worse. Ties are broken by id for deterministic results.
    """
    pieces = staged(pieces.drop("sequence_id", "offset"))
    length = F.col("length")
    valid_count = F.count_if(length.between(1, capacity))
    n_pieces, n_valid, n_short = pieces.agg(
        F.count("*"), valid_count, F.count_if(length < capacity)
    ).first()
    if n_valid < n_pieces:
        raise InvalidInput(f"Pieces must have 1 to {capacity} tokens.")
    n_pools = max(
        1, math.ceil(max(n_short, n_pieces / FULL_PIECES_FACTOR) / config.pool_size)
    )

    items = F.sort_array(F.collect_list(F.struct("length", "doc_id", "piece"))).alias(
        "items"
    )
    pools = staged(
        pieces.groupBy(bucket(["doc_id", "piece"], n_pools).alias("pool")).agg(items)
    )
    sizes = (
        F.filter("items.length", lambda size: size < capacity)
        .cast("array<int>")
        .alias("sizes")
    )
    packed_pools = pools.join(
        _evolve(pools.select("pool", sizes), n_pools, capacity, config), "pool"
    )

    # Full-length pieces have no bin, so use their position. They sort last, so it cannot collide with a bin id.
    exploded = packed_pools.select(
        "pool", F.posexplode(F.arrays_zip("items", "bin_of"))
    )
    sequence_id = F.shiftleft(F.col("pool").cast("long"), 32) + F.coalesce(
        "col.bin_of", "pos"
    )
    assignments = exploded.select("col.items.*", sequence_id.alias("sequence_id"))
    offset = (
        F.sum(length).over(Window.partitionBy("sequence_id").orderBy("doc_id", "piece"))
        - length
    )
    return pieces.join(
        assignments.select("doc_id", "piece", "sequence_id", offset.alias("offset")),
        ["doc_id", "piece"],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and the ``piece_lengths`` used for attention masks."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_parts)
    return sequences.select(
        "sequence_id",
        concatenated.alias("ids"),
        F.col("parts.length").alias("piece_lengths"),
    )


def _evolve(
    pools: DataFrame, n_pools: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Pack the ``sizes`` of each ``pool`` and return the best bin assignment (``bin_of``) found by any island."""

    def run_epoch(islands: DataFrame, epoch: int) -> DataFrame:
        def evolve_island(group_key, rows):
            pool_id, island_id = (key.as_py() for key in group_key)
            sizes = rows["sizes"][0].values.to_numpy()
            island = Island(
                sizes.astype(np.int64),
                capacity,
                np.random.default_rng([config.seed, pool_id, island_id, epoch]),
            )
            incoming = [
                packing.values.to_numpy()
                for population in rows["population"]
                for packing in population
            ]
            for bin_of in sorted(incoming, key=np.ndarray.tobytes):
                island.admit(bin_of)
            for noise in () if incoming else INITIAL_NOISE_LEVELS:
                island.found(noise)
            island.evolve(config.children_per_epoch)
            assignments = [
                packing.bin_of.astype(np.int32) for packing in island.population
            ]
            return pa.table(
                {
                    "pool": np.full(2, pool_id, np.int32),
                    "island": np.array(
                        [island_id, (island_id + 1) % config.n_islands], np.int32
                    ),
                    "sizes": pa.array([sizes, sizes], pa.list_(pa.int32())),
                    "population": pa.array(
                        [assignments, assignments[:1]], pa.list_(pa.list_(pa.int32()))
                    ),
                    "n_bins": np.full(2, len(island.population[0].loads), np.int32),
                }
            )

        # Islands are small but compute-intensive, so prevent AQE from coalescing their partitions.
        n_tasks = max(
            math.ceil(n_pools * config.n_islands / 64),
            pools.sparkSession.sparkContext.defaultParallelism,
        )
        return (
            islands.repartition(n_tasks, "pool", "island")
            .groupBy("pool", "island")
            .applyInArrow(evolve_island, ISLANDS_SCHEMA)
        )

    islands = pools.select("*", explode_buckets(config.n_islands).alias("island"))
    islands = islands.withColumn("population", F.array().cast("array<array<int>>"))
    for epoch in range(config.n_epochs):
        islands = run_epoch(islands, epoch)
    best = F.min(F.struct("n_bins", F.col("population")[0].alias("bin_of")))
    return islands.groupBy("pool").agg(best["bin_of"].alias("bin_of"))
