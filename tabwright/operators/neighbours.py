"""Nearest-neighbour search between two tables of any size, without a cross join.

Indexed rows are partitioned into cells around pivots. A query first searches its own cell to get an upper bound
on the distance to its k-th neighbour, then probes only the cells whose boundary is within that bound. The result
is exact (Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tabwright.functions.columns import TIE_DECIMALS
from tabwright.functions.hashing import bucket, explode_buckets
from tabwright.operators.matrices import (
    group_indices_by_value,
    iter_slices,
    squared_distances,
    squared_norms,
    to_matrix,
)
from tabwright.operators.pivots import RELATIVE_ERROR, TIE_TOLERANCE, Pivots
from tabwright.operators.points import PointSet
from tabwright.runtime import (
    ROWS_PER_TILE,
    SEED,
    collect_bounded,
    materialize,
    create_small_df,
)

# The target cell size is 4 * sqrt(n_rows), up to ROWS_PER_CELL. The cell count is capped because pivots are broadcast.
ROWS_PER_CELL = 4_096
MAX_CELLS = 262_144

TILE_KEY = ["cell", "shard", "chunk"]

# Query batches are hashed to tiles, so a full tile needs at least this many to stay close to its target size.
QUERY_BATCHES_PER_TILE = 32


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-NN index. ``rows`` has ``features``, ``cell`` and ``neighbour``, the output struct in tie-breaking order."""

    rows: DataFrame
    k: int
    pivots: Pivots
    cell_sizes: list[int]

    @classmethod
    def build(
        cls, points: PointSet, k: int, extra_cols: Sequence[str] = (), seed: int = SEED
    ) -> NeighbourIndex:
        """Index ``points`` for ``k``-nearest-neighbour search. Neighbours include their ids and ``extra_cols``."""
        rows = points.frame.select(
            "features", F.struct(*points.ids, *extra_cols).alias("neighbour")
        )
        # Ties are broken by lowest id, so only the first k duplicates of a vector can be neighbours.
        # Spark also applies this limit before the shuffle, so no task receives every duplicate of a hot vector.
        # Putting the hash first lets the sort compare numbers instead of arrays.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("hash", "features").orderBy("neighbour")
        )
        ranked = rows.withColumn("hash", F.xxhash64("features")).withColumn(
            "copy_no", duplicate_rank
        )
        candidates = ranked.filter(F.col("copy_no") <= k).select(*rows.columns)
        n_cells = math.ceil(
            points.n_rows / min(ROWS_PER_CELL, 4 * math.sqrt(points.n_rows))
        )
        # A cell with fewer than k rows gives no distance bound, so its queries would have to probe every other cell.
        pivots = Pivots.fit(points, min(n_cells, MAX_CELLS), min_rows=k, seed=seed)
        indexed = materialize(_with_cell(candidates, pivots))
        sizes = _rows_per_cell(indexed)
        return cls(
            indexed,
            k,
            pivots,
            [sizes.get(cell, 0) for cell in range(len(pivots.cells))],
        )

    def search(
        self, queries: DataFrame, query_cols: Sequence[str], reach: float = 1.0
    ) -> DataFrame:
        """Find each query's k nearest rows: ``query_cols``, 1-based ``neighbour_no``, ``neighbour`` and ``distance``.

        ``queries`` must have ``features``, and ``query_cols`` must include its unique ids. Distances that are
        equal to 9 decimal places are ties.
        With ``reach`` below 1 the search is approximate: it skips cells beyond that fraction of the distance bound.
        """
        query_df = queries.select(F.struct(*query_cols).alias("query"), "features")
        schema = StructType([query_df.schema["query"], self.rows.schema["neighbour"]])
        schema = (
            schema.add("distance", "double")
            .add("rounded", "double")
            .add("neighbour_no", "integer")
        )
        neighbours = self._search_cells(query_df, schema, reach)
        return neighbours.select("query.*", "neighbour_no", "neighbour", "distance")

    def _search_cells(
        self, queries: DataFrame, schema: StructType, reach: float
    ) -> DataFrame:
        assigned = materialize(_with_cell(queries, self.pivots))
        plan_schema = (
            StructType(list(queries.schema))
            .add("bound", "double")
            .add("cells", ArrayType(IntegerType()))
        )
        plan_probes = partial(_plan_probes, self.pivots, self.k, reach)
        plans = materialize(
            self._meet(
                assigned,
                _rows_per_cell(assigned),
                plan_probes,
                plan_schema,
                whole_cell=False,
            )
        )
        probe_counts = _rows_per_cell(plans.select(F.explode("cells").alias("cell")))
        # Probes per query grow with the index size, so batch and compress them by cell to reduce shuffle volume.
        batch_probes = partial(
            _batch_probes,
            math.ceil(ROWS_PER_TILE.of(queries.sparkSession) / QUERY_BATCHES_PER_TILE),
        )
        batch_schema = (
            StructType([queries.schema["query"]])
            .add("cell", "integer")
            .add("visits", "binary")
        )
        batches = plans.mapInArrow(batch_probes, batch_schema)
        candidates = self._meet(
            batches,
            probe_counts,
            partial(_search_query_batches, self.k),
            schema,
            whole_cell=True,
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy("rounded", "neighbour")
        )
        return candidates.withColumn("neighbour_no", rank).filter(
            F.col("neighbour_no") <= self.k
        )

    def _meet(
        self,
        probes: DataFrame,
        probes_per_cell: Mapping[int, int],
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
        *,
        whole_cell: bool,
    ) -> DataFrame:
        """Cogroup queries and indexed rows by cell and apply ``func``, salting both sides of hot cells to tile size.

        A cell's rows are split into shards and its queries into chunks. Each query is paired with every shard
        if ``whole_cell`` is true, and with a single shard otherwise.
        """
        spark = probes.sparkSession
        tile_size = ROWS_PER_TILE.of(spark)
        splits = [
            (
                cell,
                max(1, math.ceil(self.cell_sizes[cell] / tile_size)),
                math.ceil(n_probes / tile_size),
            )
            for cell, n_probes in probes_per_cell.items()
        ]

        def group_by_tile(df: DataFrame, shard: Column, chunk: Column) -> GroupedData:
            joined = df.join(
                F.broadcast(
                    create_small_df(
                        spark, splits, "cell int, n_shards int, n_chunks int"
                    )
                ),
                "cell",
            )
            return joined.select(
                *df.columns, shard.alias("shard"), chunk.alias("chunk")
            ).groupBy(*TILE_KEY)

        n_shards = F.col("n_shards")
        n_chunks = F.col("n_chunks")
        query_shard = (
            explode_buckets(n_shards)
            if whole_cell
            else bucket(["cell", "query"], n_shards)
        )
        queries = group_by_tile(
            probes, shard=query_shard, chunk=bucket(["query"], n_chunks)
        )
        rows = group_by_tile(
            self.rows,
            shard=bucket(["neighbour"], n_shards),
            chunk=explode_buckets(n_chunks),
        )
        return queries.cogroup(rows).applyInArrow(
            lambda left, right: func(left, right), schema
        )


def _rows_per_cell(rows: DataFrame) -> dict[int, int]:
    return dict(collect_bounded(rows.groupBy("cell").count(), MAX_CELLS, "cells"))


def _with_cell(rows: DataFrame, pivots: Pivots) -> DataFrame:
    @F.arrow_udf("int")
    def assign_cell(features: pa.Array) -> pa.Array:
        return pa.array(pivots.cell_of(to_matrix(features)))

    return rows.withColumn("cell", assign_cell("features"))


def _plan_probes(
    pivots: Pivots, k: int, reach: float, queries: pa.Table, rows: pa.Table
) -> pa.Table:
    """For each query in a cell, compute its distance bound and the cells that may contain a row within it."""
    features = to_matrix(queries["features"])
    bounds = np.full(len(features), np.inf)
    if rows.num_rows >= k:
        _, _, distances, ranks = _find_k_nearest(
            features, to_matrix(rows["features"]), k, bounds
        )
        bounds = distances[ranks == k]

    query_idx, cell_idx = pivots.cells_within(features, reach * bounds)
    cells = pa.ListArray.from_arrays(
        np.searchsorted(query_idx, np.arange(len(features) + 1)),
        cell_idx.astype(np.int32),
    )
    return pa.table(
        {
            "query": queries["query"],
            "features": queries["features"],
            "bound": bounds,
            "cells": cells,
        }
    )


def _batch_probes(
    size: int, plans: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield compressed batches of up to ``size`` queries that probe the same cell, each keyed by its first query."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for plan in filter(len, plans):
        query_idx = pc.list_parent_indices(plan["cells"]).to_numpy()
        queries = plan.drop_columns("cells")
        for cell, probe_idx in group_indices_by_value(
            plan["cells"].flatten().to_numpy()
        ):
            for batch_slice in iter_slices(len(probe_idx), size):
                batch = queries.take(query_idx[probe_idx[batch_slice]])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write(batch)
                batch_key = {
                    "query": batch["query"][:1],
                    "cell": pa.array([cell], pa.int32()),
                }
                yield pa.record_batch(
                    {**batch_key, "visits": [sink.getvalue().to_pybytes()]}
                )


def _search_query_batches(k: int, parcels: pa.Table, rows: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batches = [
        pa.ipc.open_stream(payload.as_py(), options=options).read_all()
        for payload in parcels["visits"]
    ]
    return _search_tile(
        k, pa.concat_tables(batches).combine_chunks() if batches else parcels, rows
    )


def _search_tile(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """Find each query's k nearest neighbours in ``rows``, excluding those beyond its distance bound."""
    query_idx = row_idx = ranks = np.empty(0, np.int64)
    distances = np.empty(0)
    if queries.num_rows and rows.num_rows:
        sort_keys = [(field.name, "ascending") for field in rows["neighbour"].type]
        rows = rows.take(pc.sort_indices(rows["neighbour"].combine_chunks(), sort_keys))
        bounds = queries["bound"].to_numpy()
        query_idx, row_idx, distances, ranks = _find_k_nearest(
            to_matrix(queries["features"]), to_matrix(rows["features"]), k, bounds
        )
    return pa.table(
        {
            "query": queries["query"].take(query_idx),
            "neighbour": rows["neighbour"].take(row_idx),
            "distance": distances,
            "rounded": distances.round(TIE_DECIMALS),
            "neighbour_no": ranks.astype(np.int32),
        }
    )


def _find_k_nearest(
    queries: np.ndarray, rows: np.ndarray, k: int, bounds: np.ndarray
) -> list[np.ndarray]:
    """Return the query index, row index, distance and rank of up to k nearest rows per query.

    Ties are broken by lowest row index. Candidates are selected with fast approximate distances and then
    re-ranked with exact ones, so identical vectors have a distance of exactly 0.
    """
    query_sq_norms = squared_norms(queries)
    results = []
    for batch_slice, sq_distances in squared_distances(queries, rows):
        limits = bounds[batch_slice] ** 2
        if len(rows) > k and np.isinf(limits).any():
            limits = np.minimum(
                limits, np.abs(np.partition(sq_distances, k - 1, axis=1)[:, k - 1])
            )
        limits = (np.sqrt(limits) + TIE_TOLERANCE) ** 2 + RELATIVE_ERROR * (
            limits + query_sq_norms[batch_slice]
        )
        query_idx, row_idx = np.divmod(
            np.flatnonzero(sq_distances <= limits[:, None]), len(rows)
        )
        query_idx += batch_slice.start

        distances = np.sqrt(squared_norms(queries[query_idx] - rows[row_idx]))
        order = np.lexsort([distances.round(TIE_DECIMALS), query_idx])
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
        top_k = order[ranks <= k]
        results.append(
            (query_idx[top_k], row_idx[top_k], distances[top_k], ranks[ranks <= k])
        )
    return [np.concatenate(column) for column in zip(*results)]
