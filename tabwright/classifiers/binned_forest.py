"""Distributed random forests that store no state per (row, tree) pair.

Training only uses a row's bins and label, so rows with identical values are aggregated into one weighted cell.
Bootstrap counts are recomputed from the cell's hash on demand. Cells are hash-partitioned into blocks, each serialized
as a single row. Large nodes are split using histograms aggregated across blocks, with one scan per level for all
trees. Once a node's cells fit in one task, that task can grow its entire subtree (Panda, Herbach, Basu and Bayardo,
"PLANET", 2009).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.classifiers.trees import (
    N_BINS,
    Cells,
    TreeBuilder,
    BitsetIndex,
    Tree,
    BitsetTraversal,
    occupied,
)
from tabwright.functions.hashing import explode_buckets
from tabwright.operators.matrices import (
    from_matrix,
    pack_counts,
    group_indices_by_value,
    to_matrix,
    unpack_counts,
)
from tabwright.operators.points import PointSet
from tabwright.operators.ranking import running_totals
from tabwright.runtime import (
    ROWS_PER_TASK,
    materialize,
    create_small_df,
    repartition_for_parallelism,
    staged,
)
from tabwright.sources.documents import read_document, write_document

# Cells per task are scaled down when the number of features plus classes exceeds this.
TYPICAL_FEATURE_COUNT = 32

# Number of trees that share one replica of the cells when they train on the same data.
TREES_PER_REPLICA = 8

TASKS_PER_CORE = 2

# Rows with identical bins are deduplicated across roughly this many batches before scoring.
BATCHES_PER_MERGE = 32

# Quantization resolution. Standardised values less than one step apart need no threshold between them.
STEPS_PER_STDDEV = 2**10


@dataclass(frozen=True)
class BinnedTable:
    """Training cells serialized into ``n_blocks`` rows, each holding up to roughly ``task_rows`` cells."""

    blocks: DataFrame
    n_blocks: int
    task_rows: int
    growth: TreeBuilder

    @classmethod
    def of(
        cls, points: PointSet, edges: np.ndarray, growth: TreeBuilder
    ) -> BinnedTable:
        width = max(TYPICAL_FEATURE_COUNT, growth.n_features + len(growth.weights))
        task_rows = math.ceil(
            ROWS_PER_TASK.of(points.frame.sparkSession) * TYPICAL_FEATURE_COUNT / width
        )
        train_df = repartition_for_parallelism(
            points.frame.select("features", "class_no")
        )
        n_partitions = math.ceil(points.n_rows / task_rows)
        blocks = _merge_into_blocks(
            train_df, partial(_aggregate_cells, edges, task_rows), n_partitions
        )
        n_blocks = (
            1
            if n_partitions == 1
            else math.ceil(blocks.agg(F.sum("n_cells")).first()[0] / task_rows)
        )
        if n_blocks < n_partitions:
            blocks = _merge_into_blocks(blocks, _deserialize_cells, n_blocks)
        return cls(blocks, n_blocks, task_rows, growth)

    @property
    def trees_per_crown(self) -> int:
        """Number of trees per top tree. If all cells fit in one task, several trees share an unsplit root."""
        return TREES_PER_REPLICA if self.n_blocks == 1 else 1

    def crowns(self, tip_rows: int) -> list[bytes]:
        """Build the top trees, splitting until no frontier node has more than ``tip_rows`` rows."""
        top_trees = [pack_counts(self.growth.root())] * math.ceil(
            self.growth.n_trees / self.trees_per_crown
        )
        if self.n_blocks == 1:
            return top_trees
        # Replicate blocks if there are too few to use all cores. Each replica handles a subset of the trees.
        n_replicas = math.ceil(self._n_tasks / self.n_blocks)
        replicas = self.blocks.withColumn("share", explode_buckets(n_replicas))
        tiles = materialize(
            replicas.repartitionById(
                self.n_blocks * n_replicas, F.expr(f"block * {n_replicas} + share")
            )
        )
        active_trees = dict(enumerate(top_trees))
        while active_trees:
            compute_histograms = partial(
                _compute_level_histograms,
                self.growth,
                active_trees,
                tip_rows,
                n_replicas,
            )
            histograms = tiles.mapInArrow(
                compute_histograms, "tree_no int, counts binary"
            ).repartitionById(self._n_tasks, "tree_no")
            updated_trees = histograms.groupBy("tree_no").applyInArrow(
                _make_level_splitter(self.growth, active_trees, tip_rows),
                "tree_no long, tree binary, is_growing boolean",
            )
            active_trees = {}
            for tree_no, tree, is_growing in updated_trees.collect():
                top_trees[tree_no] = bytes(tree)
                if is_growing:
                    active_trees[tree_no] = top_trees[tree_no]
        return top_trees

    def branches(self, crowns: Sequence[bytes]) -> DataFrame:
        """Grow the subtrees under each frontier node, returning ``crown_no``, ``tip``, ``tree_no`` and ``branch``."""
        route_cells = partial(
            _route_cells_to_subtrees, self.growth, crowns, self.n_blocks == 1
        )
        routed_cells = self.blocks.mapInArrow(
            route_cells, "crown_no long, tip long, path long, cells binary"
        )
        n_tasks = len(crowns) * self.n_blocks
        partition_id = (
            F.col("crown_no") * self.n_blocks + F.col("tip") % self.n_blocks
        ).cast("int")
        grouped = (
            routed_cells.withColumn("task", partition_id)
            .repartitionById(n_tasks, "task")
            .groupBy("task", "crown_no", "tip")
        )
        grow = partial(_grow_subtrees, self.growth, self.trees_per_crown)
        return grouped.applyInArrow(
            lambda group: grow(group),
            "crown_no long, tip long, tree_no long, branch binary",
        )

    @property
    def _n_tasks(self) -> int:
        return TASKS_PER_CORE * self.blocks.sparkSession.sparkContext.defaultParallelism


@dataclass(frozen=True)
class BinnedForest:
    """A depth-limited forest, small enough to send to every task regardless of the training table's size."""

    edges: np.ndarray
    weights: Sequence[float]
    trees: Sequence[bytes]

    @classmethod
    def fit(
        cls, points: PointSet, edges: np.ndarray, growth: TreeBuilder
    ) -> BinnedForest:
        table = BinnedTable.of(points, edges, growth)
        # Use histograms at every level, since they are far smaller than a copy of the cells per tree.
        trees = table.crowns(tip_rows=0)
        if table.n_blocks == 1:
            trees = [
                bytes(tree)
                for _, tree in sorted(
                    table.branches(trees).select("tree_no", "branch").collect()
                )
            ]
        return cls(edges, growth.weights, trees)

    def probabilities(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        @F.arrow_udf("array<double>")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = list(map(unpack_tree, self.trees))
            batches_per_group = math.ceil(
                BATCHES_PER_MERGE
                * TYPICAL_FEATURE_COUNT
                / (len(self.edges) + len(self.weights))
            )
            for batch_group in batched(
                map(partial(to_bins, self.edges), batches), batches_per_group
            ):
                distinct, inverse_indices = np.unique(
                    np.vstack(batch_group).view(f"V{len(self.edges)}").ravel(),
                    return_inverse=True,
                )
                bins = distinct.view(np.uint8).reshape(len(distinct), -1)
                votes = _sum_votes(trees, self.weights, bins)
                for batch_indices in np.split(
                    inverse_indices, np.cumsum(list(map(len, batch_group)))[:-1]
                ):
                    yield votes_to_probabilities(votes[batch_indices])

        return repartition_for_parallelism(df).select(
            *keep, predict("features").alias("probabilities")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        create_small_df(
            spark, enumerate(self.trees), "tree_no int, tree binary"
        ).write.parquet(f"{path}/trees")
        metadata = {
            "layout": "binned",
            "edges": self.edges.tolist(),
            "weights": self.weights,
        }
        write_document(spark, f"{path}/forest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BinnedForest:
        metadata = read_document(spark, f"{path}/forest.json", "forest")
        trees = [
            bytes(tree)
            for _, tree in sorted(spark.read.parquet(f"{path}/trees").collect())
        ]
        return cls(np.array(metadata["edges"]), metadata["weights"], trees)


def compute_bin_edges(points: PointSet) -> np.ndarray:
    """Compute each feature's bin edges as midpoints between adjacent values, padded by repeating the last edge.

    Low-cardinality features get one bin per value. Other features are binned by quantiles over all rows. Nearby values
    are aggregated to keep the shuffle small, unless their combined count exceeds the size of one bin.
    """
    values = points.frame.select(F.posexplode("features").alias("feature", "value"))
    values = values.withColumn("step", F.rint(F.col("value") * STEPS_PER_STDDEV))
    agg_exprs = (
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    counts = materialize(values.groupBy("feature", "step").agg(*agg_exprs))
    oversized_steps = counts.filter(
        f"low < high AND count * {N_BINS} > {points.n_rows}"
    ).select("feature", "step", "count")
    if not oversized_steps.isEmpty():
        flagged = values.join(F.broadcast(oversized_steps), ["feature", "step"], "left")
        counts = flagged.groupBy(
            "feature", "step", F.expr("if(count > 0, value, 0) AS exact")
        ).agg(*agg_exprs)
    ranked = running_totals(
        counts, ["feature"], ["low"], {"rows": F.col("count"), "values": F.lit(1)}
    )
    is_bin_boundary = f"(rows_before + count) * {N_BINS} div rows_total > rows_before * {N_BINS} div rows_total"
    boundaries = ranked.filter(f"values_total <= {N_BINS} OR {is_bin_boundary}")
    lower_values = boundaries.selectExpr(
        "feature",
        "least(values_before + 1, values_total - 1) AS values_before",
        "high AS below",
    )
    midpoint = F.greatest("below", F.expr("below / 2 + low / 2"))
    adjacent_values = ranked.join(
        F.broadcast(lower_values), ["feature", "values_before"]
    )
    edges = (
        adjacent_values.groupBy("feature")
        .agg(F.sort_array(F.collect_list(midpoint)))
        .collect()
    )
    return np.array(
        [
            np.pad(feature_edges, (0, N_BINS), "edge")[: N_BINS - 1]
            for _, feature_edges in sorted(edges)
        ]
    )


def to_bins(edges: np.ndarray, features: pa.Array) -> np.ndarray:
    """Convert feature vectors to bin indices of shape (n_rows, n_features)."""
    columns = [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, to_matrix(features).T)
    ]
    return np.array(columns, np.uint8).T.copy()


def bins_column(edges: np.ndarray) -> Column:
    """Return a binary ``_bins`` column that encodes ``features`` as one byte per feature."""

    @F.arrow_udf("binary")
    def encode_bins(features: pa.Array) -> pa.Array:
        data = pa.py_buffer(to_bins(edges, features))
        return pa.Array.from_buffers(
            pa.binary(len(edges)), len(features), [None, data]
        ).cast(pa.binary())

    return encode_bins("features").alias("_bins")


def bins_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty ``_bins`` column to a matrix."""
    width = len(column[0].as_py())
    data = column.cast(pa.binary(width)).combine_chunks().buffers()[1]
    return np.frombuffer(data, np.uint8, len(column) * width).reshape(-1, width)


def votes_to_probabilities(votes: np.ndarray) -> pa.ListArray:
    """Normalise each row's votes, falling back to a uniform distribution if all bootstrap samples were empty."""
    totals = votes.sum(axis=1, keepdims=True)
    return from_matrix(
        np.divide(
            votes,
            totals,
            out=np.full(votes.shape, 1 / votes.shape[1]),
            where=totals > 0,
        )
    )


def unpack_tree(data: bytes) -> Tree:
    return Tree(*unpack_counts(data))


def group_rows_by_frontier_node(
    top_tree: Tree, bins: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (frontier index, row indices) for each frontier node reached by at least one row."""
    leaves = top_tree.descend(bins)
    order = np.argsort(
        leaves.astype(np.min_scalar_type(len(top_tree.cuts))), kind="stable"
    )
    starts, ends = (
        np.searchsorted(leaves, top_tree.tips, side, order)
        for side in ("left", "right")
    )
    return (
        (frontier_idx, order[start:end])
        for frontier_idx, (start, end) in enumerate(zip(starts, ends))
        if start < end
    )


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of the batches as dicts, converting one at a time since each may be large."""
    return (
        batch.slice(row_idx, 1).to_pylist()[0]
        for batch in batches
        for row_idx in range(batch.num_rows)
    )


def _sum_votes(
    trees: Iterable[Tree], weights: Sequence[float], bins: np.ndarray
) -> np.ndarray:
    chunks = BitsetIndex.chunks(bins)
    votes = np.zeros((len(bins), len(weights)))
    for tree in trees:
        traversal = BitsetTraversal(tree)
        class_probs = tree.shares(weights)
        for chunk in chunks:
            votes[chunk.part] += class_probs.take(
                traversal.leaves(chunk, np.arange(len(chunk.bins))), axis=0
            )
    return votes


def _aggregate_cells(
    edges: np.ndarray, task_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Cells]:
    """Bin rows and aggregate them into cells, buffering roughly ``task_rows`` rows at a time."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(
            Cells(
                to_bins(edges, batch["features"]),
                np.array(batch["class_no"]),
                np.ones(len(batch), bool),
            )
        )
        if sum(len(cells.sizes) for cells in buffer) >= task_rows:
            yield Cells.joined(buffer).merged()
            buffer = []
    if buffer:
        yield Cells.joined(buffer).merged()


def _deserialize_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[Cells]:
    return (Cells(*unpack_counts(row["cells"])) for row in records(batches))


def _merge_into_blocks(
    source: DataFrame, read_cells: Callable[..., Iterator[Cells]], n_blocks: int
) -> DataFrame:
    """Hash-partition cells and merge them into blocks. Packed cells shuffle far less data than one row per cell."""

    def partition_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in read_cells(batches):
            block_ids = (cells.hashes() % n_blocks).astype(np.min_scalar_type(n_blocks))
            for block_id, indices in group_indices_by_value(block_ids):
                yield pa.record_batch(
                    {
                        "block": pa.array([block_id], pa.int32()),
                        "cells": [pack_counts(cells.take(indices))],
                    }
                )

    def merge_block(parcels: pa.Table) -> pa.Table:
        cells = Cells.joined(_deserialize_cells(parcels.to_batches())).merged()
        return pa.table(
            {
                "block": parcels["block"][:1],
                "n_cells": [len(cells.sizes)],
                "cells": [pack_counts(cells)],
            }
        )

    partitioned = source.mapInArrow(
        partition_cells, "block int, cells binary"
    ).repartitionById(n_blocks, "block")
    return materialize(
        partitioned.groupBy("block").applyInArrow(
            merge_block, "block int, n_cells long, cells binary"
        )
    )


def _compute_level_histograms(
    growth: TreeBuilder,
    growing: dict[int, bytes],
    tip_rows: int,
    n_shares: int,
    tiles: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for tile in records(tiles):
        cells = Cells(*unpack_counts(tile["cells"]))
        chunks = BitsetIndex.chunks(cells.bins)
        for tree_no, sample_counts in growth.bootstraps(
            cells, sorted(growing)[tile["share"] :: n_shares]
        ):
            tree = unpack_tree(growing[tree_no])
            histograms = growth.count(
                tree_no,
                tree,
                tree.tips_over(tip_rows),
                chunks,
                cells.labels,
                sample_counts,
            )
            counts = pack_counts(chain(*histograms))
            yield pa.record_batch(
                {"tree_no": pa.array([tree_no], pa.int32()), "counts": [counts]}
            )


def _make_level_splitter(
    growth: TreeBuilder, growing: dict[int, bytes], tip_rows: int
) -> Callable:
    """Return a function that incrementally sums a tree's histograms, then splits its oversized frontier nodes."""

    def split_level(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree_no = key[0].as_py()
        tree = unpack_tree(growing[tree_no])
        split_mask = tree.tips_over(tip_rows)
        histograms = {}
        for row in records(batches):
            for slot, (keys, counts) in enumerate(
                batched(unpack_counts(row["counts"]), 2)
            ):
                if slot not in histograms:
                    histograms[slot] = np.zeros(
                        (len(growth.weights), split_mask.sum() * N_BINS)
                    )
                histograms[slot][:, keys] += counts
        if has_rows := histograms[0].any():
            tree = growth.split(
                tree_no, tree, split_mask, map(occupied, histograms.values())
            )
        is_growing = bool(has_rows and tree.tips_over(tip_rows).any())
        yield pa.record_batch(
            {
                "tree_no": [tree_no],
                "tree": [pack_counts(tree)],
                "is_growing": [is_growing],
            }
        )

    return split_level


def _route_cells_to_subtrees(
    growth: TreeBuilder,
    crowns: Sequence[bytes],
    is_bare: bool,
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each tree's sampled cells to its frontier nodes, or whole blocks to each unsplit root if ``is_bare``."""
    for block in records(blocks):
        if is_bare:
            for top_tree_no in range(len(crowns)):
                yield pa.record_batch(
                    {
                        "crown_no": [top_tree_no],
                        "tip": [0],
                        "path": [1],
                        "cells": [block["cells"]],
                    }
                )
            continue
        cells = Cells(*unpack_counts(block["cells"]))
        for tree_no, sample_counts in growth.bootstraps(cells, range(len(crowns))):
            top_tree = unpack_tree(crowns[tree_no])
            sampled = cells.take(np.flatnonzero(sample_counts))
            for frontier_idx, indices in group_rows_by_frontier_node(
                top_tree, sampled.bins
            ):
                payload = {
                    "path": [int(top_tree.paths[frontier_idx])],
                    "cells": [pack_counts(sampled.take(indices))],
                }
                yield pa.record_batch(
                    {"crown_no": [tree_no], "tip": [frontier_idx], **payload}
                )


def _grow_subtrees(
    growth: TreeBuilder, trees_per_crown: int, parcels: pa.Table
) -> pa.Table:
    top_tree_no, frontier_idx, path = (
        parcels[name][0].as_py() for name in ("crown_no", "tip", "path")
    )
    cells = Cells.joined(map(unpack_counts, parcels["cells"].to_pylist()))
    tree_nos = range(top_tree_no * trees_per_crown, growth.n_trees)[:trees_per_crown]
    subtrees = [
        pack_counts(growth.grow(n, path, cells, sample_counts))
        for n, sample_counts in growth.bootstraps(cells, tree_nos)
    ]
    key_columns = {
        "crown_no": [top_tree_no] * len(subtrees),
        "tip": [frontier_idx] * len(subtrees),
    }
    return pa.table({**key_columns, "tree_no": list(tree_nos), "branch": subtrees})
