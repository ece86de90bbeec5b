"""Random forests stored as a DataFrame, because their size grows with the training table.

The driver holds only the top trees (``crowns``), the first few nodes of each tree. The subtrees below them
(``branches``) are trained, stored and evaluated in tasks. For scoring, a top tree routes each row to its subtree, and
the votes are shuffled back to the row's block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.classifiers.binned_forest import (
    BinnedTable,
    votes_to_probabilities,
    bins_column,
    bins_to_matrix,
    records,
    group_rows_by_frontier_node,
    unpack_tree,
)
from tabwright.classifiers.trees import TreeBuilder, Tree
from tabwright.functions.hashing import bucket, explode_buckets
from tabwright.operators.lookup import salted_join
from tabwright.operators.matrices import pack_counts, unpack_counts
from tabwright.operators.points import PointSet
from tabwright.runtime import (
    ROWS_PER_TILE,
    create_small_df,
    repartition_for_parallelism,
    staged,
)
from tabwright.sources.documents import read_document, write_document

# Votes are shuffled as integer multiples of this step, so they sum exactly in any order.
VOTE_QUANTIZATION_STEP = 2.0**-28

SUBTREE_JOIN_KEYS = ["crown_no", "tip", "chunk"]
VOTES_SCHEMA = "block long, votes binary"


@dataclass(frozen=True)
class DeepForest:
    """A distributed forest. The training table's ``n_blocks`` and ``task_rows`` size the subtree scoring tasks."""

    edges: np.ndarray
    weights: Sequence[float]
    n_blocks: int
    task_rows: int
    crowns: Sequence[bytes]
    branches: DataFrame

    @classmethod
    def fit(
        cls, points: PointSet, edges: np.ndarray, builder: TreeBuilder
    ) -> DeepForest:
        table = BinnedTable.of(points, edges, builder)
        top_trees = table.crowns(tip_rows=table.task_rows)
        return cls(
            edges,
            builder.weights,
            table.n_blocks,
            table.task_rows,
            top_trees,
            staged(table.branches(top_trees)),
        )

    def probabilities(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        binned = staged(
            repartition_for_parallelism(df).select(*keep, bins_column(self.edges))
        )
        scored = staged(self._score(staged(binned.select("_bins").distinct())))
        return salted_join(binned, scored, ["_bins"], "inner", spread_by=keep).select(
            *keep, "probabilities"
        )

    def _score(self, distinct_bins: DataFrame) -> DataFrame:
        """Add a ``probabilities`` column to a DataFrame of distinct ``_bins``."""
        n_rows = max(1, distinct_bins.count())
        n_classes = len(self.weights)
        n_blocks = math.ceil(n_rows / ROWS_PER_TILE.of(distinct_bins.sparkSession))
        partitioned = distinct_bins.withColumn(
            "block", bucket(["_bins"], n_blocks)
        ).repartitionById(n_blocks, "block")
        blocks = partitioned.groupBy("block").applyInArrow(
            _pack_bins, "block long, bins binary"
        )

        # Subtrees are replicated only when scoring more rows than they were trained on.
        n_chunks = math.ceil(n_rows / (self.n_blocks * self.task_rows))
        routed_rows = blocks.mapInArrow(
            partial(_route_rows_to_subtrees, self.crowns),
            "crown_no long, tip long, block long, rows binary",
        )
        cogrouped = routed_rows.withColumn(
            "chunk", F.col("block") % n_chunks
        ).unionByName(
            self.branches.drop("tree_no").withColumn(
                "chunk", explode_buckets(n_chunks)
            ),
            allowMissingColumns=True,
        )
        partition_id = F.expr(
            f"int((crown_no * {n_chunks} + chunk) * {self.n_blocks} + tip % {self.n_blocks})"
        )
        cogrouped = cogrouped.repartitionById(
            len(self.crowns) * n_chunks * self.n_blocks, partition_id
        )
        cogrouped = cogrouped.sortWithinPartitions(
            *SUBTREE_JOIN_KEYS, F.asc_nulls_first("block")
        )

        subtree_votes = cogrouped.mapInArrow(
            partial(_compute_subtree_votes, self.weights), VOTES_SCHEMA
        )
        top_tree_votes = blocks.mapInArrow(
            partial(_compute_top_tree_votes, self.crowns, self.weights),
            f"{VOTES_SCHEMA}, bins binary",
        )
        votes = top_tree_votes.unionByName(subtree_votes, allowMissingColumns=True)
        votes_by_block = votes.withColumn(
            "block", F.col("block").cast("int")
        ).repartitionById(n_blocks, "block")
        schema = "_bins binary, probabilities array<double>"
        return votes_by_block.groupBy("block").applyInArrow(
            lambda partial_votes: _tally(n_classes, partial_votes), schema
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.branches.write.parquet(f"{path}/branches")
        create_small_df(
            spark, enumerate(self.crowns), "crown_no int, crown binary"
        ).write.parquet(f"{path}/crowns")
        metadata = {
            "layout": "deep",
            "edges": self.edges.tolist(),
            "weights": self.weights,
        }
        sizes = {"n_blocks": self.n_blocks, "task_rows": self.task_rows}
        write_document(spark, f"{path}/forest.json", metadata | sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DeepForest:
        metadata = read_document(spark, f"{path}/forest.json", "forest")
        top_trees = [
            bytes(top_tree)
            for _, top_tree in sorted(spark.read.parquet(f"{path}/crowns").collect())
        ]
        subtrees = spark.read.parquet(f"{path}/branches")
        return cls(
            np.array(metadata["edges"]),
            metadata["weights"],
            metadata["n_blocks"],
            metadata["task_rows"],
            top_trees,
            subtrees,
        )


def _pack_bins(block: pa.Table) -> pa.Table:
    bins = bins_to_matrix(block.sort_by("_bins")["_bins"])
    return pa.table(
        {"block": [block["block"][0].as_py()], "bins": [pack_counts([bins])]}
    )


def _route_rows_to_subtrees(
    crowns: Sequence[bytes], blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that reach each frontier node, as delta-encoded indices within the block plus their bins."""
    for block in records(blocks):
        (bins,) = unpack_counts(block["bins"])
        for top_tree_no, top_tree in enumerate(map(unpack_tree, crowns)):
            for frontier_idx, indices in group_rows_by_frontier_node(top_tree, bins):
                rows = pack_counts(
                    [np.diff(indices, prepend=0), bins.take(indices, axis=0)]
                )
                yield pa.record_batch(
                    {
                        "crown_no": [top_tree_no],
                        "tip": [frontier_idx],
                        "block": [block["block"]],
                        "rows": [rows],
                    }
                )


def _votes(
    trees: Iterable[Tree], weights: Sequence[float], bins: np.ndarray
) -> np.ndarray:
    return sum(
        np.rint(tree.votes(bins, weights) / VOTE_QUANTIZATION_STEP) for tree in trees
    )


def _compute_top_tree_votes(
    crowns: Sequence[bytes], weights: Sequence[float], blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block with the votes from the top trees' own leaves, excluding frontier nodes."""
    trees = list(map(unpack_tree, crowns))
    for tree in trees:
        tree.counts[tree.tips] = 0
    for block in records(blocks):
        (bins,) = unpack_counts(block["bins"])
        votes = pack_counts(
            [np.diff(np.arange(len(bins)), prepend=0), _votes(trees, weights, bins)]
        )
        yield pa.record_batch(
            {"block": [block["block"]], "votes": [votes], "bins": [block["bins"]]}
        )


def _compute_subtree_votes(
    weights: Sequence[float], met: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score routed rows against their subtrees.

    ``met`` is sorted by join key with subtrees first. The rows are then streamed, so skewed keys need no extra memory.
    """
    for _, group in groupby(records(met), itemgetter(*SUBTREE_JOIN_KEYS)):
        subtrees = []
        for row in group:
            if row["block"] is None:
                subtrees.append(unpack_tree(row["branch"]))
            elif subtrees:
                index_deltas, bins = unpack_counts(row["rows"])
                votes = pack_counts([index_deltas, _votes(subtrees, weights, bins)])
                yield pa.record_batch({"block": [row["block"]], "votes": [votes]})


def _tally(n_classes: int, partial_votes: pa.Table) -> pa.Table:
    (bins,) = unpack_counts(partial_votes["bins"].drop_null()[0].as_py())
    total = np.zeros((len(bins), n_classes))
    for packed_votes in partial_votes["votes"]:
        index_deltas, votes = unpack_counts(packed_votes.as_py())
        total[index_deltas.cumsum(dtype=np.intp)] += votes
    return pa.table(
        {
            "_bins": list(map(bytes, bins)),
            "probabilities": votes_to_probabilities(total),
        }
    )
