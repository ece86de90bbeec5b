"""Random forest classifier. Small forests are trained, scored and saved with Spark ML.

Spark ML stores a bootstrap count and a node ID per row and tree, and holds all nodes on the driver. Larger forests
are therefore trained with the same rules on binned rows, in ``binned_forest`` and ``deep_forest``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.classifiers.base import Scorer
from tabwright.classifiers.binned_forest import BinnedForest, compute_bin_edges
from tabwright.classifiers.deep_forest import DeepForest
from tabwright.classifiers.trees import TreeBuilder
from tabwright.errors import InvalidInput
from tabwright.functions.columns import with_column_once
from tabwright.operators.points import PointSet
from tabwright.runtime import SEED, ConfigurableLimit, cached, run_concurrently
from tabwright.sources.documents import read_document, write_document

# Maximum tree depth supported by Spark ML.
FULL_DEPTH = 30

# Spark ML shuffles statistics for every active node from every partition, so use few partitions and keep the cores
# busy by fitting tree groups concurrently instead. Each group is a subset of the trees, trained on all rows.
TREES_PER_GROUP = 25
MAX_TREE_GROUPS = 8
ROWS_PER_PARTITION = 200_000

# Limits on training rows and worst-case leaf count for training a forest with Spark ML.
SMALL_FOREST_ROWS = ConfigurableLimit(
    "spark.tabwright.smallForestRows", ROWS_PER_PARTITION
)
SMALL_FOREST_LEAVES = 1_000_000

# If the worst-case leaves * classes exceeds this, the forest is stored as a table instead of being broadcast.
BROADCAST_COUNTS = 2**24

# Weights quantised to this step sum exactly, so task completion order cannot change which split is chosen.
WEIGHT_QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class RandomForest:
    """Random forest using Gini impurity and sqrt(n_features) candidates per split. Trees bootstrap from the same rows.

    ``balanced`` weights each row by n / (K * n_class), so that rare classes count as much as common ones.
    Time and memory scale with rows * trees. To bound them, set ``max_training_rows`` to train on a random sample of
    roughly that size; by default all rows are used.
    """

    name: ClassVar[str] = "random_forest"

    n_trees: int = 300
    max_depth: int = 8
    min_leaf_rows: int = 1
    balanced: bool = False
    max_training_rows: int | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= FULL_DEPTH:
            raise InvalidInput(
                f"The depth of a forest must lie from 1 to {FULL_DEPTH}."
            )

    def fit(self, points: PointSet, class_sizes: Sequence[int]) -> Scorer:
        sample = points.subset(
            self.max_training_rows or points.n_rows, "forest", self.seed
        )
        max_leaves = self.n_trees * min(2**self.max_depth, sample.n_rows)
        if (
            sample.n_rows <= SMALL_FOREST_ROWS.of(points.frame.sparkSession)
            and max_leaves <= SMALL_FOREST_LEAVES
        ):
            return self._fit_groves(sample, class_sizes)
        bin_edges = compute_bin_edges(sample)
        weights = self._weights(class_sizes)
        builder = TreeBuilder(
            self.n_trees,
            self.max_depth,
            self.min_leaf_rows,
            weights,
            len(bin_edges),
            self.seed,
        )
        forest_cls = (
            BinnedForest
            if max_leaves * len(class_sizes) <= BROADCAST_COUNTS
            else DeepForest
        )
        return forest_cls.fit(sample, bin_edges, builder)

    def _fit_groves(self, points: PointSet, class_sizes: Sequence[int]) -> Forest:
        n_groups = min(MAX_TREE_GROUPS, math.ceil(self.n_trees / TREES_PER_GROUP))
        with cached(self._examples(points, class_sizes)) as train_df:
            train_df.count()
            jobs = [
                partial(self._learner(group_idx, n_groups).fit, train_df)
                for group_idx in range(n_groups)
            ]
            return Forest(run_concurrently(train_df.sparkSession, jobs))

    def _examples(self, points: PointSet, class_sizes: Sequence[int]) -> DataFrame:
        # The bootstrap is seeded per partition, so partitioning and row order must depend only on the data.
        n_partitions = math.ceil(points.n_rows / ROWS_PER_PARTITION)
        sorted_df = points.frame.repartition(
            n_partitions, *points.ids
        ).sortWithinPartitions(*points.ids)
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(class_sizes)}}
        return sorted_df.select(
            array_to_vector("features").alias("_vector"),
            F.col("class_no").cast("double").alias("label", metadata=label_metadata),
            F.get(F.lit(self._weights(class_sizes)), "class_no").alias("weight"),
        )

    def _learner(self, group_idx: int, n_groves: int) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=len(range(group_idx, self.n_trees, n_groves)),
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            featuresCol="_vector",
            weightCol="weight",
            rawPredictionCol=f"_votes_{group_idx}",
            # Cache each row's node ID to avoid sending the partial trees with every task.
            cacheNodeIds=True,
            # Checkpointing would write the node IDs for every row and tree, only to save a few short scans.
            checkpointInterval=-1,
            seed=int(np.random.default_rng([self.seed, group_idx]).integers(2**31)),
        )

    def _weights(self, class_sizes: Sequence[int]) -> list[float]:
        if not self.balanced:
            return [1.0] * len(class_sizes)
        mean_size = sum(class_sizes) / len(class_sizes)
        return [
            round(mean_size / size / WEIGHT_QUANTIZATION_STEP)
            * WEIGHT_QUANTIZATION_STEP
            for size in class_sizes
        ]


@dataclass(frozen=True)
class Forest:
    """Fitted Spark ML tree groups. Scores a row by averaging its leaf class distributions over all trees."""

    groves: Sequence[RandomForestClassificationModel]

    def probabilities(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        scored_df = rows.select(
            *keep_cols, array_to_vector("features").alias("_vector")
        )
        for model in self.groves:
            scored_df = (
                model.setProbabilityCol("").setPredictionCol("").transform(scored_df)
            )
        votes = [vector_to_array(model.getRawPredictionCol()) for model in self.groves]
        votes_df = with_column_once(
            scored_df,
            "_votes",
            reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), votes),
        )
        totals_df = votes_df.withColumn(
            "_total", F.aggregate("_votes", F.lit(0.0), lambda acc, x: acc + x)
        )
        # On a very small table every bootstrap sample can be empty; fall back to uniform probabilities.
        probs = F.transform(
            "_votes",
            lambda vote: F.coalesce(F.try_divide(vote, "_total"), 1 / F.size("_votes")),
        )
        return totals_df.select(*keep_cols, probs.alias("probabilities"))

    def save(self, spark: SparkSession, path: str) -> None:
        run_concurrently(
            spark,
            [
                partial(model.save, f"{path}/grove-{i}")
                for i, model in enumerate(self.groves)
            ],
        )
        write_document(spark, f"{path}/forest.json", {"n_groves": len(self.groves)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        """Load a saved Spark ML, binned or deep forest."""
        metadata = read_document(spark, f"{path}/forest.json", "forest")
        if "layout" in metadata:
            return {"binned": BinnedForest, "deep": DeepForest}[
                metadata["layout"]
            ].load(spark, path)
        group_indices = range(metadata["n_groves"])
        jobs = [
            partial(RandomForestClassificationModel.load, f"{path}/grove-{i}")
            for i in group_indices
        ]
        return cls(run_concurrently(spark, jobs))
