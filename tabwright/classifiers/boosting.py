"""Distributed histogram-based multiclass gradient boosting with log loss (Friedman, 2001).

Spark ML only supports binary boosting, and one-vs-rest scans the table once per class, stage and tree level.
Here a single scan grows one tree level for all classes. Margins are stored with each row, and are updated and
checkpointed to shared storage every few stages. Scan cost therefore does not grow with the number of earlier stages,
and losing an executor only requires repeating the current scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.matrices import from_matrix, take_unchecked, to_matrix
from tabwright.operators.points import PointSet
from tabwright.operators.ranking import running_totals
from tabwright.runtime import cached
from tabwright.sources.documents import read_document, write_document

N_BINS = 64
NO_SPLIT = N_BINS
STAGES_PER_CHECKPOINT = 10

# Added to each node's Hessian sum to prevent extreme values in leaves with few rows.
L2_REGULARIZATION = 1.0

# Quantized gradients sum exactly, so the trees do not depend on how the rows are partitioned.
GRADIENT_QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class GradientBoosting:
    """Deterministic boosting. Each stage adds one tree of ``depth`` levels per class, with learning rate ``rate``."""

    name: ClassVar[str] = "gradient_boosting"

    n_stages: int = 100
    depth: int = 3
    rate: float = 0.1

    def fit(self, points: PointSet, class_sizes: Sequence[int]) -> BoostedTrees:
        splits_shape = (self.n_stages, len(class_sizes), 2**self.depth - 1)
        trees = BoostedTrees(
            edges=_compute_bin_edges(points),
            priors=np.log(np.array(class_sizes) / sum(class_sizes)),
            features=np.zeros(splits_shape, np.int32),
            cuts=np.full(splits_shape, NO_SPLIT, np.uint8),
            leaves=np.zeros((*splits_shape[:2], 2**self.depth)),
        )
        labelled = points.frame.withColumn(
            "features", F.array_append("features", F.col("class_no").cast("double"))
        )
        with ExitStack() as cache:
            rows, n_checkpointed = (
                cache.enter_context(
                    replace(points, frame=labelled).packed(partial(_encode, trees))
                ),
                0,
            )
            for stage in range(self.n_stages):
                if stage - n_checkpointed == STAGES_PER_CHECKPOINT:
                    rows, n_checkpointed = (
                        rows.rewritten(
                            partial(_apply_stages, trees, range(n_checkpointed, stage))
                        ),
                        stage,
                    )
                    cache.close()
                    cache.enter_context(cached(rows.blocks))
                histograms = None
                for level in range(self.depth):
                    aggregated = rows.total(
                        partial(
                            _compute_histograms,
                            trees,
                            range(n_checkpointed, stage),
                            level,
                        )
                    )
                    histograms = (
                        _derive_sibling_histograms(
                            trees, stage, level, aggregated, histograms
                        )
                        if level
                        else aggregated
                    )
                    self._split(trees, stage, level, histograms)
        return trees

    def _split(
        self, trees: BoostedTrees, stage: int, level: int, histograms: np.ndarray
    ) -> None:
        """Set the best split for each node in a level. On the last level, also set leaf values by a Newton step."""
        cumulative = histograms.cumsum(axis=-1)
        left = cumulative.reshape(*cumulative.shape[:3], -1)
        right = left[..., -1:] - left
        gains = sum(
            gradient**2 / (hessian + L2_REGULARIZATION)
            for gradient, hessian in (left, right)
        )
        best = gains.argmax(axis=-1)
        (
            trees.features[stage, :, _level_slice(level)],
            trees.cuts[stage, :, _level_slice(level)],
        ) = np.divmod(best, N_BINS)
        if level == self.depth - 1:
            shrinkage = self.rate * (1 - 1 / len(trees.priors))
            for offset, child_sums in enumerate((left, right)):
                gradient, hessian = np.take_along_axis(
                    child_sums, best[None, ..., None], axis=-1
                )[..., 0]
                trees.leaves[stage, :, offset::2] = (
                    shrinkage * gradient / (hessian + L2_REGULARIZATION)
                )


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees indexed by stage, class and node. A row goes right if its bin exceeds the split threshold."""

    edges: np.ndarray
    priors: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        @F.arrow_udf("array<double>")
        def predict(features: pa.Array) -> pa.Array:
            bins = _bins(self.edges, to_matrix(features))
            return from_matrix(
                _softmax(
                    self.priors[:, None] + self.steps(bins, range(len(self.leaves)))
                ).T
            )

        return rows.select(*keep, predict("features").alias("probabilities"))

    def steps(self, bins: np.ndarray, stages: range) -> np.ndarray:
        """Return the total margin contribution of ``stages``, with shape (n_classes, n_rows)."""
        total = np.zeros((len(self.priors), bins.shape[1]))
        for stage in stages:
            node_indices = self.descend(
                bins, stage, self.leaves.shape[2].bit_length() - 1
            )
            for margin, leaf_values, leaf_indices in zip(
                total, self.leaves[stage], node_indices
            ):
                margin += take_unchecked(leaf_values, leaf_indices)
        return total

    def descend(self, bins: np.ndarray, stage: int, n_levels: int) -> np.ndarray:
        """Return the node reached after ``n_levels`` splits for each class and row, indexed from 0 within its level."""
        node_indices = np.zeros(
            (len(self.priors), bins.shape[1]), np.min_scalar_type(2**n_levels - 1)
        )
        for level in range(n_levels):
            features = self.features[stage, :, _level_slice(level)]
            thresholds = self.cuts[stage, :, _level_slice(level)]
            node_mask = (
                node_indices[:, None]
                == np.arange(2**level, dtype=node_indices.dtype)[:, None]
            )
            node_indices = 2 * node_indices + (
                node_mask & (bins[features] > thresholds[..., None])
            ).any(axis=1)
        return node_indices

    def smaller_sides(self, stage: int, level: int) -> np.ndarray:
        """Return whether the right child spans fewer quantiles than the left, for each class and node in a level."""
        n_edges = self.edges.argmax(axis=1)[
            self.features[stage, :, _level_slice(level)]
        ]
        return self.cuts[stage, :, _level_slice(level)] >= n_edges / 2

    def save(self, spark: SparkSession, path: str) -> None:
        write_document(
            spark,
            f"{path}/trees.json",
            {name: array.tolist() for name, array in vars(self).items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        model_data = read_document(spark, f"{path}/trees.json", "boosted trees")
        return cls(
            **{
                name: np.array(values, np.uint8 if name == "cuts" else None)
                for name, values in model_data.items()
            }
        )


def _level_slice(level: int) -> slice:
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def _softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def _compute_bin_edges(points: PointSet) -> np.ndarray:
    """Compute each feature's upper bin edges as exact quantiles, padding with the last edge if ties leave too few."""
    counts = (
        points.frame.select(F.posexplode("features").alias("feature", "value"))
        .groupBy("feature", "value")
        .count()
    )
    ranked = running_totals(counts, ["feature"], ["value"], {"rows": F.col("count")})
    is_bin_boundary = f"(rows_before + count) * {N_BINS} div rows_total > rows_before * {N_BINS} div rows_total"
    edges = (
        ranked.filter(is_bin_boundary)
        .groupBy("feature")
        .agg(F.sort_array(F.collect_list("value")))
        .collect()
    )
    return np.array(
        [
            np.pad(values, (0, N_BINS), "edge")[: N_BINS - 1]
            for _, values in sorted(edges)
        ]
    )


def _bins(edges: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Convert feature vectors to bin indices of shape (n_features, n_rows)."""
    return np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, rows.T)
        ],
        np.uint8,
    )


def _encode(trees: BoostedTrees, rows: np.ndarray) -> np.ndarray:
    """Encode rows of features plus a class index as records of ``bins``, ``label`` and initial ``margins``."""
    fields = [
        ("bins", np.uint8, trees.edges.shape[:1]),
        ("label", np.int32),
        ("margins", float, trees.priors.shape),
    ]
    block = np.empty(len(rows), fields)
    block["bins"], block["label"], block["margins"] = (
        _bins(trees.edges, rows[:, :-1]).T,
        rows[:, -1],
        trees.priors,
    )
    return block


def _apply_stages(trees: BoostedTrees, stages: range, block: np.ndarray) -> np.ndarray:
    block["margins"] += trees.steps(block["bins"].T.copy(), stages).T
    return block


def _compute_histograms(
    trees: BoostedTrees, unstored: range, level: int, block: np.ndarray
) -> np.ndarray:
    """Sum gradients and Hessians by class, node, feature and bin for one level of the current stage.

    ``unstored`` is the range of stages completed since the last checkpoint. Below the root, histograms are computed
    only for the smaller child of each split.
    """
    row_major_bins = block["bins"].copy()
    bins = row_major_bins.T.copy()
    classes = np.arange(len(trees.priors))[:, None]
    predicted = _softmax(block["margins"].T.copy() + trees.steps(bins, unstored))
    if level:
        node_indices = trees.descend(bins, unstored.stop, level)
        right_is_smaller = trees.smaller_sides(unstored.stop, level - 1)
    else:
        bins = bins.astype(np.intp)
    # Store the gradient and Hessian as the real and imaginary parts of a complex number to sum both in one pass.
    sums = np.zeros((len(classes), len(bins), 2 ** max(level - 1, 0) * N_BINS), complex)
    for class_no, (probs, is_label) in enumerate(
        zip(predicted, block["label"].copy() == classes)
    ):
        histogram_indices = bins
        if level:
            parents = node_indices[class_no] >> 1
            rows = np.flatnonzero(
                node_indices[class_no] & 1
                == take_unchecked(right_is_smaller[class_no], parents)
            )
            probs = take_unchecked(probs, rows)
            is_label = take_unchecked(is_label, rows)
            histogram_indices = np.add(
                row_major_bins.take(rows, axis=0).T,
                take_unchecked(parents, rows) * np.intp(N_BINS),
                order="C",
            )
        grad_hess = np.column_stack([is_label - probs, probs * (1 - probs)])
        grad_hess = (
            (
                np.rint(grad_hess / GRADIENT_QUANTIZATION_STEP)
                * GRADIENT_QUANTIZATION_STEP
            )
            .view(complex)
            .ravel()
        )
        for histogram, indices in zip(sums[class_no], histogram_indices):
            np.add.at(histogram, indices, grad_hess)
    return (
        np.array([sums.real, sums.imag])
        .reshape(2, *sums.shape[:2], -1, N_BINS)
        .swapaxes(2, 3)
    )


def _derive_sibling_histograms(
    trees: BoostedTrees,
    stage: int,
    level: int,
    smaller_hists: np.ndarray,
    parent_hists: np.ndarray,
) -> np.ndarray:
    """Return all histograms for a level. Each larger child's histogram is exactly its parent's minus its sibling's."""
    right_hists = np.where(
        trees.smaller_sides(stage, level - 1)[..., None, None],
        smaller_hists,
        parent_hists - smaller_hists,
    )
    return np.stack([parent_hists - right_hists, right_hists], axis=3).reshape(
        *parent_hists.shape[:2], 2**level, *parent_hists.shape[3:]
    )
