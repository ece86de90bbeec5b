"""Principal component analysis (PCA) for visualising feature vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import to_double_literal
from tabwright.operators.points import PointSet

# Variance below this fraction of the mean squared norm is rounding error and is treated as zero.
MIN_VARIANCE_RATIO = 1e-14


@dataclass(frozen=True)
class PCAProjection:
    """A fitted PCA projection: the feature means and the principal axes in descending order of variance.

    ``variance_pct`` is the percentage of variance explained by each axis, or None if the total variance is zero.
    """

    mean: np.ndarray
    axes: np.ndarray
    variance_pct: list[float | None]

    @classmethod
    def fit(cls, points: PointSet, width: int, n_components: int = 2) -> PCAProjection:
        """Fit on standardised rows in a single scan. Each axis is oriented so that its largest loading is positive."""
        gram = (
            points.total(_augmented_gram_matrix)
            if points.n_rows
            else np.zeros((width + 1, width + 1))
        )
        moments = gram / max(gram[-1, -1], 1)
        mean = moments[-1, :-1]
        second_moments = moments[:-1, :-1]
        variances, eigenvectors = np.linalg.eigh(second_moments - np.outer(mean, mean))
        variances, axes = (
            variances.clip(min=0)[::-1],
            eigenvectors.T[::-1][:n_components],
        )
        signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
        has_variance = variances.sum() > MIN_VARIANCE_RATIO * np.trace(second_moments)
        variance_pct = [
            float(100 * v / variances.sum()) if has_variance else None
            for v in variances[:n_components]
        ]
        return cls(mean, axes * signs[:, None], variance_pct)

    def coordinates(self) -> list[Column]:
        """Project ``features`` to ``pc1``, ``pc2`` and so on. Unlike Spark ML's PCA, this centres the features."""
        centred = [
            f"(features[{i}] - {to_double_literal(mean)})"
            for i, mean in enumerate(self.mean)
        ]
        exprs = [
            " + ".join(
                f"{x} * {to_double_literal(loading)}"
                for x, loading in zip(centred, axis)
            )
            for axis in self.axes
        ]
        return [
            F.expr(sql).alias(f"pc{number}")
            for number, sql in enumerate(exprs, start=1)
        ]


def _augmented_gram_matrix(rows: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix with a column of ones appended, so it also holds the column sums and row count."""
    augmented = np.column_stack([rows, np.ones(len(rows))])
    return augmented.T @ augmented
