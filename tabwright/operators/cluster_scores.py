"""Clustering metrics computed in linear time from each cluster's centroid and dispersion."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.segments import MAX_CLUSTERS
from tabwright.runtime import collect_bounded, create_small_df

# Squared distances below this threshold, in standardised units, are rounding error and are treated as zero.
EPSILON = 1e-24


@dataclass(frozen=True)
class ClusterMoments:
    """Size, centroid and within-cluster sum of squares of each non-empty cluster."""

    numbers: list[int]
    sizes: np.ndarray
    means: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, assignments_df: DataFrame, width: int) -> ClusterMoments:
        """Compute moments in one scan of rows with a ``cluster_no`` and a ``features`` array of length ``width``."""
        feature_exprs = [f"features[{i}]" for i in range(width)]
        moments_df = assignments_df.groupBy("cluster_no").agg(
            F.count("*").alias("size"),
            F.expr(f"array({', '.join(f'avg({c})' for c in feature_exprs)})").alias(
                "mean"
            ),
            F.expr(" + ".join(f"var_pop({c})" for c in feature_exprs)).alias(
                "variance"
            ),
        )
        rows = sorted(collect_bounded(moments_df, MAX_CLUSTERS, "clusters"))
        return cls(
            [row.cluster_no for row in rows],
            np.array([row.size for row in rows], dtype=np.int64),
            np.array([row.mean for row in rows]).reshape(-1, width),
            np.array(
                [
                    row.size * row.variance if row.variance > EPSILON else 0.0
                    for row in rows
                ]
            ),
        )

    @property
    def n_rows(self) -> int:
        return int(self.sizes.sum())

    @property
    def n_clusters(self) -> int:
        return len(self.numbers)

    @property
    def within_ss(self) -> float:
        return float(self.squares.sum())

    @property
    def between_ss(self) -> float:
        global_mean = self.sizes @ self.means / max(self.n_rows, 1)
        return float(self.sizes @ ((self.means - global_mean) ** 2).sum(axis=1))


def calinski_harabasz_score(moments: ClusterMoments) -> float | None:
    """Return the between- to within-cluster variance ratio (higher is better), or None for fewer than two clusters."""
    if moments.n_clusters < 2:
        return None
    if moments.within_ss == 0:
        return 1.0
    return (moments.between_ss / (moments.n_clusters - 1)) / (
        moments.within_ss / (moments.n_rows - moments.n_clusters)
    )


def davies_bouldin_score(
    assignments_df: DataFrame, moments: ClusterMoments
) -> float | None:
    """Return the mean similarity of each cluster to its most similar cluster (lower is better).

    Requires one additional scan. Returns None for fewer than two clusters.
    """
    if moments.n_clusters < 2:
        return None
    means = zip(moments.numbers, moments.means.tolist())
    joined_df = assignments_df.join(
        F.broadcast(
            create_small_df(
                assignments_df.sparkSession, means, "cluster_no int, mean array<double>"
            )
        ),
        "cluster_no",
    )
    sq_distance_sql = " + ".join(
        f"pow(features[{i}] - mean[{i}], 2)" for i in range(moments.means.shape[1])
    )
    dispersion_by_cluster = dict(
        joined_df.groupBy("cluster_no")
        .agg(F.avg(F.sqrt(F.expr(sq_distance_sql))))
        .collect()
    )
    dispersions = np.array(
        [dispersion_by_cluster[cluster_no] for cluster_no in moments.numbers]
    )

    def compute_max_similarity(cluster: int) -> float:
        sq_distances = ((moments.means - moments.means[cluster]) ** 2).sum(axis=1)
        distinct = sq_distances > EPSILON
        return np.max(
            (dispersions[cluster] + dispersions[distinct])
            / np.sqrt(sq_distances[distinct]),
            initial=0.0,
        )

    return float(
        np.mean(
            [compute_max_similarity(cluster) for cluster in range(moments.n_clusters)]
        )
    )
