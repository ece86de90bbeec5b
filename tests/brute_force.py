"""Brute-force NumPy reference implementations of the library's Spark algorithms."""

import numpy as np

from tabwright.operators.points import PointSet
from tabwright.queries.datasets_sql import COHORT_SQL
from tabwright.runtime import create_small_df
from tests.comparison import connect_duckdb


def make_point_set(spark, matrix: np.ndarray, n_partitions: int = 3) -> PointSet:
    df = create_small_df(
        spark, enumerate(matrix.tolist()), "id bigint, features array<double>"
    )
    return PointSet(df.repartition(n_partitions), ["id"], len(matrix))


def load_scaled_cohort_and_centres(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled cohort ordered by patient ID and the standard centres ordered by cluster number."""
    with connect_duckdb(data_dir) as conn:
        points = conn.sql(
            f"WITH {COHORT_SQL} SELECT point FROM members ORDER BY patient_id"
        ).fetchall()
        centres = conn.sql(
            f"WITH {COHORT_SQL} SELECT centre FROM centres ORDER BY cluster_no"
        ).fetchall()
    return np.array(points)[:, 0], np.array(centres)[:, 0]


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(other_points - point, axis=1) for point in points])


def assign_to_nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return pairwise_distances(centres, points).argmin(axis=0)


def silhouettes(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    scores = []
    for cluster, distances in zip(clusters, pairwise_distances(points, points)):
        n_others = (clusters == cluster).sum() - 1
        a = distances[clusters == cluster].sum() / max(n_others, 1)
        b = min(
            distances[clusters == other].mean()
            for other in np.unique(clusters)
            if other != cluster
        )
        scores.append((b - a) / max(a, b) if n_others and max(a, b) else 0.0)
    return np.array(scores)


def run_lloyd_kmeans(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the converged cluster assignments and their within-cluster sum of squares."""
    previous, clusters = None, assign_to_nearest_centre(points, centres)
    while not np.array_equal(clusters, previous):
        centres = np.array(
            [
                points[clusters == n].mean(axis=0) if n in clusters else c
                for n, c in enumerate(centres)
            ]
        )
        previous, clusters = clusters, assign_to_nearest_centre(points, centres)
    return clusters, ((points - centres[clusters]) ** 2).sum()


def best_within_ss(points: np.ndarray, k: int, n_starts: int = 10) -> float:
    rng = np.random.default_rng(1)

    def init_kmeans_plus_plus() -> np.ndarray:
        centres = points[rng.integers(len(points), size=1)]
        while len(centres) < k:
            sq_distances = pairwise_distances(centres, points).min(axis=0) ** 2
            centres = np.vstack(
                [
                    centres,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        return centres

    return min(
        run_lloyd_kmeans(points, init_kmeans_plus_plus())[1] for _ in range(n_starts)
    )


def macro_f1(actual, predicted, classes) -> float:
    actual, predicted = np.array(actual), np.array(predicted)
    true_positives = [
        ((actual == label) & (predicted == label)).sum() for label in classes
    ]
    denominators = [
        (actual == label).sum() + (predicted == label).sum() for label in classes
    ]
    return float(
        np.mean(
            [
                2 * tp / denom if denom else 0.0
                for tp, denom in zip(true_positives, denominators)
            ]
        )
    )


def boosted_probabilities(
    features: np.ndarray, labels: np.ndarray, n_stages: int, depth: int, rate: float
) -> np.ndarray:
    """Return Newton boosting probabilities, using exhaustive split search and recomputing gradients at each stage."""
    one_hot = labels[:, None] == np.unique(labels)
    margins = np.tile(np.log(one_hot.mean(axis=0)), (len(features), 1))

    def grow_tree(
        node_mask: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        remaining_depth: int,
    ) -> np.ndarray:
        if remaining_depth == 0:
            return (
                node_mask * gradient[node_mask].sum() / (hessian[node_mask].sum() + 1)
            )
        splits = [
            (node_mask & (column <= threshold), node_mask & (column > threshold))
            for column in features.T
            for threshold in np.unique(column)
        ]
        best_split = max(
            splits,
            key=lambda split: sum(
                gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1) for mask in split
            ),
        )
        return sum(
            grow_tree(mask, gradient, hessian, remaining_depth - 1)
            for mask in best_split
        )

    for _ in range(n_stages + 1):
        probabilities = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
        tree_outputs = [
            grow_tree(np.ones(len(features), bool), y - p, p * (1 - p), depth)
            for y, p in zip(one_hot.T, probabilities.T)
        ]
        margins += rate * (1 - 1 / one_hot.shape[1]) * np.column_stack(tree_outputs)
    return probabilities


def forest_predictions(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray, n_trees: int = 20
) -> np.ndarray:
    """Predict with a random forest that tries all thresholds of three features per node and stops below 20 rows."""
    rng = np.random.default_rng(7)
    classes = np.unique(y_train)
    one_hot = y_train[:, None] == classes
    votes = np.zeros((len(x_test), len(classes)))

    def grow_tree(train_idx: np.ndarray, test_idx: np.ndarray) -> None:
        splits = []
        for feature in rng.permutation(x_train.shape[1])[
            : 3 * (len(train_idx) >= 20 and len(test_idx) > 0)
        ]:
            order = train_idx[np.argsort(x_train[train_idx, feature])]
            split_positions = np.flatnonzero(np.diff(x_train[order, feature]))
            left_counts = one_hot[order].cumsum(axis=0)[split_positions]
            purity = sum(
                (counts**2).sum(axis=1) / counts.sum(axis=1)
                for counts in (left_counts, one_hot[order].sum(axis=0) - left_counts)
            )
            splits += (
                [
                    (
                        purity.max(),
                        feature,
                        x_train[order[split_positions[purity.argmax()]], feature],
                    )
                ]
                if len(split_positions)
                else []
            )
        if not splits:
            votes[test_idx] += one_hot[train_idx].mean(axis=0)
            return
        _, feature, threshold = max(splits)
        for compare in (np.less_equal, np.greater):
            grow_tree(
                train_idx[compare(x_train[train_idx, feature], threshold)],
                test_idx[compare(x_test[test_idx, feature], threshold)],
            )

    for _ in range(n_trees):
        grow_tree(rng.integers(len(x_train), size=len(x_train)), np.arange(len(x_test)))
    return classes[votes.argmax(axis=1)]
