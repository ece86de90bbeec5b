"""Tests for random forests on tables that are too large for Spark ML. All data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tabwright.classifiers.binned_forest import (
    BinnedForest,
    compute_bin_edges,
    unpack_tree,
)
from tabwright.classifiers.forest import SMALL_FOREST_ROWS, RandomForest
from tabwright.classifiers.model import Classifier
from tabwright.classifiers.trees import LEAF, N_BINS, Cells, TreeBuilder
from tabwright.runtime import ROWS_PER_TASK, get_shared_dir
from tests.brute_force import make_point_set
from tests.comparison import assert_same_rows
from tests.test_classifiers import SINGLE_FEATURE_SPEC, SPEC, line, shapes


def list_shared_files(spark) -> set[Path]:
    return set(Path(urlparse(get_shared_dir(spark)).path).rglob("*"))


def test_bootstraps_full_large_table_without_storing_per_tree_row_state(spark):
    df = spark.range(250_000).selectExpr("id", "id % 50D AS x", "int(id % 3) AS label")
    files_before = list_shared_files(spark)
    forest = Classifier.fit(
        df, ["id"], SINGLE_FEATURE_SPEC, "label", RandomForest(n_trees=20)
    ).scorer
    assert (
        sum(
            path.stat().st_size
            for path in list_shared_files(spark) - files_before
            if path.is_file()
        )
        < 250_000
    )
    assert [
        int(unpack_tree(tree).counts.sum()) for tree in forest.trees
    ] == pytest.approx([250_000] * 20, rel=0.01)


@pytest.mark.parametrize("size", [1, 7, 3_000_000])
def test_cell_bootstrap_matches_per_row_poisson_sampling(size):
    bins = np.indices([N_BINS] * 3, np.uint8).reshape(3, -1).T.copy()
    cells = Cells(bins, np.zeros(len(bins), np.uint8), np.full(len(bins), size))
    (_, first_draws), (_, second_draws) = TreeBuilder(
        2, 1, 1, [1.0], 3, seed=0
    ).bootstraps(cells, [0, 1])
    assert (first_draws.mean(), first_draws.var()) == pytest.approx(
        (size, size), rel=0.04
    )
    assert abs(np.corrcoef(first_draws, second_draws)[0, 1]) < 0.03


def reference_tree_probabilities(
    x: np.ndarray, counts: np.ndarray, weights: list[float], depth: int, min_rows: int
) -> np.ndarray:
    """Return class probabilities from an exhaustive-split Gini tree; ``counts`` holds row counts by point and class."""

    def weighted_gini(mask: np.ndarray) -> float:
        weighted_counts = counts[mask].sum(axis=0) * weights
        return weighted_counts.sum() * (
            1 - ((weighted_counts / weighted_counts.sum()) ** 2).sum()
        )

    probabilities = np.tile(
        counts.sum(axis=0) * weights / (counts @ weights).sum(), (len(x), 1)
    )
    left_masks = [
        x <= threshold
        for threshold in np.unique(x)
        if min(counts[x <= threshold].sum(), counts[x > threshold].sum()) >= min_rows
    ]
    if depth and left_masks:
        best_left = min(
            left_masks, key=lambda mask: weighted_gini(mask) + weighted_gini(~mask)
        )
        for mask in (best_left, ~best_left):
            probabilities[mask] = reference_tree_probabilities(
                x[mask], counts[mask], weights, depth - 1, min_rows
            )
    return probabilities


@pytest.mark.parametrize("depth, min_rows", [(3, 1), (30, 4_000)])
def test_tree_matches_reference_gini_tree(depth, min_rows):
    rng = np.random.default_rng(0)
    weights = [1.0, 2.5, 0.75]
    bins = rng.integers(N_BINS, size=(90, 1), dtype=np.uint8)
    labels = rng.integers(3, size=90, dtype=np.uint8)
    draws = rng.integers(1, 999, size=90).astype(float)
    tree = TreeBuilder(1, depth, min_rows, weights, 1, seed=0).grow(
        0, 1, Cells(bins, labels, draws), draws
    )
    expected = reference_tree_probabilities(
        bins[:, 0], np.eye(3)[labels] * draws[:, None], weights, depth, min_rows
    )
    assert (tree.cuts != LEAF).sum() > 3 and np.allclose(
        tree.votes(bins, weights), expected
    )


def test_bins_are_equal_frequency_at_any_scale_and_isolate_rare_values(spark):
    uniform = np.arange(640.0)
    rows = np.column_stack([uniform, 1 + uniform * 1e-9, uniform > 0, np.zeros(640)])
    bins = [
        np.searchsorted(edges, values)
        for edges, values in zip(compute_bin_edges(make_point_set(spark, rows)), rows.T)
    ]
    assert [np.bincount(column).tolist() for column in bins] == [
        [20] * N_BINS,
        [20] * N_BINS,
        [1, 639],
        [640],
    ]


def test_distributed_histogram_training_matches_single_task_training(
    spark, configure, tmp_path
):
    train_df = shapes(spark, 900, seed=0)
    test_df = shapes(spark, 200, seed=1)
    learner = RandomForest(n_trees=12, max_depth=5, min_leaf_rows=2, balanced=True)
    configure({SMALL_FOREST_ROWS.setting: 0})
    model = Classifier.fit(train_df, ["id"], SPEC, "label", learner)
    rows = model.predict(test_df, ["id", "label"]).collect()
    assert (
        isinstance(model.scorer, BinnedForest)
        and np.mean([row.predicted == row.label for row in rows]) > 0.9
    )

    configure({ROWS_PER_TASK.setting: 300})
    Classifier.fit(train_df.repartition(5), ["id"], SPEC, "label", learner).save(
        spark, str(tmp_path)
    )
    assert_same_rows(
        Classifier.load(spark, str(tmp_path))
        .predict(test_df, ["id", "label"])
        .collect(),
        rows,
    )


@pytest.mark.parametrize("task_rows", [1, 100])
def test_trees_with_empty_bootstraps_do_not_affect_predictions(
    spark, configure, task_rows
):
    configure({SMALL_FOREST_ROWS.setting: 0, ROWS_PER_TASK.setting: task_rows})
    model = Classifier.fit(
        line(spark, [(0.0, 7), (1.0, 7)]),
        ["id"],
        SINGLE_FEATURE_SPEC,
        "label",
        RandomForest(n_trees=30),
    )
    assert min(unpack_tree(tree).counts.sum() for tree in model.scorer.trees) == 0
    assert model.predict(line(spark, [(2.0, 0)]), ["id"]).select(
        "predicted", "confidence"
    ).collect() == [(7, 1.0)]
