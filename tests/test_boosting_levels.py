"""Tests for boosted tree histograms below the root level. All data is synthetic."""

import numpy as np

from tabwright.classifiers.boosting import (
    N_BINS,
    BoostedTrees,
    _encode,
    _compute_histograms,
    _derive_sibling_histograms,
)


def test_aggregates_only_smaller_child_and_derives_exact_sibling_histogram():
    rng = np.random.default_rng(0)
    rows = np.column_stack(
        [rng.integers(N_BINS, size=(2_000, 2)), rng.integers(2, size=2_000)]
    )
    edges = np.tile(np.arange(N_BINS - 1.0), (2, 1))
    thresholds = np.array([[[7, 0, 0], [55, 0, 0]]], np.uint8)
    trees = BoostedTrees(
        edges,
        np.log([0.3, 0.7]),
        np.zeros((1, 2, 3), np.int32),
        thresholds,
        np.zeros((1, 2, 4)),
    )
    root_hist, smaller_child_hist = (
        _compute_histograms(trees, range(0), level, _encode(trees, rows))
        for level in (0, 1)
    )
    assert smaller_child_hist[1].sum() < root_hist[1].sum() / 6

    child_hists = _derive_sibling_histograms(trees, 0, 1, smaller_child_hist, root_hist)
    for class_no, threshold in enumerate(thresholds[0, :, 0]):
        for child_idx, child_rows in enumerate(
            [rows[rows[:, 0] <= threshold], rows[rows[:, 0] > threshold]]
        ):
            expected = _compute_histograms(
                trees, range(0), 0, _encode(trees, child_rows)
            )
            assert np.array_equal(
                child_hists[:, class_no, child_idx], expected[:, class_no, 0]
            )
