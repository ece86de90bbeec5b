"""Tests for tree ensemble inference. All data is synthetic."""

import numpy as np
import pytest

from tabwright.classifiers.binned_forest import _sum_votes
from tabwright.classifiers.trees import (
    BITSET_CHUNK_ROWS,
    N_BINS,
    Cells,
    TreeBuilder,
    Tree,
)


def random_cells(n_cells: int) -> Cells:
    rng = np.random.default_rng(n_cells)
    bins = rng.integers(N_BINS, size=(n_cells, 5), dtype=np.uint8)
    return Cells(
        bins,
        rng.integers(3, size=n_cells, dtype=np.uint8),
        rng.integers(1, 4, size=n_cells),
    )


@pytest.mark.parametrize("depth", [1, 8, 12])
def test_sum_votes_matches_per_tree_votes_without_row_wise_traversal(
    monkeypatch, depth
):
    cells = random_cells(3_000)
    test_bins = random_cells(BITSET_CHUNK_ROWS + 13).bins
    builder = TreeBuilder(3, depth, 2, [1.0, 2.5, 0.75], 5, seed=0)
    trees = [
        builder.root(),
        *(
            builder.grow(n, 1, cells, counts)
            for n, counts in builder.bootstraps(cells, range(3))
        ),
    ]
    expected = sum(tree.votes(test_bins, builder.weights) for tree in trees)
    monkeypatch.setattr(
        Tree, "descend", lambda *_: pytest.fail("A tree was walked row by row.")
    )
    assert np.array_equal(_sum_votes(trees, builder.weights, test_bins), expected)
