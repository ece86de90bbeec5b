"""Tests for level-wise tree building. All data is synthetic."""

import numpy as np
import pytest

from tabwright.classifiers.trees import (
    BITSET_CHUNK_ROWS,
    TreeBuilder,
    BitsetIndex,
    Tree,
)
from tests.test_tree_walks import random_cells


@pytest.mark.parametrize("scale", [1, 2**20])
def test_level_wise_build_matches_single_task_without_row_wise_traversal(
    monkeypatch, scale
):
    cells = random_cells(BITSET_CHUNK_ROWS + 13)
    builder = TreeBuilder(1, 12, 1, [1.0, 2.5, 0.75], 5, seed=0)
    sample_counts = next(builder.bootstraps(cells, [0]))[1] * scale
    monkeypatch.setattr(
        Tree, "descend", lambda *_: pytest.fail("A tree was walked row by row.")
    )
    tree = builder.root()
    chunks = BitsetIndex.chunks(cells.bins)
    while (split_mask := tree.tips_over(0)).any():
        tree = builder.split(
            0,
            tree,
            split_mask,
            builder.count(0, tree, split_mask, chunks, cells.labels, sample_counts),
        )
    assert len(tree.cuts) > 2**9 and all(
        map(np.array_equal, tree, builder.grow(0, 1, cells, sample_counts))
    )
