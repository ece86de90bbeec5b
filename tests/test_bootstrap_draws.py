"""Tests for the bootstrap sampling that is recomputed at every tree level. All data is synthetic."""

from unittest.mock import patch

import numpy as np

from tabwright.classifiers.trees import (
    RANDOM_BITS,
    TreeBuilder,
    _splitmix64,
    _build_poisson_cdf,
)
from tests.test_tree_walks import random_cells


def test_draws_match_full_precision_inverse_cdf_with_few_binary_searches():
    cells = random_cells(100_000)._replace(sizes=np.ones(100_000, np.uint8))
    builder = TreeBuilder(1, 1, 1, [1.0], 5, seed=0)
    bootstraps = builder.bootstraps(cells, [0, 1])
    next(bootstraps)
    with patch.object(np, "searchsorted", wraps=np.searchsorted) as searchsorted_spy:
        _, draws = next(bootstraps)
    assert (
        sum(len(call.args[1]) for call in searchsorted_spy.call_args_list)
        < len(draws) / 100
    )

    outcomes, cdf = _build_poisson_cdf(1)
    random_values = (
        _splitmix64(cells.hashes() + builder._salt(1)) >> (64 - RANDOM_BITS)
    ).view(np.int64)
    assert np.array_equal(draws, outcomes[np.searchsorted(cdf, random_values, "right")])
    assert _splitmix64(np.zeros(1, np.uint64)).tolist() == [0xE220A8397B1DCDAF]
