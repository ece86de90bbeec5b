"""Exact pairwise intersection sizes between two lists of sets, computed in blocks."""

from collections.abc import Iterator

import numpy as np

from tabwright.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_sums,
)
from tabwright.llm.words import ShingleSets

# A token is frequent if it occurs in more than 1 / FREQUENT_TOKEN_DIVISOR of the sets.
FREQUENT_TOKEN_DIVISOR = 16

BLOCK_CELLS = 1 << 18


def count_overlaps(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of ``left`` rows with the number of tokens that each shares with each ``right`` row.

    Near-duplicates share a small set of frequent tokens, which are fastest to count with a matrix product. Rare
    tokens are counted through an inverted index instead, so that unrelated sets add almost no cost.
    """
    _, tokens, frequency = np.unique(
        sets.tokens, return_inverse=True, return_counts=True
    )
    sizes = sets.sizes
    is_frequent = frequency > max(1, len(sets.sizes) // FREQUENT_TOKEN_DIVISOR)
    column_indices = lengths_to_offsets(is_frequent)
    exact_dtype = np.float32 if column_indices[-1] < 2**24 else np.float64

    def split_by_frequency(
        rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an indicator matrix of the rows' frequent tokens, and the row indices and ids of their rare tokens."""
        row_indices = parent_indices(sizes[rows])
        token_ids = tokens[concat_ranges(sets.offsets[rows], sizes[rows])]
        matrix = np.zeros((len(rows), column_indices[-1]), exact_dtype)
        in_matrix = is_frequent[token_ids]
        matrix[row_indices[in_matrix], column_indices[token_ids[in_matrix]]] = 1
        return matrix, row_indices[~in_matrix], token_ids[~in_matrix]

    right_matrix, postings, right_tokens = split_by_frequency(right)
    postings = postings[np.argsort(right_tokens)]
    n_postings = np.bincount(right_tokens, minlength=len(frequency))
    posting_offsets = lengths_to_offsets(n_postings)
    row_costs = (
        slice_sums(n_postings[tokens], sets.offsets)[left]
        + len(right)
        + column_indices[-1]
    )
    for block in bounded_slices(row_costs, BLOCK_CELLS):
        matrix, row_indices, token_ids = split_by_frequency(left[block])
        counts = (matrix @ right_matrix.T).astype(np.int64)
        right_indices = postings[
            concat_ranges(posting_offsets[token_ids], n_postings[token_ids])
        ]
        np.add.at(
            counts.ravel(),
            np.repeat(row_indices * len(right), n_postings[token_ids]) + right_indices,
            1,
        )
        yield left[block], counts
