"""Partition-based signatures for exact Jaccard similarity joins (Deng, Li, Wen and Feng, 2015).

Tokens are hashed into segments, whose number is fixed per band of set sizes. A pair is compared in the *home* band
of its smaller set, so a set near the lower bound of its band also probes the band below. If two sets differ in at most
``h`` tokens and one of them allocates ``h + 1`` probe units to its segments, at least one probe must match:

- one unit probes a segment for an exact match;
- two units also probe for a segment that differs by one token, using the one-deletion neighbours of either side.

No allocation produces false negatives, so each set uses the one with the fewest matches.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tabwright.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_sums,
)
from tabwright.llm.words import ShingleSets

# Distinguishes the keys of indexed deletion neighbours from those of whole segments.
NEIGHBOUR_SALT = np.uint64(0x5555555555555555)


class Segments(NamedTuple):
    """The (set, band) entries of a batch: home-band entries for all non-empty sets, then lower-band entries."""

    row: np.ndarray
    is_home: np.ndarray
    # Per entry, the maximum symmetric difference from any similar set in this band, and from a smaller one.
    max_difference: np.ndarray
    max_difference_below: np.ndarray
    # Entry i has the segments ``signatures[offsets[i]:offsets[i + 1]]``.
    offsets: np.ndarray
    signatures: np.ndarray
    # Per token of an entry, its segment index and that segment's signature with the token removed.
    segment_of: np.ndarray
    neighbours: np.ndarray


class Allocation(NamedTuple):
    """Probe keys and index postings, each with its set's row index, and the cell assigned to each set."""

    probe_rows: np.ndarray
    probes: np.ndarray
    posting_rows: np.ndarray
    postings: np.ndarray
    cells: np.ndarray


def band_upper_bounds(threshold: Fraction) -> np.ndarray:
    """Return the largest set size of each band. Bands are wide enough that similar sets are at most one band apart."""
    growth = max(threshold**-2, Fraction(5, 4))
    bounds = [0]
    while bounds[-1] < 2**31:
        bounds.append(int((bounds[-1] + 1) * growth))
    return np.array(bounds)


def segment(sets: ShingleSets, threshold: Fraction) -> Segments:
    """Split each set into the segments of its bands. A signature is the sum of a segment's tokens and a salt."""
    num = threshold.numerator
    den = threshold.denominator
    bounds = band_upper_bounds(threshold)
    non_empty = np.flatnonzero(sets.sizes)
    home = np.searchsorted(bounds, sets.sizes[non_empty])
    probes_lower = sets.sizes[non_empty] * num <= bounds[home - 1] * den
    row = np.concatenate([non_empty, non_empty[probes_lower]])
    band = np.concatenate([home, home[probes_lower] - 1])
    is_home = np.arange(len(row)) < len(non_empty)
    size = sets.sizes[row]
    max_size = bounds[band]

    max_diff_below = (den - num) * (size + np.minimum(size, max_size)) // (den + num)
    max_diff = np.where(is_home, (den - num) * size // num, max_diff_below)
    # Use 10% more segments than the band requires, so that each set can skip its most frequent ones.
    n_segments = (den - num) * max_size // num * 11 // 10 + 2
    offsets = lengths_to_offsets(n_segments)

    tokens = sets.tokens[concat_ranges(sets.offsets[row], size)]
    segment_of = np.repeat(offsets[:-1], size) + (
        (tokens >> 34).astype(np.int64) * np.repeat(n_segments, size) >> 30
    )
    signatures = mix64(np.repeat(band, n_segments) << 40 | concat_ranges(0, n_segments))
    np.add.at(signatures, segment_of, tokens)
    return Segments(
        row,
        is_home,
        max_diff,
        max_diff_below,
        offsets,
        signatures,
        segment_of,
        signatures[segment_of] - tokens,
    )


def find_candidate_rows(segments: Segments, is_shared: np.ndarray) -> np.ndarray:
    """Return the rows of the sets that can still match after counting each unshared segment as one difference."""
    return segments.row[
        slice_sums(~is_shared, segments.offsets) <= segments.max_difference
    ]


def allocate_probes(
    segments: Segments, segment_counts: np.ndarray, neighbour_counts: np.ndarray
) -> Allocation:
    """Greedily allocate each entry's units to the probes with the fewest matches, and drop keys that match nothing.

    The count arrays cover the signatures followed by the neighbours, and give each key's corpus frequency as a whole
    segment and as a deletion neighbour. Counts may be 0 for keys that cannot match another set.
    """
    n = len(segments.signatures)
    entry = parent_indices(np.diff(segments.offsets))
    first_cost = np.maximum(segment_counts[:n] - 1, 0)
    second_cost = neighbour_counts[:n] + np.bincount(
        segments.segment_of, segment_counts[n:], n
    ).astype(np.int64)

    # A segment's second unit costs at least as much as its first, so the stable sort keeps them in order.
    costs = np.concatenate([first_cost, np.maximum(first_cost, second_cost)])
    unit_order = np.lexsort((costs, np.tile(entry, 2)))
    is_allocated = np.zeros(2 * n, bool)
    is_allocated[
        unit_order[
            concat_ranges(2 * segments.offsets[:-1], segments.max_difference_below + 1)
        ]
    ] = True
    probe_exact = is_allocated[:n]
    probe_neighbours = is_allocated[n:]

    # A set with more zero-cost units than its maximum difference has no similar set and need not be indexed.
    can_match = (
        costs[unit_order[2 * segments.offsets[:-1] + segments.max_difference]] > 0
    )
    row = segments.row[entry]
    is_indexed = (segments.is_home & can_match)[entry]
    has_match = segment_counts[n:] > 0
    neighbours = segments.neighbours[has_match]
    parent_segment = segments.segment_of[has_match]
    probes = [
        (row, segments.signatures, probe_exact & (first_cost > 0)),
        (
            row,
            segments.signatures ^ NEIGHBOUR_SALT,
            probe_neighbours & (neighbour_counts[:n] > 0),
        ),
        (row[parent_segment], neighbours, probe_neighbours[parent_segment]),
    ]
    postings = [
        (row, segments.signatures, is_indexed & (segment_counts[:n] > 0)),
        (row[parent_segment], neighbours ^ NEIGHBOUR_SALT, is_indexed[parent_segment]),
    ]
    return Allocation(
        *_select_flagged_keys(probes),
        *_select_flagged_keys(postings),
        _cells(segments, entry, first_cost)
    )


def _cells(segments: Segments, entry: np.ndarray, n_matches: np.ndarray) -> np.ndarray:
    """Use each set's most frequent segment as its cell key, so that near-duplicates usually share a cell.

    Segments far more frequent than the set's median shared one are skipped: such boilerplate groups unrelated sets.
    """
    by_count = np.lexsort((-n_matches, entry))
    starts = segments.offsets[:-1]
    median = n_matches[
        by_count[starts + slice_sums(n_matches > 0, segments.offsets) // 2]
    ]
    n_skipped = slice_sums(n_matches > 4 * median[entry], segments.offsets)
    return segments.signatures[by_count[starts + n_skipped]][segments.is_home]


def _select_flagged_keys(
    key_groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flagged rows and keys of all groups, sorted by row."""
    rows, keys, flags = map(np.concatenate, zip(*key_groups))
    order = np.argsort(rows[flags], kind="stable")
    return rows[flags][order], keys[flags][order]
