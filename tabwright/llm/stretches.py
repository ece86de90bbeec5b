"""Split texts into segments that can be partitioned for comparison without missing any duplicates.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimizer: the minimum hash of its half-length
substrings (Schleimer, Wilkerson and Aiken, 2003). Identical windows therefore have the same anchor regardless of
position. Consecutive windows usually share an anchor, and such a run is a *segment*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tabwright.llm import arrays
from tabwright.llm.suffix_sort import Q, gram_offsets, q_grams

# Bytes hashed per chunk, sized to fit in the CPU cache.
SCAN_BYTES = 1 << 15


class TextSegments(NamedTuple):
    """Segments of concatenated texts, as parallel arrays of row index, start offset, window count and anchor."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    @classmethod
    def find(cls, data: np.ndarray, offsets: np.ndarray, length: int) -> TextSegments:
        """Split texts into segments of at most ``length`` windows, covering every window exactly once."""
        change_offsets, anchors = _find_minimizer_changes(data, length)
        window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        boundaries = np.sort(np.concatenate([change_offsets, offsets, window_ends]))
        sizes = np.diff(boundaries)
        starts = boundaries[:-1][sizes > 0]
        sizes = sizes[sizes > 0]

        # Anchors were computed over the concatenated texts, so drop windows that cross a text boundary.
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < window_ends[rows]
        rows = rows[in_bounds]
        starts = starts[in_bounds]
        sizes = sizes[in_bounds]
        segments = cls(
            rows,
            starts,
            sizes,
            anchors[np.searchsorted(change_offsets, starts, "right") - 1],
        )
        return segments._split(np.full(len(rows), length))[0]

    def select(self, indexer: np.ndarray | slice) -> TextSegments:
        return self._make(field[indexer] for field in self)

    def anchors_once_per_text(self) -> np.ndarray:
        order = np.argsort(self.anchor + arrays.mix64(self.row))
        is_first = np.ones(len(order), bool)
        is_first[1:] = (np.diff(self.anchor[order]) != 0) | (
            np.diff(self.row[order]) != 0
        )
        return self.anchor[order[is_first]]

    def dissolved(
        self, mask: np.ndarray, data: np.ndarray, length: int
    ) -> TextSegments:
        """Explode the segments selected by ``mask`` into one per window, using the full window's hash as the anchor."""
        segments, parent_idx = self._split(np.where(mask, 1, length))
        grams = q_grams(data)
        starts = segments.start[mask[parent_idx]]
        hashes = np.uint64(0)
        for offset in gram_offsets(length):
            hashes = arrays.mix64(grams[starts + offset] + hashes)
        segments.anchor[mask[parent_idx]] = hashes
        return segments

    def texts(self, data: np.ndarray, length: int) -> pa.Array:
        """Return the bytes covered by each segment's windows."""
        sizes = self.n_windows + length - 1
        max_size = 2 * length
        padded = sliding_window_view(
            np.concatenate([data, np.zeros(max_size, np.uint8)]), max_size
        )[self.start]
        return arrays.to_binary_array(
            padded[np.arange(max_size) < sizes[:, None]],
            arrays.lengths_to_offsets(sizes),
        )

    def _split(self, max_windows: np.ndarray) -> tuple[TextSegments, np.ndarray]:
        """Split each segment into chunks of at most ``max_windows`` windows. Also returns each chunk's parent index."""
        n_chunks = -(-self.n_windows // max_windows)
        parent_idx = arrays.parent_indices(n_chunks)
        parents = self.select(parent_idx)
        chunk_offsets = arrays.concat_ranges(0, n_chunks) * max_windows[parent_idx]
        n_windows = np.minimum(
            parents.n_windows - chunk_offsets, max_windows[parent_idx]
        )
        return (
            parents._replace(start=parents.start + chunk_offsets, n_windows=n_windows),
            parent_idx,
        )


def _find_minimizer_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor may change, and the anchor at each."""
    change_offsets = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(data) - length + 1, SCAN_BYTES):
        minimizers = _compute_minimizers(
            data[chunk_start : chunk_start + SCAN_BYTES + length - 1], length
        )
        run_starts, _ = arrays.find_runs(minimizers)
        change_offsets.append(chunk_start + run_starts)
        anchors.append(minimizers[run_starts])
    return np.concatenate(change_offsets), np.concatenate(anchors)


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the minimizer of each window of ``data``, using a sliding minimum that doubles its width each pass."""
    size = max(Q, length // 2 // Q * Q)
    grams = arrays.mix64(q_grams(data))
    n_substrings = len(data) - size + 1
    min_hashes = sum(
        grams[offset : offset + n_substrings] * (2 * offset + 1)
        for offset in gram_offsets(size)
    )
    width = 1
    while step := min(width, length - size + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    return min_hashes
