"""Task-local routines for Gini trees on binned features: bootstrap sampling, histogram building and node splitting.

All randomness is hash-based and all counts are integers, so a tree is identical whether it is built in one task or
its histograms are aggregated across many.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabwright.operators.matrices import take_unchecked, iter_slices

N_BINS = 32

# Sentinel split threshold for leaf nodes: no bin exceeds it.
LEAF = N_BINS

# Relative purity gains below this are treated as rounding error.
MIN_GAIN = 1e-12

# Bootstrap counts use inverse-CDF sampling on a random integer of this many bits. The leading bits alone usually
# determine the result.
RANDOM_BITS = 36
LEADING_BITS = 10

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Cells are processed in chunks of this size so that they fit in the CPU cache.
CHUNK_ROWS = 2**14

# The top levels of a tree are traversed with bitsets of this many rows. Deeper levels have too many nodes to benefit.
TOP_LEVELS = 8
BITSET_CHUNK_ROWS = 2**15

# For one candidate feature per node: the non-empty keys (node * N_BINS + bin) and the row counts by class and key.
Histogram = tuple[np.ndarray, np.ndarray]


class Cells(NamedTuple):
    """Aggregated training rows. Each cell represents ``sizes`` rows with identical bins and label."""

    bins: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable[Sequence[np.ndarray]]) -> Cells:
        return cls(*map(np.concatenate, zip(*chunks)))

    def take(self, indices: np.ndarray) -> Cells:
        return Cells(*(column.take(indices, axis=0) for column in self))

    def merged(self) -> Cells:
        """Deduplicate cells, summing their sizes. The result is sorted, which compresses much better."""
        bins, labels, sizes = self.take(np.lexsort([self.labels, *self.bins.T[::-1]]))
        starts = np.flatnonzero(
            np.append(
                True, (bins[1:] != bins[:-1]).any(axis=1) | (labels[1:] != labels[:-1])
            )
        )
        return Cells(
            bins.take(starts, axis=0),
            labels.take(starts),
            np.add.reduceat(sizes, starts, dtype=np.int64),
        )

    def hashes(self) -> np.ndarray:
        keys = _splitmix64(self.labels.astype(np.uint64))
        for column in self.bins.T:
            keys = _splitmix64(keys + column)
        return keys

    def drawn(self, sample_counts: np.ndarray) -> Iterator[Cells]:
        """Yield chunks of the sampled cells, with their bootstrap counts as ``sizes``."""
        for batch in iter_slices(len(sample_counts), CHUNK_ROWS):
            yield self._replace(sizes=sample_counts).take(
                batch.start + np.flatnonzero(sample_counts[batch] > 0)
            )


class Tree(NamedTuple):
    """Tree nodes in level order, with class counts per leaf. A row goes right if its bin exceeds the node's threshold.

    ``cuts`` holds the split thresholds. ``tips`` is the frontier: the leaves that may still be split. ``paths`` holds
    their heap indices: 1 for the root, and 2p and 2p + 1 for the children of p.
    """

    features: np.ndarray
    cuts: np.ndarray
    counts: np.ndarray
    tips: np.ndarray
    paths: np.ndarray

    def descend(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        is_split = self.cuts != LEAF
        n_splits = is_split.cumsum()
        features = self.features.astype(np.intp)
        left = np.where(is_split, 2 * n_splits - 1, np.arange(len(is_split)))
        leaves = np.empty(len(bins), np.intp)
        for batch in iter_slices(len(bins), CHUNK_ROWS):
            chunk = bins[batch]
            node = np.zeros(len(chunk), np.intp)
            offsets = _row_offsets(chunk)
            last_node = 0
            while last_node < len(left) - 1:
                node = left.take(node) + (
                    chunk.take(offsets + features.take(node)) > self.cuts.take(node)
                )
                last_node = 2 * n_splits[last_node]
            leaves[batch] = node
        return leaves

    def votes(self, bins: np.ndarray, weights: Sequence[float]) -> np.ndarray:
        """Return the weighted class distribution of each row's leaf."""
        leaves = self.descend(bins)
        if len(leaves) < len(self.counts):
            return _normalise_rows(self.counts.take(leaves, axis=0) * weights)
        return self.shares(weights).take(leaves, axis=0)

    def shares(self, weights: Sequence[float]) -> np.ndarray:
        """Return the weighted class distribution of each leaf."""
        return _normalise_rows(self.counts * weights)

    def tips_over(self, n_rows: int) -> np.ndarray:
        """Return a mask of frontier nodes with more than ``n_rows`` rows. The root, not yet counted, always matches."""
        return (self.tips == 0) | (self.counts[self.tips].sum(axis=1) > n_rows)


class BitsetIndex(NamedTuple):
    """Index over a slice of binned rows, reused across trees: per feature and threshold, a bitset of rows above it."""

    part: slice
    bins: np.ndarray
    above: np.ndarray

    @classmethod
    def chunks(cls, bins: np.ndarray) -> list[BitsetIndex]:
        thresholds = np.arange(LEAF + 1, dtype=np.uint8)[:, None]
        chunks = []
        for batch in iter_slices(len(bins), BITSET_CHUNK_ROWS):
            bitsets = [
                np.packbits(column > thresholds, axis=1)
                for column in bins[batch].T.copy()
            ]
            chunks.append(cls(batch, bins[batch], np.vstack(bitsets)))
        return chunks


class BitsetTraversal:
    """Equivalent to ``Tree.descend``, but uses bitsets instead of per-row comparisons on the top levels."""

    def __init__(self, tree: Tree) -> None:
        is_split = tree.cuts != LEAF
        self.features = tree.features.astype(np.intp)
        self.cuts = tree.cuts
        n_splits = is_split.cumsum()
        self.depth = 0
        last_node = 0
        self.left = np.where(is_split, 2 * n_splits - 1, np.arange(len(is_split)))
        while last_node < len(is_split) - 1:
            self.depth = self.depth + 1
            last_node = 2 * n_splits[last_node]
        # A route is encoded as one bit per level, set where it takes the right branch.
        self.tests, self.ends = [], np.zeros(1, np.intp)
        for _ in range(min(self.depth, TOP_LEVELS)):
            self.tests.append(
                self.features[self.ends] * (LEAF + 1) + self.cuts[self.ends]
            )
            self.ends = np.append(
                self.left[self.ends], self.left[self.ends] + is_split[self.ends]
            )

    def leaves(self, chunk: BitsetIndex, row_idx: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of the chunk selected by ``row_idx``."""
        bins = chunk.bins
        route_masks = np.empty((len(self.ends), chunk.above.shape[1]), np.uint8)
        route_masks[0], routes = 0xFF, np.zeros(len(bins), np.uint8)
        for bitset_idx in self.tests:
            left = route_masks[: len(bitset_idx)]
            right = route_masks[len(bitset_idx) : 2 * len(bitset_idx)]
            chunk.above.take(bitset_idx, axis=0, out=right, mode="clip")
            right &= left
            left ^= right
            routes += np.unpackbits(
                np.bitwise_or.reduce(right), count=len(routes)
            ) * np.uint8(len(bitset_idx))
        node = take_unchecked(self.ends, take_unchecked(routes, row_idx))
        offsets = row_idx * bins.shape[1]
        for _ in range(TOP_LEVELS, self.depth):
            node = take_unchecked(self.left, node) + (
                take_unchecked(bins, offsets + take_unchecked(self.features, node))
                > take_unchecked(self.cuts, node)
            )
        return node


@dataclass(frozen=True)
class TreeBuilder:
    """Builds a forest's trees from its hyperparameters. ``weights`` holds the per-row weight of each class."""

    n_trees: int
    max_depth: int
    min_leaf_rows: int
    weights: Sequence[float]
    n_features: int
    seed: int

    def root(self, path: int = 1) -> Tree:
        counts = np.zeros((1, len(self.weights)), np.uint8)
        return Tree(
            np.zeros(1, np.int32),
            np.full(1, LEAF, np.uint8),
            counts,
            np.array([0]),
            np.array([path]),
        )

    def bootstraps(
        self, cells: Cells, tree_ids: Iterable[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tree's ID and bootstrap counts per cell. Sampling n rows Poisson(1) times each is Poisson(n)."""
        cell_hashes = cells.hashes()
        unique_sizes, size_idx = np.unique(cells.sizes, return_inverse=True)
        outcomes, cdfs = zip(*map(_build_poisson_cdf, unique_sizes.tolist()))
        outcomes = np.concatenate(outcomes)
        cdfs = np.concatenate([(i << RANDOM_BITS) + cdf for i, cdf in enumerate(cdfs)])
        trailing_bits = RANDOM_BITS - LEADING_BITS
        bounds = np.searchsorted(
            cdfs,
            np.arange((len(unique_sizes) << LEADING_BITS) + 1) << trailing_bits,
            "right",
        )
        lookup_table = np.where(bounds[:-1] == bounds[1:], outcomes[bounds[:-1]], -1)
        lookup_offsets = size_idx << LEADING_BITS
        for tree_id in tree_ids:
            sample_counts = np.empty(len(cell_hashes))
            salt = self._salt(tree_id) + GOLDEN_GAMMA
            for batch in iter_slices(len(cell_hashes), BITSET_CHUNK_ROWS):
                bits = _splitmix64_partial(cell_hashes[batch] + salt)
                lookup_idx = lookup_offsets[batch] + (bits >> (64 - LEADING_BITS)).view(
                    np.int64
                )
                misses = np.flatnonzero(
                    lookup_table.take(lookup_idx, out=sample_counts[batch], mode="wrap")
                    < 0
                )
                random_values = (
                    _splitmix64_finalise(bits[misses]) >> (64 - RANDOM_BITS)
                ).view(np.int64)
                random_values += size_idx[batch][misses] << RANDOM_BITS
                sample_counts[batch][misses] = outcomes.take(
                    np.searchsorted(cdfs, random_values, "right")
                )
            yield tree_id, sample_counts

    def count(
        self,
        tree_id: int,
        tree: Tree,
        active: np.ndarray,
        chunks: Iterable[BitsetIndex],
        labels: np.ndarray,
        sample_counts: np.ndarray,
    ) -> Iterator[Histogram]:
        """Compute partial histograms for the ``active`` frontier nodes. Cells at other leaves go to a dummy slot."""
        candidates = self._tried(tree_id, tree.paths[active])
        traversal = BitsetTraversal(tree)
        positions = _places(tree, tree.tips[active])
        n_keys = (candidates.shape[1] + 1) * N_BINS
        key_offsets = positions * N_BINS % n_keys
        candidates = candidates.take(positions, axis=1)
        histograms = np.zeros(
            (len(candidates), len(self.weights), n_keys),
            np.min_scalar_type(int(sample_counts.sum())),
        )
        for chunk in chunks:
            row_idx = np.flatnonzero(sample_counts[chunk.part] > 0)
            node = traversal.leaves(chunk, row_idx)
            offsets = row_idx * self.n_features
            base_idx = take_unchecked(labels[chunk.part], row_idx) * np.intp(
                n_keys
            ) + take_unchecked(key_offsets, node)
            sizes = take_unchecked(sample_counts[chunk.part], row_idx).astype(
                histograms.dtype
            )
            for counts, features in zip(histograms, candidates):
                np.add.at(
                    counts.ravel(),
                    base_idx
                    + take_unchecked(
                        chunk.bins, offsets + take_unchecked(features, node)
                    ),
                    sizes,
                )
        return map(occupied, histograms[..., :-N_BINS])

    def grow(
        self, tree_id: int, path: int, cells: Cells, sample_counts: np.ndarray
    ) -> Tree:
        """Build the full subtree rooted at ``path`` from all the cells that reach that node."""
        tree = self.root(path)
        chunks = [
            (chunk, np.zeros(len(chunk.sizes), np.intp))
            for chunk in cells.drawn(sample_counts)
        ]
        while n_cells := sum(len(frontier_idx) for _, frontier_idx in chunks):
            frontier = tree.tips
            n_nodes = len(tree.cuts)
            candidates = self._tried(tree_id, tree.paths)
            build_histograms = (
                self._dense_histograms
                if candidates.size * N_BINS <= n_cells
                else self._sparse_histograms
            )
            tree = self.split(
                tree_id,
                tree,
                np.ones(len(frontier), bool),
                build_histograms(candidates, chunks),
            )
            features = tree.features[frontier].astype(np.intp)
            thresholds = tree.cuts[frontier]
            positions = _places(tree, tree.tips)
            left = np.where(
                thresholds != LEAF,
                n_nodes + 2 * (thresholds != LEAF).cumsum() - 2,
                frontier,
            )
            for i, (chunk, frontier_idx) in enumerate(chunks):
                goes_right = take_unchecked(
                    chunk.bins,
                    _row_offsets(chunk.bins) + take_unchecked(features, frontier_idx),
                ) > take_unchecked(thresholds, frontier_idx)
                chunks[i] = _filter_frontier_cells(
                    chunk,
                    take_unchecked(
                        positions, take_unchecked(left, frontier_idx) + goes_right
                    ),
                )
        return tree

    def split(
        self,
        tree_id: int,
        tree: Tree,
        active: np.ndarray,
        histograms: Iterable[Histogram],
    ) -> Tree:
        """Apply the best split to each ``active`` frontier node, or finalise it as a leaf if no split has any gain."""
        nodes = tree.tips[active]
        paths = tree.paths[active].astype(np.int64)
        gains, thresholds, split_counts = map(
            np.array, zip(*(self._best_cuts(*histogram) for histogram in histograms))
        )
        best_idx = gains.argmax(axis=0), np.arange(len(nodes))
        should_split = gains[best_idx] > MIN_GAIN
        split_counts = split_counts[best_idx].astype(np.int64)
        child_counts = split_counts[should_split].reshape(-1, len(self.weights))
        child_paths = (2 * paths[should_split, None] + [0, 1]).ravel()
        is_splittable = (np.count_nonzero(child_counts, axis=1) > 1) & (
            child_paths < 2**self.max_depth
        )
        new_tree = Tree(
            np.append(tree.features, np.zeros(len(child_counts), np.int32)),
            np.append(tree.cuts, np.full(len(child_counts), LEAF, np.uint8)),
            np.vstack(
                [
                    tree.counts,
                    child_counts.astype(np.min_scalar_type(2 * split_counts.max())),
                ]
            ),
            np.append(
                tree.tips[~active], len(tree.cuts) + np.flatnonzero(is_splittable)
            ),
            np.append(tree.paths[~active], child_paths[is_splittable]),
        )
        new_tree.features[nodes] = self._tried(tree_id, paths)[best_idx] * should_split
        new_tree.cuts[nodes] = np.where(should_split, thresholds[best_idx], LEAF)
        new_tree.counts[nodes] = split_counts.sum(axis=1) * ~should_split[:, None]
        return new_tree

    def _dense_histograms(
        self, candidates: np.ndarray, chunks: Iterable[tuple[Cells, np.ndarray]]
    ) -> Iterator[Histogram]:
        n_keys = candidates.shape[1] * N_BINS
        histograms = np.zeros((len(candidates), len(self.weights), n_keys))
        for chunk, frontier_idx in chunks:
            offsets = _row_offsets(chunk.bins)
            base_idx = chunk.labels * np.intp(n_keys) + frontier_idx * N_BINS
            for counts, features in zip(histograms, candidates):
                np.add.at(
                    counts.ravel(),
                    base_idx
                    + take_unchecked(
                        chunk.bins, offsets + take_unchecked(features, frontier_idx)
                    ),
                    chunk.sizes,
                )
        return map(occupied, histograms)

    def _sparse_histograms(
        self, candidates: np.ndarray, chunks: Iterable[tuple[Cells, np.ndarray]]
    ) -> Iterator[Histogram]:
        """Build histograms that allocate only non-empty bins, since most bins are empty deep in a tree."""
        cell_chunks, index_chunks = zip(*chunks)
        cells = Cells.joined(cell_chunks)
        frontier_idx = np.concatenate(index_chunks)
        offsets = _row_offsets(cells.bins)
        positions = np.empty(candidates.shape[1] * N_BINS, np.int32)
        for features in candidates:
            cell_keys = frontier_idx * N_BINS + cells.bins.take(
                offsets + features.take(frontier_idx)
            )
            is_occupied = np.zeros(len(positions), bool)
            is_occupied[cell_keys] = True
            keys = np.flatnonzero(is_occupied)
            positions[keys] = np.arange(len(keys))
            counts = np.zeros((len(self.weights), len(keys)))
            np.add.at(
                counts.ravel(),
                cells.labels * np.intp(len(keys)) + positions.take(cell_keys),
                cells.sizes,
            )
            yield keys, counts

    def _best_cuts(
        self, keys: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best relative purity gain, its lowest such threshold, and row counts by side and class."""
        node = keys // N_BINS
        first_idx = np.flatnonzero(np.diff(node, prepend=-1))
        last_idx = np.append(first_idx[1:], len(keys)) - 1
        cum_counts = counts.astype(np.int64)
        cum_ends = cum_counts.cumsum(axis=1, out=cum_counts)[:, last_idx]
        totals = np.diff(cum_ends, axis=1, prepend=0)
        cum_starts = cum_ends - totals
        purity = np.empty(len(keys))
        is_valid = np.empty(len(keys), bool)
        for batch in iter_slices(len(keys), CHUNK_ROWS // 2):
            row_counts, total_weight, sum_squares, split_counts = np.zeros(
                (4, 2, batch.stop - batch.start)
            )
            for weight, cum_count, start, end in zip(
                self.weights, cum_counts[:, batch], cum_starts, cum_ends
            ):
                split_counts[0], split_counts[1] = (
                    cum_count - start.take(node[batch]),
                    end.take(node[batch]) - cum_count,
                )
                row_counts += split_counts
                split_counts *= weight
                total_weight += split_counts
                sum_squares += np.square(split_counts, out=split_counts)
            purity[batch] = (
                sum_squares / np.maximum(total_weight, np.finfo(float).tiny)
            ).sum(axis=0)
            is_valid[batch] = row_counts.min(axis=0) >= self.min_leaf_rows
        # A node's last threshold sends every row left, so it gives the purity before splitting.
        parent_purity = purity[last_idx]
        purity *= is_valid
        max_purity = np.maximum.reduceat(purity, first_idx)
        best_idx = np.minimum.reduceat(
            np.where(purity == max_purity.take(node), np.arange(len(keys)), len(keys)),
            first_idx,
        )
        right = (cum_ends - cum_counts[:, best_idx]).T
        return (
            max_purity / parent_purity - 1,
            keys[best_idx] % N_BINS,
            np.stack([totals.T - right, right], axis=1),
        )

    def _tried(self, tree_id: int, paths: np.ndarray) -> np.ndarray:
        """Return randomly sampled candidate split features, one column per node."""
        node_hashes = _splitmix64(paths.astype(np.uint64) + self._salt(tree_id))
        sort_keys = _splitmix64(
            node_hashes[:, None] + np.arange(self.n_features, dtype=np.uint64)
        )
        return sort_keys.argsort(axis=1)[
            :, : math.ceil(math.sqrt(self.n_features))
        ].T.copy()

    def _salt(self, tree_id: int) -> np.ndarray:
        return np.random.SeedSequence([self.seed, tree_id]).generate_state(1, np.uint64)


def occupied(counts: np.ndarray) -> Histogram:
    """Convert dense row counts by class and key to a sparse histogram, dropping empty keys."""
    keys = np.flatnonzero(counts.sum(axis=0) > 0)
    return keys, counts.take(keys, axis=1)


def _places(tree: Tree, frontier: np.ndarray) -> np.ndarray:
    """Return each node's position in ``frontier``, or -1 if absent."""
    positions = np.full(len(tree.cuts), -1)
    positions[frontier] = np.arange(len(frontier))
    return positions


def _filter_frontier_cells(
    cells: Cells, frontier_idx: np.ndarray
) -> tuple[Cells, np.ndarray]:
    """Return the cells assigned to a frontier node, along with their frontier indices."""
    valid_idx = np.flatnonzero(frontier_idx >= 0)
    return (
        (cells, frontier_idx)
        if len(valid_idx) == len(frontier_idx)
        else (cells.take(valid_idx), frontier_idx.take(valid_idx))
    )


def _row_offsets(matrix: np.ndarray) -> np.ndarray:
    return np.arange(0, matrix.size, matrix.shape[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(matrix.sum(axis=1, keepdims=True), np.finfo(float).tiny)


def _build_poisson_cdf(mean: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Poisson outcomes with non-negligible probability and their integer CDF, scaled to 2**RANDOM_BITS."""
    half_width = 8 * math.isqrt(mean) + 16
    outcomes = np.arange(max(0, mean - half_width), mean + half_width, dtype=float)
    cum_weights = np.exp(np.append(0, np.log(mean / outcomes[1:])).cumsum()).cumsum()
    return outcomes, np.rint(cum_weights / cum_weights[-1] * 2**RANDOM_BITS).astype(
        np.int64
    )


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash ``keys`` with SplitMix64 (Steele, Lea and Flood, 2014)."""
    return _splitmix64_finalise(_splitmix64_partial(keys + GOLDEN_GAMMA))


def _splitmix64_partial(keys: np.ndarray) -> np.ndarray:
    """Apply, in place, the SplitMix64 steps that determine the leading 31 bits of the hash."""
    keys ^= keys >> 30
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> 27
    keys *= np.uint64(0x94D049BB133111EB)
    return keys


def _splitmix64_finalise(keys: np.ndarray) -> np.ndarray:
    return keys ^ (keys >> 31)
