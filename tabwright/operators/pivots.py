"""Two-level Voronoi partitioning of the feature space, which avoids comparing each row with every cell."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from tabwright.functions.columns import TIE_DECIMALS
from tabwright.operators.matrices import (
    cluster_sums,
    update_centroids,
    nearest_centroid,
    squared_distances,
    squared_norms,
)
from tabwright.operators.points import PointSet

# Refine the pivots with a few k-means iterations on a sample, since balanced cells give tighter distance bounds.
SAMPLE_ROWS_PER_CELL = 128
ITERATIONS = 3

# Conservative bound on the error of a fast squared distance, relative to the squared norms of its inputs.
RELATIVE_ERROR = 1e-12

# Distances this close may tie after rounding, so bounds are widened by this amount.
TIE_TOLERANCE = 2 * 10.0**-TIE_DECIMALS


@dataclass(frozen=True)
class Pivots:
    """Two-level centroids. A row is assigned to the nearest of ``regions``, then the nearest of its ``cells``.

    ``region_of`` maps each cell to its region and is sorted ascending. The number of regions is roughly
    equal to the number of cells per region.
    """

    regions: np.ndarray
    cells: np.ndarray
    region_of: np.ndarray

    @classmethod
    def fit(cls, points: PointSet, n_cells: int, min_rows: int, seed: int) -> Pivots:
        """Fit up to ``n_cells`` cells of at least ``min_rows`` rows. Pivots affect search speed, not exactness."""
        cells = points.sample(n_cells, "pivots", seed)
        regions = cells[: math.isqrt(len(cells))]
        for _ in range(ITERATIONS):
            region_of = nearest_centroid(cells, regions)
            sizes = np.bincount(region_of, minlength=len(regions))
            regions = update_centroids(
                cluster_sums(region_of, cells.T, len(regions)), sizes, regions
            )
        order = np.argsort(region_of, kind="stable")
        pivots = cls(regions, cells[order], region_of[order])._only(
            np.ones(len(cells), bool)
        )

        with points.subset(
            n_cells * SAMPLE_ROWS_PER_CELL, "cells", seed
        ).packed() as sample:
            for _ in range(ITERATIONS):
                cell_stats = sample.total(pivots._tally)
                sums, sizes = cell_stats[:, :-1], cell_stats[:, -1]
                updated = replace(
                    pivots, cells=update_centroids(sums, sizes, pivots.cells)
                )
                pivots = updated._only(sizes >= min(min_rows, sizes.max()))
        return pivots

    def cell_of(self, rows: np.ndarray) -> np.ndarray:
        assignments = np.empty(len(rows), np.int32)
        for members, cell_slice in self._by_region(
            np.arange(len(rows)), nearest_centroid(rows, self.regions)
        ):
            assignments[members] = cell_slice.start + nearest_centroid(
                rows[members], self.cells[cell_slice]
            )
        return assignments

    def cells_within(
        self, rows: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) indices, sorted by row, where the cell may contain a point within the row's radius."""
        pairs = []
        for members, cell_slice in self._by_region(
            *_find_centroids_to_probe(rows, radii, self.regions)
        ):
            member_idx, cell_idx = _find_centroids_to_probe(
                rows[members], radii[members], self.cells[cell_slice]
            )
            pairs.append((members[member_idx], cell_slice.start + cell_idx))
        row_idx, cell_idx = map(np.concatenate, zip(*pairs))
        order = np.argsort(row_idx, kind="stable")
        return row_idx[order], cell_idx[order]

    def to_document(self) -> dict:
        return {name: array.tolist() for name, array in vars(self).items()}

    @classmethod
    def from_document(cls, document: dict) -> Pivots:
        return cls(**{name: np.array(values) for name, values in document.items()})

    def _by_region(
        self, row_idx: np.ndarray, region_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, slice]]:
        """Group (row, region) index pairs by region, yielding each region's row indices and its slice of ``cells``."""
        order = np.argsort(region_idx, kind="stable")
        unique_regions, starts = np.unique(region_idx[order], return_index=True)
        for region, members in zip(
            unique_regions, np.split(row_idx[order], starts[1:])
        ):
            yield members, slice(*np.searchsorted(self.region_of, [region, region + 1]))

    def _tally(self, rows: np.ndarray) -> np.ndarray:
        return cluster_sums(
            self.cell_of(rows), [*rows.T, np.ones(len(rows))], len(self.cells)
        )

    def _only(self, cell_mask: np.ndarray) -> Pivots:
        region_idx, region_of = np.unique(
            self.region_of[cell_mask], return_inverse=True
        )
        return Pivots(self.regions[region_idx], self.cells[cell_mask], region_of)


def _find_centroids_to_probe(
    rows: np.ndarray, radii: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, centroid) indices where the boundary with the row's nearest centroid is within the row's radius."""
    centroid_distances = np.array(
        [np.sqrt(squared_norms(centroids - centroid)) for centroid in centroids]
    )
    error = RELATIVE_ERROR * (squared_norms(rows) + squared_norms(centroids).max())
    pairs = []
    for batch_slice, sq_distances in squared_distances(rows, centroids):
        # Distance to the boundary is (d_centroid^2 - d_nearest^2) / (2 * distance between the two centroids).
        excess = (
            sq_distances
            - sq_distances.min(axis=1, keepdims=True)
            - error[batch_slice, None]
        )
        boundary_distances = excess / np.maximum(
            2 * centroid_distances[sq_distances.argmin(axis=1)], TIE_TOLERANCE
        )
        row_idx, centroid_idx = np.nonzero(
            boundary_distances <= radii[batch_slice, None] + TIE_TOLERANCE
        )
        pairs.append((batch_slice.start + row_idx, centroid_idx))
    return tuple(map(np.concatenate, zip(*pairs)))
