"""Conversions between Arrow columns and NumPy matrices, and distance computations that run on executors."""

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Compute distances in chunks small enough to fit in the CPU cache.
CHUNK_CELLS = 2**16
CHUNK_COLUMNS = 2**10
MIN_CHUNK_ROWS = 32

ROUND_DOWN_FACTOR = 1 - 2.0**-48

# For up to this many centroids, comparing whole columns is several times faster than an argmin over each short row.
SMALL_K_THRESHOLD = 16


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_bytes(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def from_bytes(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data))


def pack_counts(arrays: Iterable[np.ndarray]) -> bytes:
    """Downcast non-negative integer arrays to their smallest dtypes and compress them in column-major order."""
    downcast = (
        np.asfortranarray(array, np.min_scalar_type(int(array.max(initial=0))))
        for array in arrays
    )
    data = b"".join(map(to_bytes, downcast))
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def unpack_counts(data: bytes) -> list[np.ndarray]:
    size, arrays = int.from_bytes(data[:8]), []
    buffer = io.BytesIO(pa.decompress(data[8:], size, "zstd", asbytes=True))
    while buffer.tell() < size:
        arrays.append(np.ascontiguousarray(np.load(buffer)))
    return arrays


def squared_distances(
    x: np.ndarray, y: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield pairwise squared Euclidean distances between the rows of ``x`` and ``y``, one chunk of ``x`` at a time.

    Each chunk is a single matrix product, written to a buffer that the next chunk overwrites. The product loses some
    precision, so it is biased downwards to ensure identical rows never have a positive distance. Results near zero
    may be negative.
    """
    left = np.column_stack(
        [x, ROUND_DOWN_FACTOR * squared_norms(x), np.full(len(x), ROUND_DOWN_FACTOR)]
    )
    right = np.ascontiguousarray(
        np.vstack([-2 * y.T, np.ones(len(y)), squared_norms(y)])
    )
    chunk_size = max(MIN_CHUNK_ROWS, CHUNK_CELLS // len(y))
    buffer = np.empty((chunk_size, len(y)))
    for rows in iter_slices(len(x), chunk_size):
        yield rows, np.matmul(left[rows], right, out=buffer[: rows.stop - rows.start])


def distances(
    x: np.ndarray, y: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield pairwise Euclidean distances between the rows of ``x`` and ``y``, one chunk of each at a time."""
    for columns in iter_slices(len(y), CHUNK_COLUMNS):
        for rows, sq_distances in squared_distances(x, y[columns]):
            yield rows, columns, np.sqrt(
                np.maximum(sq_distances, 0, out=sq_distances), out=sq_distances
            )


def iter_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``chunk_size`` items that cover ``range(length)``."""
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )


def take_unchecked(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take elements at indices known to be in range. Skipping the bounds check halves the run time."""
    return array.take(indices, mode="wrap")


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its indices in ascending order."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, starts[1:]))


def squared_norms(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, x)


def cluster_sums(
    assignments: np.ndarray, columns: Iterable[np.ndarray], k: int
) -> np.ndarray:
    """Sum each column by cluster, returning one row per cluster."""
    return np.column_stack([np.bincount(assignments, column, k) for column in columns])


def update_centroids(
    sums: np.ndarray, sizes: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return each cluster's mean, keeping the previous centroid for empty clusters."""
    return np.divide(
        sums, sizes[:, None], out=centroids.copy(), where=sizes[:, None] > 0
    )


def nearest_centroid(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centroid, breaking ties by lowest index."""
    half_norms = squared_norms(centroids) / 2
    if len(centroids) <= SMALL_K_THRESHOLD:
        scores = half_norms[:, None] - centroids @ x.T
        precedence = np.arange(len(centroids), 0, -1, dtype=np.uint8)[:, None]
        return len(centroids) - ((scores == scores.min(axis=0)) * precedence).max(
            axis=0
        ).astype(np.intp)
    chunk_size = max(MIN_CHUNK_ROWS, CHUNK_CELLS // len(centroids))
    return np.concatenate(
        [
            (half_norms - x[rows] @ centroids.T).argmin(axis=1)
            for rows in iter_slices(len(x), chunk_size)
        ]
    )
