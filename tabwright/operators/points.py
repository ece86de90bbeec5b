"""A DataFrame of feature vectors, for algorithms that sum a NumPy statistic over all rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tabwright.functions.hashing import uniform
from tabwright.operators.matrices import from_bytes, to_bytes, to_matrix
from tabwright.runtime import cached, materialize, repartition_for_parallelism

Statistic = Callable[[np.ndarray], np.ndarray]

# Below this row count, Python task startup overhead outweighs the processing time.
MIN_ROWS_PER_TASK = 5_000
SUBSET_ROWS_PER_TASK = 50_000

# Maximum number of partial sums that any task or the driver merges during tree aggregation.
FAN_IN = 32

PARTIAL_SUM_SCHEMA = "slot bigint, total binary"


@dataclass(frozen=True)
class PointSet:
    """Distributed feature vectors. ``frame`` has ``n_rows`` rows, each with unique ``ids`` and a ``features`` array."""

    frame: DataFrame
    ids: Sequence[str]
    n_rows: int
    blocks: DataFrame | None = None

    def subset(self, size: int, salt: str, seed: int) -> PointSet:
        """Sample about ``size`` rows by hashing their ids, and repartition to suit the sample size."""
        if size >= self.n_rows:
            return self
        sampled = self.frame.filter(uniform(self.ids, salt, seed) < size / self.n_rows)
        return PointSet(
            materialize(sampled.repartition(math.ceil(size / SUBSET_ROWS_PER_TASK))),
            self.ids,
            size,
        )

    def sample(self, size: int, salt: str, seed: int) -> np.ndarray:
        """Collect up to ``size`` rows as a matrix, in a random order that is independent of partitioning."""
        # Pre-filter with slight oversampling, so that each task does not have to return its own top ``size`` rows.
        draw = uniform(self.ids, salt, seed)
        oversample_size = size + 8 * math.isqrt(size) + 32
        sampled = (
            self.frame.filter(draw < oversample_size / self.n_rows)
            .orderBy(draw)
            .limit(size)
        )
        return to_matrix(sampled.select("features").toArrow()["features"])

    def stretch(self, start: int, end: int, salt: str, seed: int) -> np.ndarray:
        """Collect roughly rows ``start`` to ``end`` of a random ordering as a matrix. Disjoint ranges share no rows."""
        draw = uniform(self.ids, salt, seed)
        sampled = self.frame.filter(
            (draw >= start / self.n_rows) & (draw < end / self.n_rows)
        )
        rows = sampled.select(draw.alias("draw"), "features").toArrow().sort_by("draw")
        return to_matrix(rows["features"]) if len(rows) else np.empty((0, 0))

    @contextmanager
    def packed(self, encode: Statistic = np.asarray) -> Iterator[PointSet]:
        """Cache the rows as serialised matrix blocks, so that later ``total`` calls avoid per-row work in the JVM.

        ``encode`` is applied once per block, and statistics receive its output.
        """
        with cached(
            self._spread.mapInArrow(partial(_pack, encode), "block binary")
        ) as blocks:
            yield replace(self, blocks=blocks)

    def rewritten(self, transform: Statistic) -> PointSet:
        """Apply ``transform`` to each packed block and write the result to shared storage to truncate lineage."""
        return replace(
            self,
            blocks=materialize(
                self.blocks.mapInArrow(partial(_pack, transform), "block binary")
            ),
        )

    def total(self, statistic: Statistic) -> np.ndarray:
        """Sum ``statistic`` over matrix blocks that cover each row exactly once. Only partial sums are shuffled."""
        source = self._spread if self.blocks is None else self.blocks
        sums = source.mapInArrow(partial(_sum_partition, statistic), PARTIAL_SUM_SCHEMA)
        n_sums = self._n_partitions
        while n_sums > FAN_IN:
            sums = sums.groupBy("slot").applyInArrow(_sum_slot, PARTIAL_SUM_SCHEMA)
            n_sums = math.ceil(n_sums / FAN_IN)
        return _sum_partials(sums.toArrow())

    @cached_property
    def _spread(self) -> DataFrame:
        return repartition_for_parallelism(self.frame, self._n_partitions).select(
            "features"
        )

    @cached_property
    def _n_partitions(self) -> int:
        n_cores = self.frame.sparkSession.sparkContext.defaultParallelism
        return max(
            self.frame.rdd.getNumPartitions(),
            min(n_cores, math.ceil(self.n_rows / MIN_ROWS_PER_TASK)),
        )


def _iter_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if "block" in batch.column_names:
            yield from (from_bytes(block.as_py()) for block in batch["block"])
        elif batch.num_rows:
            yield to_matrix(batch["features"])


def _pack(
    encode: Statistic, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for matrix in _iter_matrices(batches):
        yield pa.record_batch({"block": [to_bytes(encode(matrix))]})


def _sum_partition(
    statistic: Statistic, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(map(statistic, _iter_matrices(batches)))
    yield pa.record_batch(
        {
            "slot": [TaskContext.get().partitionId() // FAN_IN],
            "total": [to_bytes(total)],
        }
    )


def _sum_slot(sums: pa.Table) -> pa.Table:
    return pa.table(
        {
            "slot": [sums["slot"][0].as_py() // FAN_IN],
            "total": [to_bytes(_sum_partials(sums))],
        }
    )


def _sum_partials(sums: pa.Table) -> np.ndarray:
    return sum(from_bytes(partial_sum.as_py()) for partial_sum in sums["total"])
