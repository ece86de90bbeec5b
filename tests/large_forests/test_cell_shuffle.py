"""Tests for shuffling binned cells into blocks. All test data is synthetic."""

from collections import Counter
from pathlib import Path

import numpy as np

from tabwright.classifiers.binned_forest import BinnedTable
from tabwright.classifiers.trees import N_BINS, Cells, TreeBuilder
from tabwright.operators.matrices import unpack_counts
from tabwright.operators.points import PointSet
from tabwright.runtime import ROWS_PER_TASK


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def test_binning_counts_each_row_once_with_bounded_shuffle_size(spark, configure):
    configure({ROWS_PER_TASK.setting: 80_000})
    n_rows = 200_000
    moduli = (31, 29, 23)
    n_cores = spark.sparkContext.defaultParallelism
    features_expr = f"array({', '.join(f'id % {n}D' for n in moduli)}) AS features"
    df = spark.range(0, n_rows, numPartitions=n_cores).selectExpr(
        "id", features_expr, "int(id % 7) AS class_no"
    )
    bin_edges = np.tile(np.arange(N_BINS - 1) + 0.5, (3, 1))
    existing_files = list_shuffle_files(spark)
    table = BinnedTable.of(
        PointSet(df, ["id"], n_rows),
        bin_edges,
        TreeBuilder(1, 1, 1, [1.0] * 7, 3, seed=0),
    )
    assert (
        sum(
            path.stat().st_size
            for path in list_shuffle_files(spark) - existing_files
            if path.exists()
        )
        < 6 * n_rows
    )

    cells = Cells.joined(unpack_counts(row.cells) for row in table.blocks.collect())
    expected = Counter(
        tuple(n % modulus for modulus in (*moduli, 7)) for n in range(n_rows)
    )
    assert table.n_blocks == table.blocks.count() == 2
    assert sorted(np.column_stack(cells).tolist()) == sorted(
        [*cell, n] for cell, n in expected.items()
    )
