"""Tests for batching neighbour queries by the cells they probe. All test data is synthetic."""

import pyarrow as pa

from tabwright.operators.neighbours import _batch_probes


def test_each_probe_is_emitted_once_in_few_bounded_batches():
    queries = [
        {"query": {"id": n}, "features": [n / 7, -1.0], "bound": n / 3}
        for n in range(500)
    ]
    probe_plan = pa.RecordBatch.from_pylist(
        [{**query, "cells": [0, 1 + n % 5]} for n, query in enumerate(queries)]
    )
    batches = pa.Table.from_batches(
        _batch_probes(100, [probe_plan[:0], probe_plan[:200], probe_plan[200:]])
    ).to_pylist()
    probes_by_cell = {}
    for batch in batches:
        probes = pa.ipc.open_stream(batch["visits"]).read_all().to_pylist()
        assert len(probes) <= 100 and batch["query"] == probes[0]["query"]
        probes_by_cell.setdefault(batch["cell"], []).extend(probes)
    assert len(batches) == 15
    assert probes_by_cell == {0: queries, **{1 + n: queries[n::5] for n in range(5)}}
