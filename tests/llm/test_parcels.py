from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm import parcels


@pytest.mark.parametrize("direct_blocks", [2048, 4])
def test_key_counter_returns_global_counts_of_shared_keys_to_each_block(
    spark, monkeypatch, direct_blocks
):
    """Key 0 is a hot key found in a third of the rows; the second count covers only even rows."""
    monkeypatch.setattr(parcels, "MAX_DIRECT_BLOCKS", direct_blocks)
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id % 2000) AS key"
    )
    key_counter = parcels.DistributedKeyCounter(30)
    blocks = parcels.group_into_blocks(docs, 30)

    def extract_keys(block):
        return (
            block["key"].to_numpy(),
            block["key"].to_numpy()[block["doc_id"].to_numpy() % 2 == 0],
        )

    def attach_totals(block, responses):
        totals = np.array(
            key_counter.totals(responses, block["key"].to_numpy()), np.int64
        )
        return pa.table([block["key"], *totals], ["key", "first", "second"])

    responses = key_counter.take(blocks, extract_keys, lambda counts, _: counts > 1)
    actual = (
        blocks.cogroup(responses)
        .applyInArrow(attach_totals, "key long, first long, second long")
        .collect()
    )
    rows = docs.collect()
    all_counts = Counter(row.key for row in rows)
    even_counts = Counter(row.key for row in rows[::2])
    assert set(actual) == {
        (key, n, even_counts[key]) if n > 1 else (key, 0, 0)
        for key, n in all_counts.items()
    }


def test_shuffle_channel_batches_rows_with_a_million_blocks():
    channel = parcels.ShuffleChannel({"value": pa.int64()}, 10**6)
    destinations = np.random.default_rng(0).integers(10**6, size=50_000)
    packed = channel.pack({"value": destinations}, destinations, sender=12_345)
    assert len(packed) == 1_000 and sorted(
        channel.unpack(packed)["to"].to_pylist()
    ) == sorted(destinations)
