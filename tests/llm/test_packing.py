import itertools
from collections import defaultdict

import numpy as np
import pytest

from tabwright.errors import InvalidInput
from tabwright.llm import packing, queries
from tabwright.llm.bin_evolution import Island
from tabwright.runtime import create_small_df
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_prose,
    load_texts,
)


def split_into_chunks(ids: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
    return [(start, ids[start:end]) for start, end in itertools.pairwise(boundaries)]


def count_valid_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def generate_triplet_sizes(n_bins: int) -> list[int]:
    """Generate size triplets that exactly fill bins of 1,000, a known hard case for best-fit decreasing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1_000 - first) // 2)
    return [*first.tolist(), *second.tolist(), *(1_000 - first - second).tolist()]


def test_query_packs_all_chunks_at_least_as_well_as_best_fit_decreasing(
    spark, medium_tables, library_ids
):
    rows = queries.packed_sequences(spark, medium_tables).collect()
    expected = [
        (doc_id, chunk_index, start, len(ids), brute_force.checksum(ids))
        for doc_id, text in load_texts(medium_tables).items()
        for chunk_index, (start, ids) in enumerate(
            split_into_chunks(library_ids(text), 1024)
        )
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_valid_sequences(rows, 1024) <= brute_force.best_fit_decreasing(
        [row.length for row in rows], 1024
    )


def test_edge_case_texts_round_trip_through_packed_sequences(
    spark, bpe_path, library_ids
):
    texts = assign_doc_ids(
        EDGE_CASE_TEXTS * 2
        + [" a" * n for n in (62, 63, 64, 127)]
        + ["tie"] * 50
        + [generate_prose(0, 20_000)]
    )
    docs = documents(spark, [*texts.items(), *texts.items(), (None, "no id")])
    packed_df = packing.pack_pieces(
        packing.chunk_documents(docs, bpe_path, 2, 64),
        64,
        packing.SearchConfig(pool_size=20),
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    rows = sorted(packed_df.collect())
    restored = defaultdict(list)
    for row in rows:
        assert row.length == 64 or row.piece == 0
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored == {doc_id: library_ids(text) for doc_id, text in texts.items()}
    assert count_valid_sequences(rows, 64) == len(sequences)


def test_genetic_search_beats_best_fit_decreasing_and_is_independent_of_partitioning(
    spark,
):
    sizes = generate_triplet_sizes(100)
    chunks_df = create_small_df(
        spark,
        [(n, 0, size) for n, size in enumerate(sizes)],
        "doc_id long, piece int, length long",
    )
    single_partition_rows, multi_partition_rows = (
        sorted(packing.pack_pieces(chunks_df.repartition(n), 1_000).collect())
        for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    assert (
        count_valid_sequences(single_partition_rows, 1_000)
        <= brute_force.best_fit_decreasing(sizes, 1_000) - 5
    )


def test_crossover_produces_valid_packing_of_all_items():
    sizes = np.array(generate_triplet_sizes(30))
    island = Island(sizes, 1_000, np.random.default_rng(0))
    for noise in (0, 0.3, 1):
        island.found(noise)
    for receiver, donor in itertools.product(island.population * 5, repeat=2):
        child = island.crossover(receiver, donor)
        assert len(child) == len(sizes) and np.bincount(child, sizes).max() <= 1_000


def test_empty_input_returns_no_rows_and_oversized_chunk_raises(spark, bpe_path):
    assert (
        packing.pack_pieces(
            packing.chunk_documents(documents(spark, {}), bpe_path, 2, 8), 8
        ).collect()
        == []
    )
    with pytest.raises(InvalidInput, match="1 to 8 tokens"):
        packing.pack_pieces(
            create_small_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"),
            8,
        )
