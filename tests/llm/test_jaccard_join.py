import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tabwright.errors import InvalidInput
from tabwright.llm import jaccard_join, overlaps, pigeonholes, queries
from tabwright.llm.arrays import lengths_to_offsets
from tabwright.llm.components import connected_components
from tabwright.llm.words import ShingleSets, factorize_rows
from tabwright.runtime import ROWS_PER_TASK, create_small_df
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    assign_doc_ids,
    generate_prose,
)


def as_shingle_sets(sets: list[set[int]]) -> ShingleSets:
    tokens = np.array(
        [token for members in sets for token in sorted(members)], np.uint64
    )
    return ShingleSets(tokens, lengths_to_offsets(np.array(list(map(len, sets)))))


def test_query_matches_reference_sql(spark, medium_tables, sql_by_id):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    expected = sql_by_id(queries.NEAR_DUPLICATE_GROUPS_SQL, documents=docs)
    assert (
        collect_by_id(queries.near_duplicate_groups(spark, medium_tables)) == expected
    )


def test_skewed_groups_chains_and_edge_cases_match_brute_force(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 2_000)
    chain = [generate_prose(1)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 2))
    near_duplicates = [
        apply_random_edits(generate_prose(2), seed, seed % 4) for seed in range(90)
    ]
    boilerplate = [
        f"{generate_prose(3, 30)} {generate_prose(seed, seed % 9)}"
        for seed in range(40)
    ]
    long_text = generate_prose(4, 30_000)
    # The shorter text has exactly 80% of the longer text's shingles.
    threshold_pair = [" ".join(f"w{n}" for n in range(length)) for length in (20, 24)]
    texts = (
        chain
        + near_duplicates
        + boilerplate
        + [generate_prose(2)] * 90
        + [long_text, apply_random_edits(long_text, 0, 400)]
    )
    texts = assign_doc_ids(texts + threshold_pair + EDGE_CASE_TEXTS * 2)
    expected = brute_force.similarity_groups(texts, 5, Fraction(4, 5))
    assert (
        collect_by_id(jaccard_join.find_similarity_groups(documents(spark, texts)))
        == expected
    )


def test_dedup_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            (None, "a"),
            (1, "b"),
            (1, "b"),
            (2, "a"),
            (2, "B"),
            (3, "A"),
            (4, None),
            (5, None),
        ],
    )
    deduped_df = jaccard_join.remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (1, "b"),
        (2, "a"),
        (4, None),
        (5, None),
    ]


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert jaccard_join.find_similarity_groups(documents(spark, {})).collect() == []
    with pytest.raises(InvalidInput, match="threshold"):
        jaccard_join.find_similarity_groups(documents(spark, {}), threshold=0)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_min_cost_probe_allocation_finds_all_similar_pairs(threshold):
    """Sample sets from small universes so that many pairs fall just above or below the threshold."""
    rng, sets = random.Random(0), []
    for size in (1, 2, 5, 8, 13, 21, 34, 55, 89):
        universe = [rng.getrandbits(64) for _ in range(int(size / threshold) + 1)]
        sets += [
            set(rng.sample(universe, rng.randint(size, len(universe))))
            for _ in range(30)
        ]
    segments = pigeonholes.segment(as_shingle_sets(sets), threshold)
    counters = Counter(segments.signatures.tolist()), Counter(
        segments.neighbours.tolist()
    )
    keys = [*segments.signatures.tolist(), *segments.neighbours.tolist()]
    signature_counts, neighbour_counts = (
        np.array([counter[key] for key in keys]) for counter in counters
    )
    candidates = set(
        pigeonholes.find_candidate_rows(
            segments, signature_counts[: len(segments.signatures)] > 1
        )
    )
    allocation = pigeonholes.allocate_probes(
        segments, signature_counts, neighbour_counts
    )

    pairs = [
        (a, b)
        for a, x in enumerate(sets)
        for b, y in enumerate(sets)
        if a != b and len(y) <= len(x)
    ]
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 500
    for larger, smaller in similar_pairs:
        assert {larger, smaller} <= candidates
        assert set(allocation.probes[allocation.probe_rows == larger]) & set(
            allocation.postings[allocation.posting_rows == smaller]
        )


def test_overlap_counts_include_common_and_rare_tokens(monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK_CELLS", 1_000)
    rng = random.Random(0)
    sets = [
        {int(rng.paretovariate(0.4)) % 10**6 for _ in range(rng.randrange(60))}
        for _ in range(200)
    ]
    blocks = list(
        overlaps.count_overlaps(
            as_shingle_sets(sets), np.arange(150), np.arange(100, 200)
        )
    )
    assert len(blocks) > 1 and np.concatenate(
        [rows for rows, _ in blocks]
    ).tolist() == list(range(150))
    expected = [[len(a & b) for b in sets[100:]] for a in sets[:150]]
    assert np.vstack([counts for _, counts in blocks]).tolist() == expected


def test_factorize_rows_assigns_distinct_codes_when_product_would_overflow():
    rows = np.random.default_rng(0).choice([0, 1, 2**32, 2**40], size=(2_000, 5))
    codes = factorize_rows(list(rows.T))
    assert (
        len(set(codes))
        == len(set(map(tuple, rows)))
        == len(set(zip(codes, map(tuple, rows))))
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, configure):
    """The star's centre is a hot key, so only the first iteration is salted."""
    configure({ROWS_PER_TASK.setting: 100})
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(500, n) for n in range(100, 400)]
        + [(7_000, 7_000)]
    )
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_300, 1_600)) for _ in range(250)
    ]
    adjacency = defaultdict(list)
    for a, b in edges:
        if a != b:
            adjacency[a].append(b)
            adjacency[b].append(a)
    components_df = connected_components(
        create_small_df(spark, edges * 2, "a long, b long")
    )
    assert sorted(components_df.collect()) == sorted(
        brute_force.components(adjacency).items()
    )
