import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import parcels, queries, repeated_spans, stretches, suffix_sort
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    assign_doc_ids,
    generate_prose,
    load_texts,
)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"abababababab", b"a" * 30]), min_size=1
    ),
    st.integers(8, 60),
)
def test_suffixes_are_sorted_lexicographically(parts, depth):
    data = b"".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "WAVE_SUFFIXES", 16)
        suffix_array = suffix_sort.sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )


def test_query_matches_brute_force(spark, medium_tables):
    expected = brute_force.span_digests(load_texts(medium_tables), 50)
    assert (
        collect_by_id(queries.repeated_span_removal(spark, medium_tables)) == expected
    )


@pytest.mark.parametrize(
    "length, direct_blocks", [(50, 2048), (50, 4), (8, 2048), (21, 2048)]
)
def test_frequent_passages_and_edge_cases_match_brute_force(
    spark, monkeypatch, length, direct_blocks
):
    monkeypatch.setattr(parcels, "MAX_DIRECT_BLOCKS", direct_blocks)
    monkeypatch.setattr(stretches, "SCAN_BYTES", 1_000)
    monkeypatch.setattr(repeated_spans, "SORT_BYTES", 1_000)
    monkeypatch.setattr(repeated_spans, "COPY_BYTES", 100_000)
    rng = random.Random(0)
    passage = generate_prose(0, 12)
    long_text = generate_prose(1, 20_000)
    texts = [
        f"{generate_prose(seed, 9)} {passage} {generate_prose(-seed, 9)}"
        for seed in range(2, 200)
    ] + [generate_prose(500)] * 100
    texts += [
        long_text,
        apply_random_edits(long_text, 0, 300),
        generate_prose(501) * 3,
        "ab" * 900,
        "x" * 49,
        "x" * 50,
        "x" * 51,
    ]
    texts += [
        "".join(rng.choices(["ab" * 9, "é", "\0"], k=rng.randrange(30)))
        for _ in range(40)
    ]
    texts = assign_doc_ids(texts + EDGE_CASE_TEXTS * 2)
    result_df = repeated_spans.remove_repeated_spans(
        documents(spark, texts), length, block_bytes=40_000
    )
    assert collect_by_id(
        result_df.select("doc_id", "spans", "kept")
    ) == brute_force.remove_repeated_spans(texts, length)


def test_stripping_spans_preserves_valid_utf8_and_other_columns(spark):
    """The two accented letters share their first UTF-8 byte, so the repeated span ends mid-character."""
    passage = generate_prose(0, 20)
    rows = [
        (1, f"{passage}é"),
        (2, f"1{passage}è2"),
        (2, f"1{passage}è2"),
        (3, passage),
        (4, None),
        (None, passage),
    ]
    docs = documents(spark, rows)
    stripped_df = repeated_spans.strip_repeated_spans(docs)
    assert stripped_df.columns == docs.columns
    assert sorted(stripped_df.collect()) == [
        (*row, *docs.first()[2:]) for row in [rows[0], (2, "12"), (4, "")]
    ]


def test_texts_are_shuffled_once(spark, small_tables, capsys):
    result_df = queries.repeated_span_removal(spark, small_tables)
    result_df.collect()
    result_df.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan") == 1


def test_empty_input_returns_no_rows(spark):
    assert repeated_spans.remove_repeated_spans(documents(spark, {})).collect() == []
