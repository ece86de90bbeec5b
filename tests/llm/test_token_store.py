import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.errors import InvalidInput, MissingArtifactError
from tabwright.llm import queries, tokens
from tabwright.llm.perfect_hash import PerfectHash
from tabwright.llm.token_store import TokenStore, write_store
from tests.llm.brute_force import checksum
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    generate_prose,
    load_texts,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85\xa0\u1680\u2003\u2028\u3000\ufeff\0a1é'.€文",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(spark, request):
    path = tokens.tokenizer_file(request.param)
    return tokens.DocumentEncoder(spark, path, 2), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1),
    st.sampled_from([1, 9, 10**6]),
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts, slice_bytes):
    encoder, reference_tokenizer = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "SLICE_BYTES", slice_bytes)
        batches = list(
            encoder.encode(
                [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
            )
        )
    actual = [
        token_ids.tolist()
        for _, ids, offsets in batches
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids + [2]
        for text in texts
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.arange(n_keys) * 2**40 - 2**62
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized)(keys)) == list(range(n_keys))
    assert 8 * len(serialized) < 3.6 * n_keys + 2_000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(InvalidInput, match="distinct"):
        PerfectHash.build(np.array([1, 2, 1]))


def test_query_matches_reference_tokenizer(spark, medium_tables, library_ids):
    ids_by_doc = {
        doc_id: library_ids(text)
        for doc_id, text in sorted(load_texts(medium_tables).items())
    }
    starts = itertools.accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = {
        doc_id: (start, len(token_ids), checksum(token_ids))
        for (doc_id, token_ids), start in zip(ids_by_doc.items(), starts)
    }
    assert (
        collect_by_id(queries.token_store_round_trip(spark, medium_tables)) == expected
    )


@pytest.mark.parametrize("end_id, stored_as", [(2, "<u2"), (70_000, "<u4")])
def test_token_ids_are_stored_in_order_and_retrievable_by_key(
    spark, tmp_path, bpe_path, library_ids, end_id, stored_as
):
    texts = assign_doc_ids(
        EDGE_CASE_TEXTS * 2
        + [generate_prose(0, 60_000)]
        + [generate_prose(n) for n in range(30)]
    )
    ids_by_doc = {
        doc_id: [*library_ids(texts[doc_id])[:-1], end_id] for doc_id in sorted(texts)
    }
    docs = documents(spark, [*texts.items(), *texts.items(), (None, "no id")])
    write_store(docs, f"{tmp_path}/store", bpe_path, end_id, shard_text_bytes=100_000)
    raw_bytes = b"".join(
        shard.read_bytes() for shard in sorted(tmp_path.glob("store/*.ids"))
    )
    assert np.frombuffer(raw_bytes, stored_as).tolist() == [
        token for token_ids in ids_by_doc.values() for token in token_ids
    ]

    store = TokenStore.open(spark, f"{tmp_path}/store")
    sample_keys = list(ids_by_doc)[::3]
    assert {doc_id: store.get(doc_id).tolist() for doc_id in ids_by_doc} == ids_by_doc
    assert all(store.get(missing_key) is None for missing_key in range(1, 200))
    fetched = sorted(
        store.fetch(
            documents(
                spark, [(key, "") for key in [*sample_keys, *sample_keys, None, 1]]
            )
        ).collect()
    )
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in fetched
    ] == [(key, ids_by_doc[key]) for key in sample_keys]


def test_empty_store_has_no_keys_and_incomplete_store_fails_to_open(
    spark, tmp_path, bpe_path
):
    with pytest.raises(MissingArtifactError):
        TokenStore.open(spark, str(tmp_path))
    store = write_store(documents(spark, {}), str(tmp_path), bpe_path, 2)
    assert store.get(0) is None and store.fetch(store.keys(spark)).collect() == []
