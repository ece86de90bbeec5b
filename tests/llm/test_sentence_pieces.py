import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tabwright.errors import InvalidInput
from tabwright.llm import queries
from tabwright.llm.double_array import DoubleArrayTrie
from tabwright.llm.sentence_pieces import UnigramModel
from tabwright.llm.tokens import tokenizer_file
from tabwright.runtime import create_small_df
from tests.llm.brute_force import sha256
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose, load_texts


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return UnigramModel.load(tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model")
    )


@pytest.fixture
def as_unigram(model, library):
    """Return a unigram ModelProto with the same pieces and log scores, so SentencePiece also uses Viterbi search."""
    model_proto = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto()
    model_proto.ParseFromString(library.serialized_model_proto())
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    for piece, score in zip(model_proto.pieces, model.scores):
        piece.score = score
    return model_proto


@given(
    st.sets(st.text("ab\0ÿ", min_size=1, max_size=5)),
    st.text("ab\0ÿ", min_size=1, max_size=30),
)
def test_trie_finds_every_key_at_every_position(keys, text):
    values = {key.encode("latin-1"): n for n, key in enumerate(keys)}
    data = text.encode("latin-1")
    search_bounds = np.arange(len(data)), np.full(len(data), len(data))
    matches = DoubleArrayTrie.build(values).matches(
        np.frombuffer(data, np.uint8), *search_bounds
    )
    actual = {
        (start, value)
        for starts, _, ids in matches
        for start, value in zip(starts, ids)
    }
    assert actual == {
        (i, n)
        for key, n in values.items()
        for i in range(len(data))
        if data.startswith(key, i)
    }


def test_sentencepiece_decodes_query_ids_to_original_texts(
    spark, medium_tables, library
):
    rows = queries.sentence_piece_round_trip(spark, medium_tables).collect()
    texts = load_texts(medium_tables)
    assert {row.doc_id: library.decode(row.ids) for row in rows} == texts
    assert all(
        row.round_trip and row.decoded_sha256 == sha256(texts[row.doc_id].encode())
        for row in rows
    )


def test_viterbi_path_scores_match_sentencepiece_unigram(
    spark, tmp_path, small_tables, as_unigram
):
    (tmp_path / "unigram.model").write_bytes(as_unigram.SerializeToString())
    model = UnigramModel.load(f"{tmp_path}/unigram.model")
    library = sentencepiece.SentencePieceProcessor(
        model_file=f"{tmp_path}/unigram.model"
    )
    lines = [
        line[:200]
        for text in load_texts(small_tables).values()
        for line in text.split("\n")
    ]
    lines += [text.replace("▁", "")[:200] for text in EDGE_CASE_TEXTS if text]
    rows = model.encode(documents(spark, dict(enumerate(lines)))).collect()
    for row in rows:
        assert model.scores[row.ids].sum() == pytest.approx(
            model.scores[library.encode(row.text)].sum(), abs=1e-3
        )
    # The remaining mismatches are score ties, such as the same pieces in a different order.
    assert np.mean([row.ids == library.encode(row.text) for row in rows]) > 0.97


def test_edge_case_and_duplicate_rows_round_trip(spark, model):
    texts = EDGE_CASE_TEXTS * 2 + [generate_prose(0, 700_000), " " * 100]
    decoded_df = model.decode(
        model.encode(documents(spark, [(None, text) for text in texts])),
        target="decoded",
    )
    assert [row.decoded for row in decoded_df.select("decoded").collect()] == [
        text or "" for text in texts
    ]
    assert model.decode(model.encode(documents(spark, {}))).collect() == []


def test_out_of_vocabulary_character_falls_back_to_bytes(spark, model, library):
    [row] = model.encode(documents(spark, {1: "the \U00020bb7"})).collect()
    assert library.id_to_piece(row.ids) == [
        "▁the",
        "▁",
        "<0xF0>",
        "<0xA0>",
        "<0xAE>",
        "<0xB7>",
    ]


def test_decoding_external_ids_matches_sentencepiece(spark, model, library):
    id_lists = [
        library.encode("Two  words", add_bos=True, add_eos=True),
        [272, 3 + 0xC3],
        [272, 0],
        [],
    ]
    decoded_df = model.decode(
        create_small_df(spark, zip([*id_lists, None, [None, 272]]), "ids array<int>")
    )
    assert [row.text for row in decoded_df.collect()] == [
        *map(library.decode, id_lists),
        "",
        "the",
    ]
    with pytest.raises(PySparkException, match="Ids must lie"):
        model.decode(create_small_df(spark, [([32_000],)], "ids array<int>")).collect()


def test_rejects_model_with_lossy_normalization(tmp_path, as_unigram):
    as_unigram.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(as_unigram.SerializeToString())
    with pytest.raises(InvalidInput, match="leave texts as they are"):
        UnigramModel.load(f"{tmp_path}/lossy.model")
