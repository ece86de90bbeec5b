"""Tests for lexicon-based toxicity scoring. The insults and their obfuscated spellings are synthetic."""

import math

import pandas as pd
import pytest

from tabwright.llm import queries
from tabwright.llm.folding import normalise_text
from tabwright.llm.toxicity import Lexicon
from tabwright.runtime import create_small_df
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose

LEXICON = Lexicon(
    {"idiot": 4.0, "trash": 2.0, "lose*": 1.0, "shut up": 3.0},
    bias=-3.0,
    exceptions=["trash can"],
)


def scored(spark, texts: list, lexicon: Lexicon = LEXICON) -> list:
    return lexicon.score(documents(spark, [(None, text) for text in texts])).collect()


@pytest.mark.parametrize(
    "spelling",
    ["IDIOT", "1d10t", "id!ot", "іdіоt", "ｉｄｉｏｔ", "id\u200biot", "(idiot!!)"],
)
def test_normalises_obfuscated_spellings(spelling):
    assert normalise_text(spelling) == normalise_text("idiot")


def test_normalisation_is_idempotent():
    """Learned terms are already normalised, and are normalised again when the automaton is built."""
    normalised = normalise_text(
        " ".join(f"x{chr(code_point)}x" for code_point in range(0x21, 0x530))
    )
    assert normalise_text(normalised) == normalised


def test_does_not_map_numbers_accents_or_trailing_symbols_to_ascii_letters():
    assert normalise_text("455 é $tupid$$$ tr@sh") == "455 é stupid trash "


def test_terms_match_whole_words_stems_and_phrases_outside_exceptions(spark):
    cases = {
        "idiotic trashy closer": [],
        "1d1ot,TRASH": ["idiot", "trash"],
        "L0SERS, shut\n up": ["lose*", "shut up"],
        "a trash can": [],
        "trash can trash": ["trash"],
    }
    assert [row.terms for row in scored(spark, list(cases))] == list(cases.values())


def test_scores_match_hand_computed_values(spark):
    rows = scored(spark, ["idiot", "trash trash", "idiot" + " word" * 7_999])
    log_odds = [-3 + 4, -3 + 2 * (1 + math.log(2)), -3 + 4 / 2]
    assert [row.score for row in rows] == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in log_odds]
    )


def test_edge_case_and_duplicate_rows_get_bias_only_score(spark):
    texts = EDGE_CASE_TEXTS * 2 + [generate_prose(0, 700_000), "$" * 10**6]
    assert [row.score for row in scored(spark, texts)] == pytest.approx(
        [1 / (1 + math.exp(3))] * len(texts)
    )
    assert scored(spark, []) == []


def test_learned_lexicon_generalises_to_unseen_suffixes(spark):
    texts = {
        n: generate_prose(n)
        + (f" zorblat grumf{'abcdefghijk'[n % 11]}x" if n % 5 == 0 else "")
        for n in range(200)
    }
    label_rows = [(n, int(n % 5 == 0)) for n in texts] * 2 + [
        (None, 1),
        (1, None),
        (999, 1),
    ]
    lexicon = Lexicon.learn(
        documents(spark, {**texts, 1: None}),
        create_small_df(spark, label_rows, "doc_id long, toxic int"),
    )
    test_texts = [generate_prose(500), generate_prose(501) + " Z0RBL4T grumfzz"]
    assert [row.score >= 0.5 for row in scored(spark, test_texts, lexicon)] == [
        False,
        True,
    ]
    assert "grumf*" in lexicon.weights


def fit_test_lexicon(
    spark, toxic_endings: list[str], clean_endings: list[str]
) -> Lexicon:
    """Fit a lexicon on synthetic documents, each with one of the given endings appended."""
    texts = {
        n: f"{generate_prose(n)} {ending}"
        for n, ending in enumerate(toxic_endings + clean_endings)
    }
    labels_df = create_small_df(
        spark,
        [(n, int(n < len(toxic_endings))) for n in texts],
        "doc_id long, toxic int",
    )
    return Lexicon.learn(documents(spark, texts), labels_df)


def test_does_not_flag_clean_words_sharing_a_prefix_with_toxic_terms(spark):
    lexicon = fit_test_lexicon(spark, ["pathetic", "worthless"] * 20, [""] * 160)
    clean_row, toxic_row = scored(
        spark, ["This path is worth a walk.", "You are pathetic."], lexicon
    )
    assert clean_row.terms == [] and clean_row.score < 0.5 <= toxic_row.score


def test_learns_stem_from_term_frequency_when_clean_texts_also_contain_it(spark):
    variants = [
        f"grumf{first}{second}" for first in "abcdefghjkmn" for second in "opqrstuvwxyz"
    ]
    lexicon = fit_test_lexicon(
        spark,
        [" ".join(variants[n::36]) for n in range(36)],
        variants[:40] + [""] * 260,
    )
    rows = scored(spark, ["grumfzz", "grumfza grumfzb grumfzc grumfzd"], lexicon)
    assert [term for term in lexicon.weights if term.startswith("grum")] == ["grumf*"]
    assert [row.score >= 0.5 for row in rows] == [False, True]


def test_does_not_learn_term_repeated_in_a_single_document(spark):
    lexicon = fit_test_lexicon(spark, ["zorbat"] * 19 + ["teapot " * 500], [""] * 180)
    assert (
        "zorbat" in lexicon.weights
        and scored(spark, ["teapot"], lexicon)[0].terms == []
    )


@pytest.mark.parametrize(
    "ending", [" grumf", " grumf {}"], ids=["copies", "near_copies"]
)
def test_heavily_duplicated_long_toxic_text_does_not_displace_other_terms(
    spark, ending
):
    texts = {n: generate_prose(n) + " zorblat" * (n % 10 == 0) for n in range(200)}
    texts |= {n: generate_prose(999, 5_000) + ending.format(n) for n in range(200, 300)}
    labels_df = create_small_df(
        spark,
        [(n, int(n % 10 == 0 or n >= 200)) for n in texts],
        "doc_id long, toxic int",
    )
    test_texts = [generate_prose(n) + " zorblat" * (n % 2) for n in range(500, 540)]
    rows = scored(spark, test_texts, Lexicon.learn(documents(spark, texts), labels_df))
    assert [row.score >= 0.5 for row in rows] == [False, True] * 20


@pytest.mark.parametrize("rows", [[], [(1, 0)], [(1, 1)], [(1, 1), (2, 0)]])
def test_too_few_examples_give_an_empty_lexicon(spark, rows):
    lexicon = Lexicon.learn(
        documents(spark, {1: "a", 2: None}),
        create_small_df(spark, rows, "doc_id long, toxic int"),
    )
    assert lexicon.weights == {} and scored(spark, ["a"], lexicon)[0].score < 0.5


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_tables):
    result = queries.toxicity_scores(spark, large_tables).toPandas()
    assert result.score.between(0, 1).all() and list(result.predicted) == list(
        result.score >= 0.5
    )
    held_out = result[result.held_out].merge(
        pd.read_parquet(f"{large_tables}/labels.parquet")
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.01
