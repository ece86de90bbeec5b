import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabwright.llm import quality_rules, queries
from tabwright.runtime import create_small_df
from tests.llm import brute_force
from tests.llm.made_up import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    junk,
    generate_prose,
    load_texts,
)


def generate_language_text(language: str, seed: int, n_words: int = 200) -> str:
    """Generate prose in a synthetic language by prefixing common words with the language name."""
    words = generate_prose(seed, n_words).split()
    return " ".join(
        language + word if word.lower().rstrip(".") in COMMON_WORDS else word
        for word in words
    )


def make_language_tagged_df(spark, rows: list[tuple]):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_small_df(
        spark, rows_with_ids, "doc_id long, lang string, text string"
    ).coalesce(3)


def test_jensen_shannon_distance_matches_known_values():
    distances = quality_rules.jensen_shannon_distance(
        np.array([[5, 0], [0, 5], [3, 3]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))])


def test_query_matches_brute_force_counts_and_agrees_with_labels(spark, medium_tables):
    result = queries.quality_verdicts(spark, medium_tables).toPandas()
    counts = {row[0]: row[1:7] for row in result.itertuples(index=False)}
    assert counts == {
        doc_id: brute_force.quality_counts(text)
        for doc_id, text in load_texts(medium_tables).items()
    }
    assert not (result.base_failed & result.kept).any()
    labelled = result[~result.base_failed].merge(
        pd.read_parquet(f"{medium_tables}/labels.parquet")
    )
    retention_rates = labelled.groupby("quality").kept.mean()
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1


def test_counts_match_brute_force_for_edge_case_and_duplicate_rows(spark):
    """The last two texts have repeated-word fractions of exactly 0.5 and just over 0.5."""
    half_repeated = [
        f"{generate_prose(1, 15)} {generate_prose(1, 15)} {generate_prose(2, n)}"
        for n in (30, 29)
    ]
    texts = EDGE_CASE_TEXTS * 2 + [
        generate_prose(0, 700_000),
        generate_prose(0, 49),
        generate_prose(0, 50),
        "a a a a",
        *half_repeated,
    ]
    rows = quality_rules.evaluate_quality(
        documents(spark, [(None, text) for text in texts])
    ).collect()
    assert [row[1:7] for row in rows] == [
        brute_force.quality_counts(text) for text in texts
    ]
    assert [row.base_failed for row in rows[-2:]] == [False, True]
    assert all((row.character_distance is None) == (row.n_words < 50) for row in rows)


def test_removes_low_quality_text_and_keeps_prose_regardless_of_language_tag(spark):
    def generate_other_language_text(seed: int) -> str:
        return " ".join(
            word[::-1] if word in COMMON_WORDS else word
            for word in generate_prose(seed).split()
        )

    clean_texts = {
        n: (
            generate_other_language_text(n)
            if n % 4 == 0
            else generate_prose(n, 50 + 5 * n)
        )
        for n in range(80)
    }
    numeric_text = " ".join(str(n * n) for n in range(200))
    docs = documents(
        spark,
        {**clean_texts, **{n: junk(n) for n in range(100, 120)}, 200: numeric_text},
    )
    tagged_df = docs.withColumn(
        "lang", F.expr("CASE WHEN doc_id % 4 != 0 OR doc_id = 8 THEN 'a' ELSE 'b' END")
    )
    filtered_df = quality_rules.remove_low_quality(tagged_df)
    assert (
        filtered_df.columns == docs.columns
        and collect_by_id(filtered_df).keys() == clean_texts.keys()
    )


def test_profiles_contain_most_frequent_words_of_largest_languages(spark):
    docs = documents(spark, {n: generate_prose(n) for n in range(30)}).withColumn(
        "lang", F.expr("string(doc_id > 3)")
    )
    [profile] = quality_rules.learn_profiles(
        docs, quality_rules.QualityRules(n_common_words=10, max_languages=1)
    )
    assert profile.language == "true" and sorted(profile.common_words) == sorted(
        COMMON_WORDS
    )
    assert profile.word_shares[-1] == pytest.approx(
        0.7, abs=0.03
    ) and profile.characters.sum() == pytest.approx(1)


def test_keeps_texts_in_smallest_of_many_languages_regardless_of_tag(spark):
    large_language_texts = [generate_prose(n, 220) for n in range(20)]
    rows = [
        (tag, generate_language_text("o", n))
        for n, tag in enumerate(["small"] * 20 + ["large0", None])
    ]
    rows += [
        (f"large{number}", text)
        for number in range(256)
        for text in large_language_texts
    ]
    filtered_df = quality_rules.remove_low_quality(
        make_language_tagged_df(spark, [*rows, ("small", junk(1))])
    )
    assert collect_by_id(filtered_df.select("doc_id")).keys() == set(range(len(rows)))


def test_results_are_independent_of_broadcast_profile_count(spark, configure, any_size):
    """The high partition count leaves some blocks without any text."""
    configure({"spark.sql.shuffle.partitions": 48})
    rows = [
        (language, generate_language_text(language, n))
        for language in "aeo"
        for n in range(22)
    ]
    rows += [
        ("a", generate_language_text("o", 50)),
        ("o", generate_language_text("e", 51)),
        ("e", junk(1)),
        *(("o", text) for text in EDGE_CASE_TEXTS),
    ] * 2
    docs = make_language_tagged_df(spark, rows)
    shuffled_df = quality_rules.evaluate_quality(
        docs, quality_rules.QualityRules(max_languages=1)
    )
    assert collect_by_id(shuffled_df) == collect_by_id(
        quality_rules.evaluate_quality(docs)
    )


@pytest.mark.parametrize(("tag", "n_junk"), [("und", 1), (None, 1), ("und", 25)])
def test_removes_low_quality_text_with_its_own_language_tag(spark, tag, n_junk):
    rows = [("a", generate_prose(n)) for n in range(60)] + [
        ("a", junk(1)),
        *((tag, junk(5 + 4 * n)) for n in range(n_junk)),
    ]
    assert collect_by_id(
        quality_rules.remove_low_quality(make_language_tagged_df(spark, rows))
    ).keys() == set(range(60))


def test_profile_learned_from_duplicates_applies_only_to_its_own_tag(spark, any_size):
    rows = (
        [("a", generate_prose(n)) for n in range(30)]
        + [("rare", generate_language_text("o", 0))] * 25
        + [("a", generate_language_text("o", 1))]
    )
    assert collect_by_id(
        quality_rules.remove_low_quality(make_language_tagged_df(spark, rows))
    ).keys() == set(range(55))


def test_keeps_texts_in_non_latin_script(spark):
    # Synthetic text: random CJK ideographs with few spaces and no uppercase letters.
    code_points = np.random.default_rng(0).integers(0x4E00, 0x5E00, (21, 60, 5, 8))
    texts = [
        " ".join(
            "，".join("".join(map(chr, part)) for part in line) + "。" for line in text
        )
        for text in code_points
    ]
    rows = [("a", generate_prose(n)) for n in range(60)] + list(
        zip(["a"] + ["b"] * 20, texts)
    )
    assert quality_rules.remove_low_quality(
        make_language_tagged_df(spark, rows)
    ).count() == len(rows)


def test_input_without_usable_text_requires_no_profile(spark):
    assert quality_rules.evaluate_quality(documents(spark, {})).collect() == []
    assert (
        quality_rules.remove_low_quality(
            documents(spark, {1: None, 2: ""}).drop("lang")
        ).collect()
        == []
    )
