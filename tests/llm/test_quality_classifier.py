import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabwright.llm import queries
from tabwright.llm.quality_classifier import (
    TEMPERATURE,
    N_WORD_FEATURES,
    NeighbourVote,
    term_counts,
)
from tabwright.runtime import create_small_df
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, junk, generate_prose

TEXTS = {n: junk(n // 3) if n % 3 == 0 else generate_prose(n) for n in range(150)}


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def test_held_out_documents_are_classified_without_label_leakage(
    spark, medium_tables, tmp_path
):
    result = queries.quality_scores(spark, medium_tables).toPandas()
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    assert result.score.between(0, 1).all() and list(result.predicted) == list(
        result.score >= 0.3
    )
    ground_truth = pd.read_parquet(f"{medium_tables}/labels.parquet")
    held_out = result[result.held_out].merge(ground_truth)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.8

    ground_truth.loc[ground_truth.doc_id.isin(held_out.doc_id), "quality"] ^= 1
    ground_truth.to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(f"{medium_tables}/documents.parquet").to_parquet(
        tmp_path / "documents.parquet"
    )
    assert list(
        queries.quality_scores(spark, str(tmp_path)).toPandas().score
    ) == pytest.approx(list(result.score))


def test_scores_match_brute_force_knn(spark):
    noisy_labels = [(n, int(n % 3 > 0 and n % 7 > 0)) for n in TEXTS]
    model = NeighbourVote.fit(
        documents(spark, TEXTS),
        labels(spark, noisy_labels),
        n_neighbours=5,
        max_examples=100,
    )
    assert len(model.vectors) == 100
    unseen_texts = {
        n: junk(n) if n % 5 == 0 else generate_prose(n) for n in range(1_000, 1_300)
    }
    for doc_id, score in model.score(
        documents(spark, unseen_texts).coalesce(1)
    ).collect():
        feature_groups = np.split(
            np.sqrt(term_counts(pa.array([unseen_texts[doc_id]]))[0]) * model.idf,
            [N_WORD_FEATURES],
        )
        vector = (
            np.concatenate([group / np.linalg.norm(group) for group in feature_groups])
            @ model.basis
        )
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[:6]
        if similarities[nearest[4]] - similarities[nearest[5]] > 1e-5:
            weights = np.exp(similarities[nearest[:5]] / TEMPERATURE)
            assert score == pytest.approx(
                np.average(model.labels[nearest[:5]], weights=weights), abs=1e-4
            )


def test_handles_edge_case_rows_and_labels(spark):
    edge_case_labels = [(n, int(n % 3 > 0)) for n in TEXTS] * 2 + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    docs = documents(spark, [*TEXTS.items(), (1, TEXTS[1]), (None, None)])
    model = NeighbourVote.fit(docs, labels(spark, edge_case_labels))
    assert len(model.labels) == len(TEXTS)
    texts = EDGE_CASE_TEXTS * 2 + [generate_prose(0, 700_000)]
    scores = [
        row.score
        for row in model.score(
            documents(spark, [(None, text) for text in texts])
        ).collect()
    ]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) : -1]


def test_all_tied_neighbours_contribute_to_score(spark):
    duplicates_df = documents(spark, dict.fromkeys(range(4), generate_prose(0)))
    model = NeighbourVote.fit(
        duplicates_df, labels(spark, [(0, 0), (1, 1), (2, 1), (3, 1)]), n_neighbours=1
    )
    assert [row.score for row in model.score(duplicates_df).collect()] == pytest.approx(
        [0.75] * 4
    )


def test_score_defaults_to_one_half_without_training_examples(spark):
    model = NeighbourVote.fit(documents(spark, {}), labels(spark, []))
    assert model.score(documents(spark, {1: "words"})).collect() == [(1, 0.5)]
    assert model.score(documents(spark, {})).collect() == []
