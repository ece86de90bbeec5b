"""Tests for the workflow queries with production settings: hundreds of trees and 100 boosting stages."""

import numpy as np
import pytest

from tabwright.domains import purchases, wines
from tabwright.domains.tables import table_path
from tabwright.plans import purchase_targets, wine_grading
from tabwright.queries import streams, validation, workflows
from tabwright.queries.datasets_sql import (
    PURCHASE_RECORDS_SQL,
    USABLE_PURCHASES_SQL,
    WINE_RECORDS_SQL,
    WINES_SQL,
)
from tests.brute_force import forest_predictions
from tests.comparison import assert_same_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def wine_run(spark, medium_tables, tmp_path_factory):
    """Run the wine workflow and return the training report and scored requests."""
    model_dir, scores_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("model", "scores")
    )
    red_path, white_path, requests_path = (
        table_path(medium_tables, name)
        for name in ("red_wines", "white_wines", "wine_requests")
    )
    return (
        wine_grading.train(spark, red_path, white_path, model_dir),
        wine_grading.score(spark, model_dir, requests_path, scores_dir).scored,
    )


@pytest.fixture(scope="module")
def purchase_run(spark, medium_tables, tmp_path_factory):
    """Run the purchase workflow and return the training report and scored requests."""
    model_dir, scores_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("model", "scores")
    )
    source_path, requests_path = (
        table_path(medium_tables, name) for name in ("purchases", "purchase_requests")
    )
    return (
        purchase_targets.train(spark, source_path, model_dir),
        purchase_targets.score(spark, model_dir, requests_path, scores_dir).scored,
    )


def test_every_wine_candidate_clearly_beats_the_baseline(wine_run):
    rows = wine_run[0].collect()
    assert {row.model for row in rows} == {"random_forest", "gradient_boosting", "knn"}
    assert all(row.accuracy >= row.baseline + 0.15 for row in rows)
    assert {row.model for row in rows if row.is_winner} == {
        max(rows, key=lambda row: row.f1_macro).model
    }


def test_predictions_mostly_match_labels_of_identical_wines(wine_run, medium_tables):
    exact_matches_sql = f"""
    WITH {WINES_SQL}, {WINE_RECORDS_SQL}
    SELECT request_id, list(quality) FROM valid_wines JOIN usable_wines USING ({", ".join(wines.FEATURES.names)})
    GROUP BY request_id"""
    predicted = dict(wine_run[1].select("request_id", "predicted").collect())
    hits = [
        predicted[request_id] in grades
        for request_id, grades in fetch_sql_rows(exact_matches_sql, medium_tables)
    ]
    assert sum(hits) > len(hits) / 2


def test_every_purchase_target_clearly_beats_its_baseline(purchase_run):
    rows = purchase_run[0].collect()
    assert len({row.target for row in rows}) == 3
    assert all(row.accuracy >= row.baseline + 0.08 for row in rows)


@pytest.mark.parametrize("target", purchases.TARGETS)
def test_predictions_broadly_agree_with_reference_forest(
    purchase_run, medium_tables, target
):
    one_hot_exprs = [
        f"if({name} = '{value}', 1, 0)"
        for name, values in purchases.CATEGORIES.items()
        for value in values
    ]
    vector = f"[{', '.join(one_hot_exprs + purchases.FEATURES.numbers)}]"
    train_sql = f"WITH {USABLE_PURCHASES_SQL} SELECT {vector}, {target} FROM usable_purchases WHERE {target} IS NOT NULL"
    scoring_sql = f"WITH {PURCHASE_RECORDS_SQL} SELECT {vector} FROM aligned_purchases WHERE list_count({vector}) = 10"
    features, labels = map(
        np.array,
        zip(*fetch_sql_rows(f"{train_sql} ORDER BY purchase_id", medium_tables)),
    )
    expected = forest_predictions(
        features,
        labels,
        np.array(fetch_sql_rows(f"{scoring_sql} ORDER BY request_id", medium_tables))[
            :, 0
        ],
    )
    scored = sorted(purchase_run[1].filter(f"target = '{target}'").collect())
    assert (expected == [row.predicted for row in scored]).mean() >= 0.45


def test_separately_trained_batch_and_stream_give_the_same_predictions(
    spark, odd_tables
):
    batch_rows = (
        workflows.purchase_targets_score(spark, odd_tables)
        .drop("baseline", "is_placeholder")
        .collect()
    )
    accepted_sql = f"SELECT request_id FROM ({validation.PURCHASE_VALIDATION_GATE_SQL}) WHERE accepted"
    assert_same_rows(
        [row[:1] for row in batch_rows], fetch_sql_rows(accepted_sql, odd_tables) * 3
    )
    assert_same_rows(
        streams.score_stream_purchases(spark, odd_tables).collect(), batch_rows
    )
