"""Tests for forests stored as a DataFrame. All test data is synthetic."""

import pytest

from tabwright.classifiers import forest
from tabwright.classifiers.deep_forest import DeepForest
from tabwright.classifiers.forest import FULL_DEPTH, SMALL_FOREST_ROWS, RandomForest
from tabwright.classifiers.model import Classifier
from tabwright.operators.spec import NUMERIC, FeatureSpec
from tabwright.runtime import ROWS_PER_TASK, ROWS_PER_TILE

SPEC = FeatureSpec(dict.fromkeys("abcde", NUMERIC))


def make_random_label_df(spark, n_rows: int):
    """Build a DataFrame with pseudo-random labels that only a full-depth tree can fit."""
    features = [f"hash(id, '{name}') / 1e9 AS {name}" for name in SPEC.names]
    return spark.range(n_rows).selectExpr("id", *features, "pmod(hash(id), 8) AS label")


def test_large_full_depth_forest_stays_distributed_and_fits_training_data(spark):
    train_df = make_random_label_df(spark, 11_000)
    model = Classifier.fit(
        train_df, ["id"], SPEC, "label", RandomForest(n_trees=200, max_depth=FULL_DEPTH)
    )
    assert (
        model.scorer.branches.count() == 200
        and sum(map(len, model.scorer.crowns)) < 10_000
    )
    assert (
        model.predict(train_df, ["id", "label"]).filter("predicted = label").count()
        >= 0.99 * 11_000
    )


@pytest.mark.parametrize("task_rows", [250, 10_000])
def test_deep_forest_predictions_match_broadcast_forest(
    spark, configure, monkeypatch, tmp_path, task_rows
):
    train_df = make_random_label_df(spark, 600)
    scoring_df = make_random_label_df(spark, 900)
    learner = RandomForest(n_trees=9, max_depth=FULL_DEPTH, balanced=True)
    configure({SMALL_FOREST_ROWS.setting: 0})
    expected_rows = sorted(
        Classifier.fit(train_df, ["id"], SPEC, "label", learner)
        .predict(scoring_df, ["id"])
        .collect()
    )

    monkeypatch.setattr(forest, "BROADCAST_COUNTS", 0)
    configure({ROWS_PER_TASK.setting: task_rows, ROWS_PER_TILE.setting: 300})
    Classifier.fit(train_df, ["id"], SPEC, "label", learner).save(spark, str(tmp_path))
    model = Classifier.load(spark, str(tmp_path))
    assert (
        isinstance(model.scorer, DeepForest)
        and model.predict(scoring_df.limit(0), ["id"]).collect() == []
    )
    for row, expected in zip(
        sorted(model.predict(scoring_df, ["id"]).collect()), expected_rows, strict=True
    ):
        assert row.id == expected.id and row.probabilities == pytest.approx(
            expected.probabilities, abs=1e-8
        )
