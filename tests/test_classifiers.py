from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabwright.classifiers import boosting
from tabwright.classifiers.boosting import L2_REGULARIZATION, GradientBoosting
from tabwright.classifiers.forest import RandomForest
from tabwright.classifiers.holdout import evaluate, compute_metrics
from tabwright.classifiers.knn import NearestNeighbours
from tabwright.classifiers.model import Classifier
from tabwright.errors import InvalidInput, MissingArtifactError, SizeLimitExceededError
from tabwright.operators.labels import LabelDomains
from tabwright.operators.metrics import class_metrics, model_reports
from tabwright.operators.spec import BINARY, CATEGORICAL, NUMERIC, FeatureSpec
from tabwright.queries import classification
from tabwright.runtime import MAX_CLASSES, create_small_df
from tests.brute_force import boosted_probabilities, macro_f1, make_point_set
from tests.comparison import assert_same_rows

SPEC = FeatureSpec(
    {"x": NUMERIC, "y": NUMERIC, "colour": CATEGORICAL}, targets=("label",)
)
SINGLE_FEATURE_SPEC = FeatureSpec({"x": BINARY})
LEARNERS = [
    RandomForest(n_trees=12, balanced=True),
    GradientBoosting(n_stages=8, rate=0.5),
    NearestNeighbours(k=5),
]

for_each_learner = pytest.mark.parametrize(
    "learner", LEARNERS, ids=lambda learner: learner.name
)


def shapes(spark, n_rows: int, seed: int):
    """Generate a DataFrame whose label depends on both numeric features and the categorical feature."""
    rng = np.random.default_rng(seed)
    rows = [
        (n, *rng.random(2).tolist(), ["red", "blue", None][n % 3])
        for n in range(n_rows)
    ]
    labelled = [
        (n, x, y, c, "é" if c == "red" and x > 0.5 else "" if y > 0.5 else "a")
        for n, x, y, c in rows
    ]
    return create_small_df(
        spark, labelled, "id bigint, x double, y double, colour string, label string"
    )


def line(spark, points: list[tuple[float, int]]):
    return create_small_df(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        "id bigint, x double, label int",
    )


@for_each_learner
def test_predictions_are_accurate_and_unchanged_by_repartition_and_reload(
    spark, tmp_path, learner
):
    train_df = shapes(spark, 900, seed=0)
    test_df = shapes(spark, 200, seed=1)
    model = Classifier.fit(train_df, ["id"], SPEC, "label", learner)
    rows = model.predict(test_df, ["id", "label"]).collect()
    assert (
        model.classes == ["", "a", "é"]
        and np.mean([row.predicted == row.label for row in rows]) > 0.9
    )
    for row in rows:
        assert sum(row.probabilities) == pytest.approx(
            1
        ) and row.confidence == pytest.approx(max(row.probabilities))

    shuffled_df = train_df.repartition(5).sortWithinPartitions("x")
    Classifier.fit(shuffled_df, ["id"], SPEC, "label", learner).save(
        spark, str(tmp_path)
    )
    assert_same_rows(
        Classifier.load(spark, str(tmp_path))
        .predict(test_df, ["id", "label"])
        .collect(),
        rows,
    )


@for_each_learner
def test_fits_on_a_single_training_row(spark, learner):
    model = Classifier.fit(
        line(spark, [(1.0, 7)]), ["id"], SINGLE_FEATURE_SPEC, "label", learner
    )
    assert model.predict(line(spark, [(2.0, 0)]), ["id"]).select(
        "predicted", "confidence"
    ).collect() == [(7, 1.0)]


def test_label_cannot_be_a_feature(spark):
    with pytest.raises(InvalidInput, match="cannot be a feature"):
        Classifier.fit(
            line(spark, []), ["id"], SINGLE_FEATURE_SPEC, "x", NearestNeighbours()
        )


def test_load_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(MissingArtifactError, match="No classifier is saved"):
        Classifier.load(spark, str(tmp_path))


def test_held_out_rows_do_not_leak_into_model(spark):
    train_df = shapes(spark, 60, seed=0)
    outlier_df = create_small_df(
        spark,
        [(-1, 1e6, 1e6, "green", "new", "test")],
        train_df.schema.toDDL() + ", split string",
    )
    split_df = train_df.withColumn("split", F.lit("train")).union(outlier_df)
    result = evaluate(
        split_df, ["id"], SPEC, "label", NearestNeighbours(), ["a", "new"]
    )
    assert result.model.preprocessor.categories == {"colour": ["blue", "red"]}
    assert (
        result.model.preprocessor.means["x"] < 1 and "new" not in result.model.classes
    )
    assert result.scores == (60, 1, 1.0, 0.0, 0.0, 0.0)


def test_fit_raises_when_max_classes_is_exceeded(spark, configure):
    configure({MAX_CLASSES.setting: 2})
    with pytest.raises(SizeLimitExceededError, match=MAX_CLASSES.setting):
        Classifier.fit(shapes(spark, 30, seed=0), ["id"], SPEC, "label", RandomForest())


def test_holdout_metrics_match_prediction_log_metrics(spark):
    labels = (
        np.random.default_rng(0).choice(["a", "b", "c", "stray"], (200, 2)).tolist()
    )
    classes = ["c", "a", "b", "z"]
    scores, per_class = compute_metrics(Counter(map(tuple, labels)), classes, n_train=0)
    log_df = create_small_df(
        spark, labels, "actual string, predicted string"
    ).withColumn("target", F.lit("t"))
    args = log_df, ["target"], LabelDomains.of({"t": classes})
    assert_same_rows(
        per_class, class_metrics(*args).select(*per_class[0]._fields).collect()
    )
    assert_same_rows(
        [scores[1:]], model_reports(*args).select(*scores._fields[1:]).collect()
    )


def test_forest_averages_probabilities_over_all_trees(spark):
    df = shapes(spark, 300, seed=0)
    model = Classifier.fit(df, ["id"], SPEC, "label", RandomForest(n_trees=53))
    trees = [tree for subforest in model.scorer.groves for tree in subforest.trees]
    row = model.predict(df, ["id", "features"]).first()
    assert len(trees) == 53 and len(model.scorer.groves) == 3
    tree_probabilities = [
        tree.predictProbability(Vectors.dense(row.features)).toArray() for tree in trees
    ]
    assert row.probabilities == pytest.approx(np.mean(tree_probabilities, axis=0))


@pytest.mark.parametrize(
    "max_training_rows, expected", [(None, 30_000), (3_000, 3_000)]
)
def test_each_tree_samples_from_all_training_rows_unless_capped(
    spark, max_training_rows, expected
):
    df = spark.range(30_000).selectExpr("id", "0D AS x", "int(id % 2) AS label")
    learner = RandomForest(n_trees=30, max_depth=1, max_training_rows=max_training_rows)
    subforests = Classifier.fit(
        df, ["id"], SINGLE_FEATURE_SPEC, "label", learner
    ).scorer.groves
    sample_sizes = [
        sum(tree.predictRaw(Vectors.dense([0.0])))
        for subforest in subforests
        for tree in subforest.trees
    ]
    assert sample_sizes == pytest.approx([expected] * 30, rel=0.1)


def test_balanced_weights_predict_minority_class_in_its_region(spark):
    df = line(spark, [(0.0, 0)] * 500 + [(1.0, 0)] * 60 + [(1.0, 1)] * 20)
    for balanced, expected in ((False, 0), (True, 1)):
        model = Classifier.fit(
            df,
            ["id"],
            SINGLE_FEATURE_SPEC,
            "label",
            RandomForest(n_trees=10, balanced=balanced),
        )
        assert (
            model.predict(line(spark, [(1.0, 0)]), ["id"]).first().predicted == expected
        )


def test_single_boosting_stage_is_a_newton_step_from_class_priors(spark):
    df = line(spark, [(0.0, 0)] * 30 + [(1.0, 1)] * 10)
    model = Classifier.fit(
        df,
        ["id"],
        SINGLE_FEATURE_SPEC,
        "label",
        GradientBoosting(n_stages=1, depth=1, rate=0.1),
    )
    step = 0.1 * 0.5 * (10 * 0.75) / (10 * 0.75 * 0.25 + L2_REGULARIZATION)
    odds = np.array([0.75, 0.25]) * np.exp([-step, step])
    assert model.predict(
        line(spark, [(1.0, 0)]), ["id"]
    ).first().probabilities == pytest.approx(odds / odds.sum())


def test_checkpointed_boosting_matches_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(boosting, "STAGES_PER_CHECKPOINT", 2)
    rng = np.random.default_rng(0)
    rows = rng.integers(12, size=(900, 3)).astype(float)
    labels = (
        ((rows[:, 0] * rows[:, 1] + 3 * rows[:, 2] + rng.normal(0, 10, 900)) // 35)
        .clip(0, 2)
        .astype(int)
    )
    points = make_point_set(spark, rows)
    df = points.frame.withColumn(
        "class_no", F.get(F.lit(labels.tolist()), F.col("id").cast("int"))
    )
    trees = GradientBoosting(n_stages=5, depth=3, rate=0.5).fit(
        replace(points, frame=df), np.bincount(labels)
    )
    actual = [
        row.probabilities for row in sorted(trees.probabilities(df, ["id"]).collect())
    ]
    assert np.allclose(
        actual,
        boosted_probabilities(rows, labels, n_stages=5, depth=3, rate=0.5),
        atol=1e-4,
    )


def test_knn_weights_votes_by_inverse_distance_unless_exact_match(spark):
    model = Classifier.fit(
        line(spark, [(0.0, 5), (4.0, 3), (4.0, 3)]),
        ["id"],
        SINGLE_FEATURE_SPEC,
        "label",
        NearestNeighbours(k=2),
    )
    predictions_df = (
        model.predict(line(spark, [(0.0, 0), (1.0, 0), (2.0, 0)]), ["id"])
        .drop("probabilities")
        .orderBy("id")
    )
    expected = [(5, 1.0, 0.0, 1), (5, pytest.approx(0.75), 1.0, 2), (3, 0.5, 2.0, 2)]
    assert (
        predictions_df.select(
            "predicted", "confidence", "nearest", "n_voters"
        ).collect()
        == expected
    )


@pytest.mark.parametrize(
    "query, label, test_share, gain, f1_floor",
    [
        (classification.random_forest, "actual", 0.25, 0.08, 0.0),
        (classification.random_forest_balanced, "quality", 0.2, 0.15, 0.3),
        (classification.gradient_boosting, "quality", 0.2, 0.15, 0.3),
    ],
)
def test_held_out_accuracy_beats_the_majority_baseline(
    spark, medium_tables, query, label, test_share, gain, f1_floor
):
    rows = query(spark, medium_tables).collect()
    test_rows = [row for row in rows if row.split == "test"]
    classes = {row[label] for row in rows}
    actual = [row[label] for row in test_rows]
    predicted = [row.predicted for row in test_rows]
    assert 0 <= len(test_rows) - test_share * len(rows) < 1
    assert {
        (row.predicted, row.confidence) for row in rows if row.split == "train"
    } == {(None, None)}
    assert all(1 / len(classes) <= row.confidence <= 1 for row in test_rows)
    assert (
        np.equal(actual, predicted).mean()
        >= max(Counter(actual).values()) / len(test_rows) + gain
    )
    assert macro_f1(actual, predicted, classes) >= f1_floor
