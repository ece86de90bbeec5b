"""Tests for split materialization and tie-breaking in holdout prediction. All test data is synthetic."""

from types import SimpleNamespace

from tabwright.classifiers.forest import RandomForest
from tabwright.classifiers.holdout import predict_holdout
from tabwright.classifiers.model import Classifier
from tabwright.runtime import create_small_df
from tests.test_classifiers import SINGLE_FEATURE_SPEC


def test_split_is_stored_unsorted_without_unused_columns(spark):
    split_expr = "if(id < 20, 'test', 'train') AS split"
    split_df = spark.range(80).selectExpr(
        "id", "id % 2D AS x", "int(id % 2) AS label", split_expr, "uuid() AS note"
    )
    predictions_df = predict_holdout(
        split_df, ["id"], SINGLE_FEATURE_SPEC, "label", RandomForest(n_trees=3)
    )
    assert (
        predictions_df.count(),
        predictions_df.filter("predicted = label").count(),
    ) == (80, 20)
    assert spark.read.parquet(predictions_df.inputFiles()[0]).columns == [
        "id",
        "x",
        "label",
        "split",
    ]


def test_probability_ties_at_nine_decimals_resolve_to_lowest_class(spark):
    deltas = [0.0, 1e-12, 4e-10, 2e-9, 0.1]
    probabilities = [
        (n, [0.2 - delta, 0.4, 0.4 + delta]) for n, delta in enumerate(deltas)
    ]
    stub = SimpleNamespace(
        transform=lambda rows: rows, probabilities=lambda rows, keep: rows
    )
    df = create_small_df(spark, probabilities, "id int, probabilities array<double>")
    predictions_df = Classifier("given", stub, ["a", "b", "c"], stub).predict(
        df, ["id"]
    )
    assert [row.predicted for row in sorted(predictions_df.collect())] == [
        "b",
        "b",
        "b",
        "c",
        "c",
    ]
