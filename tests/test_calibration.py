import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.classifiers.calibration import N_PROBABILITY_STEPS, fit_sigmoid
from tabwright.classifiers.forest import RandomForest
from tabwright.domains import purchases
from tabwright.domains.tables import read_table, table_path
from tabwright.plans.purchase_calibration import calibrate
from tabwright.plans.purchase_targets import PurchaseScorer
from tabwright.queries import workflows
from tabwright.sources.outputs import get_latest_version_path


def test_fit_sigmoid_recovers_parameters_and_stays_finite_without_examples():
    n_rows = np.full(N_PROBABILITY_STEPS + 1, 1e4)
    n_positive = n_rows / (
        1 + np.exp(3 - 5 * np.linspace(0, 1, N_PROBABILITY_STEPS + 1))
    )
    assert fit_sigmoid(n_rows, n_positive) == pytest.approx([5, -3], 1e-3)
    assert np.abs(fit_sigmoid(n_rows, 0 * n_rows)).max() < 20
    assert fit_sigmoid(0 * n_rows, 0 * n_rows).tolist() == [0, 0]


def test_calibrated_confidence_is_close_to_held_out_accuracy(spark, medium_tables):
    result = workflows.purchase_confidence_calibration(spark, medium_tables).toPandas()
    assert result.target.nunique() == 3
    for _, group in result.groupby("target"):
        is_correct = group.predicted == group.actual
        assert (
            is_correct.mean() >= group.actual.value_counts(normalize=True).max() + 0.08
        )
        assert group.brier.mean() <= group.raw_brier.mean() + 0.03
        assert (is_correct - group.confidence).groupby(
            group.confidence // 0.1
        ).sum().abs().sum() / len(group) <= 0.08


def test_saved_models_reproduce_reported_probabilities(spark, odd_tables, tmp_path):
    report_df = calibrate(
        spark,
        table_path(odd_tables, "purchases"),
        str(tmp_path),
        RandomForest(n_trees=5),
    )
    model = PurchaseScorer.load(spark, str(tmp_path)).models["age_group"]
    test_df = report_df.where("target = 'age_group'").select(
        purchases.ID, F.struct("*").alias("reported")
    )
    rows = model.predict(
        read_table(spark, odd_tables, "purchases").join(test_df, purchases.ID),
        ["reported"],
    ).collect()
    assert any(row.reported.actual not in model.classes for row in rows)
    for row in rows:
        one_hot = np.array(
            [*(label == row.reported.actual for label in model.classes), False]
        )
        one_hot[-1] = not one_hot.any()
        brier_scores = [
            (([*p, 0] - one_hot) ** 2).sum()
            for p in (row.probabilities, row.raw_probabilities)
        ]
        raw_confidence = row.raw_probabilities[model.classes.index(row.predicted)]
        assert row.reported[3:] == pytest.approx(
            (row.predicted, max(row.probabilities), raw_confidence, *brier_scores)
        )
        assert sum(row.probabilities) == pytest.approx(1)

    for name, total_expr in (
        ("reliability", "sum(n_rows)"),
        ("brier", f"count(*) * {len(rows)}"),
    ):
        metrics_df = spark.read.csv(
            f"{get_latest_version_path(spark, str(tmp_path))}/{name}",
            header=True,
            inferSchema=True,
        )
        stage_totals_df = (
            metrics_df.where("label = '55+'").groupBy("stage").agg(F.expr(total_expr))
        )
        assert dict(stage_totals_df.collect()) == {
            "raw": len(rows),
            "calibrated": len(rows),
        }
