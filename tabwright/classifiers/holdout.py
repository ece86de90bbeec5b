"""Holdout evaluation: fit on the training set and evaluate on the test set.

Test rows are never used to fit the scaling, categories, classes or model.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.classifiers.base import Learner
from tabwright.classifiers.model import Classifier
from tabwright.operators.metrics import RATE_METRICS, REPORTED_DECIMALS
from tabwright.operators.spec import FeatureSpec
from tabwright.operators.splitting import is_test
from tabwright.runtime import MAX_CLASSES, collect_bounded, create_small_df, staged


class ModelMetrics(NamedTuple):
    """Overall test metrics. ``baseline`` is the accuracy of always predicting the most frequent test label."""

    n_train: int
    n_test: int
    baseline: float
    accuracy: float
    f1_macro: float
    f1_weighted: float


class ClassMetrics(NamedTuple):
    """One-vs-rest metrics for a class, matching the multi-model definitions in ``operators.metrics.class_metrics``."""

    label: str
    matrix_row: list[int]
    n_actual: int
    n_predicted: int
    support: int
    tp: int
    fp: int
    fn: int
    tn: int
    sensitivity: float
    specificity: float
    ovr_accuracy: float


@dataclass(frozen=True)
class Evaluation:
    """A fitted model with its overall test metrics and its per-class metrics in class order."""

    model: Classifier
    scores: ModelMetrics
    classes: list[ClassMetrics]

    def to_document(self) -> dict:
        """Return a dict for the metrics file. Only the per-class rates are rounded, and only in this output."""
        return {
            "model": self.model.name,
            **self.scores._asdict(),
            "classes": [row.label for row in self.classes],
            "confusion_matrix": [row.matrix_row for row in self.classes],
            "per_class": {
                row.label: {"support": row.support}
                | {
                    rate: round(getattr(row, rate), REPORTED_DECIMALS)
                    for rate in RATE_METRICS
                }
                for row in self.classes
            },
        }

    def matrix_table(self, spark: SparkSession) -> DataFrame:
        """Return the confusion matrix as a single-partition DataFrame of ``actual``, ``predicted`` and ``n_rows``."""
        cells = [
            (row.label, other.label, n)
            for row in self.classes
            for other, n in zip(self.classes, row.matrix_row)
        ]
        return create_small_df(
            spark, cells, "actual string, predicted string, n_rows bigint"
        ).coalesce(1)


def evaluate(
    split: DataFrame,
    ids: Sequence[str],
    spec: FeatureSpec,
    label: str,
    learner: Learner,
    classes: Sequence,
) -> Evaluation:
    """Fit ``learner`` and evaluate it over ``classes``, which may differ from the training labels."""
    model = Classifier.fit(split.filter(~is_test()), ids, spec, label, learner)
    predictions_df = model.predict(split.filter(is_test()), [*ids, label])
    counts_df = predictions_df.groupBy(
        F.col(label).cast("string"), F.col("predicted").cast("string")
    ).count()
    rows = collect_bounded(
        counts_df,
        MAX_CLASSES.of(split.sparkSession) ** 2,
        "pairs of actual and predicted labels",
    )
    pair_counts = {(actual, predicted): n for actual, predicted, n in rows}
    return Evaluation(
        model,
        *compute_metrics(
            pair_counts, list(map(str, classes)), model.preprocessor.n_rows
        )
    )


def compute_metrics(
    pair_counts: Mapping[tuple[str, str], int], classes: Sequence[str], n_train: int
) -> tuple[ModelMetrics, list[ClassMetrics]]:
    """Compute overall and per-class metrics from test row counts keyed by (actual, predicted) label."""
    n_test = sum(pair_counts.values())
    n_actual = Counter()
    n_predicted = Counter()
    for (actual, predicted), n in pair_counts.items():
        n_actual[actual] += n
        n_predicted[predicted] += n
    confusion_matrix = [
        [pair_counts.get((actual, predicted), 0) for predicted in classes]
        for actual in classes
    ]

    rows = []
    for class_idx, (label, counts) in enumerate(zip(classes, confusion_matrix)):
        tp, support = counts[class_idx], sum(counts)
        fp = sum(matrix_row[class_idx] for matrix_row in confusion_matrix) - tp
        fn, tn = support - tp, n_test - support - fp
        rates = (
            _safe_divide(tp, support),
            _safe_divide(tn, tn + fp),
            _safe_divide(tp + tn, n_test),
        )
        rows.append(
            ClassMetrics(
                label,
                counts,
                n_actual[label],
                n_predicted[label],
                support,
                tp,
                fp,
                fn,
                tn,
                *rates
            )
        )

    f1 = [_safe_divide(2 * row.tp, row.n_actual + row.n_predicted) for row in rows]
    weights = [row.n_actual for row in rows]
    baseline = _safe_divide(max(n_actual.values(), default=0), n_test)
    accuracy = _safe_divide(
        sum(n for (actual, predicted), n in pair_counts.items() if actual == predicted),
        n_test,
    )
    f1_macro = _safe_divide(sum(f1), len(f1))
    f1_weighted = _safe_divide(float(np.dot(f1, weights)), sum(weights))
    return (
        ModelMetrics(n_train, n_test, baseline, accuracy, f1_macro, f1_weighted),
        rows,
    )


def _safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0


def predict_holdout(
    split: DataFrame,
    ids: Sequence[str],
    spec: FeatureSpec,
    label: str,
    learner: Learner,
) -> DataFrame:
    """Return every row's IDs, label and ``split``, with ``predicted`` and ``confidence`` set for test rows only."""
    keep_cols = [*ids, label, "split"]
    # Partitioning by the split column would sort and spill the whole table.
    split = staged(split.drop(*set(split.columns) - {*keep_cols, *spec.names}))
    train_df = split.filter(~is_test())
    scored_df = Classifier.fit(train_df, ids, spec, label, learner).predict(
        split.filter(is_test()), keep_cols
    )
    return scored_df.select(*keep_cols, "predicted", "confidence").unionByName(
        train_df.select(*keep_cols), allowMissingColumns=True
    )
