"""Train one random forest per purchase target and predict all targets for new purchases."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import filesystem
from tabwright.classifiers.base import Learner
from tabwright.classifiers.forest import RandomForest
from tabwright.classifiers.holdout import Evaluation, evaluate
from tabwright.classifiers.model import Classifier
from tabwright.domains import purchases
from tabwright.operators.labels import LabelDomains, count_labels
from tabwright.operators.profiling import input_summary, union_all
from tabwright.operators.spec import FeatureSpec, build_training_views
from tabwright.operators.splitting import stratified_split_by_label
from tabwright.operators.validation import count_failed_checks, find_violations
from tabwright.plans.scoring import (
    REQUEST_ID,
    SCORED,
    ScoringResult,
    validate_payloads,
    score_table,
)
from tabwright.runtime import SEED, run_concurrently, create_small_df, staged
from tabwright.sources.documents import (
    load_feature_list,
    read_document,
    save_feature_list,
    write_document,
)
from tabwright.sources.inputs import read_or_fall_back, read_payloads
from tabwright.sources.outputs import get_latest_version_path, publish

log = logging.getLogger(__name__)

FOREST = RandomForest(n_trees=300, max_depth=8, min_leaf_rows=5)

# Maximum number of unknown labels to log; the output table contains all of them.
MAX_LOGGED_LABELS = 20

REPORT_SCHEMA = (
    "target string, label string, support bigint, tp bigint, fp bigint, fn bigint, tn bigint, sensitivity double, "
    "specificity double, ovr_accuracy double, n_train bigint, n_test bigint, baseline double, accuracy double, "
    "f1_macro double, f1_weighted double"
)


def split_purchases(
    rows: DataFrame, features: FeatureSpec = purchases.FEATURES, seed: int = SEED
) -> DataFrame:
    """Build each target's training view with its own stratified split. Input scans are shared across targets."""
    views_df = build_training_views(
        rows.filter(features.is_usable()), [purchases.ID], features
    )
    return stratified_split_by_label(
        views_df,
        [purchases.ID],
        "label",
        purchases.TEST_FRACTION,
        within=["target"],
        seed=seed,
    )


def stored_splits(rows: DataFrame, seed: int = SEED) -> dict[str, DataFrame]:
    """Stage each target's split as a separate table. A single partitioned write would sort and spill all rows."""
    split_df = split_purchases(rows, seed=seed).drop("n_class", "n_class_test")
    jobs = [
        partial(staged, split_df.filter(F.col("target") == target))
        for target in purchases.TARGETS
    ]
    return dict(zip(purchases.TARGETS, run_concurrently(rows.sparkSession, jobs)))


def train(
    spark: SparkSession,
    source: str,
    output: str,
    domains: LabelDomains = purchases.DOMAINS,
    fallback: DataFrame | None = None,
    learner: Learner = FOREST,
    seed: int = SEED,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Train, evaluate and publish one model per target. Returns one row of metrics per target and class.

    If ``source`` is missing, ``fallback`` is used and all results are flagged as placeholder. Labels outside
    ``domains`` are included in training, but are reported as warnings and excluded from the per-class metrics.
    Set ``multi_line`` for CSV files with line breaks in quoted fields, such as notes.
    """
    layout = replace(purchases.CSV, multi_line=multi_line)
    with publish(spark, output) as output_dir:
        purchases_df, is_placeholder = read_or_fall_back(
            spark, source, layout, purchases.ID, fallback, f"{output_dir}/placeholder"
        )
        input_stats, splits, *_ = run_concurrently(
            spark,
            [
                partial(input_summary, purchases_df, purchases.FEATURES.columns),
                partial(stored_splits, purchases_df, seed),
                partial(
                    _warn_of_unknown_labels,
                    purchases_df,
                    domains,
                    f"{output_dir}/unknown_labels",
                ),
                partial(
                    _quarantine_unusable_rows, purchases_df, f"{output_dir}/unusable"
                ),
            ],
        )
        log.info("Purchases: %s", input_stats)

        def train_target(target: str) -> tuple[str, Evaluation]:
            split_df = splits[target]
            classes = domains.seen_in(split_df).labels(target)
            result = evaluate(
                split_df, [purchases.ID], purchases.FEATURES, "label", learner, classes
            )
            result.model.save(spark, f"{output_dir}/models/{target}")
            log.info("%s: %s", target, result.scores)
            return target, result

        results = dict(
            run_concurrently(
                spark, [partial(train_target, target) for target in purchases.TARGETS]
            )
        )
        save_feature_list(spark, output_dir, purchases.FEATURES)
        metrics = {
            **input_stats,
            "seed": seed,
            "is_placeholder": is_placeholder,
            "features": purchases.FEATURES.names,
        }
        metrics["targets"] = {
            target: result.to_document() for target, result in results.items()
        }
        write_document(spark, f"{output_dir}/metrics.json", metrics)
    report_rows = [
        (
            target,
            c.label,
            c.n_actual,
            c.tp,
            c.fp,
            c.fn,
            c.tn,
            c.sensitivity,
            c.specificity,
            c.ovr_accuracy,
            *r.scores,
        )
        for target, r in results.items()
        for c in r.classes
    ]
    return create_small_df(spark, report_rows, REPORT_SCHEMA)


def _warn_of_unknown_labels(rows: DataFrame, domains: LabelDomains, path: str) -> None:
    domains.strays_in(count_labels(rows, purchases.TARGETS)).select(
        "target", "label", "n_rows"
    ).write.parquet(path)
    most_frequent = (
        rows.sparkSession.read.parquet(path)
        .orderBy(F.desc("n_rows"), "target", "label")
        .take(MAX_LOGGED_LABELS)
    )
    for target, label, n_rows in most_frequent:
        log.warning(
            "%s has the label %r, which is outside its domain, in %d rows.",
            target,
            label,
            n_rows,
        )


def _quarantine_unusable_rows(rows: DataFrame, path: str) -> None:
    """Write rows that are unusable for training at least one target, along with the affected targets."""
    unusable_targets = [
        F.when(~purchases.FEATURES.is_usable(target), target)
        for target in purchases.TARGETS
    ]
    unusable_df = rows.filter(F.coalesce(*unusable_targets).isNotNull())
    unusable_df.withColumn(
        "unusable_for", F.array_compact(F.array(*unusable_targets))
    ).write.parquet(path)


@dataclass(frozen=True)
class PurchaseScorer:
    """Scorer with one saved model per target. A missing metrics file leaves ``metrics`` empty; scoring still works."""

    models: Mapping[str, Classifier]
    features: FeatureSpec
    metrics: Mapping

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> PurchaseScorer:
        model_dir = get_latest_version_path(spark, model_path, "purchase model")
        features = load_feature_list(spark, model_dir)
        jobs = [
            partial(Classifier.load, spark, f"{model_dir}/models/{target}")
            for target in features.targets
        ]
        metrics_path = f"{model_dir}/metrics.json"
        metrics = (
            read_document(spark, metrics_path, "metrics")
            if filesystem.exists(spark, metrics_path)
            else {}
        )
        return cls(
            dict(zip(features.targets, run_concurrently(spark, jobs))),
            features,
            metrics,
        )

    def gate(self, requests: DataFrame) -> DataFrame:
        return validate_payloads(
            requests, replace(purchases.RECORD_FORMAT, spec=self.features)
        )

    def score(self, accepted: DataFrame) -> dict[str, DataFrame]:
        """Return one prediction per request and target, plus a warning for each out-of-domain category."""
        warning_checks = purchases.category_warnings()
        requests_df = accepted.withColumn(
            "n_warnings", count_failed_checks(warning_checks)
        )
        scored_df = union_all(
            self._predict(requests_df, target) for target in self.models
        )
        return {
            SCORED: scored_df,
            "warnings": find_violations(accepted, [REQUEST_ID], warning_checks),
        }

    def _predict(self, requests: DataFrame, target: str) -> DataFrame:
        """Predict one target. Each row includes the baseline, since confidence is hard to interpret without it."""
        baseline = self.metrics.get("targets", {}).get(target, {}).get("baseline")
        predictions_df = self.models[target].predict(
            requests, [REQUEST_ID, "n_warnings"]
        )
        return predictions_df.select(
            REQUEST_ID,
            F.lit(target).alias("target"),
            "n_warnings",
            "predicted",
            "confidence",
            F.lit(baseline).cast("double").alias("baseline"),
            F.lit(self.metrics.get("is_placeholder", False)).alias("is_placeholder"),
        )


def score(
    spark: SparkSession, model_path: str, requests: str, output: str
) -> ScoringResult:
    """Validate new purchases and predict their labels using only the saved model artifacts, without refitting."""
    return score_table(
        PurchaseScorer.load(spark, model_path), read_payloads(spark, requests), output
    )


def train_and_score(
    spark: SparkSession,
    source: str,
    model_path: str,
    requests: str,
    output: str,
    fallback: DataFrame | None = None,
) -> ScoringResult:
    """Train, then score with the saved models. If training fails, nothing is scored."""
    train(spark, source, model_path, fallback=fallback)
    return score(spark, model_path, requests, output)
