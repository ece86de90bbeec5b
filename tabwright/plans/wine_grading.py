"""Compare wine quality classifiers on a shared train/test split, publish the best and use it to score new wines."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.classifiers.base import Learner
from tabwright.classifiers.boosting import GradientBoosting
from tabwright.classifiers.forest import RandomForest
from tabwright.classifiers.holdout import Evaluation, evaluate
from tabwright.classifiers.knn import NearestNeighbours
from tabwright.classifiers.model import Classifier
from tabwright.domains import wines
from tabwright.operators.profiling import collapse_duplicates, count_duplicates
from tabwright.operators.selection import leaderboard
from tabwright.operators.splitting import overlap_share, stratified_split_by_label
from tabwright.plans.scoring import (
    REQUEST_ID,
    SCORED,
    ScoringResult,
    validate_payloads,
    score_table,
)
from tabwright.runtime import (
    MAX_CLASSES,
    SEED,
    collect_bounded,
    run_concurrently,
    create_small_df,
    staged,
)
from tabwright.sources.csv_files import export_csv
from tabwright.sources.documents import read_document, save_feature_list, write_document
from tabwright.sources.inputs import read_input, read_payloads
from tabwright.sources.outputs import get_latest_version_path, publish

log = logging.getLogger(__name__)

BALANCED_FOREST = RandomForest(n_trees=200, max_depth=12, balanced=True)
BOOSTING = GradientBoosting(n_stages=100, depth=3, rate=0.1)
NEIGHBOURS = NearestNeighbours(k=15)

# Declaration order is the final tie-breaker.
CANDIDATES = (BALANCED_FOREST, BOOSTING, NEIGHBOURS)

COMPARISON_SCHEMA = (
    "model string, quality int, support bigint, n_predicted bigint, n_correct bigint, recall double, n_train bigint, "
    "n_test bigint, baseline double, accuracy double, f1_macro double, f1_weighted double, is_winner boolean"
)
LEAKAGE_SCHEMA = (
    "variant string, n_rows bigint, n_test bigint, baseline double, overlap_share double, accuracy double, "
    "f1_macro double"
)


def split_wines(samples: DataFrame, seed: int = SEED) -> DataFrame:
    """Split complete, labelled samples into train and test sets, stratified by grade."""
    usable_df = samples.filter(wines.FEATURES.is_usable(wines.LABEL))
    return stratified_split_by_label(
        usable_df, wines.IDS, wines.LABEL, wines.TEST_FRACTION, seed=seed
    )


def deduplicate_wines(samples: DataFrame) -> DataFrame:
    """Deduplicate wines by measurements, source and grade, recording each group's size in ``n_copies``."""
    return collapse_duplicates(samples, wines.IDS, wines.FEATURES.columns)


def train(
    spark: SparkSession,
    red: str,
    white: str,
    output: str,
    candidates: Sequence[Learner] = CANDIDATES,
    *,
    deduplicate: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate the candidates and publish the best without refitting. Returns one row of metrics per model and grade.

    Duplicate wines are kept unless ``deduplicate`` is set, although they inflate the scores; see ``measure_leakage``.
    """
    samples = wines.union_sources(
        *(read_input(spark, path, wines.CSV, wines.SAMPLE_ID) for path in (red, white))
    )
    jobs = [
        partial(_describe, samples),
        partial(_materialize_split, samples, deduplicate, seed),
    ]
    input_stats, split_df = run_concurrently(spark, jobs)
    log.info("Wines: %s", input_stats)
    results = _evaluate_all(split_df, candidates)
    comparison = _rank_candidates(spark, results)
    best_result = next(
        result for result, entry in zip(results, comparison) if entry["is_winner"]
    )
    log.info("The winner is %s: %s", best_result.model.name, best_result.scores)

    with publish(spark, output) as output_dir:
        samples.filter(~wines.FEATURES.is_usable(wines.LABEL)).write.parquet(
            f"{output_dir}/incomplete"
        )
        save_model(spark, output_dir, best_result.model)
        export_csv(best_result.matrix_table(spark), f"{output_dir}/confusion_matrix")
        write_document(spark, f"{output_dir}/comparison.json", comparison)
        metrics = {
            **input_stats,
            "seed": seed,
            "deduplicated": deduplicate,
            "chosen_by": "f1_macro, then accuracy",
        }
        write_document(
            spark,
            f"{output_dir}/metrics.json",
            {**metrics, **best_result.to_document()},
        )
    report_rows = [
        (
            r.model.name,
            int(c.label),
            c.support,
            c.n_predicted,
            c.tp,
            c.sensitivity,
            *r.scores,
            r is best_result,
        )
        for r in results
        for c in r.classes
    ]
    return create_small_df(spark, report_rows, COMPARISON_SCHEMA)


def _materialize_split(samples: DataFrame, deduplicate: bool, seed: int) -> DataFrame:
    input_df = staged(deduplicate_wines(samples)) if deduplicate else samples
    return staged(split_wines(input_df, seed), ["split"])


def _describe(samples: DataFrame) -> dict:
    """Return row counts by source and by grade, and the number of duplicates."""
    limit = len(wines.SOURCE_CODES) * MAX_CLASSES.of(samples.sparkSession)
    counts = collect_bounded(
        samples.groupBy(wines.SOURCE, wines.LABEL).count(), limit, "wine grades"
    )
    grades = sorted({grade for _, grade, _ in counts} - {None})
    return {
        "rows_by_source": {
            name: sum(n for source, _, n in counts if source == code)
            for name, code in wines.SOURCE_CODES.items()
        },
        "rows_by_grade": {
            grade: sum(n for _, row_grade, n in counts if row_grade == grade)
            for grade in grades
        },
        **count_duplicates(samples, wines.FEATURES.columns).first().asDict(),
    }


def _evaluate_all(split_df: DataFrame, learners: Sequence[Learner]) -> list[Evaluation]:
    """Evaluate each learner using all train and test grades as classes, so rare grades still count toward macro F1."""
    grade_rows = collect_bounded(
        split_df.select(wines.LABEL).distinct(),
        MAX_CLASSES.of(split_df.sparkSession),
        "grades",
    )
    grades = sorted(grade for (grade,) in grade_rows)
    jobs = [
        partial(
            evaluate, split_df, wines.IDS, wines.FEATURES, wines.LABEL, learner, grades
        )
        for learner in learners
    ]
    return run_concurrently(split_df.sparkSession, jobs)


def _rank_candidates(spark: SparkSession, results: Sequence[Evaluation]) -> list[dict]:
    """Return each candidate's metrics with its rank and winner flag, in input order."""
    scores = [
        (index, r.scores.f1_macro, r.scores.accuracy, wines.LABEL)
        for index, r in enumerate(results)
    ]
    scores_df = create_small_df(
        spark, scores, "model_no int, f1_macro double, accuracy double, target string"
    )
    rankings = sorted(leaderboard(scores_df, ["target"]).collect())
    return [
        {"place": row.place, "is_winner": row.is_winner, **r.to_document()}
        for row, r in zip(rankings, results)
    ]


def measure_leakage(
    samples: DataFrame, learner: Learner = BALANCED_FOREST, seed: int = SEED
) -> DataFrame:
    """Compare a learner's test scores and the train/test overlap with and without deduplication."""

    def evaluate_variant(variant: str, deduplicate: bool) -> tuple:
        split_df = _materialize_split(samples, deduplicate, seed)
        scores = _evaluate_all(split_df, [learner])[0].scores
        overlap = overlap_share(split_df, wines.FEATURES.names)
        n_rows = scores.n_train + scores.n_test
        return (
            variant,
            n_rows,
            scores.n_test,
            scores.baseline,
            overlap,
            scores.accuracy,
            scores.f1_macro,
        )

    report_rows = run_concurrently(
        samples.sparkSession,
        [
            partial(evaluate_variant, "kept", False),
            partial(evaluate_variant, "deduplicated", True),
        ],
    )
    return create_small_df(samples.sparkSession, report_rows, LEAKAGE_SCHEMA)


@dataclass(frozen=True)
class WineScorer:
    """A saved wine classifier with strict request validation. ``keys`` maps feature columns to record field names."""

    model: Classifier
    keys: Mapping[str, str]

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> WineScorer:
        model_dir = get_latest_version_path(spark, model_path, "wine model")
        return cls(
            Classifier.load(spark, f"{model_dir}/winner"),
            read_document(spark, f"{model_dir}/keys.json", "key list"),
        )

    def gate(self, requests: DataFrame) -> DataFrame:
        return validate_payloads(
            requests,
            replace(wines.RECORD, spec=self.model.preprocessor.spec, renamed=self.keys),
        )

    def score(self, accepted: DataFrame) -> dict[str, DataFrame]:
        predictions_df = self.model.predict(accepted, [REQUEST_ID])
        return {
            SCORED: predictions_df.select(
                REQUEST_ID,
                F.lit(self.model.name).alias("model"),
                "predicted",
                "confidence",
            )
        }


def save_model(
    spark: SparkSession,
    output_dir: str,
    model: Classifier,
    field_mapping: Mapping[str, str] = wines.RECORD.keys,
) -> None:
    """Save the artifacts needed for scoring: the classifier, its ordered features and their record field names."""
    model.save(spark, f"{output_dir}/winner")
    save_feature_list(spark, output_dir, model.preprocessor.spec)
    write_document(spark, f"{output_dir}/keys.json", field_mapping)


def publish_model(spark: SparkSession, model: Classifier, output: str) -> None:
    """Publish an externally selected classifier as the model that scoring jobs load from ``output``."""
    with publish(spark, output) as output_dir:
        save_model(spark, output_dir, model)


def score(
    spark: SparkSession, model_path: str, requests: str, output: str
) -> ScoringResult:
    """Validate new wines and predict their grades using only the saved model, without refitting."""
    return score_table(
        WineScorer.load(spark, model_path), read_payloads(spark, requests), output
    )


def train_and_score(
    spark: SparkSession,
    red: str,
    white: str,
    model_path: str,
    requests: str,
    output: str,
) -> ScoringResult:
    """Train, then score with the saved model. If training fails, nothing is scored."""
    train(spark, red, white, model_path)
    return score(spark, model_path, requests, output)
