"""Evaluation metrics for every model in the prediction log. Duplicate predictions are counted once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.domains.tables import read_table
from tabwright.operators.metrics import (
    RATE_METRICS,
    accuracy_and_baseline,
    class_metrics,
    explode_confusion_matrices,
    model_scores,
)
from tabwright.operators.selection import leaderboard, winners
from tabwright.plans.evaluation import (
    COMPARISON_KEYS,
    MODEL_KEYS,
    publish_model_reports,
    publish_run_documents,
    with_baseline,
)
from tabwright.queries.datasets import label_domains, labelled_predictions
from tabwright.queries.datasets_sql import PREDICTIONS_SQL
from tabwright.runtime import scratch_path


def _per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_metrics(
        labelled_predictions(spark, data_dir),
        MODEL_KEYS,
        label_domains(spark, data_dir),
    )


def _format_counts(counts: Column) -> Column:
    return F.array_join(counts.cast("array<string>"), ",")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix over all of its target's classes, including zero counts."""
    domains = label_domains(spark, data_dir)
    return explode_confusion_matrices(
        class_metrics(labelled_predictions(spark, data_dir), MODEL_KEYS, domains),
        MODEL_KEYS,
        domains,
    )


CONFUSION_MATRIX_SQL = f"WITH {PREDICTIONS_SQL} FROM cells"


def accuracy_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's accuracy with its majority-class baseline."""
    return accuracy_and_baseline(labelled_predictions(spark, data_dir), MODEL_KEYS)


ACCURACY_VS_BASELINE_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT run_id, target, model_no, n_test, n_correct, accuracy, majority_label, baseline,
       n_correct > n_majority AS beats_baseline
FROM models"""


def per_class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class recall from the diagonal of the confusion matrix."""
    metrics_df = _per_class_metrics(spark, data_dir)
    return metrics_df.selectExpr(
        *MODEL_KEYS, "label", "support", "tp AS n_correct", "sensitivity AS recall"
    )


PER_CLASS_RECALL_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT run_id, target, model_no, label, support, tp AS n_correct, tp / greatest(support, 1) AS recall
FROM matrix_rows"""


def f1_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's macro and support-weighted F1 scores."""
    return model_scores(_per_class_metrics(spark, data_dir), MODEL_KEYS).select(
        *MODEL_KEYS, "n_classes", "f1_macro", "f1_weighted"
    )


F1_SCORES_SQL = f"WITH {PREDICTIONS_SQL} FROM model_f1"


def one_vs_rest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest sensitivity, specificity and accuracy for each class."""
    return _per_class_metrics(spark, data_dir).select(
        *MODEL_KEYS, "label", "tp", "fn", "fp", "tn", "support", *RATE_METRICS
    )


ONE_VS_REST_METRICS_SQL = f"""
WITH {PREDICTIONS_SQL},
guesses AS (SELECT run_id, target, model_no, predicted AS label, sum(n_rows)::BIGINT AS n FROM cells GROUP BY ALL)
SELECT run_id, target, model_no, label, tp, support - tp AS fn, n - tp AS fp, n_test - tp - fn - fp AS tn, support,
       tp / greatest(support, 1) AS sensitivity, tn / greatest(tn + fp, 1) AS specificity,
       (tp + tn) / n_test AS ovr_accuracy
FROM matrix_rows JOIN guesses USING (run_id, target, model_no, label) JOIN models USING (run_id, target, model_no)"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON evaluation report per model and read it back, with the classes and confusion matrix as strings."""
    predictions_df = read_table(spark, data_dir, "past_predictions")
    domains = label_domains(spark, data_dir)
    return publish_model_reports(
        predictions_df, domains, scratch_path(spark, "reports")
    ).select(
        *MODEL_KEYS,
        *("n_test", "n_outside", "accuracy", "baseline", "f1_macro", "f1_weighted"),
        F.array_join("classes", ",").alias("classes"),
        F.array_join(F.transform("matrix", _format_counts), ";").alias("matrix"),
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH {PREDICTIONS_SQL},
matrices AS (
    SELECT run_id, target, model_no, sum(support)::BIGINT AS n_inside,
           string_agg(label, ',' ORDER BY label_no, label) AS classes,
           string_agg(matrix_row, ';' ORDER BY label_no, label) AS matrix
    FROM matrix_rows GROUP BY ALL
)
SELECT run_id, target, model_no, n_test, n_test - n_inside AS n_outside, accuracy, baseline, f1_macro, f1_weighted,
       classes, matrix
FROM models JOIN model_f1 USING (run_id, target, model_no) JOIN matrices USING (run_id, target, model_no)"""


def metrics_json_sink(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write one nested JSON document per run to ``output`` and read it back as one row per model and class."""
    predictions_df = read_table(spark, data_dir, "past_predictions")
    domains = label_domains(spark, data_dir)
    documents_df = publish_run_documents(
        predictions_df, domains, output or scratch_path(spark, "metrics")
    )
    models_df = documents_df.select("*", F.inline("models"))
    classes_df = models_df.select(
        *MODEL_KEYS,
        "seed",
        "n_rows",
        "accuracy",
        F.inline(F.arrays_zip("classes", "matrix")),
    )
    label = F.col("classes").alias("label")
    matrix_row = _format_counts(F.col("matrix")).alias("matrix_row")
    return classes_df.select(
        *MODEL_KEYS, label, "seed", "n_rows", "accuracy", matrix_row
    )


METRICS_JSON_SINK_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT run_id, target, model_no, label, 42 AS seed, n_rows, accuracy, matrix_row
FROM matrix_rows JOIN models USING (run_id, target, model_no)
JOIN (SELECT run_id, count(*) AS n_rows FROM predictions GROUP BY run_id) USING (run_id)"""


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model per run and target by macro F1, breaking ties by accuracy and then declaration order."""
    return winners(
        model_scores(_per_class_metrics(spark, data_dir), MODEL_KEYS), COMPARISON_KEYS
    )


_RANKINGS_SQL = f"""{PREDICTIONS_SQL},
standings AS (
    SELECT *, (count(*) OVER contest)::INT AS n_models,
           (row_number() OVER (contest ORDER BY -round(f1_macro, 9), model_no))::INT AS place,
           row_number() OVER (contest ORDER BY -round(f1_macro, 9), -round(accuracy, 9), model_no) = 1 AS is_winner
    FROM models JOIN model_f1 USING (run_id, target, model_no) WINDOW contest AS (PARTITION BY run_id, target)
)"""

BEST_MODEL_SQL = f"""
WITH {_RANKINGS_SQL} SELECT run_id, target, model_no, n_models, f1_macro, accuracy FROM standings WHERE is_winner"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate models for each run and target by macro F1 and flag the best model."""
    ranked_df = leaderboard(
        model_scores(_per_class_metrics(spark, data_dir), MODEL_KEYS), COMPARISON_KEYS
    )
    return ranked_df.select(*MODEL_KEYS, "place", "f1_macro", "accuracy", "is_winner")


MODEL_LEADERBOARD_SQL = f"""
WITH {_RANKINGS_SQL} SELECT run_id, target, model_no, place, f1_macro, accuracy, is_winner FROM standings"""


def lookup_target_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to the majority-class baseline for its model and target, or null if there is none."""
    enriched_df = with_baseline(read_table(spark, data_dir, "past_predictions"))
    return enriched_df.select("prediction_id", "target", "predicted", "baseline")


LOOKUP_TARGET_BASELINE_SQL = f"""
WITH {PREDICTIONS_SQL}
SELECT DISTINCT prediction_id, target, predicted, baseline
FROM past_predictions LEFT JOIN models USING (run_id, target, model_no)"""
