"""The three end-to-end workflows. Each scoring query trains first, then scores using only the saved artifacts."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.domains.tables import table_path
from tabwright.plans import (
    patient_segmentation,
    purchase_calibration,
    purchase_targets,
    wine_grading,
)
from tabwright.plans.scoring import REQUEST_ID
from tabwright.queries.datasets import label_domains
from tabwright.runtime import scratch_path


def patient_segmentation_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients and return one row per cluster for the best k, identifying the highest-risk cluster."""
    return patient_segmentation.train(
        spark, table_path(data_dir, "patients"), scratch_path(spark, "model")
    )


def patient_segmentation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient request's cluster, margin and cluster profile, or its first validation error."""
    result = patient_segmentation.train_and_score(
        spark,
        source=table_path(data_dir, "patients"),
        model_path=scratch_path(spark, "model"),
        requests=table_path(data_dir, "patient_requests"),
        output=scratch_path(spark, "scores"),
    )
    assignment_columns = [
        "cluster_no",
        "nearest",
        "second",
        "ratio",
        *patient_segmentation.REPORTED_PROFILE_COLUMNS,
    ]
    return result.all_requests().select(
        REQUEST_ID, "error_column", "error_rule", *assignment_columns
    )


def wine_model_selection_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest, boosting and nearest-neighbour models on the same split.

    Returns one row per model and grade, with the best model flagged.
    """
    red_path = table_path(data_dir, "red_wines")
    white_path = table_path(data_dir, "white_wines")
    return wine_grading.train(spark, red_path, white_path, scratch_path(spark, "model"))


def wine_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wine request's predicted grade and confidence from the best model, or its rejection reason."""
    result = wine_grading.train_and_score(
        spark,
        red=table_path(data_dir, "red_wines"),
        white=table_path(data_dir, "white_wines"),
        model_path=scratch_path(spark, "model"),
        requests=table_path(data_dir, "wine_requests"),
        output=scratch_path(spark, "scores"),
    )
    return result.all_requests().select(
        REQUEST_ID, "error_rule", "model", "predicted", "confidence"
    )


def purchase_targets_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest per purchase target and return per-class metrics on that target's test set."""
    source_path = table_path(data_dir, "purchases")
    domains = label_domains(spark, data_dir)
    return purchase_targets.train(
        spark, source_path, scratch_path(spark, "model"), domains
    )


def purchase_targets_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all three targets for each valid purchase request, with the confidence and baseline for each target."""
    return purchase_targets.train_and_score(
        spark,
        source=table_path(data_dir, "purchases"),
        model_path=scratch_path(spark, "model"),
        requests=table_path(data_dir, "purchase_requests"),
        output=scratch_path(spark, "scores"),
    ).scored


def purchase_confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's held-out purchases with confidence and Brier score before and after calibration."""
    return purchase_calibration.calibrate(
        spark, table_path(data_dir, "purchases"), scratch_path(spark, "model")
    )
