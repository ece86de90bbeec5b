"""Evaluation reports built from a prediction log, which may contain any number of runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.labels import LabelDomains
from tabwright.operators.lookup import lookup_join
from tabwright.operators.metrics import (
    accuracy_and_baseline,
    class_metrics,
    model_reports,
    model_scores,
)
from tabwright.runtime import SEED, staged
from tabwright.sources.documents import read_json_lines, write_json_lines
from tabwright.sources.outputs import publish

COMPARISON_KEYS = ["run_id", "target"]
MODEL_KEYS = [*COMPARISON_KEYS, "model_no"]
PREDICTION_COLUMNS = ["prediction_id", *MODEL_KEYS, "actual", "predicted"]

BASELINES_SCHEMA = (
    "run_id bigint, targets map<string, struct<n_test: bigint, baseline: double>>"
)


def deduplicate_predictions(log_df: DataFrame) -> DataFrame:
    """Deduplicate predictions. Duplicates are exact copies, so ``distinct`` removes them without a sort."""
    return log_df.select(*PREDICTION_COLUMNS).distinct()


def filter_labelled(log_df: DataFrame) -> DataFrame:
    """Return the deduplicated predictions that have a ground-truth label.

    Model keys are never null. Filtering on them here stops Spark from inferring not-null join filters on only
    some branches of the query plan, so all branches can reuse the same shuffle.
    """
    return deduplicate_predictions(
        log_df.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in ["actual", *MODEL_KEYS])
        )
    )


def with_baseline(log_df: DataFrame) -> DataFrame:
    """Deduplicate predictions and add each model's majority-class baseline, or null if it has no labelled rows."""
    predictions_df = staged(deduplicate_predictions(log_df))
    baselines_df = accuracy_and_baseline(
        predictions_df.filter(F.col("actual").isNotNull()), MODEL_KEYS
    )
    return lookup_join(
        predictions_df,
        baselines_df.select(*MODEL_KEYS, "baseline"),
        MODEL_KEYS,
        spread_by=["prediction_id"],
    )


def summarize_runs(predictions_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return each run's ``seed``, ``n_rows`` and ``targets``, a map from target to size and baseline across models."""
    target_entry = F.struct("target", F.struct("n_test", "baseline"))
    by_run = accuracy_and_baseline(predictions_df, COMPARISON_KEYS).groupBy("run_id")
    return by_run.agg(
        F.lit(seed).alias("seed"),
        F.sum("n_test").alias("n_rows"),
        F.map_from_entries(F.sort_array(F.collect_list(target_entry))).alias("targets"),
    )


def publish_run_documents(
    log_df: DataFrame, domains: LabelDomains, output: str, seed: int = SEED
) -> DataFrame:
    """Write one JSON document per run, with its summary and nested ``models``, and read the output back.

    Only aggregated scores are collected per run, so document size scales with models rather than predictions.
    """
    predictions_df = filter_labelled(log_df)
    scores_df = model_scores(
        class_metrics(predictions_df, MODEL_KEYS, domains), MODEL_KEYS
    )
    model_struct = F.struct(
        "target",
        "model_no",
        "n_test",
        "accuracy",
        "f1_macro",
        "f1_weighted",
        "classes",
        "matrix",
    )
    models_df = scores_df.groupBy("run_id").agg(
        F.sort_array(F.collect_list(model_struct)).alias("models")
    )
    return _publish_documents(
        summarize_runs(predictions_df, seed).join(models_df, "run_id", "left"), output
    )


def publish_model_reports(
    log_df: DataFrame, domains: LabelDomains, output: str
) -> DataFrame:
    """Write one JSON record per model and target, with class metrics to 4 decimals, and read the output back."""
    return _publish_documents(
        model_reports(filter_labelled(log_df), MODEL_KEYS, domains), output
    )


def _publish_documents(documents_df: DataFrame, output: str) -> DataFrame:
    spark = documents_df.sparkSession
    with publish(spark, output) as folder:
        write_json_lines(documents_df, folder)
    return read_json_lines(spark, [folder], documents_df.schema.toNullable().toDDL())


def load_baselines(
    spark: SparkSession, paths: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Load ``n_test`` and ``baseline`` for ``targets`` from the run documents at ``paths``; missing targets get nulls."""
    documents_df = read_json_lines(spark, list(paths), BASELINES_SCHEMA)
    run_targets_df = documents_df.withColumn("target", F.explode(F.lit(list(targets))))
    return run_targets_df.withColumn(
        "entry", F.try_element_at("targets", "target")
    ).select("run_id", "target", "entry.*")
