"""Calibrate the purchase random forests and evaluate their calibration on the test set."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.classifiers.base import Learner
from tabwright.classifiers.model import Classifier
from tabwright.domains import purchases
from tabwright.functions.hashing import uniform
from tabwright.operators.metrics import accuracy_and_baseline
from tabwright.operators.profiling import union_all
from tabwright.operators.splitting import is_test
from tabwright.plans.purchase_targets import FOREST, stored_splits
from tabwright.runtime import SEED, run_concurrently, materialize, staged
from tabwright.sources.csv_files import export_csv
from tabwright.sources.documents import save_feature_list, write_document
from tabwright.sources.inputs import read_real_input
from tabwright.sources.outputs import publish

# Fraction of the training rows held out from the forest to fit the sigmoid calibrators.
CALIBRATION_SHARE = 0.2

RELIABILITY_BINS = 10


def calibrate(
    spark: SparkSession,
    source: str,
    output: str,
    learner: Learner = FOREST,
    seed: int = SEED,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Publish one calibrated model per target, compatible with the purchase scoring jobs.

    Also publishes ``brier`` scores and a ``reliability`` table per target and label, before and after calibration.
    Returns each target's test rows with their raw and calibrated confidence and Brier score. Placeholder data is
    rejected because probabilities fitted on it would look reliable but be meaningless.
    """
    purchases_df = read_real_input(
        spark, source, replace(purchases.CSV, multi_line=multi_line), purchases.ID
    )
    splits = stored_splits(purchases_df, seed)
    is_calibration = (
        uniform(["target", purchases.ID], "calibration", seed) < CALIBRATION_SHARE
    )

    with publish(spark, output) as output_dir:

        def calibrate_target(target: str) -> DataFrame:
            split_df = splits[target].withColumnRenamed("label", "actual")
            train_df = split_df.filter(~is_test())
            id_columns = [purchases.ID]
            forest = Classifier.fit(
                train_df.filter(~is_calibration),
                id_columns,
                purchases.FEATURES,
                "actual",
                learner,
            )
            model = forest.calibrated(
                train_df.filter(is_calibration), id_columns, "actual"
            )
            model.save(spark, f"{output_dir}/models/{target}")
            predictions_df = model.predict(
                split_df.filter(is_test()), ["target", purchases.ID, "actual"]
            )
            return staged(predictions_df.withColumn("labels", F.lit(model.classes)))

        predictions_df = union_all(
            run_concurrently(
                spark,
                [partial(calibrate_target, target) for target in purchases.TARGETS],
            )
        )
        _write_reports(predictions_df, output_dir)
        save_feature_list(spark, output_dir, purchases.FEATURES)
        scores = (
            accuracy_and_baseline(predictions_df, ["target"])
            .select("target", "n_test", "accuracy", "baseline")
            .collect()
        )
        target_metrics = {row.target: row.asDict() for row in scores}
        write_document(
            spark,
            f"{output_dir}/metrics.json",
            {"seed": seed, "is_placeholder": False, "targets": target_metrics},
        )

    predicted_index = (F.array_position("labels", F.col("predicted")) - 1).cast("int")
    return predictions_df.select(
        *("target", purchases.ID, "actual", "predicted", "confidence"),
        F.get("raw_probabilities", predicted_index).alias("raw_confidence"),
        _brier_score("probabilities").alias("brier"),
        _brier_score("raw_probabilities").alias("raw_brier"),
    )


def _squared_error(probability: Column, label: Column) -> Column:
    return F.pow(probability - (label == F.col("actual")).cast("double"), 2)


def _brier_score(probabilities_column: str) -> Column:
    """Return the per-row Brier score. An actual label unseen in training has probability 0, adding an error of 1."""
    unseen_label_error = (~F.array_contains("labels", F.col("actual"))).cast("double")
    return F.aggregate(
        F.zip_with(probabilities_column, "labels", _squared_error),
        unseen_label_error,
        lambda acc, error: acc + error,
    )


def _write_reports(predictions_df: DataFrame, output_dir: str) -> None:
    zipped = F.arrays_zip("labels", "raw_probabilities", "probabilities")
    per_label_df = predictions_df.select(
        "target", "actual", F.inline(zipped).alias("label", "raw", "calibrated")
    )
    unpivoted_df = per_label_df.unpivot(
        ["target", "actual", "label"], ["raw", "calibrated"], "stage", "p"
    )
    group_keys = ["target", "label", "stage"]
    bin_index = F.least(
        F.floor(F.col("p") * RELIABILITY_BINS), F.lit(RELIABILITY_BINS - 1)
    )
    bins_df = materialize(
        unpivoted_df.groupBy(*group_keys, bin_index.alias("bin")).agg(
            F.count("*").alias("n_rows"),
            F.avg("p").alias("mean_probability"),
            F.avg(F.expr("int(actual = label)")).alias("observed_share"),
            F.sum(_squared_error(F.col("p"), F.col("label"))).alias("error"),
        )
    )
    export_csv(
        bins_df.drop("error").orderBy(*group_keys, "bin"), f"{output_dir}/reliability"
    )
    brier_df = bins_df.groupBy(*group_keys).agg(
        (F.sum("error") / F.sum("n_rows")).alias("brier")
    )
    export_csv(brier_df.orderBy(*group_keys), f"{output_dir}/brier")
