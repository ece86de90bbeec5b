"""Classification metrics for any number of models at once.

``predictions`` has the non-null string columns ``actual`` and ``predicted``. ``keys`` are the columns that
identify an evaluated model and must include ``target``, which determines its label domain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import share
from tabwright.operators.labels import LabelDomains

RATE_METRICS = ("sensitivity", "specificity", "ovr_accuracy")
REPORTED_DECIMALS = 4


def accuracy_and_baseline(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each model's accuracy and majority-class baseline, regardless of label domain."""
    per_label = predictions.groupBy(*keys, "actual").agg(
        F.count("*").alias("support"),
        F.count_if(F.col("actual") == F.col("predicted")).alias("hits"),
    )
    n_test = F.sum("support")
    n_correct = F.sum("hits")
    n_majority = F.max("support")
    return per_label.groupBy(*keys).agg(
        n_test.alias("n_test"),
        n_correct.alias("n_correct"),
        (n_correct / n_test).alias("accuracy"),
        F.min_by("actual", F.struct(-F.col("support"), "actual")).alias(
            "majority_label"
        ),
        (n_majority / n_test).alias("baseline"),
        (n_correct > n_majority).alias("beats_baseline"),
    )


def class_metrics(
    predictions: DataFrame, keys: Sequence[str], domains: LabelDomains
) -> DataFrame:
    """Compute metrics per model and class, including unobserved classes. Other class-based metrics derive from this.

    ``tp``, ``fn``, ``fp``, ``support`` and ``matrix_row`` count only rows with both labels in the domain.
    ``n_test``, ``accuracy``, ``n_actual``, ``n_predicted`` and ``f1`` use all rows, and ``tn`` is the remainder
    of ``n_test``. A row with an out-of-domain label therefore lowers F1, but is a true negative for every class.
    """
    spark = predictions.sparkSession
    classes = F.broadcast(domains.table(spark))
    # Class indices are 1-based, with 0 reserved for out-of-domain labels.
    # Each model's confusion matrix is small, so repartition by model once to avoid further shuffles.
    cells = (
        _confusion_counts(predictions, keys, domains)
        .repartition(*keys)
        .join(classes, "target")
    )
    class_index = F.col("position") + 1
    is_actual = F.col("actual_place") == class_index
    is_predicted = F.col("predicted_place") == class_index
    in_domain = (F.col("actual_place") > 0) & (F.col("predicted_place") > 0)

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counts = cells.groupBy(*keys, "label", "label_no", "position", "n_classes").agg(
        F.sum("n").alias("n_test"),
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        count_where(is_actual).alias("n_actual"),
        count_where(is_predicted).alias("n_predicted"),
        count_where(is_actual & is_predicted).alias("tp"),
        count_where(in_domain & is_actual & ~is_predicted).alias("fn"),
        count_where(in_domain & ~is_actual & is_predicted).alias("fp"),
        F.map_from_entries(
            F.collect_list(F.when(is_actual, F.struct("predicted_place", "n")))
        ).alias("matrix_row"),
    )
    tp, fn, fp, n_test = map(F.col, ("tp", "fn", "fp", "n_test"))
    tn = n_test - tp - fn - fp
    class_indices = F.sequence(F.lit(1), "n_classes")
    return counts.withColumns(
        {
            "tn": tn,
            "support": tp + fn,
            "sensitivity": share(tp, tp + fn),
            "specificity": share(tn, tn + fp),
            "ovr_accuracy": share(tp + tn, n_test),
            "f1": share(2 * tp, F.col("n_actual") + F.col("n_predicted")),
            "matrix_row": F.transform(
                class_indices,
                lambda i: F.coalesce(F.try_element_at("matrix_row", i), F.lit(0)),
            ),
        }
    )


def _confusion_counts(
    predictions: DataFrame, keys: Sequence[str], domains: LabelDomains
) -> DataFrame:
    """Count rows per pair of class indices. Out-of-domain labels all map to 0, which bounds the matrix size."""
    with_classes = predictions.join(
        F.broadcast(domains.lists(predictions.sparkSession)), "target"
    )
    indices = [
        F.array_position("classes", F.col(name)).alias(f"{name}_place")
        for name in ("actual", "predicted")
    ]
    return with_classes.groupBy(
        *keys, F.size("classes").alias("n_classes"), *indices
    ).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("actual") == F.col("predicted")).alias("hits"),
    )


def explode_confusion_matrices(
    per_class: DataFrame, keys: Sequence[str], domains: LabelDomains
) -> DataFrame:
    """Convert the confusion matrices from ``class_metrics`` to long format, including zero counts."""
    cells = per_class.select(
        *keys,
        F.col("label").alias("actual"),
        F.col("label_no").alias("actual_no"),
        F.posexplode("matrix_row").alias("position", "n_rows"),
    )
    labelled = cells.join(
        F.broadcast(domains.table(per_class.sparkSession)), ["target", "position"]
    )
    labelled = labelled.withColumnsRenamed(
        {"label": "predicted", "label_no": "predicted_no"}
    )
    return labelled.select(
        *keys, "actual", "predicted", "actual_no", "predicted_no", "n_rows"
    )


def model_scores(per_class: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``class_metrics`` per model, nesting its classes, confusion matrix and rounded per-class rates."""

    def collect_in_class_order(value: Column) -> Column:
        return F.sort_array(F.collect_list(F.struct("position", value.alias("value"))))[
            "value"
        ]

    rates = [F.bround(name, REPORTED_DECIMALS).alias(name) for name in RATE_METRICS]
    return per_class.groupBy(*keys, "n_classes", "n_test").agg(
        (F.col("n_test") - F.sum("support")).alias("n_outside"),
        F.max("accuracy").alias("accuracy"),
        F.avg("f1").alias("f1_macro"),
        share(F.sum(F.col("f1") * F.col("n_actual")), F.sum("n_actual")).alias(
            "f1_weighted"
        ),
        collect_in_class_order(F.col("label")).alias("classes"),
        collect_in_class_order(F.col("matrix_row")).alias("matrix"),
        collect_in_class_order(F.struct("label", "support", *rates)).alias("per_class"),
    )


def model_reports(
    predictions: DataFrame, keys: Sequence[str], domains: LabelDomains
) -> DataFrame:
    """Build each model's full evaluation report: ``model_scores`` plus the majority-class ``baseline``."""
    baselines = accuracy_and_baseline(predictions, keys).select(*keys, "baseline")
    return model_scores(class_metrics(predictions, keys, domains), keys).join(
        baselines, list(keys)
    )
