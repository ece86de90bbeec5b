"""Label counts, class weights and ordered domains of allowed labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabwright.operators.lookup import lookup_join
from tabwright.operators.ranking import running_totals
from tabwright.runtime import collect_bounded, create_small_df

MAX_DOMAIN_LABELS = 100_000


@dataclass(frozen=True)
class LabelDomains:
    """Each target's allowed labels and their label numbers, in class order. Bounded in size, so safe to broadcast."""

    numbers: Mapping[str, Mapping[str, int]]

    @classmethod
    def of(cls, domains: Mapping[str, Sequence]) -> LabelDomains:
        """Build domains from a mapping of each target to its ordered labels."""
        return cls(
            {
                target: {str(label): i for i, label in enumerate(labels)}
                for target, labels in domains.items()
            }
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> LabelDomains:
        """Build domains from ``target``, ``label`` and ``label_no`` columns, ordering classes by number, then label."""
        rows = collect_bounded(
            df.select("target", "label_no", "label"), MAX_DOMAIN_LABELS, "domain labels"
        )
        label_numbers: dict[str, dict[str, int]] = {}
        for target, label_no, label in sorted(rows):
            label_numbers.setdefault(target, {})[label] = label_no
        return cls(label_numbers)

    def labels(self, target: str) -> list[str]:
        return list(self.numbers.get(target, ()))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per class with ``target``, ``label``, ``label_no`` and a contiguous ``position``."""
        rows = [
            (target, label, label_no, position)
            for target, label_numbers in self.numbers.items()
            for position, (label, label_no) in enumerate(label_numbers.items())
        ]
        return create_small_df(
            spark, rows, "target string, label string, label_no int, position int"
        )

    def lists(self, spark: SparkSession) -> DataFrame:
        """Return one row per target with its ordered ``classes``."""
        rows = [(target, self.labels(target)) for target in self.numbers]
        return create_small_df(spark, rows, "target string, classes array<string>")

    def seen_in(self, labels_df: DataFrame) -> LabelDomains:
        """Return the domains restricted to the (``target``, ``label``) pairs present in ``labels_df``."""
        matched_df = labels_df.join(
            F.broadcast(self.table(labels_df.sparkSession)), ["target", "label"]
        )
        return LabelDomains.from_table(
            matched_df.select("target", "label", "label_no").distinct()
        )

    def strays_in(self, labels_df: DataFrame) -> DataFrame:
        """Return the rows whose ``label`` is not in the domain of their ``target``."""
        return labels_df.join(
            F.broadcast(self.table(labels_df.sparkSession)),
            ["target", "label"],
            "left_anti",
        )


def count_labels(df: DataFrame, target_cols: Sequence[str]) -> DataFrame:
    """Count rows per ``target`` and non-null ``label`` as ``n_rows``.

    Labels are cast to strings. Numeric labels also keep their numeric ``value`` for sorting.
    """
    labels_df = df.unpivot([], list(target_cols), "target", "label").filter(
        F.col("label").isNotNull()
    )
    counts_df = labels_df.groupBy("target", "label").agg(F.count("*").alias("n_rows"))
    value = (
        F.col("label")
        if isinstance(counts_df.schema["label"].dataType, NumericType)
        else F.lit(None)
    )
    return counts_df.withColumns(
        {"value": value.cast("double"), "label": F.col("label").cast("string")}
    )


def rank_labels(counts_df: DataFrame) -> DataFrame:
    """Add each label's zero-based ``position`` in label order and its ``share`` of the target's rows.

    There can be as many out-of-domain labels as rows, so a target's labels are not assumed to fit in one task.
    """
    totals_df = running_totals(
        counts_df,
        ["target"],
        ["value", "label"],
        {"labels": F.lit(1), "rows": F.col("n_rows")},
    )
    position = F.col("labels_before").cast("int").alias("position")
    return totals_df.select(
        "target",
        "label",
        position,
        "n_rows",
        (F.col("n_rows") / F.col("rows_total")).alias("share"),
    )


def with_balanced_weights(
    df: DataFrame, id_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Add ``n_class`` and ``weight`` = n / (K * n_class), so that all K classes have the same total weight."""
    class_counts_df = df.groupBy(label_col).agg(F.count("*").alias("n_class"))
    totals_df = running_totals(
        class_counts_df, [], [label_col], {"labels": F.lit(1), "rows": F.col("n_class")}
    )
    weight = F.col("rows_total") / (
        F.col("labels_total").cast("double") * F.col("n_class")
    )
    return lookup_join(
        df,
        totals_df.select(label_col, "n_class", weight.alias("weight")),
        [label_col],
        spread_by=id_cols,
    )
