"""Monitoring tables maintained by streaming aggregations. Late records update the existing row for their key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright.domains import patients
from tabwright.operators.labels import LabelDomains
from tabwright.operators.segments import Segmentation
from tabwright.operators.validation import with_first_error
from tabwright.plans.scoring import REQUEST_ID
from tabwright.streaming.redeliveries import deduplicate_by_id
from tabwright.streaming.streams import start
from tabwright.streaming.upserts import UpsertTable


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregate with one row per ``keys``. Event times are timezone-naive UTC, so dates are in UTC."""

    updates: DataFrame
    keys: Sequence[str]

    def start(
        self, output_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start(
            self.updates,
            UpsertTable(output_path, self.keys).upsert,
            output_path,
            trigger_interval,
        )

    def run(self, output_path: str, trigger_interval: str | None = None) -> DataFrame:
        """Run the query to termination and return its table. Without a trigger interval, it stops once caught up."""
        self.start(output_path, trigger_interval).awaitTermination()
        return UpsertTable(output_path, self.keys).read(self.updates.sparkSession)


def daily_rejections(requests: DataFrame) -> Monitor:
    """Count distinct patient requests by sent date and first error. Accepted requests count under 'none' and 'ok'."""
    keys = ["sent_date", "error_column", "error_rule"]
    validated_df = with_first_error(
        requests, patients.build_validation_checks()
    ).fillna({"error_column": "none", "error_rule": "ok"})
    keyed_df = validated_df.withColumn("sent_date", F.to_date("sent_at")).select(
        REQUEST_ID, *keys
    )
    return Monitor(
        deduplicate_by_id(keyed_df, REQUEST_ID)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_requests")),
        keys,
    )


def daily_recall(prediction_log: DataFrame, domains: LabelDomains) -> Monitor:
    """Compute per-class recall by day, target and model over distinct predictions with both labels in ``domains``."""
    keys = ["scored_date", "target", "model_no", "label"]
    joined_df = prediction_log.join(
        F.broadcast(domains.lists(prediction_log.sparkSession)), "target"
    )
    valid_df = joined_df.filter(
        "array_contains(classes, actual) AND array_contains(classes, predicted)"
    )
    keyed_df = valid_df.withColumns(
        {"scored_date": F.to_date("scored_at"), "label": F.col("actual")}
    )
    outcomes_df = keyed_df.select(
        "prediction_id", *keys, F.expr("actual = predicted AS hit")
    )
    grouped = deduplicate_by_id(outcomes_df, "prediction_id").groupBy(*keys)
    counts_df = grouped.agg(
        F.count("*").alias("support"), F.count_if("hit").alias("n_correct")
    )
    return Monitor(
        counts_df.withColumn("recall", F.col("n_correct") / F.col("support")), keys
    )


def latest_segments(requests: DataFrame, model: Segmentation) -> Monitor:
    """Track the cluster of each person's most recently sent valid request, breaking ties by highest request ID.

    ``max`` is unaffected by duplicates and arrival order, so the only state needed is one small row per person.
    """
    validated_df = with_first_error(
        requests, patients.build_validation_checks(model.preprocessor.spec)
    )
    assigned_df = model.assign(
        validated_df.filter(F.col("accepted") & F.col("person_id").isNotNull())
    )
    latest_df = assigned_df.groupBy("person_id").agg(
        F.max(F.struct("sent_at", REQUEST_ID, "cluster_no")).alias("latest")
    )
    return Monitor(
        latest_df.select("person_id", f"latest.{REQUEST_ID}", "latest.cluster_no"),
        ["person_id"],
    )
