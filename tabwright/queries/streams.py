"""Streaming queries over the request tables and the prediction log.

Each query processes all available input, then returns the output it wrote.
"""

from pyspark.sql import DataFrame, SparkSession

from tabwright.domains.tables import SCHEMAS, table_path
from tabwright.plans import purchase_targets, wine_grading
from tabwright.plans.patient_segmentation import PatientScorer
from tabwright.plans.scoring import REQUEST_ID, RequestScorer
from tabwright.queries.classification import NEAREST_WINES_SQL
from tabwright.queries.datasets import (
    cohort_and_model,
    label_domains,
    neighbour_classifier,
    save_prototype_model,
)
from tabwright.queries.datasets_sql import ASSIGNED_REQUESTS_SQL, PATIENT_REQUESTS_SQL
from tabwright.runtime import scratch_path
from tabwright.streaming.monitors import daily_recall, daily_rejections, latest_segments
from tabwright.streaming.scoring import read_results, start_scoring_stream
from tabwright.streaming.streams import read_parquet_stream


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )


def _scored(scorer: RequestScorer, requests_df: DataFrame) -> DataFrame:
    output_path = scratch_path(requests_df.sparkSession, "scores")
    start_scoring_stream(scorer, requests_df, output_path).awaitTermination()
    return read_results(requests_df.sparkSession, output_path)


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed patients, assign each to the nearest saved prototype, and add cluster size and death rate."""
    model_path = save_prototype_model(spark, data_dir)
    # A manually defined centroid may have an empty cluster, which must not fail the stream.
    scored_df = _scored(
        PatientScorer.load(spark, model_path, strict=False),
        _read_table_stream(spark, data_dir, "patient_requests"),
    )
    return scored_df.select(
        REQUEST_ID, "cluster_no", "nearest", "ratio", "n_patients", "death_rate"
    )


SCORE_STREAM_SQL = f"""
WITH {ASSIGNED_REQUESTS_SQL}
SELECT request_id, cluster_no, "nearest", ratio, n_patients, death_rate
FROM assigned_requests LEFT JOIN profile USING (cluster_no)"""


def score_stream_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed wine requests and predict their grades with a saved nearest-neighbour model."""
    model_path = scratch_path(spark, "model")
    wine_grading.publish_model(spark, neighbour_classifier(spark, data_dir), model_path)
    scorer = wine_grading.WineScorer.load(spark, model_path)
    return _scored(scorer, _read_table_stream(spark, data_dir, "wine_requests")).drop(
        "model"
    )


SCORE_STREAM_WINES_SQL = f"WITH {NEAREST_WINES_SQL} FROM verdicts"


def score_stream_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all three targets for streamed purchase requests with saved random forests."""
    model_path = scratch_path(spark, "model")
    purchase_targets.train(spark, table_path(data_dir, "purchases"), model_path)
    scorer = purchase_targets.PurchaseScorer.load(spark, model_path)
    return _scored(
        scorer, _read_table_stream(spark, data_dir, "purchase_requests")
    ).drop("baseline", "is_placeholder")


def stream_rejections_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed patient requests by day and first error. Late records count towards the day they were sent."""
    return daily_rejections(
        _read_table_stream(spark, data_dir, "patient_requests")
    ).run(scratch_path(spark, "rejections"))


STREAM_REJECTIONS_DAILY_SQL = f"""
WITH {PATIENT_REQUESTS_SQL}
SELECT sent_at::DATE AS sent_date, coalesce(error_column, 'none') AS error_column,
       coalesce(error_rule, 'ok') AS error_rule, count(*) AS n_requests
FROM judged_patients GROUP BY ALL"""


def stream_class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily per-class recall from a stream of labelled predictions, aggregated across all runs."""
    monitor = daily_recall(
        _read_table_stream(spark, data_dir, "past_predictions"),
        label_domains(spark, data_dir),
    )
    return monitor.run(scratch_path(spark, "recall"))


STREAM_CLASS_RECALL_SQL = """
SELECT scored_at::DATE AS scored_date, target, model_no, actual AS label, count(*) AS support,
       count(*) FILTER (actual = predicted) AS n_correct, avg((actual = predicted)::INT) AS recall
FROM (SELECT DISTINCT * FROM past_predictions)
SEMI JOIN (SELECT target, label AS actual FROM label_domains) USING (target, actual)
SEMI JOIN (SELECT target, label AS predicted FROM label_domains) USING (target, predicted)
GROUP BY ALL"""


def stream_latest_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each person's latest cluster assignment, handling out-of-order measurements."""
    _, model = cohort_and_model(spark, data_dir)
    monitor = latest_segments(
        _read_table_stream(spark, data_dir, "patient_requests"), model
    )
    return monitor.run(scratch_path(spark, "segments"))


STREAM_LATEST_SEGMENT_SQL = f"""
WITH {ASSIGNED_REQUESTS_SQL}
SELECT person_id, request_id, cluster_no FROM assigned_requests WHERE person_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY sent_at DESC, request_id DESC) = 1"""
