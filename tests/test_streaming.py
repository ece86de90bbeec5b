"""Streaming results must match batch results despite out-of-order input and restarts."""

import os
import random
from datetime import timedelta
from itertools import islice
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tabwright import filesystem
from tabwright.classifiers.forest import RandomForest
from tabwright.domains.tables import SCHEMAS, table_path
from tabwright.errors import MissingArtifactError
from tabwright.plans import purchase_targets
from tabwright.plans.patient_segmentation import MEAN_COLUMNS, PatientScorer
from tabwright.plans.scoring import QUARANTINE
from tabwright.queries import streams, validation
from tabwright.queries.datasets import cohort_and_model, label_domains
from tabwright.runtime import create_small_df
from tabwright.streaming.monitors import daily_recall, daily_rejections, latest_segments
from tabwright.streaming.scoring import read_results, start_scoring_stream
from tabwright.streaming.streams import STATE_STORE_CONF, read_parquet_stream
from tabwright.streaming.upserts import UpsertTable
from tests import made_up
from tests.comparison import assert_matches_sql, assert_same_rows


class IncrementalFileSource:
    """A streaming file source that delivers an edge-case table's shuffled rows in three Parquet files."""

    def __init__(self, spark, folder: Path, table_name: str) -> None:
        rows = made_up.odd_tables()[table_name]
        random.Random(0).shuffle(rows)
        folder.mkdir()
        self.deliveries = (
            (folder / f"{i}.parquet", table_name, rows[i::3]) for i in range(3)
        )
        self.stream = read_parquet_stream(
            spark, str(folder), SCHEMAS[table_name], files_per_batch=1
        )

    def deliver(self, n_files: int) -> None:
        """Write the next files, each dated 30 days before the last, to simulate a backfill with preserved mtimes."""
        for path, table_name, rows in islice(self.deliveries, n_files):
            made_up.write_table(path, table_name, rows)
            mtime = (
                made_up.START_TIME - timedelta(days=30 * int(path.stem))
            ).timestamp()
            os.utime(path, (mtime, mtime))


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a stream and injects a failure during or just after its next batch commit."""
    write_text = filesystem.write_text

    def run_with_failure(run_stream, *, after_commit: bool) -> None:
        def failing_write_text(spark, path: str, text: str, **options) -> None:
            write_text(spark, path, text if after_commit else text[:5], **options)
            raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(filesystem, "write_text", failing_write_text)
            run_stream()

    return run_with_failure


@pytest.mark.parametrize("name", ["rejections", "recall", "segments"])
def test_monitors_handle_late_data_duplicates_and_restarts(
    spark, odd_tables, tmp_path, crash, name
):
    source = IncrementalFileSource(
        spark,
        tmp_path / "in",
        "past_predictions" if name == "recall" else "patient_requests",
    )
    if name == "rejections":
        monitor, sql = (
            daily_rejections(source.stream),
            streams.STREAM_REJECTIONS_DAILY_SQL,
        )
    elif name == "recall":
        monitor, sql = (
            daily_recall(source.stream, label_domains(spark, odd_tables)),
            streams.STREAM_CLASS_RECALL_SQL,
        )
    else:
        _, model = cohort_and_model(spark, odd_tables)
        monitor, sql = (
            latest_segments(source.stream, model),
            streams.STREAM_LATEST_SEGMENT_SQL,
        )

    def run_stream():
        return monitor.run(f"{tmp_path}/out")

    source.deliver(1)
    run_stream()
    source.deliver(2)
    crash(run_stream, after_commit=name != "recall")
    assert_matches_sql(run_stream(), sql, odd_tables)


def test_scoring_is_exactly_once_across_restarts(spark, odd_tables, tmp_path, crash):
    cohort, model = cohort_and_model(spark, odd_tables)
    scorer = PatientScorer(
        model, cohort.preprocessor.spec, cohort.profile(model), strict=False
    )
    source = IncrementalFileSource(spark, tmp_path / "in", "patient_requests")
    output_path = f"{tmp_path}/out"

    def run_stream() -> None:
        start_scoring_stream(scorer, source.stream, output_path).awaitTermination()

    source.deliver(3)
    crash(run_stream, after_commit=False)
    with pytest.raises(MissingArtifactError):
        read_results(spark, output_path)
    crash(run_stream, after_commit=True)
    run_stream()

    scored_df = read_results(spark, output_path).drop("second", *MEAN_COLUMNS)
    assert_matches_sql(scored_df, streams.SCORE_STREAM_SQL, odd_tables)
    rejected_df = read_results(spark, output_path, QUARANTINE).select(
        "request_id", "error_column", "error_rule"
    )
    expected_sql = f"SELECT * EXCLUDE (accepted) FROM ({validation.VALIDATION_GATE_SQL}) WHERE NOT accepted"
    assert_matches_sql(rejected_df, expected_sql, odd_tables)
    assert (
        sum(
            read_results(spark, output_path, batches=range(n, n + 1)).count()
            for n in range(3)
        )
        == scored_df.count()
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_streaming_purchase_scores_match_batch(spark, odd_tables, tmp_path):
    model_path = f"{tmp_path}/model"
    source = IncrementalFileSource(spark, tmp_path / "in", "purchase_requests")
    purchase_targets.train(
        spark,
        table_path(odd_tables, "purchases"),
        model_path,
        learner=RandomForest(5, max_depth=4),
    )
    batch = purchase_targets.score(
        spark,
        model_path,
        table_path(odd_tables, "purchase_requests"),
        f"{tmp_path}/batch",
    )
    source.deliver(3)
    scorer = purchase_targets.PurchaseScorer.load(spark, model_path)
    start_scoring_stream(scorer, source.stream, f"{tmp_path}/out").awaitTermination()
    assert_same_rows(
        read_results(spark, f"{tmp_path}/out").collect(), batch.scored.collect()
    )
    assert (
        read_results(spark, f"{tmp_path}/out", QUARANTINE).count()
        == batch.rejected.count()
    )


def test_upsert_avoids_file_listing_and_rewrites_at_most_one_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(filesystem, "glob")
    table = UpsertTable(str(tmp_path), ["key"], n_buckets=3)
    expected = {}
    for batch_id in range(10):
        updates = {batch_id % 4: batch_id, 9: None if batch_id % 2 else batch_id}
        updates |= {} if batch_id else dict.fromkeys(range(60))
        table.upsert(
            create_small_df(spark, updates.items(), "key int, value int").coalesce(1),
            batch_id,
        )
        expected |= updates
        assert (
            dict(table.read(spark).collect()) == expected
            and len(table.read(spark).inputFiles()) <= 7
        )
    base_row_counts = [
        spark.read.parquet(str(folder)).count() for folder in tmp_path.glob("bases/v*")
    ]
    assert base_row_counts and max(base_row_counts) < 30
