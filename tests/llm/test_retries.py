"""Check that results are unchanged when every Python task fails once, after finishing its work and file writes."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import GroupedData, PandasCogroupedOps
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from tabwright.llm import queries

PYTHON_STEPS = [
    (DataFrame, "mapInArrow"),
    (GroupedData, "applyInArrow"),
    (PandasCogroupedOps, "applyInArrow"),
]

JOBS = [
    corpus_pipeline.run,
    queries.warc_round_trip,
    queries.token_store_round_trip,
    queries.quality_scores,
    queries.toxicity_scores,
]


def fail_first_attempts(monkeypatch, log_path: str) -> None:
    """Follow each Python step with a pass-through that fails on its first attempt and logs to ``log_path``."""
    map_in_arrow = DataFrame.mapInArrow

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            with open(log_path, "a") as file:
                print(TaskContext.get().stageId(), file=file)
            raise InterruptedError("A failure made up for the test.")

    def inject_failure(method):
        def wrapper(*args, **kwargs):
            result_df = method(*args, **kwargs)
            return map_in_arrow(result_df, fail_after_last_batch, result_df.schema)

        return wrapper

    for cls, method_name in PYTHON_STEPS:
        monkeypatch.setattr(cls, method_name, inject_failure(getattr(cls, method_name)))


@pytest.mark.parametrize("job", JOBS)
def test_task_retries_are_idempotent(spark, small_tables, monkeypatch, tmp_path, job):
    expected = Counter(map(repr, job(spark, small_tables).collect()))
    fail_first_attempts(monkeypatch, f"{tmp_path}/failures")
    assert Counter(map(repr, job(spark, small_tables).collect())) == expected
    assert expected and (tmp_path / "failures").read_text()
