"""Shared steps for batch and streaming scoring jobs.

Each run's output directory contains ``screened/accepted=true`` (valid requests as typed rows),
``screened/accepted=false`` (quarantined requests with their values and rejection reason) and ``scored``.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.profiling import union_all
from tabwright.operators.records import RecordFormat
from tabwright.sources.outputs import publish

REQUEST_ID = "request_id"
SCORED = "scored"
VALIDATED = "screened"
QUARANTINE = f"{VALIDATED}/accepted=false"


class RequestScorer(Protocol):
    """A loaded model and its input validation rules."""

    def gate(self, requests: DataFrame) -> DataFrame:
        """Validate requests. Returns each with features in training order, ``accepted`` and any rejection reason."""

    def score(self, accepted: DataFrame) -> Mapping[str, DataFrame]:
        """Score accepted requests. Returns output tables keyed by directory name, always including ``scored``."""


@dataclass(frozen=True)
class ScoringResult:
    """The output of a scoring run, read back from ``folder``."""

    folder: str
    scored: DataFrame
    rejected: DataFrame

    def all_requests(self) -> DataFrame:
        """Union the scored and rejected requests, filling missing columns with nulls."""
        return union_all([self.scored, self.rejected])


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop redelivered requests, which are exact duplicates. Call after pruning columns to reduce shuffle size."""
    return requests.dropDuplicates([REQUEST_ID])


def validate_payloads(requests: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Validate JSON requests, retaining the raw payload only for rejected ones."""
    validated_df = record_format.gate(requests.select(REQUEST_ID, "payload"))
    non_payload_columns = [name for name in validated_df.columns if name != "payload"]
    return validated_df.select(
        *non_payload_columns,
        F.when(~F.col("accepted"), F.col("payload")).alias("payload"),
    )


def publish_validated_requests(validated_df: DataFrame, output: str) -> DataFrame:
    """Publish accepted and quarantined requests without scoring them."""
    with publish(validated_df.sparkSession, output) as output_dir:
        return _write_validated(deduplicate_requests(validated_df), output_dir)


def score_table(
    scorer: RequestScorer, requests: DataFrame, output: str
) -> ScoringResult:
    """Validate, deduplicate and score requests, then publish the results."""
    with publish(requests.sparkSession, output) as output_dir:
        return write_scores(
            scorer, deduplicate_requests(scorer.gate(requests)), output_dir
        )


def write_scores(
    scorer: RequestScorer, validated_df: DataFrame, output_dir: str
) -> ScoringResult:
    """Write validated, deduplicated requests to ``output_dir``, then write scores for the accepted ones."""
    stored_df = _write_validated(validated_df, output_dir)
    tables = scorer.score(stored_df.filter(F.col("accepted")))
    for name, table in tables.items():
        table.write.parquet(f"{output_dir}/{name}")
    scored_df = validated_df.sparkSession.read.schema(tables[SCORED].schema).parquet(
        f"{output_dir}/{SCORED}"
    )
    return ScoringResult(output_dir, scored_df, stored_df.filter(~F.col("accepted")))


def _write_validated(validated_df: DataFrame, output_dir: str) -> DataFrame:
    """Write accepted and rejected requests in one pass, so each is parsed once and lands in exactly one partition."""
    validated_df.write.partitionBy("accepted").parquet(f"{output_dir}/{VALIDATED}")
    return validated_df.sparkSession.read.schema(validated_df.schema).parquet(
        f"{output_dir}/{VALIDATED}"
    )
