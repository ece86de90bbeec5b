"""Score streaming requests using the same saved models and code as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwright import filesystem
from tabwright.errors import MissingArtifactError
from tabwright.plans.scoring import REQUEST_ID, SCORED, RequestScorer, write_scores
from tabwright.streaming.commits import CommitLog
from tabwright.streaming.redeliveries import deduplicate_by_id
from tabwright.streaming.streams import start


def start_scoring_stream(
    scorer: RequestScorer,
    requests: DataFrame,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score or quarantine each distinct request exactly once, across restarts. The model is never refitted.

    Validation runs before deduplication, so only typed features and the payloads of rejected requests are shuffled.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_batch(dir_name: str) -> dict:
            write_scores(scorer, batch_df, f"{output_path}/batches/{dir_name}")
            return {"folder": f"batches/{dir_name}"}

        CommitLog(batch_df.sparkSession, output_path).commit(
            batch_df, batch_id, write_batch
        )

    return start(
        deduplicate_by_id(scorer.gate(requests), REQUEST_ID),
        process_batch,
        output_path,
        trigger_interval,
    )


def read_results(
    spark: SparkSession,
    output_path: str,
    table: str = SCORED,
    batches: range | None = None,
) -> DataFrame:
    """Read a scorer output table, such as ``SCORED`` or ``QUARANTINE``, across all committed batches.

    Incremental consumers can pass ``batches`` to read only the batches they have not yet processed.
    """
    commit_log = CommitLog(spark, output_path)
    entries = map(
        commit_log.entry,
        range(commit_log.n_committed()) if batches is None else batches,
    )
    paths = [f"{output_path}/{entry['folder']}/{table}" for entry in entries if entry]
    if not (
        existing_paths := [path for path in paths if filesystem.exists(spark, path)]
    ):
        raise MissingArtifactError(
            f"No batch at {output_path} has written {table} yet."
        )
    return spark.read.parquet(*existing_paths)
