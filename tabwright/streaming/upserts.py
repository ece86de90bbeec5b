"""A keyed Parquet table that supports streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import MissingArtifactError
from tabwright.functions.hashing import bucket
from tabwright.streaming.commits import CommitLog


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch writes only its changed rows, and reads return the latest row per key.

    Keys are hashed into ``n_buckets`` buckets, a count fixed by the first batch. After that many batches, each batch
    also compacts one bucket's recent changes into its base files, in round-robin order. A batch therefore rewrites
    at most one bucket, and every commit references a bounded number of active directories.
    """

    path: str
    keys: Sequence[str]
    n_buckets: int = 64

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert ``batch_df``, which must have at most one row per key. Replaying a batch is idempotent."""
        spark = batch_df.sparkSession
        commit_log = CommitLog(spark, self.path)

        def write_batch(dir_name: str) -> dict:
            previous_commit = (
                commit_log.entry(batch_id - 1)
                if batch_id
                else {"changes": [], "bases": [None] * self.n_buckets}
            )
            change_dirs = [*previous_commit["changes"], f"changes/{dir_name}"]
            base_dirs = previous_commit["bases"]
            metadata_columns = {
                "bucket": bucket(self.keys, len(base_dirs)),
                "batch_id": F.lit(batch_id).cast("bigint"),
            }
            batch_df.withColumns(metadata_columns).sortWithinPartitions(
                "bucket"
            ).write.parquet(f"{self.path}/{change_dirs[-1]}")
            bucket_to_compact = batch_id % len(base_dirs)
            if batch_id >= len(base_dirs):
                bucket_filter = F.col("bucket") == bucket_to_compact
                if not self._scan(spark, change_dirs).filter(bucket_filter).isEmpty():
                    compacted_df = self._latest(
                        self._scan(
                            spark, [*change_dirs, base_dirs[bucket_to_compact]]
                        ).filter(bucket_filter)
                    )
                    base_dirs[bucket_to_compact] = f"bases/{dir_name}"
                    compacted_df.write.parquet(
                        f"{self.path}/{base_dirs[bucket_to_compact]}"
                    )
            # A change directory can be dropped from the commit once it has been compacted into every bucket.
            return {
                "changes": (
                    change_dirs[-len(base_dirs) :]
                    if batch_id >= 2 * len(base_dirs) - 1
                    else change_dirs
                ),
                "bases": base_dirs,
            }

        commit_log.commit(batch_df, batch_id, write_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        commit_log = CommitLog(spark, self.path)
        latest_commit = commit_log.entry(commit_log.n_committed() - 1)
        if latest_commit is None:
            raise MissingArtifactError(f"Nothing is stored at {self.path} yet.")
        return self._latest(
            self._scan(spark, latest_commit["changes"] + latest_commit["bases"])
        ).drop("bucket", "batch_id")

    def _scan(
        self, spark: SparkSession, directories: Sequence[str | None]
    ) -> DataFrame:
        return spark.read.parquet(
            *(f"{self.path}/{directory}" for directory in directories if directory)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.keys]
        return df.groupBy(*self.keys).agg(
            *(F.max_by(name, "batch_id").alias(name) for name in value_columns)
        )
