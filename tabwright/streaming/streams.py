"""Start streaming queries that produce exact results despite late or duplicate records.

No watermark is set, since it would drop late records and evict IDs that may still be redelivered. State
therefore grows with the number of distinct IDs, and is stored on disk in RocksDB rather than on the executor heap.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwright import filesystem

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Process a backlog in micro-batches of this many files, so an interruption loses at most one batch of work.
FILES_PER_BATCH = 1_000

# By default, Spark silently skips new files whose timestamp is more than a week older than the latest file's.
UNLIMITED_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with an explicit schema."""
    if filesystem.is_file(spark, path):
        # The file source only accepts directories and globs, so express the single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(schema).parquet(path)


def start(
    updates: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``process_batch``, checkpointing under ``output_path``.

    With a ``trigger_interval`` such as '1 minute', the query keeps running. Otherwise it stops after processing
    all available data.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _temporary_conf_defaults(updates.sparkSession, STATE_STORE_CONF):
        return writer.start(checkpointLocation=f"{output_path}/checkpoint")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config at startup, so it retains them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
