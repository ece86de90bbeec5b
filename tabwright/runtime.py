"""Spark runtime utilities: shared storage, size limits, caching and small DataFrames."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright import filesystem
from tabwright.errors import InvalidInput, SizeLimitExceededError
from tabwright.functions.columns import quoted

T = TypeVar("T")

SEED = 42
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Thresholds at which an operator switches execution plan. They do not affect results.
BROADCAST_BYTES = ConfigurableLimit("spark.tabwright.broadcastBytes", 32 * 1024 * 1024)
ROWS_PER_TASK = ConfigurableLimit("spark.tabwright.rowsPerTask", 1_000_000)
ROWS_PER_TILE = ConfigurableLimit("spark.tabwright.rowsPerTile", 32_768)

# Model size grows with the number of classes, so training fails above this limit. Increase it to allow more.
MAX_CLASSES = ConfigurableLimit("spark.tabwright.maxClasses", 1_000)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to all executors.

    If the setting is missing, local mode falls back to a temporary directory. On a cluster it must be configured.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or posixpath.normpath(urlparse(configured_dir).path or "/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise InvalidInput(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabwright-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a result with no explicit output path."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def temporary_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for intermediate files kept until the application exits."""
    return f"{filesystem.make_temporary_folder(spark, get_shared_dir(spark))}/{name}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def staged(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``frame`` as temporary Parquet, for repeated reads that benefit from column or partition pruning."""
    path = temporary_path(frame.sparkSession, "table")
    frame.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*map(quoted, frame.columns))
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def repartition_for_parallelism(
    frame: DataFrame, max_tasks: int | None = None
) -> DataFrame:
    """Repartition a small stored table for compute-intensive work if it would otherwise leave cores idle.

    A table with at least one partition per core is returned unchanged, so this adds no shuffle at scale.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores if max_tasks is None else min(max_tasks, n_cores)
    return (
        frame.repartition(n_tasks) if frame.rdd.getNumPartitions() < n_tasks else frame
    )


def collect_bounded(frame: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitExceededError(f"Found more than {limit} {what}.")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently to make use of idle cores."""
    get_shared_dir(spark)
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_properties(job)) for job in jobs]
        return [future.result() for future in futures]
