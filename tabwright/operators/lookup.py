"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tabwright.functions.hashing import bucket, explode_buckets
from tabwright.runtime import BROADCAST_BYTES, ROWS_PER_TASK, materialize

# Salt at most this many of the most frequent keys. Any other key has under 0.01% of the rows and stays unsalted.
MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join ``df`` with ``lookup_df``, which must have one row per join key.

    The lookup table is measured first. If it is small enough, it is broadcast to avoid shuffling ``df``. Otherwise
    this falls back to ``salted_join``.
    """
    lookup_df = materialize(lookup_df)
    if size_in_bytes(lookup_df) <= BROADCAST_BYTES.of(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return salted_join(df, lookup_df, keys, "left", spread_by=spread_by)


def salted_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join two large DataFrames, salting the hot keys in ``df`` to mitigate skew.

    Rows with a hot key are distributed across tasks by the hash of ``spread_by``. Only the ``other_df`` rows with
    those keys are replicated, once per salt value.
    """
    hot_keys_df = F.broadcast(materialize(find_hot_keys(df, keys)))
    n_salts = F.coalesce("_n_tasks", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        annotated_df = side_df.withColumn("_key_hash", F.xxhash64(*keys)).join(
            hot_keys_df, "_key_hash", "left"
        )
        return annotated_df.withColumn("_salt", salt).drop("_key_hash", "_n_tasks")

    left_df = add_salt(df, bucket(spread_by, n_salts))
    right_df = add_salt(other_df, explode_buckets(n_salts))
    return left_df.join(right_df.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``_key_hash`` and required ``_n_tasks`` of each key whose row count exceeds ``ROWS_PER_TASK``.

    The result has a bounded row count and row size, so it is safe to collect or broadcast.
    """
    n_tasks = F.ceil(F.count("*") / ROWS_PER_TASK.of(df.sparkSession))
    task_counts_df = df.groupBy(F.xxhash64(*keys).alias("_key_hash")).agg(
        n_tasks.alias("_n_tasks")
    )
    return (
        task_counts_df.filter("_n_tasks > 1")
        .orderBy(F.desc("_n_tasks"))
        .limit(MAX_HOT_KEYS)
    )


def size_in_bytes(df: DataFrame) -> int:
    """Return the in-memory size of ``df``, measured from its values rather than estimated from the query plan."""
    return df.agg(F.sum(_value_size_bytes(F.struct("*"), df.schema))).first()[0] or 0


def _value_size_bytes(value: Column, dtype: DataType) -> Column:
    slot_size = F.lit(8).cast("bigint")
    if isinstance(dtype, StructType):
        return sum(
            (_value_size_bytes(value[field.name], field.dataType) for field in dtype),
            slot_size,
        )
    if isinstance(dtype, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                slot_size,
                lambda acc, x: acc + _value_size_bytes(x, dtype.elementType),
            ),
            slot_size,
        )
    if isinstance(dtype, StringType):
        return F.coalesce(F.octet_length(value) + slot_size, slot_size)
    return slot_size
