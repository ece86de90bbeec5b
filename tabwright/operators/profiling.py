"""Profiling of training data: sources, missing values and duplicates."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import nan_to_null, share

# 2^17 HyperLogLog registers give a standard error of 0.3% and use at most 128 KiB per task.
SKETCH_BITS = 17


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(sources: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union the sources, prepending a ``tag_col`` column with each row's key in ``sources``."""
    return union_all(
        df.select(F.lit(key).alias(tag_col), "*") for key, df in sources.items()
    )


def input_summary(rows: DataFrame, names: Sequence[str]) -> dict[str, int]:
    """Return the row, column and missing-value counts for the named columns."""
    n_rows, *missing = rows.agg(
        F.count("*"), *(F.count_if(nan_to_null(rows, n).isNull()) for n in names)
    ).first()
    return {"n_rows": n_rows, "n_columns": len(names), "n_missing": sum(missing)}


def missing_cells(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count null and NaN values per column in a single scan, with the total under the name '*'."""
    counts = rows.agg(
        *(F.count_if(nan_to_null(rows, name).isNull()).alias(name) for name in names)
    )
    missing = {**{name: F.col(name) for name in names}, "*": sum(map(F.col, names))}
    entries = [
        F.struct(F.lit(name).alias("column_name"), count.alias("n_missing"))
        for name, count in missing.items()
    ]
    return counts.select(F.inline(F.array(*entries)))


def collapse_duplicates(
    rows: DataFrame, ids: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``names``, keeping each group's lowest ids and adding its row count as ``n_copies``.

    Null and NaN are treated as equal. Map-side aggregation means a hot key shuffles only one row per task.
    """
    other_ids = [name for name in ids if name not in names]
    # min() on a plain column can use a hash aggregate, whereas min() on a struct requires a sort aggregate.
    min_ids = (
        [F.min(other_ids[0])]
        if len(other_ids) == 1
        else [F.min(F.struct(*other_ids))[name] for name in other_ids]
    )
    grouped = rows.groupBy(*(nan_to_null(rows, name).alias(name) for name in names))
    deduped = grouped.agg(
        *(value.alias(name) for name, value in zip(other_ids, min_ids)),
        F.count("*").alias("n_copies")
    )
    return deduped.select(*dict.fromkeys([*ids, *names]), "n_copies")


def count_duplicates(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row with ``n_rows``, ``n_distinct`` and ``n_duplicates``. Three equal rows count as two duplicates."""
    deduped = collapse_duplicates(rows, [], names)
    counts = deduped.agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).alias("n_rows"),
        F.count("*").alias("n_distinct"),
    )
    return counts.withColumn("n_duplicates", F.col("n_rows") - F.col("n_distinct"))


def estimate_duplicates(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row with exact ``n_rows`` and estimated ``n_distinct`` and ``duplicate_share``.

    Only HyperLogLog sketches are shuffled.
    """
    values = [nan_to_null(rows, name) for name in names]
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the null indicators.
    fingerprints = rows.select(
        F.xxhash64(*values, *(value.isNull() for value in values)).alias("fingerprint")
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("fingerprint", SKETCH_BITS))
    counts = fingerprints.agg(
        F.count("*").alias("n_rows"),
        F.least(estimate, F.count("*")).alias("n_distinct"),
    )
    return counts.withColumn(
        "duplicate_share", share(F.col("n_rows") - F.col("n_distinct"), "n_rows")
    )
