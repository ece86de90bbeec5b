"""Running totals and ranks within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.lookup import find_hot_keys
from tabwright.runtime import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each integer measure, add ``<name>_before`` (sum over the group's preceding rows) and ``<name>_total``.

    ``order_by`` must be unique within a group. A constant measure of 1 gives the 0-based rank and the group size.

    A window processes each group in a single task, so skewed groups are first range-partitioned into slices.
    Running totals are computed per slice, then adjusted using the subtotals of the group's other slices.
    """
    # Wrap the keys in a struct to make the join null-safe.
    keyed = materialize(df.withColumn("_group", F.struct(*keys) if keys else F.lit(0)))
    hot_keys = dict(find_hot_keys(keyed, ["_group"]).collect())
    if not hot_keys:
        return _with_window_totals(keyed, ["_group"], order_by, measures).drop("_group")

    is_hot = F.xxhash64("_group").isin(*hot_keys)
    range_partitioned = keyed.filter(is_hot).repartitionByRange(
        sum(hot_keys.values()), *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    sliced = materialize(range_partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_totals = _with_window_totals(sliced, ["_group", "_slice"], order_by, measures)
    joined = slice_totals.join(
        _compute_slice_offsets(sliced, measures), ["_group", "_slice"]
    )
    adjusted_cols = {}
    for name in measures:
        adjusted_cols[f"{name}_before"] = F.col(f"{name}_before") + F.col(
            f"_{name}_before"
        )
        adjusted_cols[f"{name}_total"] = F.col(f"_{name}_total")
    non_skewed = _with_window_totals(
        keyed.filter(~is_hot), ["_group"], order_by, measures
    ).drop("_group")
    return non_skewed.unionByName(
        joined.withColumns(adjusted_cols).select(*non_skewed.columns)
    )


def _with_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, measure in measures.items():
        sums[f"{name}_before"] = F.sum(measure).over(running_window) - measure
        sums[f"{name}_total"] = F.sum(measure).over(full_window)
    return df.withColumns(sums)


def _compute_slice_offsets(
    sliced: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Compute ``_<name>_before`` (sum of preceding slices) and ``_<name>_total`` (group sum) per group and slice."""
    sums = [F.sum(measure).alias(f"_{name}") for name, measure in measures.items()]
    subtotals = sliced.groupBy("_group", "_slice").agg(*sums)
    return _with_window_totals(
        subtotals,
        ["_group"],
        ["_slice"],
        {f"_{name}": F.col(f"_{name}") for name in measures},
    )
