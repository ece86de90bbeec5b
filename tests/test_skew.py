"""Tests for the data skew helpers that spread a hot key across multiple tasks."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.errors import SizeLimitExceededError
from tabwright.operators.lookup import lookup_join, salted_join, size_in_bytes
from tabwright.operators.points import FAN_IN
from tabwright.operators.ranking import running_totals
from tabwright.runtime import collect_bounded, create_small_df
from tabwright.streaming.redeliveries import drop_local_duplicates
from tests.brute_force import make_point_set


def skewed(spark):
    """Build a skewed DataFrame where key 0 has a third of the rows and some keys are null."""
    return spark.range(600).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 50, 1)) AS key", "id % 4 AS amount"
    )


def test_lookup_join_returns_each_row_once(spark, any_size):
    lookup_df = spark.range(40).selectExpr("id AS key", "string(id) AS name")
    rows = lookup_join(skewed(spark), lookup_df, ["key"], spread_by=["id"]).collect()
    assert sorted(row.id for row in rows) == list(range(600))
    assert all(
        row.name == (str(row.key) if row.key in range(40) else None) for row in rows
    )


def test_large_lookup_join_spreads_hot_key_across_partitions(
    spark, as_if_huge, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    joined_df = lookup_join(
        skewed(spark),
        spark.range(50).selectExpr("id AS key", "-id AS other"),
        ["key"],
        spread_by=["id"],
    )
    rows_per_partition = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 0
    )
    assert len(rows_per_partition) >= 4 and max(rows_per_partition.values()) <= 100


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_with_duplicate_keys_on_both_sides(
    spark, any_size, how
):
    right_df = spark.range(120).selectExpr("nullif(id % 40, 7) AS key", "id AS other")
    joined_df = salted_join(skewed(spark), right_df, ["key"], how, spread_by=["id"])
    assert Counter(joined_df.collect()) == Counter(
        skewed(spark).join(right_df, "key", how).collect()
    )


def test_size_in_bytes_includes_string_lengths(spark):
    df = create_small_df(
        spark,
        [("x" * 1_000, ["y" * 500, None]), (None, None)],
        "text string, more array<string>",
    )
    assert 1_500 < size_in_bytes(df) < 1_700


def test_running_totals_match_brute_force(spark, any_size):
    rows = running_totals(
        skewed(spark), ["key"], [F.desc("id")], {"n": F.lit(1), "sum": F.col("amount")}
    ).collect()
    assert len(rows) == 600
    for row in rows:
        group = [other for other in rows if other.key == row.key]
        preceding_amounts = [other.amount for other in group if other.id > row.id]
        assert (row.n_before, row.sum_before) == (
            len(preceding_amounts),
            sum(preceding_amounts),
        )
        assert (row.n_total, row.sum_total) == (
            len(group),
            sum(other.amount for other in group),
        )


def test_hot_id_is_deduplicated_within_partitions_without_losing_ids(spark):
    df = spark.range(0, 600, numPartitions=4).selectExpr("if(id % 3 = 0, 0, id) AS id")
    id_counts = Counter(row.id for row in drop_local_duplicates(df, "id").collect())
    assert id_counts == {0: 4, **{n: 1 for n in range(600) if n % 3}}


def test_tree_aggregation_sums_across_many_partitions(spark):
    matrix = np.arange(300.0).reshape(100, 3)
    total = make_point_set(spark, matrix, n_partitions=2 * FAN_IN + 5).total(
        lambda batch: batch.sum(axis=0)
    )
    assert total.tolist() == matrix.sum(axis=0).tolist()


def test_samples_are_independent_of_partitioning(spark):
    matrix = np.arange(4_000.0).reshape(-1, 2)
    sample, repartitioned_sample = (
        make_point_set(spark, matrix, n).sample(100, "test", seed=1) for n in (1, 7)
    )
    assert sample.shape == (100, 2) and np.array_equal(sample, repartitioned_sample)


def test_oversized_collect_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(SizeLimitExceededError, match="more than 5 rows"):
        collect_bounded(spark.range(6), 5, "rows")
