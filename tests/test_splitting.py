from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabwright.domains import wines
from tabwright.errors import InvalidInput
from tabwright.operators.splitting import (
    class_quotas,
    compute_test_size,
    stratified_split_by_label,
)
from tabwright.queries import preparation
from tabwright.queries.datasets import usable_wines
from tabwright.runtime import create_small_df


def largest_remainder_quotas(class_sizes: dict, one_in: int) -> dict:
    n = sum(class_sizes.values())
    n_test = -(-n // one_in)
    quotas = {label: size * n_test // n for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: (-(class_sizes[label] * n_test % n), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def assert_exact_split(rows: list, label_col: str, one_in: int) -> None:
    class_sizes = Counter(row[label_col] for row in rows)
    quotas = largest_remainder_quotas(class_sizes, one_in)
    assert Counter(row[label_col] for row in rows if row.split == "test") == Counter(
        quotas
    )
    assert all(
        (row.n_class, row.n_class_test)
        == (class_sizes[row[label_col]], quotas[row[label_col]])
        for row in rows
    )


def collect_class_quotas(spark, class_sizes: dict, test_fraction: float) -> dict:
    sizes_df = create_small_df(spark, class_sizes.items(), "label int, n_class bigint")
    return dict(
        class_quotas(sizes_df, "label", test_fraction)
        .select("label", "n_class_test")
        .collect()
    )


def test_quotas_for_imbalanced_classes(spark):
    class_sizes = {3: 30, 4: 216, 5: 2138, 6: 2836, 7: 1079, 8: 193, 9: 5}
    assert collect_class_quotas(spark, class_sizes, 0.2) == {
        3: 6,
        4: 43,
        5: 428,
        6: 567,
        7: 216,
        8: 39,
        9: 1,
    }


def test_quotas_stay_exact_for_trillions_of_rows(spark):
    class_sizes = {1: 3 * 10**12 + 1, 2: 7 * 10**12 + 3, 3: 999_999_999_998, 4: 1}
    assert collect_class_quotas(spark, class_sizes, 0.25) == largest_remainder_quotas(
        class_sizes, 4
    )


def test_compute_test_size_avoids_floating_point_error(spark):
    assert spark.range(100, 102).select(
        compute_test_size(F.col("id"), 0.07)
    ).collect() == [(7,), (8,)]


def test_wine_split_matches_exact_quotas(spark, odd_tables, any_size):
    rows = preparation.stratified_split(spark, odd_tables).collect()
    assert (
        len({(row.tipo, row.sample_id) for row in rows})
        == len(rows)
        == usable_wines(spark, odd_tables).count()
    )
    assert_exact_split(rows, "quality", one_in=5)


def test_each_target_is_split_exactly_and_independently(spark, odd_tables, any_size):
    by_target = defaultdict(list)
    for row in preparation.multi_target_split(spark, odd_tables).collect():
        by_target[row.target].append(row)
    for rows in by_target.values():
        assert_exact_split(rows, "label", one_in=4)
    assert (
        len(
            {
                frozenset(row.purchase_id for row in rows if row.split == "test")
                for rows in by_target.values()
            }
        )
        == 3
    )


def test_split_is_deterministic_per_seed_and_unbiased(spark):
    def collect_test_ids(df, seed):
        split_df = stratified_split_by_label(df, ["id"], "label", 0.2, seed=seed)
        return {row.id for row in split_df.filter("split = 'test'").collect()}

    df = spark.range(50_000).selectExpr("id", "least(id % 10, 2) AS label")
    test_ids = collect_test_ids(df, 42)
    assert len(test_ids) == 10_000
    assert (
        collect_test_ids(df.repartition(7).sortWithinPartitions(F.desc("id")), 42)
        == test_ids
    )
    assert len(collect_test_ids(df, 43) & test_ids) == pytest.approx(2_000, abs=200)
    assert all(
        n == pytest.approx(1_000, abs=140)
        for n in Counter(i // 5_000 for i in test_ids).values()
    )


def test_split_rejects_duplicate_ids(spark):
    with pytest.raises(PySparkException, match="unique row ids"):
        stratified_split_by_label(
            spark.range(20).selectExpr("1 AS id", "'a' AS label"), ["id"], "label", 0.25
        )


def test_split_rejects_test_fraction_that_leaves_no_training_rows(spark):
    with pytest.raises(InvalidInput):
        stratified_split_by_label(spark.range(2), ["id"], "id", 1.0)


def test_train_test_overlap_matches_brute_force(spark, odd_tables, any_size):
    usable_rows = usable_wines(spark, odd_tables).collect()
    features = {
        (row.tipo, row.sample_id): [row[name] for name in wines.FEATURES.names]
        for row in usable_rows
    }
    rows = preparation.train_test_overlap(spark, odd_tables).collect()
    assert len(rows) == len(usable_rows)
    for row in rows:
        matching_splits = [
            other.split for other in rows if features[other[:2]] == features[row[:2]]
        ]
        assert (row.n_same, row.seen_in_train) == (
            len(matching_splits),
            "train" in matching_splits if row.split == "test" else None,
        )
    overlap_flags = [row.seen_in_train for row in rows if row.split == "test"]
    assert {row.overlap_share for row in rows} == {
        sum(overlap_flags) / len(overlap_flags)
    }
