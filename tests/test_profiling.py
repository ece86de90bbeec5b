import math

import numpy as np
import pytest

from tabwright.domains.tables import read_table
from tabwright.operators.profiling import (
    collapse_duplicates,
    count_duplicates,
    estimate_duplicates,
    union_tagged,
)
from tabwright.operators.quantiles import band_summary, exact_thresholds
from tabwright.queries import profiling
from tabwright.runtime import create_small_df


def test_union_matches_columns_by_name(spark):
    first_df = create_small_df(spark, [(1, "x")], "a int, b string")
    second_df = create_small_df(spark, [("y",)], "b string")
    assert union_tagged({0: first_df, 1: second_df}, "source").collect() == [
        (0, 1, "x"),
        (1, None, "y"),
    ]


def test_duplicate_counts_treat_null_and_nan_as_equal_within_a_column(spark):
    values = [
        (None, 1.0),
        (math.nan, 1.0),
        (None, 1.0),
        (1.0, None),
        (0.0, 2.0),
        (-0.0, 2.0),
    ]
    df = create_small_df(spark, values, "a double, b double")
    assert count_duplicates(df, ["a", "b"]).first() == (6, 3, 3)
    assert estimate_duplicates(df, ["a", "b"]).first() == (6, 3, 0.5)


def test_deduplication_keeps_lowest_composite_key(spark):
    df = create_small_df(
        spark,
        [(2, 1, "x"), (1, 9, "x"), (3, 3, "y")],
        "site int, serial int, value string",
    )
    deduplicated_df = collapse_duplicates(df, ["site", "serial"], ["value"])
    assert sorted(deduplicated_df.collect()) == [(1, 9, "x", 2), (3, 3, "y", 1)]


def test_approximate_distinct_count_is_within_two_percent(spark, medium_tables):
    exact = {
        row.dataset: row
        for row in profiling.duplicate_count(spark, medium_tables).collect()
    }
    for row in profiling.duplicate_count_approx(spark, medium_tables).collect():
        assert row.n_distinct <= row.n_rows == exact[row.dataset].n_rows
        assert row.n_distinct == pytest.approx(exact[row.dataset].n_distinct, rel=0.02)
        assert row.duplicate_share == pytest.approx(1 - row.n_distinct / row.n_rows)
    large_df = spark.range(3_000_000).selectExpr("id % 2000000 AS value")
    assert estimate_duplicates(large_df, ["value"]).first().n_distinct == pytest.approx(
        2_000_000, rel=0.02
    )


def test_empty_inputs_have_no_duplicates(spark, empty_tables):
    assert {
        row[1:]
        for row in profiling.duplicate_count_approx(spark, empty_tables).collect()
    } == {(0, 0, 0.0)}


def test_exact_quantiles_match_numpy_for_every_group_size(spark, any_size):
    rng = np.random.default_rng(0)
    groups = {
        size: rng.normal(size=size).round(1) for size in [*range(1, 12), 101, 300]
    }
    df = create_small_df(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key int, x double",
    )
    summary = band_summary(df, ["key"], "x").collect()
    assert len(summary) == len(groups)
    for row in summary:
        values = groups[row.key]
        assert [row.lower, row.upper] == pytest.approx(
            np.quantile(values, [0.33, 0.66])
        )
        is_high = values >= row.upper
        is_low = ~is_high & (values <= row.lower)
        assert (row.n_low, row.n_middle, row.n_high) == (
            is_low.sum(),
            (~is_low & ~is_high).sum(),
            is_high.sum(),
        )


def test_constant_column_falls_in_high_band(spark):
    df = spark.range(9).selectExpr("0.1D AS x")
    assert df.select(exact_thresholds(df, "x").band()).distinct().collect() == [
        ("high",)
    ]


def test_approximate_quantiles_have_bounded_rank_error(spark, medium_tables):
    amounts = dict(
        read_table(spark, medium_tables, "purchases")
        .select("purchase_id", "purchase_amount")
        .collect()
    )
    finite_amounts = {
        key: amount
        for key, amount in amounts.items()
        if amount is not None and math.isfinite(amount)
    }
    rows = profiling.quantile_bands_approx(spark, medium_tables).collect()
    values = np.array(list(finite_amounts.values()))
    [(q33, q66)] = {(row.q33, row.q66) for row in rows}
    for quantile, threshold in ((0.33, q33), (0.66, q66)):
        assert (values < threshold).mean() <= quantile + 0.001 and (
            values <= threshold
        ).mean() >= quantile - 0.001
    bands = {
        key: "high" if x >= q66 else "low" if x <= q33 else "middle"
        for key, x in finite_amounts.items()
    }
    assert {row.purchase_id: row.band for row in rows} == {
        key: bands.get(key) for key in amounts
    }
