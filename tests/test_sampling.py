"""Tests for sampling. Probabilities are checked exactly, and samples against their expected counts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabwright.domains import purchases
from tabwright.domains.tables import read_table
from tabwright.plans import label_draws
from tabwright.queries import sampling

# Expected weights in hundredths, defined independently of the library so that changes there are caught.
PAYMENT_BY_CITY = {
    "A": (50, 20, 16, 7, 7),
    "B": (28, 24, 27, 11, 10),
    "C": (12, 16, 30, 27, 15),
}
PAYMENT_BY_BAND = {"high": (30, 0, -12, -12, 0), "low": (-22, 0, 22, 12, 0)}
PRODUCT_BY_GENDER = {"M": (26, 4, 8, 8, 2, 6, 46), "F": (6, 34, 10, 8, 36, 4, 2)}
PRODUCT_BY_AGE = {
    "0-17": (6, 0, -4, -3, 0, 25, 0),
    "18-25": (10, 8, -4, -3, 6, 0, 6),
    "26-35": (6, 5, 3, 0, 5, -2, 3),
    "36-45": (0, 0, 10, 6, 0, 2, -3),
    "46-50": (-4, -4, 14, 10, -1, -3, -4),
    "51-55": (-5, -5, 16, 12, -2, -4, -5),
    "55+": (-5, -5, 14, 20, -3, -5, -5),
}


@pytest.fixture(scope="module")
def stored(spark, medium_tables) -> dict:
    return {
        row.purchase_id: row
        for row in read_table(spark, medium_tables, "purchases").drop("note").collect()
    }


def assert_matches_distribution(samples: list, probabilities: dict) -> None:
    counts = Counter(samples)
    assert set(counts) <= set(probabilities)
    for value, p in probabilities.items():
        assert (
            abs(counts[value] - p * len(samples))
            <= 5 * math.sqrt(len(samples) * p * (1 - p)) + 5
        ), value


def assert_samples_match_weights(rows: list, target: str, weights: dict) -> None:
    assert sorted(row.purchase_id for row in rows) == sorted(weights)
    expected = np.array([weights[row.purchase_id] for row in rows])
    assert np.allclose(
        [row[1:-1] for row in rows],
        expected / expected.sum(axis=1, keepdims=True),
        rtol=1e-12,
        atol=0,
    )
    samples_by_distribution = defaultdict(list)
    for row in rows:
        samples_by_distribution[row[1:-1]].append(row.drawn)
    for probabilities, samples in samples_by_distribution.items():
        assert_matches_distribution(
            samples, dict(zip(purchases.LABELS[target], probabilities))
        )


def test_columns_are_independent_and_follow_their_distributions(
    spark, medium_tables, stored
):
    rows = sampling.sample_columns(spark, medium_tables).collect()
    city_probs = {"A": 0.3, "B": 0.4, "C": 0.3}
    assert len(rows) == len(stored) and all(
        row.drawn_amount == round(row.drawn_amount, 2) for row in rows
    )
    assert_matches_distribution([row.drawn_city for row in rows], city_probs)
    assert_matches_distribution(
        [row[1:3] for row in rows],
        {(city, n): p / 21 for city, p in city_probs.items() for n in range(21)},
    )
    for city in city_probs:
        log_amounts = np.log(
            [row.drawn_amount for row in rows if row.drawn_city == city]
        )
        assert [log_amounts.mean(), log_amounts.std()] == pytest.approx(
            [6.0, 0.6], abs=3 / math.sqrt(len(log_amounts))
        )


def test_ordinal_labels(spark, medium_tables, stored):
    non_null_rows = [
        row
        for row in stored.values()
        if None not in (row.occupation, row.marital_status)
    ]
    centres = {
        row.purchase_id: 6 * min(row.occupation / 20 + 0.3 * row.marital_status, 1)
        for row in non_null_rows
        if min(row.occupation, row.marital_status) >= 0
    }
    weights = {
        key: np.exp(-0.5 * ((np.arange(7) - centre) / 0.9) ** 2)
        for key, centre in centres.items()
    }
    assert_samples_match_weights(
        sampling.sample_ordinal_label(spark, medium_tables).collect(),
        "age_group",
        weights,
    )


def test_banded_labels(spark, medium_tables, stored):
    finite_rows = [
        row
        for row in stored.values()
        if row.purchase_amount is not None and math.isfinite(row.purchase_amount)
    ]
    lower, upper = np.quantile(
        [row.purchase_amount for row in finite_rows], [0.33, 0.66]
    )

    def compute_weights(row) -> np.ndarray:
        band = (
            "high"
            if row.purchase_amount >= upper
            else "low" if row.purchase_amount <= lower else "middle"
        )
        return np.add(
            PAYMENT_BY_CITY[row.city_category], PAYMENT_BY_BAND.get(band, 0)
        ).clip(1)

    weights = {
        row.purchase_id: compute_weights(row)
        for row in finite_rows
        if row.city_category in ("A", "B", "C")
    }
    assert_samples_match_weights(
        sampling.sample_banded_label(spark, medium_tables).collect(),
        "payment_method",
        weights,
    )


def test_additive_labels(spark, medium_tables, stored):
    def compute_weights(row) -> np.ndarray:
        base = np.add(PRODUCT_BY_GENDER[row.gender], PRODUCT_BY_AGE[row.age_group])
        boosts = Counter(
            {"Casa": 6, "Esportes": 5} if (row.occupation or 0) >= 14 else {}
        )
        boosts.update({"Alimentos": 8, "Casa": 4} if (row.quantity or 0) >= 4 else {})
        return (
            base + [boosts[label] for label in purchases.LABELS["product_category"]]
        ).clip(1)

    age_groups = purchases.LABELS["age_group"]
    valid_rows = [
        row
        for row in stored.values()
        if row.gender in ("M", "F") and row.age_group in age_groups
    ]
    weights = {row.purchase_id: compute_weights(row) for row in valid_rows}
    assert_samples_match_weights(
        sampling.sample_additive_label(spark, medium_tables).collect(),
        "product_category",
        weights,
    )


def test_sampled_values_are_independent_of_partitioning_and_other_rows(spark):
    subset_df = spark.range(50, 100).toDF(purchases.ID)
    full_df = spark.range(300).toDF(purchases.ID).repartition(7)
    assert set(label_draws.draw_columns(subset_df).collect()) < set(
        label_draws.draw_columns(full_df).collect()
    )
