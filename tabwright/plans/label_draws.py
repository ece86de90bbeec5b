"""Reproducible sampling of purchase columns and labels, with label weights conditioned on each row's values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.domains import purchases
from tabwright.functions.columns import all_finite
from tabwright.operators.quantiles import exact_thresholds
from tabwright.operators.sampling import (
    Sampler,
    sum_weights,
    gaussian_weights,
    lookup_weights,
)

SAMPLER = Sampler([purchases.ID])

# Distribution parameters for the sampled columns.
CITY_SHARES = {"A": 0.3, "B": 0.4, "C": 0.3}
HIGHEST_OCCUPATION = 20
LOG_AMOUNT_MEAN = 6.0
LOG_AMOUNT_DEVIATION = 0.6

# Expected age increases with occupation code and marriage. The standard deviation is measured in age groups.
MARITAL_STATUS_SHIFT = 0.30
AGE_DEVIATION = 0.9

# Label weights in hundredths, in each target's label order. Summed weights are clamped to at least WEIGHT_FLOOR.
WEIGHT_FLOOR = 1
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
# Maps column name to (inclusive threshold, weight boost).
PRODUCT_BOOSTS = {
    "occupation": (14, (0, 0, 6, 0, 0, 0, 5)),
    "quantity": (4, (0, 0, 4, 8, 0, 0, 0)),
}


def draw_columns(keys_df: DataFrame, sampler: Sampler = SAMPLER) -> DataFrame:
    """Sample a city, occupation and amount independently for each key."""
    return keys_df.select(
        *sampler.keys,
        sampler.category("city_category", CITY_SHARES).alias("drawn_city"),
        sampler.integer("occupation", 0, HIGHEST_OCCUPATION).alias("drawn_occupation"),
        sampler.log_normal(
            "purchase_amount", LOG_AMOUNT_MEAN, LOG_AMOUNT_DEVIATION
        ).alias("drawn_amount"),
    )


def draw_age_group(df: DataFrame, sampler: Sampler = SAMPLER) -> DataFrame:
    """Return probabilities and a sampled age group (``drawn``) for rows with non-negative occupation and marital status."""
    occupation = F.col("occupation")
    married = F.col("marital_status")
    labels = purchases.LABELS["age_group"]
    age_score = occupation / HIGHEST_OCCUPATION + MARITAL_STATUS_SHIFT * married
    weights = gaussian_weights(age_score, len(labels), AGE_DEVIATION)
    return sampler.with_label(
        df.filter((occupation >= 0) & (married >= 0)), "age_group", labels, weights
    )


def draw_payment_method(df: DataFrame, sampler: Sampler = SAMPLER) -> DataFrame:
    """Return probabilities and a sampled payment method (``drawn``) for rows with a known city and finite amount."""
    city = F.col("city_category")
    labels = purchases.LABELS["payment_method"]
    amount_band = exact_thresholds(df, "purchase_amount").band()
    weight_vectors = [
        lookup_weights(city, PAYMENT_BY_CITY),
        lookup_weights(amount_band, PAYMENT_BY_BAND),
    ]
    valid_df = df.filter(city.isin(*PAYMENT_BY_CITY) & all_finite(["purchase_amount"]))
    return sampler.with_label(
        valid_df,
        "payment_method",
        labels,
        sum_weights(weight_vectors, len(labels), WEIGHT_FLOOR),
    )


def draw_product_category(df: DataFrame, sampler: Sampler = SAMPLER) -> DataFrame:
    """Return probabilities and a sampled product category (``drawn``) for rows with a known gender and age group."""
    gender = F.col("gender")
    age_group = F.col("age_group")
    labels = purchases.LABELS["product_category"]
    boosts = [
        F.when(F.col(name) >= threshold, F.lit(list(boost)))
        for name, (threshold, boost) in PRODUCT_BOOSTS.items()
    ]
    weight_vectors = [
        lookup_weights(gender, PRODUCT_BY_GENDER),
        lookup_weights(age_group, PRODUCT_BY_AGE),
        *boosts,
    ]
    valid_df = df.filter(
        gender.isin(*PRODUCT_BY_GENDER) & age_group.isin(*PRODUCT_BY_AGE)
    )
    return sampler.with_label(
        valid_df,
        "product_category",
        labels,
        sum_weights(weight_vectors, len(labels), WEIGHT_FLOOR),
    )
