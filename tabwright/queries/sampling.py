"""Reproducible random columns for purchases. Each sample depends only on the seed, the ID and the row's values."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.domains import purchases
from tabwright.domains.tables import read_table
from tabwright.plans.label_draws import (
    draw_age_group,
    draw_columns,
    draw_payment_method,
    draw_product_category,
)


def _select_sample_columns(df: DataFrame, target: str) -> DataFrame:
    return df.select(
        purchases.ID, *(f"p{i}" for i in range(len(purchases.LABELS[target]))), "drawn"
    )


def sample_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a city (weighted), an occupation (uniform) and an amount (log-normal) for each purchase ID."""
    return draw_columns(read_table(spark, data_dir, "purchases"))


def sample_ordinal_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample an age group from a bell-shaped distribution whose centre depends on occupation and marital status."""
    return _select_sample_columns(
        draw_age_group(read_table(spark, data_dir, "purchases")), "age_group"
    )


def sample_banded_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a payment method using per-city weights adjusted by the amount's quantile band."""
    return _select_sample_columns(
        draw_payment_method(read_table(spark, data_dir, "purchases")), "payment_method"
    )


def sample_additive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a product category using the summed weights for gender, age group, occupation and quantity."""
    return _select_sample_columns(
        draw_product_category(read_table(spark, data_dir, "purchases")),
        "product_category",
    )
