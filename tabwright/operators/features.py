"""Feature scaling and one-hot encoding, fitted on training data and applied unchanged to new data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import to_double_literal, quoted
from tabwright.operators.spec import FeatureSpec, require_columns
from tabwright.runtime import collect_bounded, run_concurrently

# Each category adds an element to every feature vector. Cardinality beyond this suggests an ID, not a feature.
MAX_CATEGORIES = 100_000

# Comparisons are unrolled in generated code for up to this many categories; longer lists use a loop.
MAX_UNROLLED_CATEGORIES = 64


@dataclass(frozen=True)
class Preprocessor:
    """Fitted feature preprocessor. Fitted values are inlined as literals, so applying it needs no join or shuffle.

    It uses the population standard deviation and keeps an indicator for every category, whereas Spark ML's scaler
    uses the sample standard deviation and its encoder drops the last category.
    """

    spec: FeatureSpec
    n_rows: int
    means: Mapping[str, float]
    deviations: Mapping[str, float]
    categories: Mapping[str, list[str]]

    @classmethod
    def fit(cls, rows: DataFrame, spec: FeatureSpec) -> Preprocessor:
        """Fit on ``rows``, whose numeric values must be finite. Constant columns get a standard deviation of 1."""
        require_columns(rows, spec.names)
        jobs = [
            partial(_compute_moments, rows, spec.scaled),
            partial(learn_categories, rows, spec.categories),
        ]
        moments, categories = run_concurrently(rows.sparkSession, jobs)
        return cls(spec, *moments, categories)

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return sum(map(len, self.categories.values())) + len(self.spec.numbers)

    def numbers(self) -> list[Column]:
        """Return the standardised features as ``z_<feature>``, followed by the flags under their original names."""
        scaled_exprs = [
            f"({quoted(name)} - {to_double_literal(self.means[name])}) / {to_double_literal(self.deviations[name])}"
            f" AS {quoted('z_' + name)}"
            for name in self.spec.scaled
        ]
        flag_exprs = [
            f"double({quoted(name)}) AS {quoted(name)}" for name in self.spec.flags
        ]
        return [F.expr(sql) for sql in scaled_exprs + flag_exprs]

    def coordinates(self) -> list[Column]:
        """Return the elements of ``vector`` as separate columns."""
        indicators = [
            F.col(name).eqNullSafe(value)
            for name, values in self.categories.items()
            for value in values
        ]
        return [indicator.cast("double") for indicator in indicators] + self.numbers()

    def vector(self) -> Column:
        """Assemble the ``features`` column: the one-hot encoded categorical features, followed by ``numbers``."""
        if all(
            len(values) <= MAX_UNROLLED_CATEGORIES
            for values in self.categories.values()
        ):
            return F.array(*self.coordinates()).alias("features")
        one_hot_cols = [
            one_hot_vector(name, values).cast("array<double>")
            for name, values in self.categories.items()
        ]
        return F.concat(*one_hot_cols, F.array(*self.numbers())).alias("features")

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``features`` column."""
        require_columns(rows, self.spec.names)
        return rows.withColumn("features", self.vector())

    def to_document(self) -> dict:
        return {**vars(self), "spec": self.spec.to_document()}

    @classmethod
    def from_document(cls, document: dict) -> Preprocessor:
        return cls(**{**document, "spec": FeatureSpec.from_document(document["spec"])})


def learn_categories(rows: DataFrame, names: list[str]) -> dict[str, list[str]]:
    """Collect the distinct non-null values of each given string column in one scan, sorted by code point."""
    if not names:
        return {}
    categories_df = (
        rows.unpivot([], names, "name", "value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    category_rows = collect_bounded(
        categories_df, MAX_CATEGORIES, f"categories in {', '.join(names)}"
    )
    return {
        name: sorted(value for column, value in category_rows if column == name)
        for name in names
    }


def one_hot_vector(col_name: str, categories: list[str]) -> Column:
    """One-hot encode a column as an integer array. Null and unseen values encode to all zeros."""

    def build_indicator(category: str | Column) -> Column:
        return F.col(col_name).eqNullSafe(category).cast("int")

    if len(categories) > MAX_UNROLLED_CATEGORIES:
        return F.transform(F.lit(categories), build_indicator)
    return F.array(*map(build_indicator, categories)).cast("array<int>")


def _compute_moments(
    rows: DataFrame, names: list[str]
) -> tuple[int, dict[str, float], dict[str, float]]:
    agg_exprs = [
        f"array(avg({c}), stddev_pop({c}), min({c}), max({c}))"
        for c in map(quoted, names)
    ]
    n_rows, *column_stats = rows.selectExpr("count(*)", *agg_exprs).first()
    means, stddevs = {}, {}
    for name, (mean, stddev, min_value, max_value) in zip(names, column_stats):
        # Rounding can give a constant column a tiny standard deviation, which would scale noise up to unit variance.
        is_constant = min_value == max_value
        means[name] = (min_value or 0.0) if is_constant else mean
        stddevs[name] = 1.0 if is_constant else stddev or 1.0
    return n_rows, means, stddevs
