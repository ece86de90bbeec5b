"""Reproducible random columns for any keyed table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import with_column_once
from tabwright.functions.hashing import normal, uniform
from tabwright.runtime import SEED


@dataclass(frozen=True)
class Sampler:
    """A deterministic sampler whose values depend only on the seed, a per-draw salt and the row's ``keys``."""

    keys: Sequence[str]
    seed: int = SEED

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return (
            low + F.floor(uniform(self.keys, salt, self.seed) * (high - low + 1))
        ).cast("int")

    def log_normal(
        self, salt: str, mean: float, stddev: float, decimals: int = 2
    ) -> Column:
        """Sample a log-normal value whose logarithm has the given mean and standard deviation."""
        return F.bround(
            F.exp(mean + stddev * normal(self.keys, salt, self.seed)), decimals
        )

    def category(
        self, salt: str, probabilities: Mapping[str, float | Column]
    ) -> Column:
        """Sample a label from a categorical distribution. Probabilities must sum to 1 and may vary by row."""
        draw = uniform(self.keys, salt, self.seed)
        cumulative_probs = list(accumulate(probabilities.values()))[:-1]
        return F.get(
            F.lit(list(probabilities)),
            sum(((draw >= p).cast("int") for p in cumulative_probs), F.lit(0)),
        )

    def with_label(
        self, df: DataFrame, salt: str, labels: Sequence[str], weights: Sequence[Column]
    ) -> DataFrame:
        """Add the normalised weights as ``p0``, ``p1`` and so on, and a label sampled from them as ``drawn``."""
        names = [f"p{i}" for i in range(len(labels))]
        weighted = df.withColumns(dict(zip(names, weights, strict=True))).withColumn(
            "_sum", sum(map(F.col, names))
        )
        normalised = weighted.withColumns(
            {p: F.col(p) / F.col("_sum") for p in names}
        ).drop("_sum")
        return with_column_once(
            normalised,
            "drawn",
            self.category(salt, dict(zip(labels, map(F.col, names)))),
        )


def gaussian_weights(score: Column, n_labels: int, stddev: float) -> list[Column]:
    """Return Gaussian weights over ordered labels, centred on the first at score 0 and the last at score >= 1."""
    centre = (n_labels - 1) * F.least(score, F.lit(1.0))
    z_scores = [(i - centre) / stddev for i in range(n_labels)]
    return [F.exp(-0.5 * z * z) for z in z_scores]


def lookup_weights(key: Column, vectors: Mapping[object, Sequence[float]]) -> Column:
    """Look up the weight vector for the row's key, returning null if there is no match."""
    return F.coalesce(
        *(
            F.when(key == value, F.lit(list(vector)))
            for value, vector in vectors.items()
        )
    )


def sum_weights(
    vectors: Sequence[Column], n_labels: int, min_weight: float
) -> list[Column]:
    """Sum the vectors element-wise, clamping each sum to at least ``min_weight``. Null vectors count as zeros."""
    filled = [F.coalesce(vector, F.lit([0] * n_labels)) for vector in vectors]
    return [
        F.greatest(sum(vector[i] for vector in filled), F.lit(min_weight))
        for i in range(n_labels)
    ]
