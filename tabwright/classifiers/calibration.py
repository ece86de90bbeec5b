"""Probability calibration using Platt scaling, with one sigmoid per class (Platt, 1999)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows are counted by class and raw probability bin, so the fit uses every row but only collects counts to the driver.
N_PROBABILITY_STEPS = 1_000

MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Calibration:
    """Maps the raw probability p of class c to sigmoid(slopes[c] * p + intercepts[c]), normalised across classes."""

    slopes: list[float]
    intercepts: list[float]

    @classmethod
    def fit(cls, holdout_df: DataFrame, n_classes: int) -> Calibration:
        """Fit on held-out rows containing the predicted ``probabilities`` and the true ``class_no``."""
        per_class = holdout_df.select(
            "class_no", F.posexplode("probabilities").alias("place", "p")
        )
        grouped = per_class.groupBy(
            "place", F.round(F.col("p") * N_PROBABILITY_STEPS).cast("int").alias("step")
        )
        bin_counts = grouped.agg(
            F.count("*").alias("n"),
            F.count_if(F.expr("class_no = place")).alias("n_true"),
        ).toArrow()
        counts = np.zeros((2, n_classes, N_PROBABILITY_STEPS + 1))
        counts[:, bin_counts["place"].to_numpy(), bin_counts["step"].to_numpy()] = (
            bin_counts["n"],
            bin_counts["n_true"],
        )
        return cls(
            *np.array(
                [fit_sigmoid(*class_counts) for class_counts in zip(*counts)]
            ).T.tolist()
        )

    def apply(self, probabilities: Column) -> Column:
        slopes = F.lit(self.slopes)
        intercepts = F.lit(self.intercepts)
        sigmoids = F.transform(
            probabilities,
            lambda p, c: 1 / (1 + F.exp(-(slopes[c] * p + intercepts[c]))),
        )

        def normalise(total: Column) -> Column:
            return F.transform(sigmoids, lambda sigmoid: sigmoid / total)

        return F.aggregate(
            sigmoids, F.lit(0.0), lambda acc, sigmoid: acc + sigmoid, normalise
        )


def fit_sigmoid(n_rows: np.ndarray, n_true: np.ndarray) -> np.ndarray:
    """Return the slope and intercept that minimise log loss, using Newton's method with step halving.

    The inputs are counts at evenly spaced probabilities from 0 to 1. Targets are smoothed with one positive and one
    negative pseudocount, so the coefficients cannot diverge for a rare class.
    """
    positives = n_true.sum()
    negatives = (n_rows - n_true).sum()
    targets = n_true * (positives + 1) / (positives + 2) + (n_rows - n_true) / (
        negatives + 2
    )
    inputs = np.column_stack([np.linspace(0, 1, len(n_rows)), np.ones(len(n_rows))])

    def log_loss(coefs: np.ndarray) -> float:
        return n_rows @ np.logaddexp(0, inputs @ coefs) - targets @ (inputs @ coefs)

    coefs = np.array([0, np.log((positives + 1) / (negatives + 1))])
    for _ in range(MAX_ITERATIONS):
        fitted = (1 + np.tanh(inputs @ coefs / 2)) / 2
        hessian = (inputs.T * n_rows * fitted * (1 - fitted)) @ inputs + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (targets - n_rows * fitted))
        while np.abs(step).max() > 1e-9 and log_loss(coefs + step) > log_loss(coefs):
            step /= 2
        if np.abs(step).max() <= 1e-9:
            break
        coefs += step
    return coefs
