"""Protocols for learning algorithms and their fitted models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.points import PointSet


class Scorer(Protocol):
    """A fitted model. Operates on feature vectors and class indices, never on raw columns or labels."""

    def probabilities(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, which include unique ids, and a ``probabilities`` array in class order."""

    def save(self, spark: SparkSession, path: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer: ...


class Learner(Protocol):
    """A learning algorithm and its hyperparameters."""

    name: ClassVar[str]

    def fit(self, points: PointSet, class_sizes: Sequence[int]) -> Scorer:
        """Fit a model on points labelled with ``class_no``, an index into ``class_sizes``."""
