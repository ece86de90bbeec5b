"""A fitted classifier bundled with the preprocessing needed to score raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.classifiers.base import Learner, Scorer
from tabwright.classifiers.boosting import BoostedTrees, GradientBoosting
from tabwright.classifiers.calibration import Calibration
from tabwright.classifiers.forest import Forest, RandomForest
from tabwright.classifiers.knn import NearestNeighbours, NeighbourVote
from tabwright.errors import InvalidInput
from tabwright.functions.columns import round_for_ranking
from tabwright.operators.features import Preprocessor
from tabwright.operators.pivots import TIE_TOLERANCE
from tabwright.operators.points import PointSet
from tabwright.operators.spec import FeatureSpec
from tabwright.runtime import MAX_CLASSES, collect_bounded, run_concurrently
from tabwright.sources.documents import read_document, write_document

SCORERS: dict[str, type[Scorer]] = {
    RandomForest.name: Forest,
    GradientBoosting.name: BoostedTrees,
    NearestNeighbours.name: NeighbourVote,
}


@dataclass(frozen=True)
class Classifier:
    """A fitted preprocessor and scorer with the sorted class labels. ``name`` identifies the algorithm."""

    name: str
    preprocessor: Preprocessor
    classes: list
    scorer: Scorer
    calibration: Calibration | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        ids: Sequence[str],
        spec: FeatureSpec,
        label: str,
        learner: Learner,
    ) -> Classifier:
        """Fit the scaling, categories, classes and model on ``df`` only. All rows must be valid for training."""
        if label in spec.names:
            raise InvalidInput(f"A target cannot be a feature: {label}.")
        limit_msg = f"classes of {label}; {MAX_CLASSES.setting} allows more"
        count_classes = partial(
            collect_bounded,
            df.groupBy(label).count(),
            MAX_CLASSES.of(df.sparkSession),
            limit_msg,
        )
        preprocessor, counts = run_concurrently(
            df.sparkSession, [partial(Preprocessor.fit, df, spec), count_classes]
        )
        if not counts:
            raise InvalidInput(f"There are no usable rows to learn {label} from.")
        classes, class_sizes = map(list, zip(*sorted(counts)))
        class_idx = (
            (F.array_position(F.lit(classes), F.col(label)) - 1)
            .cast("int")
            .alias("class_no")
        )
        points = PointSet(
            df.select(*ids, preprocessor.vector(), class_idx), ids, preprocessor.n_rows
        )
        return cls(
            learner.name, preprocessor, classes, learner.fit(points, class_sizes)
        )

    def calibrated(
        self, holdout_df: DataFrame, ids: Sequence[str], label: str
    ) -> Classifier:
        """Return a copy of this model calibrated on labelled rows that were not used for training."""
        scored_df = self.scorer.probabilities(
            self.preprocessor.transform(holdout_df), [*ids, label]
        )
        indexed_df = scored_df.withColumn(
            "class_no", F.array_position(F.lit(self.classes), F.col(label)) - 1
        )
        return replace(self, calibration=Calibration.fit(indexed_df, len(self.classes)))

    def predict(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, which must include unique IDs, with ``probabilities``, ``predicted`` and ``confidence``.

        Predicts the most probable class, breaking ties by lowest label, and reports its probability as the confidence.
        The confidence is only a reliable probability for a ``calibrated`` model, which also returns
        ``raw_probabilities``.
        """
        scored_df = self.scorer.probabilities(
            self.preprocessor.transform(df), keep_cols
        )
        if self.calibration:
            scored_df = scored_df.withColumnRenamed(
                "probabilities", "raw_probabilities"
            )
            scored_df = scored_df.withColumn(
                "probabilities", self.calibration.apply(F.col("raw_probabilities"))
            )
        max_prob = F.col("_top")

        def is_tied_with_max(prob: Column) -> Column:
            # Rounding is slow, so only round values close enough to tie with the maximum.
            return (prob == max_prob) | (
                (prob > max_prob - TIE_TOLERANCE)
                & (round_for_ranking(prob) == round_for_ranking(max_prob))
            )

        best_idx = (
            F.array_position(F.transform("probabilities", is_tied_with_max), True) - 1
        ).cast("int")
        pred_cols = {
            "predicted": F.get(F.lit(self.classes), best_idx),
            "confidence": F.get("probabilities", best_idx),
        }
        return (
            scored_df.withColumn("_top", F.array_max("probabilities"))
            .withColumns(pred_cols)
            .drop("_top")
        )

    def class_probabilities(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return one row per input row and class: ``keep_cols``, ``label``, ``probability`` and ``is_predicted``."""
        label_probs = F.explode(
            F.map_from_arrays(F.lit(self.classes), "probabilities")
        ).alias("label", "probability")
        exploded_df = self.predict(df, keep_cols).select(
            *keep_cols, "predicted", label_probs
        )
        return exploded_df.withColumn(
            "is_predicted", F.col("label") == F.col("predicted")
        ).drop("predicted")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. The metadata file is written last, so its presence marks a complete save."""
        self.scorer.save(spark, f"{path}/scorer")
        metadata = {
            "name": self.name,
            "classes": self.classes,
            "preprocessor": self.preprocessor.to_document(),
        }
        metadata["calibration"] = self.calibration and vars(self.calibration)
        write_document(spark, f"{path}/classifier.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        metadata = read_document(spark, f"{path}/classifier.json", "classifier")
        name = metadata["name"]
        preprocessor = Preprocessor.from_document(metadata["preprocessor"])
        calibration = metadata.get("calibration") and Calibration(
            **metadata["calibration"]
        )
        return cls(
            name,
            preprocessor,
            metadata["classes"],
            SCORERS[name].load(spark, f"{path}/scorer"),
            calibration,
        )
