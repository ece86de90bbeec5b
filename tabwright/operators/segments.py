"""Nearest-centre cluster assignment and cluster profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import to_double_literal, with_column_once
from tabwright.operators.features import Preprocessor
from tabwright.operators.selection import best_key
from tabwright.runtime import collect_bounded, create_small_df

MAX_CLUSTERS = 10_000

HIGHER_RISK = "higher risk"
LOWER_RISK = "lower risk"
NO_PROFILE = "no_profile"


@dataclass(frozen=True)
class Segmentation:
    """A fitted preprocessor and cluster centres in the scaled feature space, ordered by cluster number.

    Distances are Euclidean. The centres are embedded in the query plan as literals, so scoring is a
    projection that also works on streaming DataFrames.
    """

    preprocessor: Preprocessor
    centres: Mapping[int, Sequence[float]]

    @classmethod
    def from_matrix(
        cls, preprocessor: Preprocessor, centres: np.ndarray
    ) -> Segmentation:
        return cls(preprocessor, dict(enumerate(centres.tolist())))

    @property
    def matrix(self) -> np.ndarray:
        return np.array(list(self.centres.values()))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the centres as a DataFrame with ``cluster_no`` and ``features`` columns."""
        return create_small_df(
            spark, self.centres.items(), "cluster_no int, features array<double>"
        )

    def moved_to(self, centres: np.ndarray) -> Segmentation:
        """Return a copy with new centres and the same cluster numbers."""
        return Segmentation(
            self.preprocessor, dict(zip(self.centres, centres.tolist(), strict=True))
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Drop rows that cannot be assigned to a cluster, then apply ``attach``."""
        return self.attach(
            df.filter(self.preprocessor.spec.is_usable() & F.lit(bool(self.centres)))
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``features``, the ``distances`` to all centres, and the cluster assignment columns.

        ``cluster_no`` is the nearest centre, with ties broken by lowest cluster number. ``nearest`` and ``second``
        are the two smallest distances. ``ratio`` is ``second / nearest``, or null when ``nearest`` is zero.
        All added columns are null for rows with incomplete features.
        """
        # Avoiding null checks keeps the generated code for the sums small enough for the JVM to compile.
        coords = {
            f"_x{i}": F.coalesce(value, F.lit(0.0))
            for i, value in enumerate(self.preprocessor.coordinates())
        }
        features_df = df.withColumns({"features": self.preprocessor.vector(), **coords})
        distances = F.expr(
            f"CAST(array({', '.join(map(_distance_sql, self.centres.values()))}) AS ARRAY<DOUBLE>)"
        )
        distances_df = with_column_once(
            features_df,
            "distances",
            F.when(self.preprocessor.spec.is_usable(), distances),
        ).drop(*coords)
        nearest = F.array_min("distances")
        second = F.get(F.sort_array("distances"), 1)
        nearest_index = (F.array_position("distances", nearest) - 1).cast("int")
        return distances_df.withColumns(
            {
                "cluster_no": F.get(
                    F.lit(list(self.centres)).cast("array<int>"), nearest_index
                ),
                "nearest": nearest,
                "second": second,
                "ratio": F.try_divide(second, nearest),
            }
        )

    def distances(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return the IDs, ``cluster_no``, ``distance`` and ``is_nearest`` for each complete row and centre."""
        assigned_df = self.assign(df).withColumnRenamed("cluster_no", "joined")
        distance_by_cluster = F.map_from_arrays(
            F.lit(list(self.centres)).cast("array<int>"), "distances"
        )
        exploded_df = assigned_df.select(
            *id_cols,
            "joined",
            F.explode(distance_by_cluster).alias("cluster_no", "distance"),
        )
        return exploded_df.withColumn(
            "is_nearest", F.col("cluster_no") == F.col("joined")
        ).drop("joined")

    def to_document(self) -> dict:
        centres = [
            {"cluster_no": cluster_no, "centre": list(centre)}
            for cluster_no, centre in self.centres.items()
        ]
        return {"preprocessor": self.preprocessor.to_document(), "centres": centres}

    @classmethod
    def from_document(cls, document: dict) -> Segmentation:
        centres = {
            entry["cluster_no"]: entry["centre"] for entry in document["centres"]
        }
        return cls(Preprocessor.from_document(document["preprocessor"]), centres)


def _distance_sql(centre: Sequence[float]) -> str:
    """Build the Euclidean distance SQL. The sum is unrolled because array lambdas disable whole-stage codegen."""
    return f"sqrt({' + '.join(f'pow(_x{i} - {to_double_literal(value)}, 2)' for i, value in enumerate(centre))})"


def prototype_segmentations(
    preprocessor: Preprocessor, prototypes_df: DataFrame
) -> dict[int, Segmentation]:
    """Build a segmentation for each ``k`` from its complete prototypes (raw feature rows with a ``cluster_no``)."""
    complete_df = prototypes_df.filter(preprocessor.spec.is_usable()).select(
        "k", "cluster_no", preprocessor.vector()
    )
    centres_by_k: dict[int, dict[int, list[float]]] = {}
    for k, cluster_no, centre in sorted(
        collect_bounded(complete_df, MAX_CLUSTERS, "prototypes")
    ):
        centres_by_k.setdefault(k, {})[cluster_no] = centre
    return {
        k: Segmentation(preprocessor, centres) for k, centres in centres_by_k.items()
    }


def describe_clusters(
    assigned_df: DataFrame, feature_cols: Sequence[str], outcome_col: str
) -> DataFrame:
    """Aggregate ``n_members``, unscaled ``mean_<feature>`` and ``outcome_rate`` over ``n_known`` outcomes by cluster."""
    return assigned_df.groupBy("cluster_no").agg(
        F.count("*").alias("n_members"),
        *(F.avg(name).alias(f"mean_{name}") for name in feature_cols),
        F.count(outcome_col).alias("n_known"),
        F.avg(outcome_col).alias("outcome_rate"),
    )


def materialize_profile(profile_df: DataFrame) -> DataFrame:
    """Collect a cluster profile with a size check and rebuild it as a local DataFrame for broadcasting."""
    return create_small_df(
        profile_df.sparkSession,
        collect_bounded(profile_df, MAX_CLUSTERS, "clusters"),
        profile_df.schema.toDDL(),
    )


def with_risk_label(profile_df: DataFrame, rate_col: str) -> DataFrame:
    """Label the highest-rate cluster as higher risk. Null rates rank last; ties go to the lowest cluster number."""
    profile_df = materialize_profile(profile_df)
    riskiest = best_key(dict(profile_df.select("cluster_no", rate_col).collect()))
    return profile_df.withColumn(
        "risk_label",
        F.when(F.col("cluster_no") == riskiest, HIGHER_RISK).otherwise(LOWER_RISK),
    )


def with_profile(
    assigned_df: DataFrame, profile_df: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Left join each row to its cluster's profile.

    If a cluster has no profile, set ``profile_error`` to 'no_profile', or fail the job in strict mode.
    """
    joined_df = assigned_df.join(
        F.broadcast(materialize_profile(profile_df).withColumn("_found", F.lit(True))),
        "cluster_no",
        "left",
    )
    is_unmatched = F.col("cluster_no").isNotNull() & F.col("_found").isNull()
    if strict:
        error_expr = F.raise_error(
            F.format_string("The profile lacks cluster %d.", "cluster_no")
        )
        joined_df = joined_df.filter(F.when(is_unmatched, error_expr).otherwise(True))
    return joined_df.withColumn("profile_error", F.when(is_unmatched, NO_PROFILE)).drop(
        "_found"
    )
