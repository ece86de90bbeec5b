"""Cluster patients by clinical features, profile each cluster's death rate, and score new patients."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabwright.domains import patients
from tabwright.operators.cluster_scores import (
    ClusterMoments,
    calinski_harabasz_score,
    davies_bouldin_score,
)
from tabwright.operators.features import Preprocessor
from tabwright.operators.kmeans import N_STARTS, Clustering, fit_kmeans
from tabwright.operators.points import PointSet
from tabwright.operators.profiling import input_summary
from tabwright.operators.projection import PCAProjection
from tabwright.operators.segments import (
    Segmentation,
    describe_clusters,
    materialize_profile,
    with_profile,
    with_risk_label,
)
from tabwright.operators.selection import best_key
from tabwright.operators.silhouette import estimate_silhouettes
from tabwright.operators.spec import FeatureSpec, require_columns
from tabwright.operators.validation import with_first_error
from tabwright.plans.scoring import REQUEST_ID, SCORED, ScoringResult, score_table
from tabwright.runtime import SEED, run_concurrently, create_small_df
from tabwright.sources.csv_files import export_csv, read_exported_csv
from tabwright.sources.documents import (
    load_feature_list,
    read_document,
    require_existing_path,
    save_feature_list,
    write_document,
)
from tabwright.sources.inputs import read_input
from tabwright.sources.outputs import get_latest_version_path, publish

log = logging.getLogger(__name__)

CANDIDATE_KS = range(2, 9)
SILHOUETTE_TOLERANCE = 0.02

MEAN_COLUMNS = [f"mean_{name}" for name in patients.FEATURES.names]
MEANS_SCHEMA = ", ".join(f"{name} double" for name in MEAN_COLUMNS)
PROFILE_SCHEMA = f"cluster_no int, n_patients bigint, {MEANS_SCHEMA}, death_rate double"
SUMMARY_SCHEMA = (
    f"cluster_no int, k int, n_patients bigint, death_rate double, risk_label string, {MEANS_SCHEMA}, "
    "silhouette double, davies_bouldin double, calinski_harabasz double"
)

# Cluster profile columns included in the scoring output.
REPORTED_PROFILE_COLUMNS = [
    "n_patients",
    "death_rate",
    "mean_age",
    "mean_ejection_fraction",
    "mean_serum_creatinine",
    "mean_time_days",
]


@dataclass(frozen=True)
class Cohort:
    """Patients whose features are all finite, and the preprocessor fitted on them."""

    rows: DataFrame
    preprocessor: Preprocessor

    @classmethod
    def of(cls, records_df: DataFrame) -> Cohort:
        complete_df = records_df.filter(patients.FEATURES.is_usable())
        return cls(complete_df, Preprocessor.fit(complete_df, patients.FEATURES))

    @property
    def points(self) -> PointSet:
        vectors_df = self.rows.select(patients.ID, self.preprocessor.vector())
        return PointSet(vectors_df, [patients.ID], self.preprocessor.n_rows)

    def profile(self, model: Segmentation) -> DataFrame:
        """Return each cluster's ``n_patients``, unscaled feature means, and ``death_rate`` over ``n_known`` outcomes."""
        profile_df = describe_clusters(
            model.assign(self.rows), patients.FEATURES.names, patients.OUTCOME
        )
        return profile_df.withColumnsRenamed(
            {"n_members": "n_patients", "outcome_rate": "death_rate"}
        )


@dataclass(frozen=True)
class KMeansSweep:
    """The best k-means fit and its silhouette score for each candidate k."""

    fits: Mapping[int, Clustering]
    silhouettes: Mapping[int, float | None]

    @classmethod
    def run(
        cls,
        cohort: Cohort,
        k_values: Sequence[int] = CANDIDATE_KS,
        n_starts: int = N_STARTS,
        seed: int = SEED,
    ) -> KMeansSweep:
        with cohort.points.packed() as points:
            fits = fit_kmeans(points, k_values, n_starts, seed)
            scores = estimate_silhouettes(
                points,
                [fit.centres for fit in fits.values()],
                SILHOUETTE_TOLERANCE,
                seed,
            )
        return cls(fits, {k: score.value for k, score in zip(fits, scores)})

    @property
    def best_k(self) -> int:
        return best_key(self.silhouettes)


def train(
    spark: SparkSession,
    source: str,
    output: str,
    k_values: Sequence[int] = CANDIDATE_KS,
    n_starts: int = N_STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Select k by silhouette score, publish the model, profile, metrics and PCA projection, and return a row per cluster."""
    records_df = read_input(spark, source, patients.CSV_LAYOUT, patients.ID)
    cohort = Cohort.of(records_df)
    input_stats = {
        **input_summary(records_df, patients.FEATURES.columns),
        "n_complete": cohort.preprocessor.n_rows,
    }
    log.info("Patients: %s", input_stats)

    sweep = KMeansSweep.run(cohort, k_values, n_starts, seed)
    k = sweep.best_k
    model = Segmentation.from_matrix(cohort.preprocessor, sweep.fits[k].centres)
    with publish(spark, output) as folder:
        profile_df, cluster_scores, *_ = run_concurrently(
            spark,
            [
                lambda: with_risk_label(cohort.profile(model), "death_rate"),
                partial(_compute_cluster_scores, cohort, model),
                partial(_write_pca_projection, cohort, model, f"{folder}/map"),
                partial(
                    records_df.filter(~patients.FEATURES.is_usable()).write.parquet,
                    f"{folder}/incomplete",
                ),
            ],
        )
        scores = {"silhouette": sweep.silhouettes[k], **cluster_scores}
        clusters = sorted(profile_df.collect())
        log.info("Chose k=%d: %s", k, scores)
        save_model(spark, folder, model, profile_df)
        metrics = {
            **input_stats,
            "seed": seed,
            "n_starts": n_starts,
            "continuous_features": patients.FEATURES.scaled,
            "binary_features": patients.FEATURES.flags,
            "k": k,
            **scores,
            "silhouette_by_k": sweep.silhouettes,
            "clusters": [
                {
                    n: c[n]
                    for n in ("cluster_no", "n_patients", "death_rate", "risk_label")
                }
                for c in clusters
            ],
        }
        write_document(spark, f"{folder}/metrics.json", metrics)
    summary_rows = [
        (
            c.cluster_no,
            k,
            c.n_patients,
            c.death_rate,
            c.risk_label,
            *(c[name] for name in MEAN_COLUMNS),
            *scores.values(),
        )
        for c in clusters
    ]
    return create_small_df(spark, summary_rows, SUMMARY_SCHEMA)


def _compute_cluster_scores(
    cohort: Cohort, model: Segmentation
) -> dict[str, float | None]:
    assigned_df = model.assign(cohort.rows)
    moments = ClusterMoments.of(assigned_df, cohort.preprocessor.width)
    return {
        "davies_bouldin": davies_bouldin_score(assigned_df, moments),
        "calinski_harabasz": calinski_harabasz_score(moments),
    }


def _write_pca_projection(cohort: Cohort, model: Segmentation, folder: str) -> None:
    """Write patients and centres projected onto two principal components, for a scatter plot of the clusters."""
    spark = cohort.rows.sparkSession
    projection = PCAProjection.fit(cohort.points, cohort.preprocessor.width)
    projected_df = model.assign(cohort.rows).select(
        patients.ID, "cluster_no", *projection.coordinates()
    )
    projected_df.write.parquet(f"{folder}/patients")
    model.table(spark).select("cluster_no", *projection.coordinates()).coalesce(
        1
    ).write.parquet(f"{folder}/centres")
    write_document(
        spark, f"{folder}/variance.json", {"variance_pct": projection.variance_pct}
    )


def save_model(
    spark: SparkSession, folder: str, model: Segmentation, profile_df: DataFrame
) -> None:
    """Write the scoring artifacts: scaling parameters, centres, the ordered feature list and the cluster profile."""
    save_segmentation(spark, folder, model)
    save_feature_list(spark, folder, model.preprocessor.spec)
    save_profile(profile_df, folder)


def save_segmentation(spark: SparkSession, folder: str, model: Segmentation) -> None:
    """Write the scaling parameters, feature roles and centres as one JSON document."""
    write_document(spark, f"{folder}/segmentation.json", model.to_document())


def load_segmentation(spark: SparkSession, folder: str) -> Segmentation:
    """Load the saved segmentation model. No training data is required."""
    return Segmentation.from_document(
        read_document(spark, f"{folder}/segmentation.json", "segmentation model")
    )


def save_profile(profile_df: DataFrame, folder: str) -> None:
    """Write the cluster profile as a single CSV file sorted by ``cluster_no``."""
    coalesced_df = (
        materialize_profile(profile_df)
        .select("cluster_no", "n_patients", *MEAN_COLUMNS, "death_rate")
        .coalesce(1)
    )
    export_csv(coalesced_df.sortWithinPartitions("cluster_no"), f"{folder}/profile")


def load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved cluster profile, keyed by ``cluster_no``."""
    return read_exported_csv(
        spark,
        require_existing_path(spark, f"{folder}/profile", "cluster profile"),
        PROFILE_SCHEMA,
    )


def gate(requests: DataFrame, features: FeatureSpec = patients.FEATURES) -> DataFrame:
    """Validate each request, returning its ID, features in training order, ``accepted`` flag and first error."""
    require_columns(requests, [REQUEST_ID, *features.names])
    return with_first_error(
        requests.select(REQUEST_ID, *features.names),
        patients.build_validation_checks(features),
    )


@dataclass(frozen=True)
class PatientScorer:
    """Scores patients with a saved segmentation. In strict mode, the job fails if a patient's cluster has no profile."""

    model: Segmentation
    features: FeatureSpec
    profile: DataFrame
    strict: bool = True
    ids: Sequence[str] = (REQUEST_ID,)

    @classmethod
    def load(
        cls, spark: SparkSession, model_path: str, *, strict: bool = True
    ) -> PatientScorer:
        folder = get_latest_version_path(spark, model_path, "segmentation model")
        profile_df = materialize_profile(load_profile(spark, folder))
        return cls(
            load_segmentation(spark, folder),
            load_feature_list(spark, folder),
            profile_df,
            strict,
        )

    def gate(self, requests: DataFrame) -> DataFrame:
        return gate(requests, self.features)

    def score(self, accepted_df: DataFrame) -> dict[str, DataFrame]:
        scored_df = with_profile(
            self.model.assign(accepted_df), self.profile, strict=self.strict
        )
        return {
            SCORED: scored_df.select(
                *self.ids,
                "cluster_no",
                "nearest",
                "second",
                "ratio",
                *REPORTED_PROFILE_COLUMNS,
            )
        }


def score(
    spark: SparkSession, model_path: str, requests: str, output: str
) -> ScoringResult:
    """Validate new patients and assign them to clusters using only the saved model, without refitting."""
    scorer = PatientScorer.load(spark, model_path)
    return score_table(
        scorer,
        read_input(spark, requests, patients.REQUEST_CSV_LAYOUT, REQUEST_ID),
        output,
    )


def train_and_score(
    spark: SparkSession, source: str, model_path: str, requests: str, output: str
) -> ScoringResult:
    """Train and save a model, then use it to score the requests. If training fails, nothing is scored."""
    train(spark, source, model_path)
    return score(spark, model_path, requests, output)
