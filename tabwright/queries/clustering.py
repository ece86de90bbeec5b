"""Patient clustering queries: fitting, assignment, profiling, evaluation and PCA projection.

Unless a query fits its own centroids, it uses the default prototypes, scaled with the cohort's preprocessor.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.domains import patients
from tabwright.domains.tables import read_table
from tabwright.operators.cluster_scores import (
    ClusterMoments,
    calinski_harabasz_score,
    davies_bouldin_score,
)
from tabwright.operators.kmeans import fit_kmeans, refine_centres
from tabwright.operators.projection import PCAProjection
from tabwright.operators.segments import Segmentation, with_profile, with_risk_label
from tabwright.operators.selection import best_key
from tabwright.operators.silhouette import estimate_silhouettes, exact_silhouette
from tabwright.plans.patient_segmentation import (
    MEAN_COLUMNS,
    REPORTED_PROFILE_COLUMNS,
    SILHOUETTE_TOLERANCE,
    KMeansSweep,
    load_profile,
    save_profile,
)
from tabwright.plans.scoring import REQUEST_ID, deduplicate_requests
from tabwright.queries.datasets import (
    cohort_and_model,
    patient_cohort,
    prototype_models,
    valid_patient_requests,
)
from tabwright.queries.datasets_sql import ASSIGNED_REQUESTS_SQL, COHORT_SQL, each
from tabwright.runtime import scratch_path, create_small_df
from tabwright.sources.outputs import publish


def assign_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid patient request to its nearest centroid without refitting the model."""
    return assignment_margin(spark, data_dir).select(REQUEST_ID, "cluster_no")


ASSIGN_CLUSTER_SQL = (
    f"WITH {ASSIGNED_REQUESTS_SQL} SELECT request_id, cluster_no FROM assigned_requests"
)


def assignment_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid patient request's cluster, its two smallest centroid distances and their ratio."""
    _, model = cohort_and_model(spark, data_dir)
    assigned_df = model.assign(valid_patient_requests(spark, data_dir))
    return deduplicate_requests(
        assigned_df.select(REQUEST_ID, "cluster_no", "nearest", "second", "ratio")
    )


ASSIGNMENT_MARGIN_SQL = f"WITH {ASSIGNED_REQUESTS_SQL} SELECT * EXCLUDE (person_id, sent_at) FROM assigned_requests"


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each valid patient request to every centroid."""
    _, model = cohort_and_model(spark, data_dir)
    return model.distances(
        deduplicate_requests(valid_patient_requests(spark, data_dir)), [REQUEST_ID]
    )


CENTROID_DISTANCES_SQL = f"""
WITH {ASSIGNED_REQUESTS_SQL} SELECT request_id, cluster_no, distance, place = 1 AS is_nearest FROM request_distances"""


def attach_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unscaled patient row with its cluster number, which is null for incomplete rows."""
    _, model = cohort_and_model(spark, data_dir)
    patients_df = read_table(spark, data_dir, "patients")
    return model.attach(patients_df).select(*patients_df.columns, "cluster_no")


ATTACH_CLUSTER_SQL = f"""
WITH {COHORT_SQL} SELECT patients.*, cluster_no FROM patients LEFT JOIN members USING (patient_id)"""


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cluster's size, unscaled feature means and death rate to CSV and read them back."""
    cohort, model = cohort_and_model(spark, data_dir)
    with publish(spark, scratch_path(spark, "profile")) as version_dir:
        save_profile(cohort.profile(model), version_dir)
    return load_profile(spark, version_dir)


CLUSTER_PROFILE_SQL = f"WITH {COHORT_SQL} FROM profile"


def cluster_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size and death percentage, labelling the highest percentage as higher risk."""
    cohort, model = cohort_and_model(spark, data_dir)
    rates_df = cohort.profile(model).selectExpr(
        "cluster_no", "n_patients", "n_known", "100 * death_rate AS death_pct"
    )
    return with_risk_label(rates_df, "death_pct")


CLUSTER_RISK_LABEL_SQL = f"""
WITH {COHORT_SQL}
SELECT cluster_no, count(*) AS n_patients, count(death_event) AS n_known, 100 * avg(death_event) AS death_pct,
       if(row_number() OVER (ORDER BY avg(death_event) DESC NULLS LAST, cluster_no) = 1, 'higher risk', 'lower risk')
           AS risk_label
FROM members GROUP BY cluster_no"""


def lookup_cluster_profile(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Join each valid patient request to its cluster's profile. In strict mode, raise if that cluster is empty."""
    cohort, model = cohort_and_model(spark, data_dir)
    assigned_df = deduplicate_requests(
        model.assign(valid_patient_requests(spark, data_dir)).select(
            REQUEST_ID, "cluster_no"
        )
    )
    enriched_df = with_profile(assigned_df, cohort.profile(model), strict=strict)
    return enriched_df.select(
        REQUEST_ID,
        "cluster_no",
        *REPORTED_PROFILE_COLUMNS,
        F.col("profile_error").alias("error_rule"),
    )


LOOKUP_CLUSTER_PROFILE_SQL = f"""
WITH {ASSIGNED_REQUESTS_SQL}
SELECT request_id, cluster_no, {each("@", REPORTED_PROFILE_COLUMNS)}, if(n_patients IS NULL, 'no_profile', NULL) AS error_rule
FROM assigned_requests LEFT JOIN profile USING (cluster_no)"""


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the cohort onto the first two principal components. Clusters are assigned in the full feature space."""
    cohort, model = cohort_and_model(spark, data_dir)
    projection = PCAProjection.fit(cohort.points, cohort.preprocessor.width)
    return model.assign(cohort.rows).select(
        patients.ID, "cluster_no", *projection.coordinates()
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual and cumulative percentage of variance explained by the first two principal components."""
    cohort = patient_cohort(spark, data_dir)
    variance_pct = PCAProjection.fit(
        cohort.points, cohort.preprocessor.width
    ).variance_pct
    rows = zip(
        (1, 2),
        variance_pct,
        variance_pct if None in variance_pct else accumulate(variance_pct),
    )
    return create_small_df(
        spark, rows, "component int, variance_pct double, cumulative_pct double"
    )


def pca_project_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the centroids onto the same two principal components as the patients."""
    cohort, model = cohort_and_model(spark, data_dir)
    projection = PCAProjection.fit(cohort.points, cohort.preprocessor.width)
    return model.table(spark).select("cluster_no", *projection.coordinates())


def kmeans_fit(spark: SparkSession, data_dir: str, *, k: int = 4) -> DataFrame:
    """Return each cohort patient's cluster and centroid distance from the best of ten seeded k-means fits."""
    cohort = patient_cohort(spark, data_dir)
    with cohort.points.packed() as points:
        fit = fit_kmeans(points, [k])[k]
    assigned_df = Segmentation.from_matrix(cohort.preprocessor, fit.centres).assign(
        cohort.rows
    )
    within_ss = F.lit(fit.within_ss).alias("within_ss")
    return assigned_df.select(
        patients.ID, "cluster_no", F.col("nearest").alias("distance"), within_ss
    )


def kmeans_from_prototypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise k-means from the prototypes, run it to convergence and profile the resulting clusters."""
    cohort, model = cohort_and_model(spark, data_dir)
    if model.centres:
        with cohort.points.packed() as points:
            model = model.moved_to(refine_centres(points, [model.matrix])[0].centres)
    moments = ClusterMoments.of(model.assign(cohort.rows), cohort.preprocessor.width)
    within_ss_df = create_small_df(
        spark, zip(moments.numbers, moments.squares), "cluster_no int, within_ss double"
    )
    return (
        cohort.profile(model)
        .join(within_ss_df, "cluster_no")
        .select("cluster_no", "n_patients", "within_ss", *MEAN_COLUMNS)
    )


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids and silhouette score of the best k-means fit for each k from 2 to 8, flagging the best k."""
    sweep = KMeansSweep.run(patient_cohort(spark, data_dir))
    rows = [
        (
            k,
            cluster_no,
            centroid,
            size,
            fit.within_ss,
            sweep.silhouettes[k],
            k == sweep.best_k,
        )
        for k, fit in sweep.fits.items()
        for cluster_no, (centroid, size) in enumerate(
            zip(fit.centres.tolist(), fit.sizes.tolist())
        )
    ]
    cluster_schema = "k int, cluster_no int, centre array<double>, n_patients bigint"
    return create_small_df(
        spark,
        rows,
        f"{cluster_schema}, within_ss double, silhouette double, is_best boolean",
    )


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of each prototype set and flag the highest."""
    cohort = patient_cohort(spark, data_dir)
    models = prototype_models(spark, data_dir, cohort)
    centroid_sets = [model.matrix for model in models.values()]
    estimates = dict(
        zip(
            models,
            estimate_silhouettes(cohort.points, centroid_sets, SILHOUETTE_TOLERANCE),
        )
    )
    selected_k = best_key({k: estimate.value for k, estimate in estimates.items()})
    rows = [
        (k, estimate.n_clusters, estimate.value, k == selected_k)
        for k, estimate in estimates.items()
    ]
    return create_small_df(
        spark, rows, "k int, n_clusters int, silhouette double, is_best boolean"
    )


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score, per cluster and overall."""
    cohort, model = cohort_and_model(spark, data_dir)
    score = exact_silhouette(model.assign(cohort.rows))
    rows = [
        (cluster_no, size, score.by_cluster.get(cluster_no), score.overall)
        for cluster_no, size in score.sizes.items()
    ]
    return create_small_df(
        spark,
        rows,
        "cluster_no int, n_patients bigint, cluster_silhouette double, silhouette double",
    )


SILHOUETTE_SQL = f"""
WITH {COHORT_SQL},
sums AS (
    SELECT a.patient_id, a.cluster_no, b.cluster_no AS other, count(*) AS n,
           sum(list_distance(a.point, b.point)) AS total
    FROM members a, members b GROUP BY ALL
),
means AS (
    SELECT cluster_no, min(total / nullif(n - 1, 0)) FILTER (other = cluster_no) AS a,
           min(total / n) FILTER (other <> cluster_no) AS b,
           if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS score
    FROM sums GROUP BY patient_id, cluster_no
)
SELECT cluster_no, count(*) AS n_patients, avg(score) AS cluster_silhouette,
       (SELECT avg(score) FROM means) AS silhouette
FROM means GROUP BY cluster_no"""


def silhouette_estimate(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Estimate the overall silhouette score to within ``tolerance``. Runtime is linear in the cohort size."""
    cohort, model = cohort_and_model(spark, data_dir)
    [estimate] = estimate_silhouettes(cohort.points, [model.matrix], tolerance)
    row = (cohort.preprocessor.n_rows, estimate.n_clusters, estimate.value)
    return create_small_df(
        spark, [row], "n_patients bigint, n_clusters int, silhouette double"
    )


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin index of the clustering (lower is better)."""
    cohort, model = cohort_and_model(spark, data_dir)
    assigned_df = model.assign(cohort.rows)
    moments = ClusterMoments.of(assigned_df, cohort.preprocessor.width)
    row = (
        cohort.preprocessor.n_rows,
        moments.n_clusters,
        davies_bouldin_score(assigned_df, moments),
    )
    return create_small_df(
        spark, [row], "n_patients bigint, n_clusters int, davies_bouldin double"
    )


_MEAN_POINT_SQL = (
    f"[{each('avg(point[@])', range(1, len(patients.FEATURES.names) + 1))}]"
)

_DISPERSION_SQL = f"""{COHORT_SQL},
means AS (SELECT cluster_no, {_MEAN_POINT_SQL} AS mean FROM members GROUP BY cluster_no),
spreads AS (
    SELECT cluster_no, mean, count(*) AS n, avg(list_distance(point, mean)) AS spread,
           sum(list_distance(point, mean) ** 2) AS squares
    FROM members JOIN means USING (cluster_no) GROUP BY ALL
)"""

DAVIES_BOULDIN_SQL = f"""
WITH {_DISPERSION_SQL},
worst AS (
    SELECT max(coalesce((a.spread + b.spread) / nullif(list_distance(a.mean, b.mean), 0), 0)) AS overlap
    FROM spreads a JOIN spreads b ON a.cluster_no <> b.cluster_no GROUP BY a.cluster_no
)
SELECT (SELECT count(*) FROM cohort) AS n_patients, (SELECT count(*)::INT FROM spreads) AS n_clusters,
       avg(overlap) AS davies_bouldin
FROM worst"""


def calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Calinski-Harabasz index (higher is better) and the within- and between-cluster sums of squares."""
    cohort, model = cohort_and_model(spark, data_dir)
    moments = ClusterMoments.of(model.assign(cohort.rows), cohort.preprocessor.width)
    sums_of_squares = (moments.within_ss, moments.between_ss)
    row = (
        cohort.preprocessor.n_rows,
        moments.n_clusters,
        *sums_of_squares,
        calinski_harabasz_score(moments),
    )
    schema = "n_patients bigint, n_clusters int, within_ss double, between_ss double, calinski_harabasz double"
    return create_small_df(spark, [row], schema)


CALINSKI_HARABASZ_SQL = f"""
WITH {_DISPERSION_SQL},
sums AS (
    SELECT (SELECT count(*) FROM cohort) AS n_patients, count(*)::INT AS n_clusters,
           coalesce(sum(squares), 0) AS within_ss, coalesce(sum(n * list_distance(mean, overall) ** 2), 0) AS between_ss
    FROM spreads, (SELECT {_MEAN_POINT_SQL} AS overall FROM members)
)
SELECT *, CASE WHEN n_clusters < 2 THEN NULL WHEN within_ss = 0 THEN 1
               ELSE (between_ss / (n_clusters - 1)) / (within_ss / (n_patients - n_clusters)) END AS calinski_harabasz
FROM sums"""
