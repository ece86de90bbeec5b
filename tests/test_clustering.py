import numpy as np
import pytest
from pyspark.errors import PySparkException
from tabwright.operators.cluster_scores import (
    ClusterMoments,
    calinski_harabasz_score,
    davies_bouldin_score,
)
from tabwright.operators.features import Preprocessor
from tabwright.operators.projection import PCAProjection
from tabwright.operators.segments import Segmentation, with_risk_label
from tabwright.operators.spec import BINARY, FeatureSpec
from tabwright.queries import clustering
from tabwright.queries.datasets import patient_cohort, prototype_models
from tabwright.runtime import create_small_df
from tests import brute_force, made_up
from tests.brute_force import (
    assign_to_nearest_centre,
    load_scaled_cohort_and_centres,
    make_point_set,
)


def make_1d_clusters(spark, clusters: list[list[float]]):
    rows = [
        (cluster_no, [x])
        for cluster_no, members in enumerate(clusters)
        for x in members
    ]
    return create_small_df(spark, rows, "cluster_no int, features array<double>")


def test_ties_pick_lowest_cluster_and_ratio_is_null_at_centre(spark):
    model = Segmentation(
        Preprocessor(FeatureSpec({"x": BINARY}), 1, {}, {}, {}), {3: [0.0], 7: [4.0]}
    )
    assigned_df = model.attach(
        create_small_df(spark, [(2.0,), (4.0,), (None,)], "x double")
    )
    rows = assigned_df.select("cluster_no", "nearest", "second", "ratio").collect()
    assert rows == [(3, 2.0, 2.0, 1.0), (7, 0.0, 4.0, None), (None, None, None, None)]


def test_exactly_one_cluster_is_higher_risk(spark):
    profile_df = create_small_df(
        spark, [(0, None), (1, 0.5), (2, 0.5)], "cluster_no int, rate double"
    )
    labels = [row.risk_label for row in with_risk_label(profile_df, "rate").collect()]
    assert labels == ["lower risk", "higher risk", "lower risk"]


def test_strict_lookup_reports_cluster_missing_from_profile(spark, odd_tables):
    with pytest.raises(PySparkException, match="The profile lacks cluster 1"):
        clustering.lookup_cluster_profile(spark, odd_tables, strict=True).collect()


@pytest.mark.parametrize(
    "clusters, davies_bouldin, calinski_harabasz",
    [
        ([[0, 2], [10, 12]], 0.2, 50),
        ([[0.1] * 9, [0.7] * 3], 0, 1),
        ([[0, 2], [1, 1]], 0, 0),
        ([[0, 2]], None, None),
    ],
)
def test_cluster_scores_match_hand_computed_values(
    spark, clusters, davies_bouldin, calinski_harabasz
):
    assigned_df = make_1d_clusters(spark, clusters)
    moments = ClusterMoments.of(assigned_df, width=1)
    assert davies_bouldin_score(assigned_df, moments) == pytest.approx(davies_bouldin)
    assert calinski_harabasz_score(moments) == pytest.approx(calinski_harabasz)


def test_silhouette_estimate_is_close_to_exact_score(spark, medium_tables):
    exact = clustering.silhouette(spark, medium_tables).collect()
    [estimate] = clustering.silhouette_estimate(spark, medium_tables).collect()
    assert estimate == (
        sum(row.n_patients for row in exact),
        len(exact),
        pytest.approx(exact[0].silhouette, abs=0.01),
    )


def test_best_k_scores_every_set_of_prototypes(spark, odd_tables):
    points, _ = load_scaled_cohort_and_centres(odd_tables)
    models = prototype_models(spark, odd_tables, patient_cohort(spark, odd_tables))
    rows = clustering.best_k(spark, odd_tables).collect()
    assert {row.k: row.n_clusters for row in rows} == {2: 2, 3: 2, 4: 3, 5: 1}
    assert [row.k for row in rows if row.is_best] == [4]
    expected = [
        brute_force.silhouettes(
            points, assign_to_nearest_centre(points, models[k].matrix)
        ).mean()
        for k in (2, 3, 4)
    ]
    assert [row.silhouette for row in rows] == pytest.approx(
        [*expected, None], abs=1e-6
    )


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_kmeans_from_prototypes_matches_reference_lloyd(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clusters, within_ss = brute_force.run_lloyd_kmeans(
        *load_scaled_cohort_and_centres(data_dir)
    )
    rows = clustering.kmeans_from_prototypes(spark, data_dir).collect()
    assert {row.cluster_no: row.n_patients for row in rows} == dict(
        zip(*np.unique(clusters, return_counts=True))
    )
    assert sum(row.within_ss for row in rows) == pytest.approx(within_ss)


def test_kmeans_cost_is_close_to_reference_fit(spark, medium_tables):
    points, _ = load_scaled_cohort_and_centres(medium_tables)
    rows = sorted(clustering.kmeans_fit(spark, medium_tables).collect())
    clusters = np.array([row.cluster_no for row in rows])
    means = np.array(
        [points[clusters == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    assert (assign_to_nearest_centre(points, means) == clusters).mean() >= 0.99
    assert rows[0].within_ss == pytest.approx(sum(row.distance**2 for row in rows))
    assert rows[0].within_ss <= 1.02 * brute_force.best_within_ss(points, 4)


def test_sweep_reports_correct_sizes_costs_and_silhouettes(spark, small_tables):
    points, _ = load_scaled_cohort_and_centres(small_tables)
    rows = sorted(clustering.silhouette_sweep(spark, small_tables).collect())
    for k in range(2, 9):
        fit_rows = [row for row in rows if row.k == k]
        centres = np.array([row.centre for row in fit_rows])
        clusters = assign_to_nearest_centre(points, centres)
        assert [row.n_patients for row in fit_rows] == np.bincount(clusters).tolist()
        assert fit_rows[0].within_ss == pytest.approx(
            ((points - centres[clusters]) ** 2).sum()
        )
        assert fit_rows[0].within_ss <= 1.05 * brute_force.best_within_ss(points, k)
        assert fit_rows[0].silhouette == pytest.approx(
            brute_force.silhouettes(points, clusters).mean(), abs=0.02
        )
    assert {row.k for row in rows if row.is_best} == {
        max(rows, key=lambda row: row.silhouette).k
    }


def test_pca_projection_matches_numpy_svd(spark, odd_tables):
    points, centres = load_scaled_cohort_and_centres(odd_tables)
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes[:2]])
    variance_pct = 100 * singular_values[:2] ** 2 / (singular_values**2).sum()

    projected = np.array(
        [row[1:] for row in sorted(clustering.pca_project(spark, odd_tables).collect())]
    )
    assert np.allclose(
        projected,
        np.column_stack(
            [
                assign_to_nearest_centre(points, centres),
                (points - points.mean(axis=0)) @ axes.T,
            ]
        ),
    )
    projected = np.array(
        sorted(clustering.pca_project_centroids(spark, odd_tables).collect())
    )
    assert np.allclose(projected[:, 1:], (centres - points.mean(axis=0)) @ axes.T)
    explained = clustering.pca_explained_variance(spark, odd_tables).collect()
    assert np.allclose(
        explained,
        [
            [1, variance_pct[0], variance_pct[0]],
            [2, variance_pct[1], variance_pct.sum()],
        ],
    )


def test_explained_variance_is_null_for_constant_input(spark):
    assert PCAProjection.fit(
        make_point_set(spark, np.full((7, 3), 0.1)), width=3
    ).variance_pct == [None, None]


def test_empty_cohort_returns_empty_or_null_results(spark, empty_tables):
    assert clustering.kmeans_from_prototypes(spark, empty_tables).isEmpty()
    assert clustering.pca_project(spark, empty_tables).isEmpty()
    assert clustering.pca_explained_variance(spark, empty_tables).collect() == [
        (1, None, None),
        (2, None, None),
    ]
    assert clustering.silhouette_estimate(spark, empty_tables).collect() == [
        (0, 0, None)
    ]


@pytest.mark.parametrize("emptied", ["patients", "patient_prototypes"])
def test_no_rows_are_assigned_without_centres(spark, tmp_path, emptied):
    data_dir = made_up.write_tables(tmp_path, {**made_up.odd_tables(), emptied: []})
    for query in (
        clustering.assign_cluster,
        clustering.cluster_profile,
        clustering.silhouette,
    ):
        assert query(spark, data_dir).isEmpty()
    assert clustering.silhouette_estimate(spark, data_dir).first()[1:] == (0, None)
