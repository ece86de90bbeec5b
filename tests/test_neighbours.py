from collections import defaultdict

import numpy as np
import pytest

from tabwright.operators.neighbours import NeighbourIndex
from tabwright.operators.pivots import Pivots
from tabwright.queries import classification
from tests.brute_force import pairwise_distances, make_point_set
from tests.comparison import connect_duckdb


def search(spark, points: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Return the nearest neighbour ids, with one row per query ordered by rank."""
    neighbours_df = NeighbourIndex.build(make_point_set(spark, points), k).search(
        make_point_set(spark, queries).frame, ["id"]
    )
    return np.array(
        [row.neighbour.id for row in sorted(neighbours_df.collect())]
    ).reshape(len(queries), -1)


def test_exact_search_matches_brute_force_with_ties_duplicates_and_outliers(
    spark, any_size
):
    rng = np.random.default_rng(0)
    duplicates = np.full((400, 3), 0.3)
    outliers = np.array([[1e4, 0, 0], [-50, 50, 0]])
    near_duplicates = duplicates + rng.normal(0, 1e-4, duplicates.shape)
    points = rng.permutation(
        np.vstack(
            [rng.integers(8, size=(500, 3)) / 10, duplicates, near_duplicates, outliers]
        )
    )
    queries = np.vstack(
        [
            rng.integers(16, size=(200, 3)) / 20,
            duplicates[:250],
            near_duplicates[:50],
            outliers + 1,
        ]
    )
    expected = (
        pairwise_distances(queries, points)
        .round(9)
        .argsort(axis=1, kind="stable")[:, :5]
    )
    assert np.array_equal(search(spark, points, queries, k=5), expected)


def test_search_returns_all_points_when_k_exceeds_index_size(spark):
    assert search(
        spark, np.array([[3.0], [1.0], [2.0]]), np.array([[0.0]]), k=15
    ).tolist() == [[1, 2, 0]]


def test_search_over_identical_vectors_returns_lowest_ids(spark, as_if_huge):
    assert search(spark, np.ones((300, 2)), np.zeros((1, 2)), k=3).tolist() == [
        [0, 1, 2]
    ]


def test_pivot_regions_prune_most_cells_without_missing_points_in_radius(spark):
    points = np.random.default_rng(0).random((4_000, 2))
    pivots = Pivots.fit(make_point_set(spark, points), n_cells=100, min_rows=5, seed=0)
    probes = set(zip(*pivots.cells_within(points[:300], np.full(300, 0.05))))
    query_idx, neighbour_idx = np.nonzero(
        pairwise_distances(points[:300], points) <= 0.05
    )
    assert (
        len(pivots.regions) == 10
        and set(zip(query_idx, pivots.cell_of(points)[neighbour_idx])) <= probes
    )
    assert len(probes) < 300 * 10


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_approximate_search_has_high_recall_and_finds_exact_matches(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    with connect_duckdb(data_dir) as conn:
        bounds_sql = "SELECT request_id, [min(distance), max(distance)] FROM neighbours GROUP BY request_id"
        exact_bounds = dict(
            conn.sql(f"WITH {classification.NEAREST_WINES_SQL} {bounds_sql}").fetchall()
        )
    by_request = defaultdict(list)
    for row in sorted(classification.knn_neighbours_approx(spark, data_dir).collect()):
        by_request[row.request_id].append(row)

    assert by_request.keys() == exact_bounds.keys()
    recall_hits = []
    for request_id, neighbours in by_request.items():
        (min_distance, max_distance), distances = exact_bounds[request_id], [
            row.distance for row in neighbours
        ]
        assert [row.neighbour_no for row in neighbours] == list(range(1, 16))
        assert len({(row.tipo, row.sample_id) for row in neighbours}) == 15
        assert distances == pytest.approx(sorted(distances)) and (
            distances[0] == 0
        ) == (min_distance == 0)
        recall_hits += [distance <= max_distance + 1e-9 for distance in distances]
    assert np.mean(recall_hits) >= 0.9
