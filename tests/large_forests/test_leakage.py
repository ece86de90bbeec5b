from dataclasses import replace

from tabwright.plans.wine_grading import BALANCED_FOREST, measure_leakage
from tabwright.queries.datasets import usable_wines


def test_duplicates_binned_into_same_cell_still_count_as_leakage(spark, medium_tables):
    learner = replace(BALANCED_FOREST, n_trees=40)
    with_duplicates, deduplicated = measure_leakage(
        usable_wines(spark, medium_tables), learner
    ).collect()
    assert with_duplicates.overlap_share > 0.15 and deduplicated.overlap_share < 0.05
    assert all(
        row.accuracy >= row.baseline + 0.1 for row in (with_duplicates, deduplicated)
    )
