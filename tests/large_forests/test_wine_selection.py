from dataclasses import replace

from tabwright.domains.tables import table_path
from tabwright.plans import wine_grading


def test_model_selection_picks_forest_using_shared_split(
    spark, medium_tables, tmp_path
):
    red_path, white_path = (
        table_path(medium_tables, name) for name in ("red_wines", "white_wines")
    )
    candidates = [
        replace(wine_grading.BALANCED_FOREST, n_trees=40),
        replace(wine_grading.BOOSTING, n_stages=1),
    ]
    report_rows = wine_grading.train(
        spark, red_path, white_path, str(tmp_path), candidates
    ).collect()
    assert len({(row.n_train, row.n_test) for row in report_rows}) == 1
    assert {
        row.model
        for row in report_rows
        if row.is_winner and row.accuracy >= row.baseline + 0.15
    } == {"random_forest"}
