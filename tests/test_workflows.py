"""End-to-end tests for the three workflows. Small models are used where only pipeline integration is under test."""

import json
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tabwright.classifiers.boosting import GradientBoosting
from tabwright.classifiers.forest import RandomForest
from tabwright.classifiers.knn import NearestNeighbours
from tabwright.domains import patients, wines
from tabwright.domains.tables import table_path
from tabwright.errors import InvalidInput, MissingArtifactError
from tabwright.plans import patient_segmentation, purchase_targets, wine_grading
from tabwright.queries import classification, validation, workflows
from tabwright.queries.datasets import cohort_and_model
from tabwright.sources.outputs import get_latest_version_path, publish
from tests import brute_force, made_up
from tests.comparison import assert_same_rows, fetch_sql_rows

SMALL_FOREST = RandomForest(n_trees=10)
SMALL_CANDIDATES = (SMALL_FOREST, GradientBoosting(n_stages=3), NearestNeighbours())


def latest(spark, output_path) -> Path:
    return Path(urlparse(get_latest_version_path(spark, str(output_path))).path)


def export_table_as_csv(
    data_dir: str, table_name: str, layout, output_dir: Path
) -> str:
    """Export a Parquet table as CSV with external header names and no ID columns, and return the file path."""
    table = pd.read_parquet(table_path(data_dir, table_name))[
        list(layout.types)
    ].rename(columns=layout.headers)
    table.to_csv(output_dir / f"{table_name}.csv", sep=layout.separator, index=False)
    return str(output_dir / f"{table_name}.csv")


def test_patient_training_writes_consistent_outputs(spark, odd_tables, tmp_path):
    points, _ = brute_force.load_scaled_cohort_and_centres(odd_tables)
    source_path = export_table_as_csv(
        odd_tables, "patients", patients.CSV_LAYOUT, tmp_path
    )
    summary = patient_segmentation.train(
        spark, source_path, f"{tmp_path}/model"
    ).collect()
    assert_same_rows(
        workflows.patient_segmentation_train(spark, odd_tables).collect(), summary
    )

    version_dir = latest(spark, tmp_path / "model")
    clusters = brute_force.assign_to_nearest_centre(
        points, patient_segmentation.load_segmentation(spark, str(version_dir)).matrix
    )
    assert [row.n_patients for row in summary] == np.bincount(
        clusters
    ).tolist() and summary[0].k == 3
    assert summary[0].silhouette == pytest.approx(
        brute_force.silhouettes(points, clusters).mean(), abs=0.02
    )
    assert [row for row in summary if row.risk_label == "higher risk"] == [
        max(summary, key=lambda row: row.death_rate)
    ]

    metrics = json.loads((version_dir / "metrics.json").read_text())
    assert [
        metrics[name] for name in ("n_rows", "n_columns", "n_missing", "n_complete")
    ] == [247, 13, 4, 243]
    assert (
        list(metrics["silhouette_by_k"]) == list("2345678")
        and len(metrics["clusters"]) == 3
    )
    row_counts = {
        name: len(pd.read_parquet(version_dir / name))
        for name in ("incomplete", "map/patients", "map/centres")
    }
    assert row_counts == {"incomplete": 4, "map/patients": 243, "map/centres": 3}


def test_patient_scoring_rejects_or_scores_every_request(spark, odd_tables):
    rows = workflows.patient_segmentation_score(spark, odd_tables).collect()
    expected = fetch_sql_rows(
        f"SELECT * EXCLUDE (accepted) FROM ({validation.VALIDATION_GATE_SQL})",
        odd_tables,
    )
    assert_same_rows([row[:3] for row in rows], expected)
    scored = [row for row in rows if row.error_rule is None]
    assert {value for row in rows if row.error_rule for value in row[3:]} == {None}
    assert all(
        row.ratio == pytest.approx(row.second / row.nearest) and row.ratio >= 1
        for row in scored
    )
    profiles = {(row.cluster_no, *row[7:]) for row in scored}
    assert len(profiles) == 3 and sum(profile[1] for profile in profiles) == 243


def test_nothing_is_scored_if_training_fails(spark, empty_tables, odd_tables, tmp_path):
    source_path = table_path(empty_tables, "patients")
    requests_path = table_path(odd_tables, "patient_requests")
    with pytest.raises(InvalidInput, match="no complete rows"):
        patient_segmentation.train_and_score(
            spark, source_path, f"{tmp_path}/model", requests_path, f"{tmp_path}/scores"
        )
    assert not (tmp_path / "scores").exists()


def test_patient_scoring_requires_complete_model_artifacts(spark, odd_tables, tmp_path):
    cohort, model = cohort_and_model(spark, odd_tables)
    paths = (
        f"{tmp_path}/model",
        table_path(odd_tables, "patient_requests"),
        f"{tmp_path}/scores",
    )
    with pytest.raises(MissingArtifactError, match="No segmentation model"):
        patient_segmentation.score(spark, *paths)
    with publish(spark, paths[0]) as version_dir:
        patient_segmentation.save_segmentation(spark, version_dir, model)
    with pytest.raises(MissingArtifactError, match="No cluster profile"):
        patient_segmentation.score(spark, *paths)
    with publish(spark, paths[0]) as version_dir:
        patient_segmentation.save_model(
            spark, version_dir, model, cohort.profile(model)
        )
    with pytest.raises(PySparkException, match="The profile lacks cluster 1"):
        patient_segmentation.score(spark, *paths)


def test_wine_training_saves_best_model_and_scoring_uses_it(
    spark, odd_tables, tmp_path
):
    red_path, white_path = (
        export_table_as_csv(odd_tables, name, wines.CSV, tmp_path)
        for name in ("red_wines", "white_wines")
    )
    rows_by_model = defaultdict(list)
    for row in wine_grading.train(
        spark, red_path, white_path, f"{tmp_path}/model", SMALL_CANDIDATES
    ).collect():
        rows_by_model[row.model].append(row)
    for rows in rows_by_model.values():
        first = rows[0]
        f1_scores = [
            2 * row.n_correct / max(row.support + row.n_predicted, 1) for row in rows
        ]
        assert [row.quality for row in rows] == [4, 5, 6, 7, 8, 10, 11] and (
            first.n_train,
            first.n_test,
        ) == (268, 68)
        assert (
            sum(row.support for row in rows)
            == sum(row.n_predicted for row in rows)
            == 68
        )
        assert first.accuracy == pytest.approx(sum(row.n_correct for row in rows) / 68)
        assert first.baseline == pytest.approx(max(row.support for row in rows) / 68)
        assert first.f1_macro == pytest.approx(np.mean(f1_scores))
        assert first.f1_weighted == pytest.approx(
            np.average(f1_scores, weights=[row.support for row in rows])
        )
    best_model = max(
        rows_by_model,
        key=lambda name: (
            rows_by_model[name][0].f1_macro,
            rows_by_model[name][0].accuracy,
        ),
    )
    assert [name for name, rows in rows_by_model.items() if rows[0].is_winner] == [
        best_model
    ]

    version_dir = latest(spark, tmp_path / "model")
    metrics, comparison = (
        json.loads((version_dir / name).read_text())
        for name in ("metrics.json", "comparison.json")
    )
    assert [entry["model"] for entry in comparison] == [
        "random_forest",
        "gradient_boosting",
        "knn",
    ]
    assert (metrics["model"], metrics["rows_by_source"]) == (
        best_model,
        {"red": 97, "white": 247},
    )
    assert (
        pd.read_csv(next(version_dir.glob("confusion_matrix/*.csv"))).n_rows.sum() == 68
    )
    assert len(pd.read_parquet(version_dir / "incomplete")) == 8

    requests_path = table_path(odd_tables, "wine_requests")
    result = wine_grading.score(
        spark, f"{tmp_path}/model", requests_path, f"{tmp_path}/scores"
    )
    expected = fetch_sql_rows(
        f"SELECT request_id, error_rule FROM ({validation.WINE_VALIDATION_GATE_SQL})",
        odd_tables,
    )
    assert_same_rows(
        result.all_requests().select("request_id", "error_rule").collect(), expected
    )
    assert all(
        row.model == best_model and 0 < row.confidence <= 1
        for row in result.scored.collect()
    )


def test_wines_can_be_deduplicated_before_train_test_split(spark, odd_tables, tmp_path):
    red_path = table_path(odd_tables, "red_wines")
    white_path = table_path(odd_tables, "white_wines")
    row = wine_grading.train(
        spark,
        red_path,
        white_path,
        str(tmp_path),
        [NearestNeighbours()],
        deduplicate=True,
    ).first()
    assert 220 < row.n_train + row.n_test < 240


def test_duplicates_inflate_test_scores(spark, medium_tables):
    original, deduplicated = classification.duplicate_leakage_comparison(
        spark, medium_tables
    ).collect()
    assert (original.variant, deduplicated.variant) == (
        "kept",
        "deduplicated",
    ) and original.n_rows > deduplicated.n_rows
    assert original.overlap_share > 0.15 and deduplicated.overlap_share < 0.05
    assert original.accuracy > deduplicated.accuracy >= deduplicated.baseline + 0.1


def test_purchase_training_and_scoring(spark, odd_tables, tmp_path, caplog):
    model_path = f"{tmp_path}/model"
    requests_path = table_path(odd_tables, "purchase_requests")
    report = purchase_targets.train(
        spark, table_path(odd_tables, "purchases"), model_path, learner=SMALL_FOREST
    ).collect()
    assert [row.label for row in report if row.target == "payment_method"] == [
        "Cartao_Credito",
        "Cartao_Debito",
        "PIX",
    ]
    for row in report:
        assert (
            row.tp + row.fp + row.fn + row.tn
            == row.n_test
            == -(-(row.n_train + row.n_test) // 4)
        )
        assert (
            row.sensitivity == pytest.approx(row.tp / (row.tp + row.fn))
            and row.accuracy > row.baseline + 0.08
        )
    assert "outside its domain" in caplog.text

    version_dir = latest(spark, model_path)
    assert (
        len(pd.read_parquet(version_dir / "unusable")) == 5
        and len(pd.read_parquet(version_dir / "unknown_labels")) == 42
    )
    result = purchase_targets.score(
        spark, model_path, requests_path, f"{tmp_path}/scores"
    )
    scored = result.scored.collect()
    assert len(scored) == 3 * 56 and not any(row.is_placeholder for row in scored)
    assert {row.error_rule for row in result.rejected.collect()} == {
        "columns",
        "missing",
        "unreadable",
    }
    assert {(row.target, row.baseline) for row in report} == {
        (row.target, row.baseline) for row in scored
    }
    assert (
        sum(row.n_warnings for row in scored)
        == 3 * spark.read.parquet(f"{result.folder}/warnings").count()
        == 33
    )

    (version_dir / "metrics.json").unlink()
    without_metrics = purchase_targets.score(
        spark, model_path, requests_path, f"{tmp_path}/scores"
    ).scored.collect()
    assert_same_rows(without_metrics, [(*row[:5], None, False) for row in scored])


def test_support_includes_rows_predicted_as_out_of_domain_label(spark, tmp_path):
    rows = made_up.purchase_records(400)[:400]
    rows = [
        {**row, "payment_method": "PIX" if i % 10 == 0 else "stray"}
        for i, row in enumerate(rows)
    ]
    source_path = table_path(
        made_up.write_tables(tmp_path, {"purchases": rows}), "purchases"
    )
    report_df = purchase_targets.train(
        spark,
        source_path,
        f"{tmp_path}/model",
        learner=GradientBoosting(n_stages=1, depth=1),
    )
    row = report_df.where("target = 'payment_method'").first()
    assert (row.label, row.support, row.tp, row.fn, row.tn) == ("PIX", 10, 0, 0, 100)
