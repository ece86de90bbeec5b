"""Tests for jobs that ingest uploaded files. All records, including malformed ones, are synthetic."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tabwright.classifiers.forest import RandomForest
from tabwright.domains import patients, wines
from tabwright.errors import InvalidInput, MissingArtifactError
from tabwright.plans import patient_records, upload_loading, wine_grading, wine_uploads
from tabwright.queries import files
from tabwright.queries.datasets import save_prototype_model
from tabwright.runtime import create_small_df
from tabwright.sources.outputs import get_latest_version_path
from tests import made_up

SMALL_FOREST = RandomForest(n_trees=5, balanced=True)


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines))
    return str(path)


def test_loads_valid_lines_and_strict_mode_reports_rejected_file(spark, tmp_path):
    header = ";".join(wines.CSV.headers.values())
    valid = ";".join("123456789123")
    write_lines(
        tmp_path / "in/a.csv",
        [
            header,
            valid,
            valid,
            "",
            "1;2",
            valid.replace("5", "?"),
            valid.replace("5", "NA"),
        ],
    )
    write_lines(tmp_path / "in/b.csv", [header, valid, valid + ";9"])
    lines_df = upload_loading.read_folders(spark, {"white": f"{tmp_path}/in"})
    report = sorted(
        row[1:7] for row in upload_loading.load(lines_df, f"{tmp_path}/out").collect()
    )
    assert report == [("a.csv", None, None, 3, 1, 2), ("b.csv", "too_long", 2, 0, 0, 2)]
    version_dir = get_latest_version_path(spark, f"{tmp_path}/out")
    reason_counts = Counter(
        row.reason for row in spark.read.parquet(f"{version_dir}/quarantine").collect()
    )
    assert reason_counts == {"too_short": 1, "not_number": 1, "too_long": 2}
    assert (
        spark.read.parquet(f"{version_dir}/white_wines")
        .select("tipo", "quality")
        .collect()
        == [(1, 3)] * 3
    )

    with pytest.raises(
        InvalidInput, match="white file b.csv has the fault 'too_long' in line 2"
    ):
        upload_loading.load(lines_df, f"{tmp_path}/out", strict=True)
    assert get_latest_version_path(spark, f"{tmp_path}/out") == version_dir


def test_wine_features_are_inferred_from_headers_and_enforced_at_scoring(
    spark, tmp_path, configure
):
    csv_lines = [
        '"pH";PH;tannin.level;remark;quality',
        *(f"{n % 7};1;{n % 2};ok;{5 + n % 2}" for n in range(60)),
    ]
    csv_lines += ["1;1;NA;ok;5", "1;1;1;ok;5.5", "1;1;1;ok;5;6", "1"]
    write_lines(tmp_path / "red/7.csv", csv_lines)
    configure({"spark.sql.files.maxPartitionBytes": 200})
    lines_df = upload_loading.read_folders(spark, {"red": f"{tmp_path}/red"})
    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    rows = sorted(
        wine_uploads.train(lines_df, f"{tmp_path}/model", SMALL_FOREST).collect()
    )
    assert Counter(row.status for row in rows) == {
        "train": 48,
        "test": 12,
        "incomplete": 2,
        "unreadable": 2,
    }
    assert {row.features for row in rows} == {"PH,pH,tannin.level,tipo"}
    version_dir = get_latest_version_path(spark, f"{tmp_path}/model")
    assert dict(spark.read.parquet(f"{version_dir}/unused_columns").collect()) == {
        "remark": 1,
        "quality": 1,
    }
    assert {
        row.line for row in spark.read.parquet(f"{version_dir}/set_aside").collect()
    } == set(csv_lines[-4:])

    schema = "feed string, file_id bigint, line_no int, line string"
    table_df = create_small_df(
        spark, [("red", 7, *line) for line in enumerate(csv_lines)], schema
    )
    table_rows = sorted(
        wine_uploads.train(table_df, f"{tmp_path}/other", SMALL_FOREST).collect()
    )
    assert [row[1:] for row in table_rows] == [row[1:] for row in rows]

    record = {"pH": 3, "PH": 1, "tannin.level": 1, "tipo": 0}
    requests_path = write_lines(
        tmp_path / "new.jsonl",
        [json.dumps(record), json.dumps(record | {"alcohol": 9})],
    )
    result = wine_grading.score(
        spark, f"{tmp_path}/model", requests_path, f"{tmp_path}/scores"
    )
    assert result.scored.select("request_id", "predicted").collect() == [(0, 6)]
    assert result.rejected.select("request_id", "extra_keys").collect() == [
        (1, "alcohol")
    ]
    with pytest.raises(InvalidInput, match="Line 63 of the red file 7.csv"):
        wine_uploads.train(lines_df, f"{tmp_path}/model", strict=True)


def test_full_depth_forest_fits_training_data_and_beats_baseline(spark, medium_tables):
    predictions = files.wine_upload_train(spark, medium_tables).toPandas()
    accuracy = (
        (predictions.predicted == predictions.quality)
        .groupby(predictions.status)
        .mean()
    )
    test_set = predictions[predictions.status == "test"]
    assert (
        len(test_set) == np.ceil(predictions.quality.count() / 5)
        and len(predictions.features[0].split(",")) == 12
    )
    assert (
        accuracy["train"] >= 0.99
        and accuracy["test"]
        >= test_set.quality.value_counts(normalize=True).max() + 0.15
    )


def test_patient_scores_match_for_csv_and_json(spark, odd_tables, tmp_path):
    record = {
        patients.HEADERS.get(name, name): value
        for name, value in reversed(made_up.make_patient().items())
    }
    records = [
        {"ward": "b", **record, **overrides}
        for overrides in ({}, {"time": 401}, {"sex": 2, "age": "old"})
    ]
    json_lines = [
        "",
        *map(json.dumps, records),
        "cut short",
        json.dumps(record).replace('"age"', '"Age"'),
    ]
    csv_lines = [
        ",".join(records[0]),
        *(",".join(map(str, row.values())) for row in records),
        "cut short",
    ]
    model_path = save_prototype_model(spark, odd_tables)
    results = {}
    for name, lines in {"new.csv": csv_lines, "new.jsonl": json_lines}.items():
        result = patient_records.score_files(
            spark, model_path, write_lines(tmp_path / name, lines), f"{tmp_path}/out"
        )
        assert all(row.line == lines[row.line_no] for row in result.rejected.collect())
        columns = (
            "line_no",
            "error_rule",
            "error_column",
            "cluster_no",
            "nearest",
            "n_patients",
        )
        results[name] = sorted(result.all_requests().select(*columns).collect())
    errors = [
        (None, None),
        ("range", "time"),
        ("missing", "age"),
        ("unreadable", None),
        ("columns", "age"),
    ]
    assert [row[1:3] for row in results["new.jsonl"]] == errors and results[
        "new.csv"
    ] == results["new.jsonl"][:4]
    assert (
        results["new.csv"][0][3:5] == (0, 0.0) and results["new.csv"][0].n_patients > 0
    )
    with pytest.raises(MissingArtifactError, match="No segmentation model"):
        patient_records.score_files(
            spark, f"{tmp_path}/absent", f"{tmp_path}/new.csv", f"{tmp_path}/out"
        )
