"""Tests for file sources and sinks. The malformed files are synthetic."""

import math
import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from tabwright import filesystem
from tabwright.domains import purchases
from tabwright.errors import InvalidInput, MissingArtifactError
from tabwright.plans.ingestion import check_purchase_files, ingest_folder
from tabwright.queries import evaluation, files
from tabwright.runtime import (
    CHECKPOINT_DIR_KEY,
    scratch_path,
    get_shared_dir,
    create_small_df,
)
from tabwright.sources.csv_files import CsvLayout, export_csv, read_exported_csv
from tabwright.sources.documents import load_feature_list, read_document, write_document
from tabwright.sources.outputs import get_latest_version_path, publish

LAYOUT = CsvLayout(
    {"size": "double", "grade": "int"}, {"size": "Size in cm"}, separator=";"
)


def write_text_file(path: Path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_csv_export_round_trips(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        *",\"'\\\n\r \t#\0",
        '""',
        "\r\n",
        "NA",
        "é",
        "é",
        "\ufeff",
        "\U0001f377",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3_000)]
    numbers = [0.1 + 0.2, 1e-320, -1.7976931348623157e308, math.inf, -math.inf, None]
    rows = [
        (n, text, numbers[n % len(numbers)], texts[-n]) for n, text in enumerate(texts)
    ]
    schema = "id int, first string, amount double, last string"
    export_csv(create_small_df(spark, rows, schema), f"{tmp_path}/out")
    assert sorted(read_exported_csv(spark, f"{tmp_path}/out", schema).collect()) == rows


def test_rerun_replaces_output_but_interrupted_run_does_not(spark, tmp_path):
    output_dir = str(tmp_path)

    def publish_result(value: str, interrupt: bool = False) -> None:
        with publish(spark, output_dir) as version_dir:
            write_document(spark, f"{version_dir}/result.json", [value])
            if interrupt:
                raise InterruptedError

    def read_result() -> str:
        return read_document(
            spark, f"{get_latest_version_path(spark, output_dir)}/result.json", "result"
        )[0]

    with pytest.raises(MissingArtifactError):
        read_result()
    publish_result("first")
    with pytest.raises(InterruptedError):
        publish_result("stopped", interrupt=True)
    assert read_result() == "first"
    publish_result("third ✓")
    assert read_result() == "third ✓"


@pytest.mark.parametrize(
    "sink, ending", [(files.csv_sink, "csv"), (evaluation.metrics_json_sink, "json")]
)
def test_external_readers_see_one_copy_of_latest_sink_output(
    spark, small_tables, tmp_path, monkeypatch, sink, ending
):
    def get_latest_version_and_count() -> tuple[str, int]:
        version = (tmp_path / "_LATEST").read_text()
        read = (
            pd.read_csv
            if ending == "csv"
            else lambda path: pd.read_json(path, lines=True)
        )
        return version, sum(
            len(read(path)) for path in (tmp_path / version).glob(f"*.{ending}")
        )

    def raise_interrupted(*args, **kwargs) -> None:
        raise InterruptedError

    sink(spark, small_tables, output=str(tmp_path))
    first_run = get_latest_version_and_count()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_text", raise_interrupted)
        sink(spark, small_tables, output=str(tmp_path))
    assert get_latest_version_and_count() == first_run
    sink(spark, small_tables, output=str(tmp_path))
    assert (
        get_latest_version_and_count()[0] != first_run[0]
        and get_latest_version_and_count()[1] == first_run[1] > 0
    )


def test_feature_lists_preserve_order_and_roles(spark, empty_tables, tmp_path):
    rows = files.feature_manifest(spark, empty_tables).collect()
    assert len(rows) == 31
    assert {
        ("patients", 1, "anaemia", "binary"),
        ("wines", 11, "tipo", "numeric"),
    } < set(rows)
    assert [
        row.name for row in rows if row.workflow == "purchases"
    ] == purchases.FEATURES.names
    with pytest.raises(MissingArtifactError, match="No feature list"):
        load_feature_list(spark, str(tmp_path))


def test_manifest_scans_saved_feature_lists(spark, empty_tables):
    manifest_df = files.feature_manifest(spark, empty_tables)
    workflow_dirs = {
        Path(path).parent.name: path.rpartition("/")[0]
        for path in manifest_df.inputFiles()
    }
    assert workflow_dirs.keys() == {"patients", "wines", "purchases"}
    assert manifest_df.dtypes == [
        ("workflow", "string"),
        ("position", "int"),
        ("name", "string"),
        ("role", "string"),
    ]
    assert sorted(manifest_df.collect()) == [
        (workflow, position, *feature)
        for workflow, workflow_dir in sorted(workflow_dirs.items())
        for position, feature in enumerate(
            load_feature_list(spark, workflow_dir).roles.items()
        )
    ]


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in scratch_path(spark, "anything")


def test_cluster_session_does_not_fall_back_to_local_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InvalidInput, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)
