import shlex

import pytest

from tabwright import cli
from tabwright.classifiers.forest import RandomForest
from tabwright.classifiers.model import Classifier
from tabwright.plans import purchase_targets
from tabwright.sources.outputs import get_latest_version_path
from tabwright.streaming.scoring import read_results
from tabwright.streaming.upserts import UpsertTable
from tests import made_up


@pytest.fixture
def run(spark, monkeypatch, odd_tables, tmp_path):
    """Return a CLI runner on the test session; ``{tables}`` and ``{out}`` expand to the input and temp directories."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda command: cli.main(
        shlex.split(command.format(tables=odd_tables, out=tmp_path))
    )


def test_patient_commands_train_score_and_stream(spark, run, tmp_path, capsys):
    scoring_args = "--model {out}/model --requests {tables}/patient_requests.parquet"
    assert (
        run(
            "patients run --input {tables}/patients.parquet --output {out}/batch "
            + scoring_args
        )
        == 0
    )
    assert "higher risk" in capsys.readouterr().out
    assert run("patients stream --output {out}/stream " + scoring_args) == 0
    batch_df = spark.read.parquet(
        f"{get_latest_version_path(spark, f'{tmp_path}/batch')}/scored"
    )
    assert sorted(read_results(spark, f"{tmp_path}/stream").collect()) == sorted(
        batch_df.collect()
    )

    assert (
        run(
            "monitor segments --model {out}/model --input {tables}/patient_requests.parquet --output {out}/now"
        )
        == 0
    )
    assert not UpsertTable(f"{tmp_path}/now", ["person_id"]).read(spark).isEmpty()


def test_fallback_input_propagates_placeholder_flag_to_predictions(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(purchase_targets, "FOREST", RandomForest(n_trees=5))
    training_args = "--input {out}/absent.csv --fallback {tables}/purchases.parquet --model {out}/model --max-depth 2"
    assert (
        run(
            f"purchases run {training_args} --requests {{tables}}/purchase_requests.parquet --output {{out}}/scores"
        )
        == 0
    )
    scored_df = spark.read.parquet(
        f"{get_latest_version_path(spark, f'{tmp_path}/scores')}/scored"
    )
    assert scored_df.select("is_placeholder").distinct().collect() == [(True,)]
    [subforest] = Classifier.load(
        spark, f"{get_latest_version_path(spark, f'{tmp_path}/model')}/models/age_group"
    ).scorer.groves
    assert max(tree.depth for tree in subforest.trees) == 2 and list(
        tmp_path.glob("model/*/placeholder/*.csv")
    )


@pytest.mark.parametrize(
    "job, table, shown",
    [
        ("rejections", "patient_requests", "binary"),
        ("recall", "past_predictions", "Boleto"),
    ],
)
def test_monitor_prints_table_after_processing_available_input(
    run, capsys, job, table, shown
):
    assert (
        run(f"monitor {job} --input {{tables}}/{table}.parquet --output {{out}}") == 0
    )
    assert shown in capsys.readouterr().out


def test_evaluate_writes_reports_for_prediction_log(spark, run, tmp_path):
    assert run("evaluate --input {tables}/past_predictions.parquet --output {out}") == 0
    reports_df = spark.read.json(get_latest_version_path(spark, f"{tmp_path}/models"))
    assert {row.target for row in reports_df.collect()} == {"quality", "payment_method"}


@pytest.mark.parametrize(
    "job, shown",
    [
        ("load --feed purchases", "n_set_aside"),
        ("ingest --feed purchases", "field_count"),
        ("types --feed purchases", "bigint"),
        ("check", "true"),
    ],
)
def test_upload_commands_read_csv_from_disk(run, tmp_path, capsys, job, shown):
    lines = [row for row in made_up.upload_lines() if row["feed"] == "purchases"]
    (tmp_path / "a.csv").write_text(
        "\n".join([lines[0]["line"], lines[1]["line"], "1,2"])
    )
    assert run(f"uploads {job} --input {{out}}/a.csv --output {{out}}/result") == 0
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize("group", ["patients", "wines", "purchases"])
def test_scoring_without_a_model_fails_with_a_message(run, capsys, group):
    assert (
        run(
            group
            + " score --model {out}/absent --requests {tables}/wine_requests.parquet --output {out}"
        )
        == 1
    )
    assert "model is saved at" in capsys.readouterr().err
