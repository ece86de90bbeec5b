import pytest

from tabwright.domains.tables import read_table
from tabwright.operators.labels import LabelDomains
from tabwright.operators.metrics import class_metrics, model_reports
from tabwright.plans.evaluation import publish_run_documents, load_baselines
from tabwright.queries.datasets import label_domains
from tabwright.runtime import create_small_df
from tabwright.sources.outputs import get_latest_version_path

# A confusion matrix with known metrics; rows are actual classes and columns are predicted classes.
CONFUSION_MATRIX = [
    [212, 27, 48, 15, 11],
    [81, 18, 65, 18, 5],
    [61, 43, 105, 35, 11],
    [28, 9, 72, 31, 9],
    [35, 16, 28, 13, 4],
]
CLASSES = ["e", "d", "c", "b", "a"]


def predictions(spark, pairs):
    return create_small_df(
        spark,
        [("t", *pair) for pair in pairs],
        "target string, actual string, predicted string",
    )


def test_report_matches_known_confusion_matrix(spark):
    pairs = [
        (a, p)
        for a, row in zip(CLASSES, CONFUSION_MATRIX)
        for p, n in zip(CLASSES, row)
        for _ in range(n)
    ]
    report = model_reports(
        predictions(spark, pairs), ["target"], LabelDomains.of({"t": CLASSES})
    ).first()
    assert (report.classes, report.matrix) == (CLASSES, CONFUSION_MATRIX)
    scores = [report.accuracy, report.baseline, report.f1_macro, report.f1_weighted]
    assert scores == pytest.approx(
        [0.370, 0.313, 0.2727370973, 0.3387344525], abs=1e-10
    )
    assert report.per_class[0] == ("e", 313, 0.6773, 0.7016, 0.694)


def test_unknown_labels_are_excluded_from_matrix_but_counted_in_totals(spark):
    predictions_df = predictions(
        spark, [("a", "a"), ("a", "?"), ("?", "a"), ("?", "?")]
    )
    seen, unseen = (
        class_metrics(predictions_df, ["target"], LabelDomains.of({"t": ["a", "b"]}))
        .orderBy("position")
        .collect()
    )
    assert (seen.tp, seen.fn, seen.fp, seen.tn, seen.matrix_row) == (1, 0, 0, 3, [1, 0])
    assert (seen.sensitivity, seen.f1, seen.accuracy) == (1.0, 0.5, 0.5)
    assert (unseen.support, unseen.sensitivity, unseen.f1, unseen.tn) == (
        0,
        0.0,
        0.0,
        4,
    )


def test_baselines_are_read_back_from_run_documents(spark, odd_tables, tmp_path):
    log_df = read_table(spark, odd_tables, "past_predictions")
    output_dir = str(tmp_path)
    publish_run_documents(log_df, label_domains(spark, odd_tables), output_dir)
    baselines_df = load_baselines(
        spark,
        [get_latest_version_path(spark, output_dir), f"{output_dir}/absent"],
        ["quality", "age_group"],
    )
    assert baselines_df.filter("run_id = 7").collect() == [
        (7, "quality", 4, 1.0),
        (7, "age_group", None, None),
    ]
    assert load_baselines(spark, [f"{output_dir}/absent"], ["quality"]).isEmpty()
