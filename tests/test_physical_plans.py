"""Tests for physical plan properties that matter at scale: shuffles, scan pushdown and recomputation."""

import re

import pytest

from tabwright.domains import wines
from tabwright.domains.tables import read_table
from tabwright.operators.metrics import model_reports
from tabwright.plans.evaluation import MODEL_KEYS
from tabwright.queries import clustering, preparation, profiling, sampling
from tabwright.queries.datasets import label_domains, labelled_predictions


@pytest.fixture
def plan_of(capsys, configure):
    """Provide a function that executes a DataFrame and returns its final physical plan."""
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "query",
    [
        preparation.encode_and_scale,
        preparation.multi_target_split,
        preparation.balanced_class_weights,
        profiling.quantile_bands,
        clustering.attach_cluster,
        clustering.pca_project,
        sampling.sample_additive_label,
    ],
)
def test_plan_has_no_shuffle_or_python_udf(spark, small_tables, plan_of, query):
    assert not re.search(
        r"\bExchange|Cartesian|NestedLoop|Python|InArrow",
        plan_of(query(spark, small_tables)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables, plan_of):
    plan = plan_of(preparation.encode_and_scale(spark, small_tables))
    assert "LessThan(purchase_amount,Infinity)" in plan and "note" not in plan


def test_record_is_parsed_once_across_validation_rules(spark, small_tables, plan_of):
    validated_df = wines.RECORD.gate(read_table(spark, small_tables, "wine_requests"))
    assert plan_of(validated_df.filter("accepted")).count("regexp_replace") == 1


def test_report_scans_and_deduplicates_prediction_log_once(
    spark, small_tables, plan_of
):
    reports_df = model_reports(
        labelled_predictions(spark, small_tables),
        MODEL_KEYS,
        label_domains(spark, small_tables),
    )
    assert plan_of(reports_df).count("FileScan") == 1
