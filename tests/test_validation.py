import json
import math

import pytest

from tabwright.domains import patients, wines
from tabwright.errors import InvalidInput
from tabwright.operators.validation import fail_on_errors
from tabwright.plans.patient_segmentation import gate
from tabwright.plans.scoring import (
    QUARANTINE,
    VALIDATED,
    validate_payloads,
    publish_validated_requests,
)
from tabwright.queries import validation
from tabwright.runtime import create_small_df
from tabwright.sources.outputs import get_latest_version_path
from tests import made_up


def requests(spark, overrides: list[dict]):
    schema = "request_id bigint, " + ", ".join(
        f"{name} double" for name in patients.FEATURES.names
    )
    return create_small_df(
        spark,
        [
            (n, *made_up.make_patient(**fields).values())
            for n, fields in enumerate(overrides)
        ],
        schema,
    )


def test_first_error_follows_column_then_rule_order(spark):
    cases = [
        ({"age": 18}, (None, None)),
        ({"age": 110}, (None, None)),
        ({"age": 110.01}, ("age", "range")),
        ({"age": 17, "smoking": None}, ("age", "range")),
        ({"sex": math.nan}, ("sex", "missing")),
        ({"sex": math.inf, "time_days": None}, ("sex", "binary")),
    ]
    rows = gate(requests(spark, [overrides for overrides, _ in cases])).collect()
    assert [(row.error_column, row.error_rule) for row in rows] == [
        error for _, error in cases
    ]


def test_validation_reports_all_missing_columns(spark):
    with pytest.raises(InvalidInput, match="age, smoking"):
        gate(requests(spark, [{}]).drop("smoking", "age"))


def test_validation_writes_typed_rows_and_quarantines_invalid_payloads(spark, tmp_path):
    record = made_up.make_wine_record(made_up.generate_wine_samples(3, seed=0)[1])
    valid = json.dumps(record, sort_keys=True)
    invalid = json.dumps(record).replace("pH", "PH")
    payloads_df = create_small_df(
        spark,
        [(1, valid), (1, valid), (2, invalid)],
        "request_id bigint, payload string",
    )
    publish_validated_requests(
        validate_payloads(payloads_df, wines.RECORD), str(tmp_path)
    )

    version_dir = get_latest_version_path(spark, str(tmp_path))
    [accepted] = spark.read.parquet(
        f"{version_dir}/{VALIDATED}/accepted=true"
    ).collect()
    [rejected] = spark.read.parquet(f"{version_dir}/{QUARANTINE}").collect()
    assert accepted[:13] == (1, *record.values())
    assert (rejected.error_rule, rejected.missing_keys, rejected.extra_keys) == (
        "columns",
        "pH",
        "PH",
    )
    assert rejected.payload == invalid


@pytest.mark.parametrize(
    "check, named",
    [
        (validation.check_required_columns, "gender"),
        (validation.check_exact_columns, "PH"),
        (validation.check_not_missing, "platelets"),
        (validation.check_binary, "anaemia"),
        (validation.check_range, "time_days"),
    ],
)
def test_strict_mode_reports_invalid_columns(
    spark, odd_tables, empty_tables, check, named
):
    assert check(spark, empty_tables, strict=True).isEmpty()
    with pytest.raises(InvalidInput, match=named):
        check(spark, odd_tables, strict=True)


def test_warnings_pass_strict_mode(spark, odd_tables):
    warnings_df = validation.warn_unknown_category(spark, odd_tables)
    assert not warnings_df.isEmpty()
    fail_on_errors(warnings_df)
