import json

import pytest

from tabwright.errors import InvalidInput
from tabwright.operators.features import MAX_UNROLLED_CATEGORIES, Preprocessor
from tabwright.operators.spec import (
    BINARY,
    CATEGORICAL,
    NUMERIC,
    FeatureSpec,
    require_columns,
)
from tabwright.runtime import create_small_df

SPEC = FeatureSpec(
    {"flag": BINARY, "two words": NUMERIC, "constant": NUMERIC, "colour": CATEGORICAL}
)
SCHEMA = "flag int, `two words` double, constant double, colour string"


@pytest.fixture(scope="module")
def fitted(spark):
    rows = [
        (0, 1.0, 0.1, "red"),
        (1, 3.0, 0.1, "Red"),
        (1, 1.0, 0.1, None),
        (0, 3.0, 0.1, ""),
    ] * 7
    return Preprocessor.fit(create_small_df(spark, rows, SCHEMA).repartition(5), SPEC)


def test_feature_order_is_one_hot_then_scaled_numeric_then_binary(spark, fitted):
    df = create_small_df(
        spark,
        [(2, 1.0, 0.1, "red"), (0, 12.0, 0.6, "unseen"), (1, 3.0, 0.1, None)],
        SCHEMA,
    )
    expected = [[0, 0, 1, -1, 0, 2], [0, 0, 0, 10, 0.5, 0], [0, 0, 0, 1, 0, 1]]
    assert [row.features for row in fitted.transform(df).collect()] == [
        pytest.approx(row) for row in expected
    ]
    assert fitted.width == 6


def test_constant_column_scales_to_exactly_zero(fitted):
    assert (fitted.means["constant"], fitted.deviations["constant"]) == (0.1, 1.0)


def test_preprocessor_round_trips_through_json(fitted):
    restored = Preprocessor.from_document(json.loads(json.dumps(fitted.to_document())))
    assert restored == fitted and restored.spec.names == SPEC.names


def test_high_cardinality_column_is_one_hot_encoded(spark):
    n = 2 * MAX_UNROLLED_CATEGORIES
    df = spark.range(n).selectExpr("id", "format_string('%03d', id) AS code")
    encoded = (
        Preprocessor.fit(df, FeatureSpec({"code": CATEGORICAL})).transform(df).collect()
    )
    assert all(
        row.features == [float(index == row.id) for index in range(n)]
        for row in encoded
    )


def test_target_cannot_be_a_feature():
    with pytest.raises(InvalidInput, match="grade"):
        FeatureSpec({"size": NUMERIC, "grade": NUMERIC}, targets=("grade",))


def test_require_columns_is_case_sensitive_and_reports_all_mismatches(spark):
    df = create_small_df(spark, [], "PH double, size int")
    with pytest.raises(
        InvalidInput,
        match="lacks the columns pH, colour and has the unexpected columns PH",
    ):
        require_columns(df, ["pH", "size", "colour"], allow_extra=False)
