"""Test JSON and CSV parsing against Python's standard library. All malformed input is synthetic."""

import csv
import io
import json
import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabwright.functions.delimited import is_decimal, split_fields, unquote
from tabwright.functions.json_records import as_number, as_text, with_json_object
from tabwright.runtime import create_small_df

VALID_RECORDS = [
    '{"a": 1.5, "b": "x"}',
    '{"b": "q\\":\\"", "a": -2e-3, "c": {"a": "7", "d": [1, "2", null]}}',
    '{\n "a" : "1",\t"b" : true, "\\u00e9:" : "$"\r\n}',
    '{"a": 1e999, "b": ["x"], "c": {"d": 1, "d": 2}}',
    '{"a": 123456789012345678901234567890, "b": "\\\\"}',
]
MALFORMED_RECORDS = [
    '{"a": 1}]}',
    '{"a": 1},{"seal":"0"}]} x',
    '{"a": 1},{}',
    '{"a": NaN}',
    '{"a": 1,}',
    '{"a": 01}',
]


def parse_with_python(text: str) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        record = json.loads(text, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return None, None, None
    a_value = record.get("a")
    b_value = record.get("b")
    is_number = isinstance(a_value, float) and math.isfinite(a_value)
    return (
        sorted(record),
        a_value if is_number else None,
        b_value if isinstance(b_value, str) else None,
    )


def corrupt_text(text: str, rng: random.Random) -> str:
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice([*'"\\,:{}]0. \n', ""])
        + text[position + rng.randrange(2) :]
    )


def test_json_parsing_matches_python(spark):
    rng = random.Random(0)
    texts = [
        *VALID_RECORDS,
        *MALFORMED_RECORDS,
        *(corrupt_text(text, rng) for text in VALID_RECORDS for _ in range(600)),
    ]
    parsed_df = with_json_object(
        create_small_df(spark, zip(texts), "text string"), "record", F.col("text")
    )
    record = F.col("record")
    parsed_columns = [
        F.sort_array(F.map_keys(record)),
        as_number(record["a"]),
        as_text(record["b"]),
    ]
    rows = parsed_df.select("text", *parsed_columns).collect()
    assert len(rows) == len(texts)
    for text, *parsed_values in rows:
        assert tuple(parsed_values) == parse_with_python(text), text


def test_duplicate_key_resolves_to_one_of_its_values(spark):
    df = with_json_object(
        create_small_df(spark, [('{"a": 1, "a": 2}',)], "text string"),
        "record",
        F.col("text"),
    )
    assert df.select(as_number(F.col("record")["a"])).first()[0] in (1.0, 2.0)


def test_long_values_are_not_truncated(spark):
    long_value = 'say "hi" \\ ' * 100_000
    df = create_small_df(
        spark, [(json.dumps({"b": long_value, "a": 1}),)], "text string"
    )
    record = F.col("record")
    row = (
        with_json_object(df, "record", F.col("text"))
        .select(as_text(record["b"]), as_number(record["a"]))
        .first()
    )
    assert tuple(row) == (long_value, 1.0)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.lists(st.text(',;"\\ a1é', max_size=5), min_size=1, max_size=5),
        min_size=50,
        max_size=100,
    ),
    separator=st.sampled_from(",;|\t"),
)
def test_fields_round_trip_from_csv_writer(spark, rows, separator):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(rows)
    lines_df = create_small_df(
        spark, zip(buffer.getvalue().splitlines()), "line string"
    )
    fields = F.transform(split_fields(F.col("line"), separator), unquote)
    assert [row[0] for row in lines_df.select(fields).collect()] == rows


def test_is_decimal_accepts_only_decimal_literals(spark):
    valid = ["1", "-1.5", "+.5", "5.", "1e-3", "1E+3"]
    invalid = ["", ".", "1,5", " 1", "1\n", "1d", "e3", "inf", "١"]
    df = create_small_df(spark, zip(valid + invalid), "text string")
    assert [row.text for row in df.filter(is_decimal(F.col("text"))).collect()] == valid
