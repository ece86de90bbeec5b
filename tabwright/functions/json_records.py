"""Strict parsing of JSON objects stored in a string column, with one parse per record.

Spark's parser is lenient in two ways that matter for validation. It ignores content after the first value,
so the text is wrapped in an array ending in a sentinel (the text's hash), which is only reached if there is no
trailing content. It also parses 1 and "1" to the same string, so string values are tagged before parsing.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import with_column_once

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
ENVELOPE_SCHEMA = "parts array<map<string, string>>, broken string"

TEXT_TAG = "$"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Skips keys and non-string content, so group 1 ends just after the opening quote of a string value.
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_BODY}"\s*+:)*+")({_STRING_BODY}"?)'


def with_json_object(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a map column of top-level JSON keys to values, to be decoded with ``as_number`` and ``as_text``.

    The map is null unless ``text`` is exactly one well-formed JSON object.
    """
    tagged_json = F.regexp_replace(text, _UP_TO_STRING_VALUE, rf"$1\{TEXT_TAG}$2")
    sentinel = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"parts":['), tagged_json, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    parsed_df = with_column_once(
        df, name, F.from_json(envelope, ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS)
    )
    parts = F.col(name)["parts"]
    is_valid = F.col(name)["broken"].isNull() & (F.get(parts, 1)["seal"] == sentinel)
    return with_column_once(parsed_df, name, F.when(is_valid, F.get(parts, 0)))


def as_number(value: Column) -> Column:
    """Return a finite JSON number as a double, or null for any other value, including a quoted number."""
    return F.nullif(
        F.nullif(value.try_cast("double"), F.lit(math.inf)), F.lit(-math.inf)
    )


def as_text(value: Column) -> Column:
    """Return the decoded JSON string, or null for any other value."""
    return F.when(value.startswith(TEXT_TAG), F.substr(value, F.lit(len(TEXT_TAG) + 1)))
