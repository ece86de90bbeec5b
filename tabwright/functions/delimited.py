"""Parse CSV lines stored in a string column, for files whose schema is not known in advance."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as missing.
MISSING_VALUE_MARKERS = ("", "NA", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
INTEGER = r"\A[+-]?[0-9]{1,18}\z"
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, preserving their quotes. Lines without quotes use a simple split."""
    escaped_sep = re.escape(separator)
    field_pattern = f"({QUOTED_FIELD_PATTERN}|[^{escaped_sep}]*+){escaped_sep}"
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern)
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(
        F.split(line, escaped_sep)
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes inside it."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def is_missing(text: Column) -> Column:
    return text.isin(*MISSING_VALUE_MARKERS)


def is_decimal(text: Column) -> Column:
    """Match ASCII digits with optional sign, point and exponent. Stricter than a cast, which accepts ' 1' and '1d'."""
    return text.rlike(DECIMAL_PATTERN)


def as_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for any other text."""
    return F.when(is_decimal(text), text).cast("double")


def is_integer(text: Column) -> Column:
    """Match integers of at most 18 digits, which are guaranteed to fit in a bigint."""
    return text.rlike(INTEGER)
