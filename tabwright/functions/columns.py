"""Column helpers for missing values, safe division and other common expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Scores and distances equal to this many decimal places are tied, so floating-point error does not decide rankings.
TIE_DECIMALS = 9


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_double_literal(value: float) -> str:
    """Format a float as a SQL double expression that round-trips exactly."""
    return f"double('{float(value)!r}')"


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.expr(f"nanvl({quoted(name)}, NULL)")
    return F.col(name)


def all_finite(names: Iterable[str]) -> Column:
    """Check that no named column is null, NaN or infinite. Never null; supports Parquet predicate pushdown."""
    predicates = [
        f"{c} IS NOT NULL AND {c} > double('-inf') AND {c} < double('inf')"
        for c in map(quoted, names)
    ]
    return F.expr(" AND ".join(predicates) or "true")


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to ``TIE_DECIMALS`` decimal places for ranking."""
    return F.round(score, TIE_DECIMALS)


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate an expensive expression only once per row.

    Catalyst inlines a regular column's expression into every filter that references it, which would parse
    a record once per predicate. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
