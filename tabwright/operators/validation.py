"""Row-level validation of typed data. Checks are projections, so they work on batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.errors import InvalidInput
from tabwright.operators.spec import require_columns

ERROR = "error"
WARNING = "warning"

# Maximum number of distinct (column, rule) pairs listed in an error message.
MAX_REPORTED_ERRORS = 100


@dataclass(frozen=True)
class Check:
    """A validation rule for a single column. ``details`` are constants reported with each violation."""

    column: str
    rule: str
    is_broken: Column
    severity: str = ERROR
    details: Mapping[str, float] = field(default_factory=dict)


def not_missing(col_name: str) -> Check:
    """Check that the value is neither null nor NaN."""
    return Check(col_name, "missing", F.isnull(col_name) | F.isnan(col_name))


def binary(col_name: str) -> Check:
    """Check that the value, if present, is exactly 0 or 1."""
    return Check(col_name, "binary", ~F.isnan(col_name) & ~F.col(col_name).isin(0, 1))


def in_range(col_name: str, low: float, high: float) -> Check:
    """Check that the value, if present, is between ``low`` and ``high`` inclusive."""
    out_of_range = ~F.isnan(col_name) & ~F.col(col_name).between(low, high)
    return Check(
        col_name,
        "range",
        out_of_range,
        details={"low": float(low), "high": float(high)},
    )


def known_category(col_name: str, allowed_values: Sequence[str]) -> Check:
    """Check that the value is in ``allowed_values``. Only warns, as a model can still score on the other features."""
    return Check(
        col_name,
        "unknown_category",
        F.isnull(col_name) | ~F.col(col_name).isin(*allowed_values),
        WARNING,
    )


def find_violations(
    df: DataFrame, id_cols: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per violation, with the IDs, ``column_name``, ``rule``, ``severity``, ``value`` and details."""
    require_columns(df, [*id_cols, *dict.fromkeys(check.column for check in checks)])
    detail_names = dict.fromkeys(name for check in checks for name in check.details)

    def build_violation(check: Check) -> Column:
        return F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.rule).alias("rule"),
            F.lit(check.severity).alias("severity"),
            F.col(check.column).alias("value"),
            *(
                F.lit(check.details.get(name)).cast("double").alias(name)
                for name in detail_names
            ),
        )

    violations = F.array(
        *(F.when(check.is_broken, build_violation(check)) for check in checks)
    )
    invalid_df = df.filter(count_failed_checks(checks) > 0)
    return invalid_df.select(*id_cols, F.inline(violations)).filter(
        F.col("rule").isNotNull()
    )


def count_failed_checks(checks: Sequence[Check]) -> Column:
    """Return the number of checks each row fails."""
    return sum((F.when(check.is_broken, 1).otherwise(0) for check in checks), F.lit(0))


def with_first_error(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``accepted``, plus ``error_column`` and ``error_rule`` from the first failed error-level check."""
    require_columns(df, dict.fromkeys(check.column for check in checks))
    error_checks = [check for check in checks if check.severity == ERROR]
    first_error_index = F.coalesce(
        *(F.when(check.is_broken, index) for index, check in enumerate(error_checks))
    )
    result_cols = {
        "accepted": F.isnull("_first"),
        "error_column": F.get(
            F.lit([check.column for check in error_checks]), "_first"
        ),
        "error_rule": F.get(F.lit([check.rule for check in error_checks]), "_first"),
    }
    return (
        df.withColumn("_first", first_error_index)
        .withColumns(result_cols)
        .drop("_first")
    )


def fail_on_errors(violations_df: DataFrame) -> None:
    """Enforce strict mode: raise if there are any error-level violations, listing the offending columns."""
    error_counts_df = (
        violations_df.filter(F.col("severity") == ERROR)
        .groupBy("column_name", "rule")
        .count()
    )
    top_errors = error_counts_df.orderBy(F.desc("count"), "column_name", "rule").take(
        MAX_REPORTED_ERRORS + 1
    )
    if top_errors:
        messages = [
            f"{column} ({rule}, {n_rows} rows)"
            for column, rule, n_rows in top_errors[:MAX_REPORTED_ERRORS]
        ]
        suffix = " and others" if len(top_errors) > MAX_REPORTED_ERRORS else ""
        raise InvalidInput(f"Invalid records: {'; '.join(messages)}{suffix}.")
