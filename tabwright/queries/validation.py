"""Queries that validate requests before scoring. Redelivered requests are deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.domains import patients, purchases, wines
from tabwright.domains.tables import read_table
from tabwright.operators.validation import fail_on_errors, find_violations
from tabwright.plans import patient_segmentation
from tabwright.plans.scoring import (
    REQUEST_ID,
    validate_payloads,
    publish_validated_requests,
)
from tabwright.queries.datasets import aligned_purchase_requests, read_payloads
from tabwright.queries.datasets_sql import (
    PATIENT_REQUESTS_SQL,
    PURCHASE_RECORDS_SQL,
    WINE_RECORDS_SQL,
    each,
)
from tabwright.runtime import scratch_path


def _report_violations(violations_df: DataFrame, strict: bool) -> DataFrame:
    """Return distinct violations, raising on errors in strict mode.

    Violations are deduplicated instead of requests because there are far fewer of them.
    """
    distinct_df = violations_df.distinct()
    if strict:
        fail_on_errors(distinct_df)
    return distinct_df


def _find_patient_violations(
    spark: SparkSession, data_dir: str, rule: str
) -> DataFrame:
    checks = [
        check for check in patients.build_validation_checks() if check.rule == rule
    ]
    return find_violations(
        read_table(spark, data_dir, "patient_requests"), [REQUEST_ID], checks
    )


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-form purchase requests into typed columns in training order, dropping extra fields."""
    return aligned_purchase_requests(spark, data_dir).distinct()


ALIGN_COLUMNS_SQL = f"""
WITH {PURCHASE_RECORDS_SQL} SELECT request_id, {each("@", purchases.FEATURES.names)} FROM aligned_purchases"""


def check_required_columns(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report required keys missing from purchase requests. In strict mode, raise on any violation."""
    requests_df = read_payloads(spark, data_dir, "purchase_requests")
    return _report_violations(
        purchases.RECORD_FORMAT.key_violations(requests_df, [REQUEST_ID]), strict
    )


CHECK_REQUIRED_COLUMNS_SQL = f"""
WITH {PURCHASE_RECORDS_SQL}
SELECT request_id, unnest(lacks) AS column_name, 'missing_column' AS rule, 'error' AS severity FROM purchase_records
UNION ALL SELECT request_id, 'payload', 'unreadable', 'error' FROM purchase_records WHERE keys IS NULL"""


def check_exact_columns(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report missing or unexpected keys in wine requests. In strict mode, raise on any violation."""
    return _report_violations(
        wines.RECORD.key_violations(
            read_payloads(spark, data_dir, "wine_requests"), [REQUEST_ID]
        ),
        strict,
    )


CHECK_EXACT_COLUMNS_SQL = f"""
WITH {WINE_RECORDS_SQL}
SELECT request_id, unnest(lacks) AS column_name, 'missing_column' AS rule, 'error' AS severity FROM wine_records
UNION ALL SELECT request_id, unnest(extra), 'extra_column', 'error' FROM wine_records
UNION ALL SELECT request_id, 'payload', 'unreadable', 'error' FROM wine_records WHERE keys IS NULL"""


def check_not_missing(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report null or NaN features in patient requests. In strict mode, raise on any violation."""
    return _report_violations(
        _find_patient_violations(spark, data_dir, "missing").drop("value"), strict
    )


CHECK_NOT_MISSING_SQL = f"""
WITH {PATIENT_REQUESTS_SQL}
SELECT request_id, column_name, rule, 'error' AS severity FROM faults WHERE rule = 'missing'"""


def check_binary(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report flags in patient requests that are neither 0 nor 1. In strict mode, raise on any violation."""
    return _report_violations(
        _find_patient_violations(spark, data_dir, "binary"), strict
    )


CHECK_BINARY_SQL = f"""
WITH {PATIENT_REQUESTS_SQL}
SELECT request_id, column_name, rule, 'error' AS severity, value FROM faults WHERE rule = 'binary'"""


def check_range(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report out-of-range measurements in patient requests. In strict mode, raise on any violation."""
    return _report_violations(
        _find_patient_violations(spark, data_dir, "range"), strict
    )


CHECK_RANGE_SQL = f"""
WITH {PATIENT_REQUESTS_SQL}
SELECT request_id, column_name, rule, 'error' AS severity, value, low, high FROM faults WHERE rule = 'range'"""


def warn_unknown_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each categorical value in a purchase request that is outside its domain."""
    requests_df = aligned_purchase_requests(spark, data_dir)
    return find_violations(
        requests_df, [REQUEST_ID], purchases.category_warnings()
    ).distinct()


WARN_UNKNOWN_CATEGORY_SQL = f"""
WITH {PURCHASE_RECORDS_SQL}
SELECT request_id, 'gender' AS column_name, 'unknown_category' AS rule, 'warning' AS severity, gender AS value
FROM aligned_purchases WHERE gender IS NULL OR gender NOT IN ('M', 'F')
UNION ALL SELECT request_id, 'city_category', 'unknown_category', 'warning', city_category
FROM aligned_purchases WHERE city_category IS NULL OR city_category NOT IN ('A', 'B', 'C')"""


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write patient requests as accepted or quarantined, and return each request's status and first error."""
    validated = patient_segmentation.gate(
        read_table(spark, data_dir, "patient_requests")
    )
    return publish_validated_requests(
        validated, scratch_path(spark, "patients")
    ).select(REQUEST_ID, "accepted", "error_column", "error_rule")


VALIDATION_GATE_SQL = f"""
WITH {PATIENT_REQUESTS_SQL}
SELECT request_id, error_rule IS NULL AS accepted, error_column, error_rule FROM judged_patients"""


def wine_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write wine requests as accepted or quarantined, and report the keys that caused each rejection."""
    validated = validate_payloads(
        read_payloads(spark, data_dir, "wine_requests"), wines.RECORD
    )
    published_df = publish_validated_requests(validated, scratch_path(spark, "wines"))
    return published_df.select(
        REQUEST_ID, "accepted", "error_rule", "missing_keys", "extra_keys", "empty_keys"
    )


_NULL_KEYS_SQL = ", ".join(
    f"if({name} IS NULL, '{key}', NULL)" for name, key in wines.MEASUREMENTS.items()
)

WINE_VALIDATION_GATE_SQL = f"""
WITH {WINE_RECORDS_SQL}
SELECT request_id, error_rule IS NULL AS accepted, error_rule,
       if(error_rule = 'columns', coalesce(array_to_string(list_sort(lacks), ','), ''), NULL) AS missing_keys,
       if(error_rule = 'columns', coalesce(array_to_string(list_sort(extra), ','), ''), NULL) AS extra_keys,
       if(error_rule = 'missing', concat_ws(',', {_NULL_KEYS_SQL}), NULL) AS empty_keys
FROM judged_wines"""


def purchase_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write purchase requests as accepted or quarantined, and report the keys that caused each rejection."""
    validated = validate_payloads(
        read_payloads(spark, data_dir, "purchase_requests"), purchases.RECORD_FORMAT
    )
    published_df = publish_validated_requests(
        validated, scratch_path(spark, "purchases")
    )
    return published_df.select(
        REQUEST_ID, "accepted", "error_rule", "missing_keys", "empty_keys"
    )


PURCHASE_VALIDATION_GATE_SQL = f"""
WITH {PURCHASE_RECORDS_SQL},
judged AS (
    SELECT *, concat_ws(',', {each("if(@ IS NULL, '@', NULL)", purchases.FEATURES.numbers)}) AS empties,
           CASE WHEN keys IS NULL THEN 'unreadable' WHEN len(lacks) > 0 THEN 'columns'
                WHEN empties <> '' THEN 'missing' END AS error_rule
    FROM purchase_records
)
SELECT request_id, error_rule IS NULL AS accepted, error_rule,
       if(error_rule = 'columns', array_to_string(list_sort(lacks), ','), NULL) AS missing_keys,
       if(error_rule = 'missing', empties, NULL) AS empty_keys
FROM judged"""
