"""The row sets of ``datasets`` as common table expressions, for the SQL that stands beside the queries."""

from collections.abc import Iterable

from tabwright.domains import patients, purchases, wines
from tabwright.operators.records import RecordFormat
from tabwright.queries.datasets import DEFAULT_PROTOTYPE_K


def each(template: str, names: Iterable, separator: str = ", ") -> str:
    """SQL text repeated for each name, which replaces ``@`` in the template."""
    return separator.join(template.replace("@", str(name)) for name in names)


def _scale_sql(names: list[str], rows: str) -> str:
    means = each("if(min(@) = max(@), min(@), avg(@)) AS mean_@", names)
    deviations = each("if(min(@) = max(@), 1, stddev_pop(@)) AS deviation_@", names)
    return f"SELECT {means}, {deviations} FROM {rows} HAVING count(*) > 0"


Z_WINE_SQL = each("(@ - mean_@) / deviation_@ AS z_@", wines.FEATURES.names)

WINES_SQL = f"""
wines AS (SELECT 0 AS tipo, * FROM red_wines UNION ALL BY NAME SELECT 1 AS tipo, * FROM white_wines),
usable_wines AS (FROM wines WHERE quality IS NOT NULL AND {each("isfinite(@)", wines.MEASUREMENTS, " AND ")}),
wine_scale AS ({_scale_sql(wines.FEATURES.names, "usable_wines")})"""

USABLE_PURCHASES_SQL = f"""
usable_purchases AS (FROM purchases WHERE {each("isfinite(@::DOUBLE)", purchases.FEATURES.numbers, " AND ")}),
purchase_scale AS ({_scale_sql(purchases.FEATURES.numbers, "usable_purchases")})"""

PURCHASE_LABELS_SQL = f"""
purchase_labels AS (
    {each("SELECT '@' AS target, @ AS label, * FROM purchases WHERE @ IS NOT NULL", purchases.TARGETS, " UNION ALL ")}
)"""


def _records_sql(table: str, record: RecordFormat) -> str:
    """Each distinct request with its values, its ``keys`` (null if unreadable), what it ``lacks`` and has ``extra``."""
    expected = list(record.keys.values())
    text = """if(json_type(body, '$."@"') = 'VARCHAR', json_extract_string(body, '$."@"'), NULL)"""
    value = """try_cast(json_extract_string(body, '$."@"') AS DOUBLE)"""
    number = f"""if(json_type(body, '$."@"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite({value}), {value}, NULL)"""
    values = [
        f"{each(text if n in record.spec.categories else number, [k])} AS {n}"
        for n, k in record.keys.items()
    ]
    return f"""
    SELECT request_id, json_keys(body) AS keys, {", ".join(values)},
           [k FOR k IN {expected} IF NOT list_contains(json_keys(body), k)] AS lacks,
           list_distinct([k FOR k IN json_keys(body) IF NOT list_contains({expected}, k)]) AS extra
    FROM (SELECT DISTINCT request_id,
                 CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
          FROM {table})"""


WINE_RECORDS_SQL = f"""
wine_records AS ({_records_sql("wine_requests", wines.RECORD)}),
judged_wines AS (
    SELECT *, CASE WHEN keys IS NULL THEN 'unreadable'
                   WHEN len(lacks) + len(extra) > 0 THEN 'columns'
                   WHEN tipo IS NULL OR tipo NOT IN (0, 1) THEN 'tipo'
                   WHEN {each("@ IS NULL", wines.MEASUREMENTS, " OR ")} THEN 'missing' END AS error_rule
    FROM wine_records
),
valid_wines AS (FROM judged_wines WHERE error_rule IS NULL)"""

PURCHASE_RECORDS_SQL = f"""
purchase_records AS ({_records_sql("purchase_requests", purchases.RECORD_FORMAT)}),
aligned_purchases AS (FROM purchase_records WHERE keys IS NOT NULL AND len(lacks) = 0)"""


# The plausible range of each measurement, stated here again so that the SQL does not share a mistake with the code.
PLAUSIBLE_RANGES = {
    "age": (18, 110),
    "creatinine_phosphokinase": (10, 10_000),
    "ejection_fraction": (5, 90),
    "platelets": (10_000, 1_000_000),
    "serum_creatinine": (0.1, 15),
    "serum_sodium": (110, 160),
    "time_days": (0, 400),
}


def _violation_sql(name: str) -> str:
    """NaN is found by its text: DuckDB may fold ``isnan`` to false from Parquet statistics, which leave NaN out."""
    low, high = PLAUSIBLE_RANGES.get(name, ("NULL", "NULL"))
    broken = (
        "NOT BETWEEN low AND high THEN 'range'"
        if name in PLAUSIBLE_RANGES
        else "NOT IN (0, 1) THEN 'binary'"
    )
    return f"""
    SELECT DISTINCT request_id, '{name}' AS column_name, {patients.FEATURES.names.index(name)} AS place,
           {name} AS value, {low}::DOUBLE AS low, {high}::DOUBLE AS high,
           CASE WHEN {name} IS NULL OR {name}::VARCHAR LIKE '%nan' THEN 'missing' WHEN {name} {broken} END AS rule
    FROM patient_requests"""


PATIENT_REQUESTS_SQL = f"""
faults AS (FROM ({" UNION ALL ".join(map(_violation_sql, patients.FEATURES.names))}) WHERE rule IS NOT NULL),
first_faults AS (
    SELECT request_id, arg_min(column_name, place) AS error_column, arg_min(rule, place) AS error_rule
    FROM faults GROUP BY request_id
),
judged_patients AS (FROM (SELECT DISTINCT * FROM patient_requests) LEFT JOIN first_faults USING (request_id))"""

POINT_SQL = f"[{each('(@ - mean_@) / deviation_@', patients.FEATURES.scaled)}, {each('@', patients.FEATURES.flags)}]"

COHORT_SQL = f"""
cohort AS (FROM patients WHERE {each("isfinite(@::DOUBLE)", patients.FEATURES.names, " AND ")}),
cohort_scale AS ({_scale_sql(patients.FEATURES.scaled, "cohort")}),
centres AS (
    SELECT cluster_no, {POINT_SQL} AS centre FROM patient_prototypes, cohort_scale
    WHERE k = {DEFAULT_PROTOTYPE_K} AND {each("isfinite(@)", patients.FEATURES.names, " AND ")}
),
members AS (
    SELECT cohort.*, {POINT_SQL} AS point, cluster_no FROM cohort, cohort_scale, centres
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY list_distance(point, centre), cluster_no) = 1
),
profile AS (
    SELECT cluster_no, count(*) AS n_patients, {each("avg(@) AS mean_@", patients.FEATURES.names)},
           avg(death_event) AS death_rate
    FROM members GROUP BY cluster_no
)"""

ASSIGNED_REQUESTS_SQL = f"""{COHORT_SQL}, {PATIENT_REQUESTS_SQL},
request_distances AS (
    SELECT request_id, person_id, sent_at, cluster_no, list_distance({POINT_SQL}, centre) AS distance,
           row_number() OVER (PARTITION BY request_id ORDER BY distance, cluster_no) AS place
    FROM judged_patients, cohort_scale, centres WHERE error_rule IS NULL
),
assigned_requests AS (
    SELECT request_id, person_id, sent_at, arg_min(cluster_no, place) AS cluster_no, min(distance) AS "nearest",
           min(distance) FILTER (place > 1) AS "second", "second" / nullif("nearest", 0) AS ratio
    FROM request_distances GROUP BY request_id, person_id, sent_at
)"""

PREDICTIONS_SQL = """
predictions AS (SELECT DISTINCT * FROM past_predictions WHERE actual IS NOT NULL),
majorities AS (
    SELECT run_id, target, model_no, actual AS majority_label, count(*) AS n_majority FROM predictions
    GROUP BY run_id, target, model_no, actual
    QUALIFY row_number() OVER (PARTITION BY run_id, target, model_no ORDER BY count(*) DESC, actual) = 1
),
models AS (
    SELECT run_id, target, model_no, majority_label, n_majority, count(*) AS n_test,
           count(*) FILTER (actual = predicted) AS n_correct, n_correct / n_test AS accuracy,
           n_majority / n_test AS baseline
    FROM predictions JOIN majorities USING (run_id, target, model_no)
    GROUP BY run_id, target, model_no, majority_label, n_majority
),
pair_counts AS (SELECT run_id, target, model_no, actual, predicted, count(*) AS n FROM predictions GROUP BY ALL),
cells AS (
    SELECT run_id, target, model_no, actual, predicted, actual_no, predicted_no, coalesce(n, 0) AS n_rows
    FROM models
    JOIN (SELECT target, label AS actual, label_no AS actual_no FROM label_domains) USING (target)
    JOIN (SELECT target, label AS predicted, label_no AS predicted_no FROM label_domains) USING (target)
    LEFT JOIN pair_counts USING (run_id, target, model_no, actual, predicted)
),
matrix_rows AS (
    SELECT run_id, target, model_no, actual AS label, actual_no AS label_no, sum(n_rows)::BIGINT AS support,
           (sum(n_rows) FILTER (actual = predicted))::BIGINT AS tp,
           string_agg(n_rows::VARCHAR, ',' ORDER BY predicted_no, predicted) AS matrix_row
    FROM cells GROUP BY ALL
),
class_f1 AS (
    SELECT run_id, target, model_no, label, count(*) FILTER (actual = label) AS n_actual,
           2 * count(*) FILTER (actual = label AND predicted = label)
             / greatest(n_actual + count(*) FILTER (predicted = label), 1) AS f1
    FROM predictions JOIN label_domains USING (target) GROUP BY run_id, target, model_no, label
),
model_f1 AS (
    SELECT run_id, target, model_no, count(*)::INT AS n_classes, avg(f1) AS f1_macro,
           sum(f1 * n_actual) / greatest(sum(n_actual), 1) AS f1_weighted
    FROM class_f1 GROUP BY ALL
)"""
