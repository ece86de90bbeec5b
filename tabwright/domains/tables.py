"""Schemas and read helpers for the tables used by the patient, wine and purchase workflows."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.domains import patients, wines

_PATIENT_FEATURES_SCHEMA = ", ".join(
    f"{name} double" for name in patients.FEATURES.names
)
_WINES_SCHEMA = f"sample_id bigint, {', '.join(f'{name} double' for name in wines.MEASUREMENTS)}, quality int"
_REQUEST_SCHEMA = "request_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz"

SCHEMAS = {
    "patients": (
        "patient_id bigint, age double, anaemia int, creatinine_phosphokinase int, diabetes int, "
        "ejection_fraction int, high_blood_pressure int, platelets double, serum_creatinine double, "
        "serum_sodium int, sex int, smoking int, time_days int, death_event int"
    ),
    "patient_requests": f"{_REQUEST_SCHEMA}, person_id bigint, {_PATIENT_FEATURES_SCHEMA}",
    "patient_prototypes": f"prototype_id bigint, k int, cluster_no int, {_PATIENT_FEATURES_SCHEMA}",
    "red_wines": _WINES_SCHEMA,
    "white_wines": _WINES_SCHEMA,
    "wine_requests": f"{_REQUEST_SCHEMA}, payload string",
    "purchases": (
        "purchase_id bigint, store_id bigint, sold_at timestamp_ntz, gender string, city_category string, "
        "occupation int, stay_years int, marital_status int, purchase_amount double, quantity int, "
        "product_category string, payment_method string, age_group string, note string"
    ),
    "purchase_requests": f"{_REQUEST_SCHEMA}, payload string",
    "label_domains": "target string, label string, label_no int",
    "past_predictions": (
        "prediction_id bigint, run_id bigint, target string, model_no int, actual string, predicted string, "
        "scored_at timestamp_ntz"
    ),
    "upload_lines": "file_id bigint, line_no int, feed string, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` in ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
