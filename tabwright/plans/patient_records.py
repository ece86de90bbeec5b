"""Score semi-structured patient records that may have reordered, missing or extra fields."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.domains import patients
from tabwright.functions.columns import with_column_once
from tabwright.functions.delimited import as_decimal
from tabwright.operators.records import RecordFormat
from tabwright.operators.spec import FeatureSpec
from tabwright.operators.validation import with_first_error
from tabwright.plans.patient_segmentation import PatientScorer
from tabwright.plans.scoring import ScoringResult, write_scores
from tabwright.sources.csv_files import CsvLayout
from tabwright.sources.inputs import first_file
from tabwright.sources.lines import read_lines
from tabwright.sources.outputs import publish
from tabwright.sources.uploads import missing_headers, with_cells

LINE_KEYS = ("file_id", "line_no")


def score_files(
    spark: SparkSession, model_path: str, records: str, output: str
) -> ScoringResult:
    """Run ``score_lines`` on CSV or JSON Lines (.json or .jsonl) files."""
    is_json = ".json" in (first_file(spark, records) or "").lower()
    return score_lines(
        read_lines(spark, records, "patients"), model_path, output, is_json=is_json
    )


def score_lines(
    lines: DataFrame, model_path: str, output: str, *, is_json: bool = False
) -> ScoringResult:
    """Assign valid records to clusters using only the saved model, and quarantine the rest with their raw text.

    ``error_rule`` is 'unreadable' for malformed records, 'columns' for missing fields (listed in ``error_column``),
    or the rule failed by the first invalid field. Fields are identified by header name. Profile columns are null
    for clusters with no saved profile.
    """
    scorer = replace(
        PatientScorer.load(lines.sparkSession, model_path, strict=False), ids=LINE_KEYS
    )
    parsed_df = (_parse_json if is_json else _parse_csv)(lines, scorer.features)
    checked_df = with_first_error(
        parsed_df, patients.build_validation_checks(scorer.features)
    ).replace(patients.HEADERS, subset="error_column")
    is_malformed = F.isnull("absent")
    has_missing_fields = F.col("absent") != ""
    error_rule = (
        F.when(is_malformed, "unreadable")
        .when(has_missing_fields, "columns")
        .otherwise(F.col("error_rule"))
    )
    error_column = F.when(has_missing_fields, F.col("absent")).when(
        ~is_malformed, F.col("error_column")
    )
    validated_df = checked_df.select(
        *LINE_KEYS,
        *scorer.features.names,
        error_rule.isNull().alias("accepted"),
        error_rule.alias("error_rule"),
        error_column.alias("error_column"),
        F.when(error_rule.isNotNull(), F.col("line")).alias("line"),
    )
    with publish(lines.sparkSession, output) as folder:
        return write_scores(scorer, validated_df, folder)


def _parse_csv(lines: DataFrame, features: FeatureSpec) -> DataFrame:
    """Parse CSV lines into line keys, raw text, numeric features and ``absent`` (missing fields; null if malformed)."""
    layout = CsvLayout(dict.fromkeys(features.names, "double"), patients.HEADERS)
    feature_values = F.struct(
        *(as_decimal(F.col("_cells")[name]).alias(name) for name in features.names)
    )
    missing_fields = F.when(
        F.isnotnull("_cells"), F.array_join(F.sort_array(missing_headers(layout)), ",")
    )
    records_df = with_column_once(
        with_cells(lines, layout).filter("_is_data"), "_numbers", feature_values
    )
    return records_df.select(
        *LINE_KEYS, "line", missing_fields.alias("absent"), "_numbers.*"
    )


def _parse_json(lines: DataFrame, features: FeatureSpec) -> DataFrame:
    payloads_df = lines.filter("line <> ''").withColumn("payload", F.col("line"))
    records_df = RecordFormat(features, patients.HEADERS).gate(payloads_df)
    missing_fields = F.when(
        ~F.col("error_rule").eqNullSafe("unreadable"),
        F.coalesce("missing_keys", F.lit("")),
    )
    return records_df.select(
        *LINE_KEYS, "line", missing_fields.alias("absent"), *features.names
    )
