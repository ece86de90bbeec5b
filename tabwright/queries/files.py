"""Queries for CSV upload ingestion, exports and model persistence."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.domains import patients, purchases, wines
from tabwright.domains.tables import read_table, table_path
from tabwright.plans import patient_records, upload_loading, wine_uploads
from tabwright.plans.ingestion import check_purchase_files, ingest_lines
from tabwright.plans.patient_segmentation import load_segmentation, save_segmentation
from tabwright.queries.datasets import (
    cohort_and_model,
    label_domains,
    save_prototype_model,
    uploads,
)
from tabwright.queries.datasets_sql import COHORT_SQL, PLAUSIBLE_RANGES, POINT_SQL, each
from tabwright.runtime import scratch_path, create_small_df, repartition_for_parallelism
from tabwright.sources.csv_files import CsvLayout, export_csv, read_exported_csv
from tabwright.sources.documents import read_feature_list, save_feature_list
from tabwright.sources.outputs import get_latest_version_path, publish
from tabwright.sources.uploads import validate_files, infer_types

_IS_DECIMAL_SQL = (
    r"regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
)

_UPLOADS_SQL = """
raw_fields AS (
    SELECT *, if(feed IN ('red', 'white'), regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
                                           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)) AS raw
    FROM upload_lines WHERE line <> ''
),
split_lines AS (SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS fields FROM raw_fields),
headers AS (SELECT feed, file_id, fields AS names FROM split_lines WHERE line_no = 0),
data_lines AS (
    SELECT feed, file_id, line_no, names, len(fields) = len(names) AS fits,
           [if(f IN ('', 'NA', 'NaN'), NULL, f) FOR f IN fields] AS cells
    FROM split_lines LEFT JOIN headers USING (feed, file_id) WHERE line_no > 0
)"""


def _select_cells_sql(layout: CsvLayout) -> str:
    return "[" + each("cells[list_position(names, '@')]", layout.headers.values()) + "]"


def _parsed_sql(layout: CsvLayout, feeds: str, tag: str = "") -> str:
    select_exprs = [
        f"if(status = 'ok', try_cast(picked[{i}] AS DOUBLE), NULL) AS {name}"
        for i, name in enumerate(layout.types, 1)
    ]
    return f"""
    WITH {_UPLOADS_SQL}
    SELECT file_id, line_no, {tag}
           CASE WHEN names IS NULL THEN 'no_header' WHEN NOT fits THEN 'field_count'
                WHEN len([cell FOR cell IN picked IF NOT {_IS_DECIMAL_SQL}]) > 0 THEN 'not_number'
                ELSE 'ok' END AS status,
           {", ".join(select_exprs)}
    FROM (SELECT *, {_select_cells_sql(layout)} AS picked FROM data_lines WHERE feed IN ({feeds}))"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded patient files into typed rows using each file's own header, flagging malformed lines."""
    parsed_df = ingest_lines(
        uploads(spark, data_dir, "patients"),
        patients.CSV_LAYOUT,
        scratch_path(spark, "patients"),
    )
    return parsed_df.select("file_id", "line_no", "status", *patients.CSV_LAYOUT.types)


CSV_SCAN_SQL = _parsed_sql(patients.CSV_LAYOUT, "'patients'")


def csv_scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse red and white wine uploads (semicolon-delimited, quoted headers) into one table with a source tag."""
    parsed_df = ingest_lines(
        uploads(spark, data_dir, *wines.SOURCE_CODES),
        wines.CSV,
        scratch_path(spark, "wines"),
    )
    return parsed_df.select(
        "file_id", "line_no", wines.source_from_feed(), "status", *wines.CSV.types
    )


CSV_SCAN_DELIMITED_SQL = _parsed_sql(
    wines.CSV, "'red', 'white'", tag="(feed = 'white')::INT AS tipo,"
)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file from all of its lines."""
    separators = dict.fromkeys(wines.SOURCE_CODES, wines.CSV.separator)
    return infer_types(
        repartition_for_parallelism(read_table(spark, data_dir, "upload_lines")),
        separators,
    )


CSV_TYPE_INFERENCE_SQL = f"""
WITH {_UPLOADS_SQL},
named AS (SELECT feed, file_id, unnest(range(len(names)))::INT AS place, unnest(names) AS column_name FROM headers),
seen AS (
    SELECT named.*, line_no, cells[place + 1] AS cell
    FROM named LEFT JOIN (FROM data_lines WHERE fits) USING (feed, file_id)
)
SELECT feed, file_id, place AS position, column_name,
       CASE WHEN count(line_no) = 0 THEN 'string'
            WHEN bool_and(coalesce(regexp_full_match(cell, '[+-]?[0-9]{{1,18}}'), false)) THEN 'bigint'
            WHEN bool_and(coalesce({_IS_DECIMAL_SQL}, true)) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) AS n_rows, count(line_no) - count(cell) AS n_missing
FROM seen GROUP BY feed, file_id, place, column_name"""


def purchase_file_check(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate each uploaded purchase file for training. In strict mode, raise if a required column is missing."""
    lines_df = uploads(spark, data_dir, "purchases")
    domains = label_domains(spark, data_dir)
    return check_purchase_files(
        lines_df, domains, scratch_path(spark, "files"), strict=strict
    ).drop("feed")


_UPLOADED_LABELS_SQL = each(
    "SELECT file_id, '@' AS target, cells[list_position(names, '@')] AS label FROM own WHERE fits",
    purchases.TARGETS,
    " UNION ",
)

PURCHASE_FILE_CHECK_SQL = f"""
WITH {_UPLOADS_SQL},
own AS (SELECT *, {_select_cells_sql(purchases.CSV)} AS picked FROM data_lines WHERE feed = 'purchases'),
strays AS (FROM ({_UPLOADED_LABELS_SQL}) ANTI JOIN label_domains USING (target, label) WHERE label IS NOT NULL),
files AS (
    SELECT file_id AS id,
           concat_ws(',', {each("if(list_contains(names, '@'), NULL, '@')", purchases.CSV.types)}) AS lacks
    FROM (SELECT DISTINCT feed, file_id FROM upload_lines WHERE feed = 'purchases')
    LEFT JOIN headers USING (feed, file_id)
)
SELECT id AS file_id, lacks = '' AS accepted, lacks AS missing_columns,
       if(accepted, (SELECT count(*) FROM own WHERE file_id = id AND fits), NULL) AS n_rows,
       if(accepted, (SELECT count(*) FROM own WHERE file_id = id AND NOT fits), NULL) AS n_malformed,
       if(accepted, (SELECT coalesce(sum(len(picked) - list_count(picked)), 0)::BIGINT
                     FROM own WHERE file_id = id AND fits), NULL) AS n_missing,
       if(accepted, (SELECT count(*) FROM strays WHERE file_id = id), NULL) AS n_unknown_labels
FROM files"""


def upload_label_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each out-of-domain label in uploaded purchase files that have all required columns."""
    lines_df = uploads(spark, data_dir, "purchases")
    domains = label_domains(spark, data_dir)
    _, warnings_df = validate_files(lines_df, purchases.CSV, purchases.TARGETS, domains)
    return warnings_df.drop("feed", "severity")


UPLOAD_LABEL_WARNINGS_SQL = f"""
WITH {_UPLOADS_SQL},
asked AS (
    SELECT *, unnest({purchases.TARGETS}) AS target FROM data_lines
    WHERE feed = 'purchases' AND fits AND list_has_all(names, {list(purchases.CSV.types)})
),
labels AS (SELECT file_id, target, cells[list_position(names, target)] AS label FROM asked)
SELECT file_id, target, label, count(*) AS n_rows
FROM labels ANTI JOIN label_domains USING (target, label) WHERE label IS NOT NULL GROUP BY ALL"""


def training_upload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads into training tables and report each file's rejection reason and loaded and rejected row counts."""
    report_df = upload_loading.load(
        uploads(spark, data_dir, *upload_loading.FEEDS), scratch_path(spark, "tables")
    )
    return report_df.drop("absent_columns", "extra_columns")


def _loaded_sql(feeds: str, layout: CsvLayout) -> str:
    numeric_layout = replace(
        layout,
        types={
            name: dtype for name, dtype in layout.types.items() if dtype != "string"
        },
    )
    return f"""
    SELECT feed, file_id, line_no, names, cells, list_has_all(names, {list(layout.headers.values())}) AS is_whole,
           {_select_cells_sql(layout)} AS picked,
           fits AND len([cell FOR cell IN {_select_cells_sql(numeric_layout)} IF NOT {_IS_DECIMAL_SQL}]) = 0 AS is_sound
    FROM (SELECT DISTINCT feed, file_id FROM upload_lines WHERE feed IN ({feeds}))
    LEFT JOIN headers USING (feed, file_id)
    LEFT JOIN (SELECT * EXCLUDE (names) FROM data_lines) USING (feed, file_id)"""


TRAINING_UPLOAD_LOAD_SQL = f"""
WITH {_UPLOADS_SQL},
judged AS (
    {_loaded_sql("'patients'", patients.CSV_LAYOUT)} UNION ALL {_loaded_sql("'purchases'", purchases.CSV)}
    UNION ALL {_loaded_sql("'red', 'white'", wines.CSV)}
),
files AS (
    SELECT feed, file_id, min(line_no) FILTER (len(cells) > len(names)) AS first_long, count(line_no) AS n_data,
           CASE WHEN count(names) = 0 THEN 'no_header' WHEN NOT bool_and(is_whole) THEN 'columns'
                WHEN first_long IS NOT NULL THEN 'too_long' END AS error_rule,
           count(*) FILTER (is_sound) AS n_sound, sum(if(is_sound, len(picked) - list_count(picked), 0)) AS n_gaps
    FROM judged GROUP BY feed, file_id
)
SELECT feed, file_id, error_rule, if(error_rule = 'too_long', first_long, NULL) AS error_line,
       if(error_rule IS NULL, n_sound, 0) AS n_loaded, if(error_rule IS NULL, n_gaps, 0)::BIGINT AS n_missing,
       n_data - n_loaded AS n_set_aside
FROM files"""


def wine_upload_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fully grown random forest on the features in the wine uploads and return each line's status and grade."""
    result_df = wine_uploads.train(
        uploads(spark, data_dir, *wines.SOURCE_CODES), scratch_path(spark, "model")
    )
    return result_df.withColumn("line_no", F.col("line_no").cast("int"))


def patient_record_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploaded patient records with the saved default prototype model.

    Valid records get a cluster and assignment margin; invalid records get a validation error.
    """
    lines_df = uploads(spark, data_dir, "patients")
    model_path = save_prototype_model(spark, data_dir)
    scored_df = patient_records.score_lines(
        lines_df, model_path, scratch_path(spark, "scores")
    ).all_requests()
    assignment_columns = ["cluster_no", "nearest", "second", "ratio"]
    return scored_df.select(
        *patient_records.LINE_KEYS, "error_rule", "error_column", *assignment_columns
    )


def _record_error_sql(name: str, header: str) -> str:
    violation_clause = (
        "NOT BETWEEN {} AND {} THEN ['range'"
        if name in PLAUSIBLE_RANGES
        else "NOT IN (0, 1) THEN ['binary'"
    )
    violation_clause = violation_clause.format(*PLAUSIBLE_RANGES.get(name, ()))
    return f"WHEN {name} IS NULL THEN ['missing', '{header}'] WHEN {name} {violation_clause}, '{header}']"


PATIENT_RECORD_SCORE_SQL = f"""
WITH {_UPLOADS_SQL}, {COHORT_SQL},
records AS (
    SELECT *, [h FOR h IN {sorted(patients.REQUEST_CSV_LAYOUT.headers.values())} IF NOT list_contains(names, h)] AS lacks,
           [if({_IS_DECIMAL_SQL}, try_cast(cell AS DOUBLE), NULL) FOR cell IN {_select_cells_sql(patients.REQUEST_CSV_LAYOUT)}] AS x,
           {", ".join(f"x[{position}] AS {name}" for position, name in enumerate(patients.FEATURES.names, 1))}
    FROM data_lines WHERE feed = 'patients'
),
judged AS (
    SELECT *, CASE WHEN fits IS NOT TRUE THEN ['unreadable']
                   WHEN len(lacks) > 0 THEN ['columns', array_to_string(lacks, ',')]
                   {" ".join(_record_error_sql(*column) for column in patients.REQUEST_CSV_LAYOUT.headers.items())}
              END AS fault
    FROM records
),
assigned AS (
    SELECT file_id, line_no, first(cluster_no ORDER BY distance, cluster_no) AS cluster_no,
           list_sort(list(distance)) AS d
    FROM (SELECT *, list_distance({POINT_SQL}, centre) AS distance FROM judged, cohort_scale, centres)
    WHERE fault IS NULL GROUP BY file_id, line_no
)
SELECT file_id, line_no, fault[1] AS error_rule, fault[2] AS error_column, cluster_no, d[1] AS "nearest",
       d[2] AS "second", d[2] / nullif(d[1], 0) AS ratio
FROM judged LEFT JOIN assigned USING (file_id, line_no)"""


def csv_sink(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export labelled purchases as CSV to ``output`` and read them back.

    The round trip preserves all values except NaN and empty strings, which become null.
    """
    purchases_df = read_table(spark, data_dir, "purchases").select(
        purchases.ID, *purchases.FEATURES.columns, "note"
    )
    with publish(spark, output or scratch_path(spark, "export")) as version_dir:
        export_csv(purchases_df, version_dir)
    return read_exported_csv(spark, version_dir, purchases_df.schema.toDDL())


CSV_SINK_SQL = f"""
SELECT * EXCLUDE (store_id, sold_at) REPLACE (
    {each("nullif(@, '') AS @", [*purchases.CATEGORIES, *purchases.TARGETS, "note"])},
    if(isnan(purchase_amount), NULL, purchase_amount) AS purchase_amount
) FROM purchases"""


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each workflow's features and their roles as JSON, in source table column order, and read them back."""

    def read_raw_table(table_name: str) -> DataFrame:
        return spark.read.parquet(table_path(data_dir, table_name))

    wines_df = (
        read_raw_table("red_wines")
        .unionByName(read_raw_table("white_wines"))
        .withColumn(wines.SOURCE, F.lit(None))
    )
    specs = {
        "patients": patients.FEATURES.in_order_of(read_raw_table("patients")),
        "wines": wines.FEATURES.in_order_of(wines_df),
        "purchases": purchases.FEATURES.in_order_of(read_raw_table("purchases")),
    }
    with publish(spark, scratch_path(spark, "features")) as version_dir:
        for workflow, spec in specs.items():
            save_feature_list(spark, f"{version_dir}/{workflow}", spec)
    manifest_dfs = [
        read_feature_list(spark, f"{version_dir}/{name}").select(
            F.lit(name).alias("workflow"), "*"
        )
        for name in specs
    ]
    return reduce(DataFrame.unionByName, manifest_dfs)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a segmentation model, then return the reloaded scaling parameters and centroids."""
    model_path = scratch_path(spark, "segmentation")
    with publish(spark, model_path) as version_dir:
        save_segmentation(spark, version_dir, cohort_and_model(spark, data_dir)[1])
    model = load_segmentation(spark, get_latest_version_path(spark, model_path))
    scaler = model.preprocessor
    rows = [
        (
            cluster_no,
            position,
            name,
            scaler.means.get(name, 0.0),
            scaler.deviations.get(name, 1.0),
            centroid[position],
        )
        for cluster_no, centroid in model.centres.items()
        for position, name in enumerate(scaler.spec.scaled + scaler.spec.flags)
    ]
    schema = "cluster_no int, position int, feature string, mean double, deviation double, centre double"
    return create_small_df(spark, rows, schema)


MODEL_SAVE_LOAD_SQL = f"""
WITH {COHORT_SQL}
SELECT cluster_no, unnest(range(len(centre)))::INT AS position,
       unnest({patients.FEATURES.scaled + patients.FEATURES.flags}) AS feature,
       unnest([{each("mean_@", patients.FEATURES.scaled)}, {each("0", patients.FEATURES.flags)}]) AS mean,
       unnest([{each("deviation_@", patients.FEATURES.scaled)}, {each("1", patients.FEATURES.flags)}]) AS deviation,
       unnest(centre) AS centre
FROM centres, cohort_scale"""
