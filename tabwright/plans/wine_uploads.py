"""Train a wine quality random forest directly on uploaded files, inferring features from their headers."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.classifiers.base import Learner
from tabwright.classifiers.forest import FULL_DEPTH
from tabwright.classifiers.model import Classifier
from tabwright.domains import wines
from tabwright.errors import InvalidInput
from tabwright.functions.delimited import as_decimal, is_decimal, split_fields, unquote
from tabwright.operators.lookup import lookup_join
from tabwright.operators.spec import NUMERIC, FeatureSpec
from tabwright.operators.splitting import is_test, stratified_split_by_label
from tabwright.plans.wine_grading import BALANCED_FOREST, save_model
from tabwright.runtime import SEED, collect_bounded, materialize, staged
from tabwright.sources.inputs import converted
from tabwright.sources.outputs import publish
from tabwright.sources.uploads import FILE_KEY_COLUMNS, extract_headers

log = logging.getLogger(__name__)

FULL_DEPTH_FOREST = replace(BALANCED_FOREST, max_depth=FULL_DEPTH)

MAX_FEATURES = 10_000

# Files are keyed by name without the extension, so directory and table inputs get the same train/test split.
IDS = [wines.SOURCE, "file", "line_no"]


def train(
    lines: DataFrame,
    output: str,
    learner: Learner = FULL_DEPTH_FOREST,
    *,
    strict: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Train and publish a model for the wine scoring jobs. Returns each data line's status and prediction.

    The features are the source and each non-label column that is numeric in over half of the readable lines; the
    other column names are published as ``unused_columns``. A line is 'unreadable' if its field count differs from
    its header's, and 'incomplete' if it lacks a feature or an integer grade; both are quarantined in ``set_aside``
    with their raw text. The rest are split into 'train' and 'test'. In strict mode, a line with too many fields
    fails the job.
    """
    spark = lines.sparkSession
    wine_lines_df = lines.filter(F.col("feed").isin(*wines.SOURCE_CODES))
    headers_df = materialize(extract_headers(wine_lines_df, wines.CSV.separator))
    with_headers_df = lookup_join(
        wine_lines_df.filter("line_no > 0 AND line <> ''"),
        headers_df,
        FILE_KEY_COLUMNS,
        spread_by=["line_no"],
    )
    parsed_df = staged(
        with_headers_df.withColumn(
            "fields",
            F.transform(split_fields(F.col("line"), wines.CSV.separator), unquote),
        )
    )
    if strict and (
        bad_row := parsed_df.filter("size(fields) > size(names)")
        .orderBy(*FILE_KEY_COLUMNS, "line_no")
        .first()
    ):
        raise InvalidInput(
            f"Line {bad_row.line_no} of the {bad_row.feed} file {bad_row.file_id} has too many fields."
        )

    feature_names = _feature_names(parsed_df)
    log.info("Wine features: %s", ", ".join(feature_names))
    # Name columns by position, since headers can contain arbitrary text or differ only in case.
    field_mapping = {
        name if name == wines.SOURCE else f"feature_{index}": name
        for index, name in enumerate(feature_names)
    }
    spec = FeatureSpec(dict.fromkeys(field_mapping, NUMERIC), targets=(wines.LABEL,))
    typed_df = staged(_typed(parsed_df, field_mapping))
    is_complete = F.col("is_readable") & spec.is_usable(wines.LABEL)
    split_df = staged(
        stratified_split_by_label(
            typed_df.filter(is_complete).drop("line"),
            IDS,
            wines.LABEL,
            wines.TEST_FRACTION,
            seed=seed,
        )
    )
    model = Classifier.fit(split_df.filter(~is_test()), IDS, spec, wines.LABEL, learner)

    key_columns = ["file_id", "line_no", wines.SOURCE]
    status = (
        F.when(F.col("is_readable"), "incomplete")
        .otherwise("unreadable")
        .alias("status")
    )
    quarantine_df = typed_df.filter(~is_complete).select(*key_columns, status, "line")
    predictions_df = model.predict(
        split_df.withColumnRenamed("split", "status"),
        [*key_columns, "status", wines.LABEL],
    )
    result_df = predictions_df.unionByName(
        quarantine_df, allowMissingColumns=True
    ).select(
        *key_columns,
        "status",
        F.lit(",".join(feature_names)).alias("features"),
        wines.LABEL,
        "predicted",
        "confidence",
    )
    unused_columns_df = headers_df.select(
        F.explode(F.array_except("names", F.lit(feature_names))).alias("name")
    )
    with publish(spark, output) as output_dir:
        save_model(spark, output_dir, model, field_mapping)
        unused_columns_df.groupBy("name").agg(
            F.count("*").alias("n_files")
        ).write.parquet(f"{output_dir}/unused_columns")
        quarantine_df.write.parquet(f"{output_dir}/set_aside")
        result_df.write.parquet(f"{output_dir}/lines")
    return spark.read.parquet(f"{output_dir}/lines")


def _field(name: Column) -> Column:
    return F.get("fields", F.array_position("names", name).cast("int") - 1)


def _is_readable() -> Column:
    return F.array_size("fields").eqNullSafe(F.array_size("names"))


def _feature_names(parsed_df: DataFrame) -> list[str]:
    readable_df = parsed_df.filter(_is_readable())
    numeric_name = F.explode(
        F.filter(F.array_distinct("names"), lambda name: is_decimal(_field(name)))
    ).alias("name")
    mostly_numeric_df = (
        readable_df.select(numeric_name)
        .groupBy("name")
        .count()
        .filter(2 * F.col("count") > readable_df.count())
    )
    numeric_columns = {
        row.name
        for row in collect_bounded(mostly_numeric_df, MAX_FEATURES, "numeric columns")
    }
    return sorted(numeric_columns - {wines.LABEL} | {wines.SOURCE})


def _typed(parsed_df: DataFrame, field_mapping: dict[str, str]) -> DataFrame:
    measurements = {
        column: as_decimal(_field(F.lit(name)))
        for column, name in field_mapping.items()
        if column != wines.SOURCE
    }
    return parsed_df.select(
        wines.source_from_feed(),
        "file_id",
        F.regexp_replace(F.col("file_id").cast("string"), r"\.csv$", "").alias("file"),
        F.col("line_no").cast("bigint"),
        "line",
        _is_readable().alias("is_readable"),
        converted(as_decimal(_field(F.lit(wines.LABEL))), "int").alias(wines.LABEL),
        *(value.alias(column) for column, value in measurements.items()),
    )
