"""Load uploaded CSV files into typed training tables, quarantining malformed lines."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.domains import patients, purchases, wines
from tabwright.errors import InvalidInput
from tabwright.operators.lookup import lookup_join
from tabwright.operators.profiling import union_all
from tabwright.runtime import run_concurrently, materialize, staged
from tabwright.sources.csv_files import CsvLayout
from tabwright.sources.inputs import converted
from tabwright.sources.lines import line_id, read_lines
from tabwright.sources.outputs import publish
from tabwright.sources.uploads import (
    FILE_KEY_COLUMNS,
    has_invalid_number,
    extract_headers,
    with_cells,
)


@dataclass(frozen=True)
class Feed:
    """Configuration for an upload feed: its CSV layout, destination table, ID column and constant columns to add."""

    layout: CsvLayout
    table: str
    id_column: str
    tags: Mapping[str, int]


FEEDS = {
    "patients": Feed(patients.CSV_LAYOUT, "patients", patients.ID, {}),
    "purchases": Feed(purchases.CSV, "purchases", purchases.ID, {}),
    **{
        name: Feed(wines.CSV, f"{name}_wines", wines.SAMPLE_ID, {wines.SOURCE: code})
        for name, code in wines.SOURCE_CODES.items()
    },
}


def read_folders(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each feed's CSV file or directory and union the lines into one DataFrame."""
    return union_all(read_lines(spark, path, feed) for feed, path in paths.items())


def load(lines: DataFrame, output: str, *, strict: bool = False) -> DataFrame:
    """Publish one table per feed, a ``quarantine`` of rejected data lines and a ``files`` report. Returns the report.

    A whole file is rejected if it has no header ('no_header'), lacks required columns ('columns') or has a line with
    too many fields ('too_long'), which indicates an unescaped delimiter. In other files, lines with too few fields
    ('too_short') or an invalid number ('not_number') are quarantined. In strict mode, a rejected file fails the job
    before anything is published.
    """
    spark = lines.sparkSession
    validated_dfs, report_dfs = zip(
        *run_concurrently(
            spark, [partial(_validate_feed, lines, name) for name in FEEDS]
        )
    )
    report_df = union_all(report_dfs)
    if strict:
        _fail_on_rejected_file(report_df)

    tables = {
        feed.table: _typed(df, feed) for feed, df in zip(FEEDS.values(), validated_dfs)
    }
    tables["quarantine"] = union_all(
        df.filter("reason IS NOT NULL").drop("cells") for df in validated_dfs
    )
    tables["files"] = report_df
    with publish(spark, output) as output_dir:
        run_concurrently(
            spark,
            [
                partial(table.write.parquet, f"{output_dir}/{name}")
                for name, table in tables.items()
            ],
        )
    return spark.read.schema(report_df.schema).parquet(f"{output_dir}/files")


def _fail_on_rejected_file(report_df: DataFrame) -> None:
    if (
        file := report_df.filter("error_rule IS NOT NULL")
        .orderBy(*FILE_KEY_COLUMNS)
        .first()
    ):
        details = {
            "too_long": f" in line {file.error_line}",
            "columns": f": it lacks {file.absent_columns}",
        }
        reason = f"'{file.error_rule}'{details.get(file.error_rule, '')}"
        raise InvalidInput(
            f"The {file.feed} file {file.file_id} has the fault {reason}."
        )


def _validate_feed(lines: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Validate one feed. Returns its data lines with ``cells`` and any rejection ``reason``, and a per-file report."""
    feed_lines_df = lines.filter(F.col("feed") == feed)
    layout = FEEDS[feed].layout
    headers_df = materialize(extract_headers(feed_lines_df, layout.separator))
    line_error = F.when(F.col("_surplus") > 0, "too_long").when(
        F.col("_surplus") < 0, "too_short"
    )
    line_error = line_error.when(has_invalid_number(layout), "not_number").alias(
        "fault"
    )
    parsed_df = with_cells(feed_lines_df, layout, headers_df).withColumnRenamed(
        "_is_data", "is_data"
    )
    checked_df = staged(
        parsed_df.select(
            *FILE_KEY_COLUMNS,
            "line_no",
            "line",
            "is_data",
            F.col("_cells").alias("cells"),
            line_error,
        )
    )

    is_data = F.col("is_data")
    is_valid = is_data & F.isnull("fault")
    counts_df = checked_df.groupBy(*FILE_KEY_COLUMNS).agg(
        F.min(F.when(is_data & (F.col("fault") == "too_long"), F.col("line_no"))).alias(
            "first_long"
        ),
        F.count_if(is_data).alias("n_data"),
        F.count_if(is_valid).alias("n_sound"),
        F.sum(
            F.when(
                is_valid,
                sum(F.isnull(f"cells.{name}").cast("int") for name in layout.types),
            )
        ).alias("n_gaps"),
    )
    required_columns = F.lit(list(layout.headers.values()))
    missing_columns = F.array_except(required_columns, "names")
    file_error = F.when(F.isnull("names"), "no_header").when(
        F.size(missing_columns) > 0, "columns"
    )
    file_error = file_error.when(F.isnotnull("first_long"), "too_long")
    n_loaded = F.when(file_error.isNull(), F.col("n_sound")).otherwise(0)
    report_df = materialize(
        counts_df.join(headers_df, FILE_KEY_COLUMNS, "left").select(
            *FILE_KEY_COLUMNS,
            file_error.alias("error_rule"),
            F.when(file_error == "too_long", F.col("first_long")).alias("error_line"),
            n_loaded.alias("n_loaded"),
            F.when(n_loaded > 0, F.col("n_gaps")).otherwise(0).alias("n_missing"),
            (F.col("n_data") - n_loaded).alias("n_set_aside"),
            missing_columns.alias("absent_columns"),
            F.array_except("names", required_columns).alias("extra_columns"),
        )
    )
    rejected_files_df = report_df.filter("error_rule IS NOT NULL").select(
        *FILE_KEY_COLUMNS, "error_rule"
    )
    validated_df = lookup_join(
        checked_df.filter(is_data),
        rejected_files_df,
        FILE_KEY_COLUMNS,
        spread_by=["line_no"],
    )
    return (
        validated_df.select(
            *FILE_KEY_COLUMNS,
            "line_no",
            "line",
            "cells",
            F.coalesce("error_rule", "fault").alias("reason"),
        ),
        report_df,
    )


def _typed(validated_df: DataFrame, feed: Feed) -> DataFrame:
    value_columns = [
        converted(F.col("cells")[name], dtype).alias(name)
        for name, dtype in feed.layout.types.items()
    ]
    tag_columns = [F.lit(value).alias(name) for name, value in feed.tags.items()]
    return validated_df.filter("reason IS NULL").select(
        line_id().alias(feed.id_column), *tag_columns, *value_columns
    )
