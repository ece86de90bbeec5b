"""Ingest uploaded CSV files into typed tables and validate them before training."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.domains import purchases
from tabwright.operators.labels import LabelDomains
from tabwright.sources.csv_files import CsvLayout
from tabwright.sources.lines import read_lines
from tabwright.sources.outputs import publish
from tabwright.sources.uploads import (
    STATUS_OK,
    validate_files,
    fail_on_rejected_files,
    infer_types,
    parse_lines,
)

log = logging.getLogger(__name__)


def ingest_lines(lines_df: DataFrame, layout: CsvLayout, output: str) -> DataFrame:
    """Parse the data lines, publish them partitioned by status, and read the output back.

    ``rows/status=ok`` is ready for training. The other partitions hold malformed lines with their raw text.
    """
    parsed_df = parse_lines(lines_df, layout).withColumn(
        "line", F.when(F.col("status") != STATUS_OK, F.col("line"))
    )
    with publish(lines_df.sparkSession, output) as folder:
        parsed_df.write.partitionBy("status").parquet(f"{folder}/rows")
    return lines_df.sparkSession.read.schema(parsed_df.schema).parquet(f"{folder}/rows")


def ingest_folder(
    spark: SparkSession, path: str, feed: str, layout: CsvLayout, output: str
) -> DataFrame:
    """Run ``ingest_lines`` on a folder of CSV files whose headers may differ."""
    return ingest_lines(read_lines(spark, path, feed), layout, output)


def publish_types(
    lines_df: DataFrame, separators: Mapping[str, str], output: str
) -> DataFrame:
    """Publish the inferred column types for each file and read the output back."""
    types_df = infer_types(lines_df, separators)
    with publish(lines_df.sparkSession, output) as folder:
        types_df.write.parquet(f"{folder}/types")
    return lines_df.sparkSession.read.schema(types_df.schema).parquet(f"{folder}/types")


def check_purchase_files(
    lines_df: DataFrame, domains: LabelDomains, output: str, *, strict: bool = False
) -> DataFrame:
    """Validate purchase files, publish a per-file report and unknown-label warnings, and return the report.

    Unknown labels never cause a file to be rejected. In strict mode, a file with a missing column fails the job.
    """
    spark = lines_df.sparkSession
    report_df, warnings_df = validate_files(
        lines_df, purchases.CSV, purchases.TARGETS, domains
    )
    if strict:
        fail_on_rejected_files(report_df)
    with publish(spark, output) as folder:
        report_df.write.parquet(f"{folder}/files")
        warnings_df.write.parquet(f"{folder}/warnings")
    log.info("Labels outside their domain, if any, are listed at %s/warnings.", folder)
    return spark.read.schema(report_df.schema).parquet(f"{folder}/files")
