"""Parse and validate uploaded CSV files, which each have their own header and may be malformed.

Files are represented as a table of lines: ``feed``, ``file_id``, ``line_no`` (0 is the header) and ``line``. Null and
empty lines are treated as absent. Header metadata is joined onto each line, so no file has to fit in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.errors import InvalidInput
from tabwright.functions.columns import with_column_once
from tabwright.functions.delimited import (
    is_decimal,
    is_integer,
    is_missing,
    split_fields,
    unquote,
)
from tabwright.operators.labels import LabelDomains
from tabwright.operators.lookup import lookup_join
from tabwright.operators.validation import WARNING
from tabwright.runtime import materialize
from tabwright.sources.csv_files import CsvLayout

FILE_KEY_COLUMNS = ["feed", "file_id"]
STATUS_OK = "ok"


def extract_headers(lines: DataFrame, separator: str) -> DataFrame:
    """Return one row per file that has a header, with its column names in ``names``."""
    names = F.transform(split_fields(F.col("line"), separator), unquote)
    return lines.filter("line_no = 0 AND line <> ''").select(
        *FILE_KEY_COLUMNS, names.alias("names")
    )


def with_cells(
    lines: DataFrame, layout: CsvLayout, headers: DataFrame | None = None
) -> DataFrame:
    """Join each line to its file's header, using ``headers`` if provided, and add these columns:

    - ``_is_data``: whether the line is a non-empty data line.
    - ``_places``: the header index of each layout column.
    - ``_surplus``: the line's field count minus the header's; null if the file has no header.
    - ``_cells``: for data lines with the expected field count, the layout columns as strings (null if the column
      is absent or the value is missing).
    """
    headers = extract_headers(lines, layout.separator) if headers is None else headers
    indices = [
        F.nullifzero(F.array_position("names", name)).cast("int") - 1
        for name in layout.headers.values()
    ]
    metadata_df = headers.select(
        *FILE_KEY_COLUMNS,
        F.size("names").alias("_n_fields"),
        F.array(*indices).alias("_places"),
    )
    joined_df = lookup_join(lines, metadata_df, FILE_KEY_COLUMNS, spread_by=["line_no"])
    flagged_df = joined_df.withColumn(
        "_is_data", F.expr("line_no > 0 AND line IS NOT NULL AND line <> ''")
    )
    fields_df = with_column_once(
        flagged_df, "_fields", split_fields(F.col("line"), layout.separator)
    )
    field_counts_df = fields_df.withColumn(
        "_surplus", F.array_size("_fields") - F.col("_n_fields")
    )

    raw_values = F.transform("_places", lambda index: unquote(F.get("_fields", index)))
    values = F.transform(raw_values, lambda value: F.when(~is_missing(value), value))
    values_df = with_column_once(
        field_counts_df,
        "_texts",
        F.when(F.col("_is_data") & (F.col("_surplus") == 0), values),
    )
    cells = F.struct(
        *(F.col("_texts")[i].alias(name) for i, name in enumerate(layout.types))
    )
    return values_df.withColumn(
        "_cells", F.when(F.col("_texts").isNotNull(), cells)
    ).drop("_n_fields", "_fields", "_texts")


def missing_headers(layout: CsvLayout) -> Column:
    """Return the layout's header names that are missing from the line's file. Requires ``with_cells``."""
    names = enumerate(layout.headers.values())
    return F.array_compact(
        F.array(*(F.when(F.get("_places", i).isNull(), name) for i, name in names))
    )


def has_invalid_number(layout: CsvLayout) -> Column:
    """Return whether any numeric column holds a non-null value that is not a number. Requires ``with_cells``."""
    numeric_values = [
        F.col("_cells")[name]
        for name, dtype in layout.types.items()
        if dtype != "string"
    ]
    return F.array_contains(
        F.array(F.lit(False), *(~is_decimal(value) for value in numeric_values)), True
    )


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add ``status`` and the layout's columns to each data line, resolving fields by the file's own header.

    ``status`` is the first matching error of 'no_header', 'field_count' and 'not_number', otherwise 'ok'. All values
    are null on lines with an error. Numeric columns are cast to double; absent columns and missing values are null.
    """
    numeric_columns = [
        name for name, dtype in layout.types.items() if dtype != "string"
    ]
    cells_df = with_cells(lines, layout).filter("_is_data")
    status = F.when(F.isnull("_surplus"), "no_header").when(
        F.isnull("_cells"), "field_count"
    )
    validated_df = with_column_once(
        cells_df,
        "status",
        status.when(has_invalid_number(layout), "not_number").otherwise(STATUS_OK),
    )
    values = [
        F.when(F.col("status") == STATUS_OK, F.col("_cells")[name])
        .cast("double" if name in numeric_columns else "string")
        .alias(name)
        for name in layout.types
    ]
    return validated_df.select(*lines.columns, "status", *values)


def validate_files(
    lines: DataFrame, layout: CsvLayout, targets: Sequence[str], domains: LabelDomains
) -> tuple[DataFrame, DataFrame]:
    """Return a per-file validation report, and one warning per accepted file and label outside ``domains``.

    A file is accepted if its header contains every layout column; counts are null for rejected files. ``n_rows``
    counts data lines that match the header's field count and ``n_malformed`` counts the rest. Within the well-formed
    rows, ``n_missing`` counts missing values and ``n_unknown_labels`` counts distinct labels outside ``domains``.
    """
    is_well_formed = F.col("_cells").isNotNull()
    n_missing = sum(F.col("_cells")[name].isNull().cast("int") for name in layout.types)
    # The explode repeats a line once per unknown label. Use only its first occurrence to avoid double counting.
    is_first = F.coalesce(F.col("place") == 0, F.lit(True))
    label_counts_df = materialize(
        with_cells(lines, layout)
        .select(
            "*",
            F.posexplode_outer(_unknown_labels(targets, domains)).alias(
                "place", "unknown"
            ),
        )
        .groupBy(
            *FILE_KEY_COLUMNS,
            F.array_join(missing_headers(layout), ",").alias("missing_columns"),
            "unknown",
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_first & is_well_formed).alias("n_rows"),
            F.count_if(F.col("_is_data") & ~is_well_formed).alias("n_malformed"),
            F.sum(F.when(is_first & is_well_formed, n_missing).otherwise(0)).alias(
                "n_missing"
            ),
        )
    )
    is_accepted = F.col("missing_columns") == ""
    counts = {name: F.sum(name) for name in ("n_rows", "n_malformed", "n_missing")}
    counts["n_unknown_labels"] = F.count("unknown")
    grouped_by_file = label_counts_df.groupBy(
        *FILE_KEY_COLUMNS, is_accepted.alias("accepted"), "missing_columns"
    )
    report = grouped_by_file.agg(
        *(F.when(is_accepted, count).alias(name) for name, count in counts.items())
    )
    unknown_labels_df = label_counts_df.filter(
        is_accepted & F.col("unknown").isNotNull()
    )
    return report, unknown_labels_df.select(
        *FILE_KEY_COLUMNS,
        "unknown.*",
        F.col("n_lines").alias("n_rows"),
        F.lit(WARNING).alias("severity"),
    )


def fail_on_rejected_files(report: DataFrame) -> None:
    """Raise an error listing the missing columns if ``validate_files`` rejected any file (strict mode)."""
    missing_columns_df = report.filter(~F.col("accepted")).select(
        F.explode(F.split("missing_columns", ",")).alias("name")
    )
    if counts := missing_columns_df.groupBy("name").count().collect():
        details = ", ".join(
            f"{name} ({n_files} files)" for name, n_files in sorted(counts)
        )
        raise InvalidInput(f"Uploaded files lack the columns {details}.")


def infer_types(lines: DataFrame, separators: Mapping[str, str]) -> DataFrame:
    """Infer the narrowest type ('bigint', 'double' or 'string') for each column of each file.

    A missing value widens an integer column to 'double'. Lines whose field count differs from the header's are
    ignored. ``separators`` overrides the default comma separator per feed.
    """
    line = F.col("line")
    splits_by_feed = [
        F.when(F.col("feed") == feed, split_fields(line, separator))
        for feed, separator in separators.items()
    ]
    fields_df = with_column_once(
        lines.filter(line != ""),
        "fields",
        F.coalesce(*splits_by_feed, split_fields(line, ",")),
    )
    headers = materialize(
        fields_df.filter("line_no = 0").select(*FILE_KEY_COLUMNS, "fields")
    )
    field_counts_df = headers.select(
        *FILE_KEY_COLUMNS, F.size("fields").alias("n_fields")
    )
    well_formed_df = lookup_join(
        fields_df.filter("line_no > 0"),
        field_counts_df,
        FILE_KEY_COLUMNS,
        spread_by=["line_no"],
    ).filter("size(fields) = n_fields")

    text = F.col("text")
    type_rank = (
        F.when(is_integer(text), 0)
        .when(is_missing(text) | is_decimal(text), 1)
        .otherwise(2)
    )
    grouped_by_column = _explode_fields(well_formed_df).groupBy(
        *FILE_KEY_COLUMNS, "position"
    )
    column_stats_df = grouped_by_column.agg(
        F.get(F.lit(["bigint", "double", "string"]), F.max(type_rank)).alias(
            "inferred_type"
        ),
        F.count("*").alias("n_rows"),
        F.count_if(is_missing(text)).alias("n_missing"),
    )
    column_names_df = _explode_fields(headers).withColumnRenamed("text", "column_name")
    empty_file_defaults = {"inferred_type": "string", "n_rows": 0, "n_missing": 0}
    return column_names_df.join(
        column_stats_df, [*FILE_KEY_COLUMNS, "position"], "left"
    ).fillna(empty_file_defaults)


def _explode_fields(lines: DataFrame) -> DataFrame:
    exploded_df = lines.select(
        *FILE_KEY_COLUMNS, F.posexplode("fields").alias("position", "text")
    )
    return exploded_df.withColumn("text", unquote(F.col("text")))


def _unknown_labels(targets: Sequence[str], domains: LabelDomains) -> Column:
    def get_unknown_label(target: str) -> Column:
        label = F.col("_cells")[target]
        is_unknown = label.isNotNull() & ~label.isin(domains.labels(target))
        return F.when(
            is_unknown, F.struct(F.lit(target).alias("target"), label.alias("label"))
        )

    return F.array_compact(F.array(*map(get_unknown_label, targets)))
