"""Read and write well-formed CSV files with Spark's built-in CSV data source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.columns import nan_to_null

# Spark's defaults trim whitespace, escape with backslash and NUL, and auto-detect line endings, all of which alter text.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so keep exported files small.
ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class CsvLayout:
    """A CSV schema: column names, SQL types, and any header names that differ from the column names.

    ``multi_line`` allows line breaks in quoted fields but makes files non-splittable.
    """

    types: Mapping[str, str]
    renamed: Mapping[str, str] = field(default_factory=dict)
    separator: str = ","
    multi_line: bool = False

    @property
    def headers(self) -> dict[str, str]:
        """Mapping from column name to header name."""
        return {name: self.renamed.get(name, name) for name in self.types}


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Nulls, NaNs and empty strings all become empty fields."""
    cleaned_df = df.select(*(nan_to_null(df, name).alias(name) for name in df.columns))
    cleaned_df.write.options(
        **LOSSLESS_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by ``export_csv``, failing on a mismatched header or malformed row."""
    return spark.read.options(
        **LOSSLESS_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path, schema)
