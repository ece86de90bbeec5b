"""Laboratory samples of red and white wines, graded by tasters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.profiling import union_tagged
from tabwright.operators.records import RecordFormat
from tabwright.operators.spec import NUMERIC, FeatureSpec
from tabwright.sources.csv_files import CsvLayout

LABEL = "quality"
GRADES = range(3, 10)
TEST_FRACTION = 0.2

# The source column (red or white) is also a feature. Sample IDs are only unique within a source.
SOURCE = "tipo"
SOURCE_CODES = {"red": 0, "white": 1}
SAMPLE_ID = "sample_id"
IDS = [SOURCE, SAMPLE_ID]

# Maps each measurement column to its name in CSV headers and JSON records.
MEASUREMENTS = {
    "fixed_acidity": "fixed acidity",
    "volatile_acidity": "volatile acidity",
    "citric_acid": "citric acid",
    "residual_sugar": "residual sugar",
    "chlorides": "chlorides",
    "free_sulfur_dioxide": "free sulfur dioxide",
    "total_sulfur_dioxide": "total sulfur dioxide",
    "density": "density",
    "ph": "pH",
    "sulphates": "sulphates",
    "alcohol": "alcohol",
}

FEATURES = FeatureSpec(
    dict.fromkeys([*MEASUREMENTS, SOURCE], NUMERIC), targets=(LABEL,)
)
CSV = CsvLayout(
    {**dict.fromkeys(MEASUREMENTS, "double"), LABEL: "int"}, MEASUREMENTS, separator=";"
)

# Reject unknown keys, which usually indicate a misspelt measurement name.
RECORD = RecordFormat(
    FEATURES,
    MEASUREMENTS,
    allow_extra=False,
    allowed={SOURCE: list(SOURCE_CODES.values())},
)


def source_from_feed() -> Column:
    """Map an uploaded line's ``feed`` to its value in ``SOURCE_CODES``."""
    return F.coalesce(
        *(F.when(F.col("feed") == feed, code) for feed, code in SOURCE_CODES.items())
    ).alias(SOURCE)


def union_sources(red_df: DataFrame, white_df: DataFrame) -> DataFrame:
    """Union the red and white samples, adding the encoded source as the first column."""
    return union_tagged(
        {SOURCE_CODES["red"]: red_df, SOURCE_CODES["white"]: white_df}, SOURCE
    )
