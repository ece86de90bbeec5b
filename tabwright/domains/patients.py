"""Clinical records of heart patients. The outcome is used to profile clusters, never as a clustering feature."""

from tabwright.operators import validation
from tabwright.operators.spec import BINARY, CONTINUOUS, FeatureSpec
from tabwright.operators.validation import Check
from tabwright.sources.csv_files import CsvLayout

ID = "patient_id"
OUTCOME = "death_event"

FEATURES = FeatureSpec(
    {
        "age": CONTINUOUS,
        "anaemia": BINARY,
        "creatinine_phosphokinase": CONTINUOUS,
        "diabetes": BINARY,
        "ejection_fraction": CONTINUOUS,
        "high_blood_pressure": BINARY,
        "platelets": CONTINUOUS,
        "serum_creatinine": CONTINUOUS,
        "serum_sodium": CONTINUOUS,
        "sex": BINARY,
        "smoking": BINARY,
        "time_days": CONTINUOUS,
    },
    targets=(OUTCOME,),
)

# Plausible (min, max) range for each measurement.
RANGES = {
    "age": (18, 110),
    "creatinine_phosphokinase": (10, 10_000),
    "ejection_fraction": (5, 90),
    "platelets": (10_000, 1_000_000),
    "serum_creatinine": (0.1, 15),
    "serum_sodium": (110, 160),
    "time_days": (0, 400),
}

# Header names in CSV files, where they differ from the column names.
HEADERS = {"time_days": "time", OUTCOME: "DEATH_EVENT"}

CSV_LAYOUT = CsvLayout(
    {**dict.fromkeys(FEATURES.names, "double"), OUTCOME: "int"}, HEADERS
)
REQUEST_CSV_LAYOUT = CsvLayout(dict.fromkeys(FEATURES.names, "double"), HEADERS)


def build_validation_checks(features: FeatureSpec = FEATURES) -> list[Check]:
    """Build the checks for a new patient record in error-reporting order: by column, then by rule."""

    def build_value_check(name: str) -> Check:
        return (
            validation.binary(name)
            if name in features.flags
            else validation.in_range(name, *RANGES[name])
        )

    return [
        check
        for name in features.names
        for check in (validation.not_missing(name), build_value_check(name))
    ]
