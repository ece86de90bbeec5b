"""Retail purchases, with three targets predicted from the same features."""

from tabwright.operators.labels import LabelDomains
from tabwright.operators.records import RecordFormat
from tabwright.operators.spec import CATEGORICAL, NUMERIC, FeatureSpec
from tabwright.operators.validation import Check, known_category
from tabwright.sources.csv_files import CsvLayout

ID = "purchase_id"
TEST_FRACTION = 0.25

# The known values of each categorical feature.
CATEGORIES = {"gender": ["M", "F"], "city_category": ["A", "B", "C"]}

# The labels of each target, in reporting order.
LABELS = {
    "product_category": [
        "Eletronicos",
        "Roupas",
        "Casa",
        "Alimentos",
        "Beleza",
        "Brinquedos",
        "Esportes",
    ],
    "payment_method": ["Cartao_Credito", "Cartao_Debito", "PIX", "Dinheiro", "Boleto"],
    "age_group": ["0-17", "18-25", "26-35", "36-45", "46-50", "51-55", "55+"],
}
TARGETS = list(LABELS)
DOMAINS = LabelDomains.of(LABELS)

FEATURES = FeatureSpec(
    {
        "gender": CATEGORICAL,
        "city_category": CATEGORICAL,
        "occupation": NUMERIC,
        "stay_years": NUMERIC,
        "marital_status": NUMERIC,
        "purchase_amount": NUMERIC,
        "quantity": NUMERIC,
    },
    targets=tuple(TARGETS),
)

CSV = CsvLayout(
    {
        name: "double" if name in FEATURES.numbers else "string"
        for name in FEATURES.columns
    }
)
RECORD_FORMAT = RecordFormat(FEATURES)


def category_warnings() -> list[Check]:
    """Build checks that warn about unknown categories, since predictions for those rows are unreliable."""
    return [known_category(name, values) for name, values in CATEGORIES.items()]
