"""Data preparation queries: unions, feature engineering, train/test splits and class weights."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.domains import patients, purchases, wines
from tabwright.domains.tables import read_table
from tabwright.operators.features import Preprocessor, one_hot_vector, learn_categories
from tabwright.operators.labels import with_balanced_weights
from tabwright.operators.spec import build_training_views
from tabwright.operators.splitting import with_overlap
from tabwright.plans.purchase_targets import split_purchases
from tabwright.plans.scoring import REQUEST_ID
from tabwright.plans.wine_grading import split_wines, deduplicate_wines
from tabwright.queries.datasets import (
    aligned_purchase_requests,
    read_all_wines,
    patient_cohort,
    usable_wines,
    valid_wine_requests,
)
from tabwright.queries.datasets_sql import (
    COHORT_SQL,
    PURCHASE_LABELS_SQL,
    PURCHASE_RECORDS_SQL,
    USABLE_PURCHASES_SQL,
    WINE_RECORDS_SQL,
    WINES_SQL,
    Z_WINE_SQL,
    each,
)

SPLIT_COLUMNS = ["split", "n_class", "n_class_test"]


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union red and white wines by column name, keeping every row and tagging it with its source."""
    return read_all_wines(spark, data_dir)


UNION_SOURCES_SQL = f"WITH {WINES_SQL} FROM wines"


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the shared features and one label per purchase target, excluding other targets to prevent leakage."""
    return build_training_views(
        read_table(spark, data_dir, "purchases"), [purchases.ID], purchases.FEATURES
    )


SELECT_FEATURES_SQL = f"""
WITH {PURCHASE_LABELS_SQL}
SELECT purchase_id, target, label, {each("@", purchases.FEATURES.names)} FROM purchase_labels"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all twelve wine features, including the source, to mean 0 and population standard deviation 1."""
    usable_df = usable_wines(spark, data_dir)
    return usable_df.select(
        *wines.IDS, *Preprocessor.fit(usable_df, wines.FEATURES).numbers()
    )


STANDARD_SCALE_SQL = f"WITH {WINES_SQL} SELECT tipo, sample_id, {Z_WINE_SQL} FROM usable_wines, wine_scale"


def scale_with_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise patient measurements for clustering and pass binary flags through unchanged."""
    cohort = patient_cohort(spark, data_dir)
    return cohort.rows.select(patients.ID, *cohort.preprocessor.numbers())


SCALE_WITH_PASSTHROUGH_SQL = f"""
WITH {COHORT_SQL}
SELECT patient_id, {each("(@ - mean_@) / deviation_@ AS z_@", patients.FEATURES.scaled)},
       {each("@::DOUBLE AS @", patients.FEATURES.flags)}
FROM cohort, cohort_scale"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode purchase requests using the training categories. Unseen values encode as all zeros."""
    categories = learn_categories(
        read_table(spark, data_dir, "purchases"), purchases.FEATURES.categories
    )
    requests_df = (
        aligned_purchase_requests(spark, data_dir)
        .select(REQUEST_ID, *categories)
        .distinct()
    )
    vectors = [one_hot_vector(name, values) for name, values in categories.items()]
    return requests_df.select(REQUEST_ID, *vectors).toDF(
        REQUEST_ID, "gender_vector", "city_vector"
    )


_CATEGORY_LISTS_SQL = each(
    "coalesce(list_sort(list_distinct(list(@))), []) AS @_list", purchases.CATEGORIES
)
_GENDER_SQL, _CITY_SQL = (
    f"[(c IS NOT DISTINCT FROM {n})::INT FOR c IN {n}_list]"
    for n in purchases.CATEGORIES
)

ONE_HOT_ENCODE_SQL = f"""
WITH {PURCHASE_RECORDS_SQL}
SELECT request_id, {_GENDER_SQL} AS gender_vector, {_CITY_SQL} AS city_vector
FROM aligned_purchases, (SELECT {_CATEGORY_LISTS_SQL} FROM purchases)"""


def encode_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for purchases with finite numerics: one-hot categories, then standardised numerics."""
    usable_df = read_table(spark, data_dir, "purchases").filter(
        purchases.FEATURES.is_usable()
    )
    return usable_df.select(
        purchases.ID, Preprocessor.fit(usable_df, purchases.FEATURES).vector()
    )


ENCODE_AND_SCALE_SQL = f"""
WITH {USABLE_PURCHASES_SQL}
SELECT purchase_id, ({_GENDER_SQL} || {_CITY_SQL})::DOUBLE[]
                    || [{each("(@ - mean_@) / deviation_@", purchases.FEATURES.numbers)}] AS features
FROM usable_purchases, purchase_scale, (SELECT {_CATEGORY_LISTS_SQL} FROM usable_purchases)"""


def fit_train_apply_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale wine requests with statistics fitted only on the labelled wines, to prevent data leakage."""
    preprocessor = Preprocessor.fit(usable_wines(spark, data_dir), wines.FEATURES)
    return valid_wine_requests(spark, data_dir).select(
        REQUEST_ID, *preprocessor.numbers()
    )


FIT_TRAIN_APPLY_TEST_SQL = f"""
WITH {WINES_SQL}, {WINE_RECORDS_SQL} SELECT request_id, {Z_WINE_SQL} FROM valid_wines, wine_scale"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 80/20 train/test split of the usable wines, stratified by grade."""
    return split_wines(read_all_wines(spark, data_dir)).select(
        *wines.IDS, wines.LABEL, *SPLIT_COLUMNS
    )


def multi_target_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 75/25 stratified split of the usable purchases for each of the three targets."""
    return split_purchases(read_table(spark, data_dir, "purchases")).select(
        "target", purchases.ID, "label", *SPLIT_COLUMNS
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each usable wine so that every class has the same total weight."""
    labelled_df = usable_wines(spark, data_dir).select(*wines.IDS, wines.LABEL)
    return with_balanced_weights(labelled_df, wines.IDS, wines.LABEL).select(
        *labelled_df.columns, "n_class", "weight"
    )


BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH {WINES_SQL}
SELECT tipo, sample_id, quality, count(*) OVER (PARTITION BY quality) AS n_class,
       count(*) OVER () / (count(DISTINCT quality) OVER () * n_class) AS weight
FROM usable_wines"""


def dedup_before_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate wines so that no test row is a copy of a training row."""
    return deduplicate_wines(read_all_wines(spark, data_dir))


DEDUP_BEFORE_SPLIT_SQL = f"""
WITH {WINES_SQL}
SELECT tipo, min(sample_id) AS sample_id, {each("if(isnan(@), NULL, @) AS @", wines.MEASUREMENTS)}, quality,
       count(*) AS n_copies
FROM wines GROUP BY ALL"""


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag test wines whose features exactly match a training row, and report the overlap rate."""
    overlap_df = with_overlap(
        split_wines(read_all_wines(spark, data_dir)), wines.IDS, wines.FEATURES.names
    )
    return overlap_df.select(
        *wines.IDS, wines.LABEL, "split", "n_same", "seen_in_train", "overlap_share"
    )
