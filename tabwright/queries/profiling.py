"""Profiling queries for the training data: shapes, missing values, duplicates, class distributions and quantiles."""

from collections.abc import Callable, Sequence, Sized

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.domains import patients, purchases, wines
from tabwright.domains.tables import read_table
from tabwright.operators.labels import count_labels, rank_labels
from tabwright.operators.profiling import (
    count_duplicates,
    estimate_duplicates,
    missing_cells,
    union_all,
    union_tagged,
)
from tabwright.operators.quantiles import (
    BandThresholds,
    approximate_thresholds,
    band_summary,
    exact_thresholds,
)
from tabwright.operators.splitting import compute_test_size
from tabwright.queries.datasets import read_all_wines, label_domains
from tabwright.queries.datasets_sql import PURCHASE_LABELS_SQL, WINES_SQL, each

Profiler = Callable[[DataFrame, Sequence[str]], DataFrame]

# Feature and label columns of each training dataset. ID, store, time and note columns are not profiled.
DATASET_COLUMNS = {
    "patients": patients.FEATURES.columns,
    "wines": wines.FEATURES.columns,
    "purchases": purchases.FEATURES.columns,
}


def _profile_datasets(
    spark: SparkSession, data_dir: str, profiler: Profiler
) -> DataFrame:
    def read_dataset(name: str) -> DataFrame:
        return (
            read_all_wines(spark, data_dir)
            if name == "wines"
            else read_table(spark, data_dir, name)
        )

    return union_tagged(
        {
            name: profiler(read_dataset(name), columns)
            for name, columns in DATASET_COLUMNS.items()
        },
        "dataset",
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts per training dataset, with wines also broken down by source and by split."""

    def build_shape(dataset: str, n_rows: Column, columns: Sized) -> Column:
        return F.struct(
            F.lit(dataset).alias("dataset"),
            n_rows.alias("n_rows"),
            F.lit(len(columns)).alias("n_columns"),
        )

    def aggregate_shapes(df: DataFrame, *shapes: Column) -> DataFrame:
        return df.agg(F.array(*shapes).alias("shapes")).select(F.inline("shapes"))

    n_usable = F.count_if(wines.FEATURES.is_usable(wines.LABEL))
    source = F.col(wines.SOURCE)
    n_test = compute_test_size(n_usable, wines.TEST_FRACTION)
    wine_shapes_df = aggregate_shapes(
        read_all_wines(spark, data_dir),
        *(
            build_shape(f"{name}_wines", F.count_if(source == code), wines.CSV.types)
            for name, code in wines.SOURCE_CODES.items()
        ),
        build_shape("wines", F.count("*"), DATASET_COLUMNS["wines"]),
        build_shape("wines_train", n_usable - n_test, DATASET_COLUMNS["wines"]),
        build_shape("wines_test", n_test, DATASET_COLUMNS["wines"]),
    )
    other_shape_dfs = [
        aggregate_shapes(
            read_table(spark, data_dir, name),
            build_shape(name, F.count("*"), DATASET_COLUMNS[name]),
        )
        for name in ("patients", "purchases")
    ]
    return union_all([*other_shape_dfs, wine_shapes_df])


TABLE_SHAPE_SQL = f"""
WITH {WINES_SQL}
SELECT 'patients' AS dataset, count(*) AS n_rows, 13 AS n_columns FROM patients
UNION ALL SELECT 'purchases', count(*), 10 FROM purchases
UNION ALL SELECT 'red_wines', count(*), 12 FROM red_wines
UNION ALL SELECT 'white_wines', count(*), 12 FROM white_wines
UNION ALL SELECT 'wines', count(*), 13 FROM wines
UNION ALL SELECT 'wines_test', (count(*) + 4) // 5, 13 FROM usable_wines
UNION ALL SELECT 'wines_train', count(*) - (count(*) + 4) // 5, 13 FROM usable_wines"""


def missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values per column of each training dataset, with the total under the column name '*'."""
    return _profile_datasets(spark, data_dir, missing_cells)


_NAN_AS_NULL_SQL = "if(typeof(@) = 'DOUBLE' AND isnan(try_cast(@ AS DOUBLE)), NULL, @)"

_MISSING_CELLS_SQL = " UNION ALL ".join(
    each(
        f"SELECT '{name}', '@', count(*) - count({_NAN_AS_NULL_SQL}) FROM {name}",
        columns,
        " UNION ALL ",
    )
    for name, columns in DATASET_COLUMNS.items()
)

MISSING_COUNT_SQL = f"""
WITH {WINES_SQL}, cells (dataset, column_name, n_missing) AS ({_MISSING_CELLS_SQL})
FROM cells UNION ALL SELECT dataset, '*', sum(n_missing)::BIGINT FROM cells GROUP BY dataset"""


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each training dataset, comparing all feature and label columns."""
    return _profile_datasets(spark, data_dir, count_duplicates)


DUPLICATE_COUNT_SQL = f"WITH {WINES_SQL} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, *, n_rows - n_distinct AS n_duplicates FROM (SELECT count(*) AS n_rows FROM {name}),
        (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT {each(_NAN_AS_NULL_SQL, columns)} FROM {name}))"""
    for name, columns in DATASET_COLUMNS.items()
)


def duplicate_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate rate of each training dataset without shuffling its rows."""
    return _profile_datasets(spark, data_dir, estimate_duplicates)


def _count_purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_labels(read_table(spark, data_dir, "purchases"), purchases.TARGETS)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and share per label of each target, ranked in label order, to show class imbalance."""
    grade_counts_df = count_labels(read_all_wines(spark, data_dir), [wines.LABEL])
    return rank_labels(
        union_all([grade_counts_df, _count_purchase_labels(spark, data_dir)])
    )


CLASS_DISTRIBUTION_SQL = f"""
WITH {WINES_SQL}, {PURCHASE_LABELS_SQL},
counts AS (
    SELECT target, label, NULL AS grade, count(*) AS n_rows FROM purchase_labels GROUP BY ALL
    UNION ALL SELECT 'quality', quality::VARCHAR, quality, count(*) FROM wines WHERE quality IS NOT NULL GROUP BY ALL
)
SELECT target, label, (row_number() OVER (PARTITION BY target ORDER BY grade, label) - 1)::INT AS position, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY target) AS share
FROM counts"""


def class_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each target's ordered classes before splitting: all wine grades and observed in-domain purchase labels."""
    wine_classes_df = rank_labels(
        count_labels(read_all_wines(spark, data_dir), [wines.LABEL])
    )
    purchase_classes_df = (
        label_domains(spark, data_dir)
        .seen_in(_count_purchase_labels(spark, data_dir))
        .table(spark)
    )
    return union_all([wine_classes_df, purchase_classes_df]).select(
        "target", "label", "position"
    )


CLASS_LIST_SQL = f"""
WITH {WINES_SQL}, {PURCHASE_LABELS_SQL},
classes AS (
    SELECT target, label, label_no FROM label_domains SEMI JOIN purchase_labels USING (target, label)
    UNION SELECT 'quality', quality::VARCHAR, quality FROM wines WHERE quality IS NOT NULL
)
SELECT target, label, (row_number() OVER (PARTITION BY target ORDER BY label_no, label) - 1)::INT AS position
FROM classes"""


def unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels in the purchase training data that are outside their target's domain."""
    return rank_labels(
        label_domains(spark, data_dir).strays_in(
            _count_purchase_labels(spark, data_dir)
        )
    ).drop("share")


UNKNOWN_LABELS_SQL = f"""
WITH {PURCHASE_LABELS_SQL}
SELECT target, label, (row_number() OVER (PARTITION BY target ORDER BY label) - 1)::INT AS position, count(*) AS n_rows
FROM purchase_labels ANTI JOIN label_domains USING (target, label) GROUP BY target, label"""


def _assign_bands(df: DataFrame, thresholds: BandThresholds) -> DataFrame:
    q33 = F.lit(thresholds.lower).cast("double")
    q66 = F.lit(thresholds.upper).cast("double")
    return df.select(
        purchases.ID,
        thresholds.band().alias("band"),
        q33.alias("q33"),
        q66.alias("q66"),
    )


def _quantile_bands_cte(group_key: str) -> str:
    """Build CTEs that compute quantile thresholds per group and assign each finite amount to a band."""
    lower_sql = "amounts[@ * (len(amounts) - 1) // 100 + 1]"
    upper_sql = "amounts[(@ * (len(amounts) - 1) + 99) // 100 + 1]"
    quantile_sql = f"{lower_sql} + ({upper_sql} - {lower_sql}) * (@ * (len(amounts) - 1) % 100 / 100) AS q@"
    return f"""
    finite AS (
        SELECT purchase_id, {group_key} AS store_id, purchase_amount AS amount FROM purchases WHERE isfinite(amount)
    ),
    limits AS (
        SELECT store_id AS store, {each(quantile_sql, (33, 66))}
        FROM (SELECT store_id, list(amount ORDER BY amount) AS amounts FROM finite GROUP BY store_id)
    ),
    banded AS (
        SELECT *, CASE WHEN amount >= q66 THEN 'high' WHEN amount <= q33 THEN 'low' ELSE 'middle' END AS band
        FROM finite JOIN limits ON store_id IS NOT DISTINCT FROM store
    )"""


def quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchase to a low, middle or high band using the exact 0.33 and 0.66 quantiles of the amount."""
    purchases_df = read_table(spark, data_dir, "purchases")
    return _assign_bands(
        purchases_df, exact_thresholds(purchases_df, "purchase_amount")
    )


QUANTILE_BANDS_SQL = f"""
WITH {_quantile_bands_cte("0")}
SELECT purchase_id, band, (SELECT q33 FROM limits) AS q33, (SELECT q66 FROM limits) AS q66
FROM purchases LEFT JOIN banded USING (purchase_id)"""


def quantile_bands_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``quantile_bands`` using a quantile sketch with a rank error of at most about 0.01%."""
    purchases_df = read_table(spark, data_dir, "purchases")
    return _assign_bands(
        purchases_df, approximate_thresholds(purchases_df, "purchase_amount")
    )


def quantile_bands_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount thresholds and band counts per store, regardless of store size."""
    summary_df = band_summary(
        read_table(spark, data_dir, "purchases"), ["store_id"], "purchase_amount"
    )
    return summary_df.withColumnsRenamed({"lower": "q33", "upper": "q66"})


QUANTILE_BANDS_BY_STORE_SQL = f"""
WITH {_quantile_bands_cte("store_id")}
SELECT store_id, count(*) AS n_rows, q33, q66, {each("count(*) FILTER (band = '@') AS n_@", ("low", "middle", "high"))}
FROM banded GROUP BY store_id, q33, q66"""
