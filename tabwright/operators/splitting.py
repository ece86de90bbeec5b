"""Exact-size stratified train/test splits and train/test leakage metrics."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.errors import InvalidInput
from tabwright.functions.columns import share
from tabwright.functions.hashing import uniform
from tabwright.operators.lookup import lookup_join
from tabwright.operators.ranking import running_totals
from tabwright.runtime import SEED, materialize

TRAIN = "train"
TEST = "test"

# By Hoeffding's inequality, the q-th smallest of n uniform draws is further than 5/sqrt(n) from q/n
# with a probability under 1e-20.
CUTOFF_MARGIN_SIGMAS = 5.0


def stratified_split_by_label(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    test_fraction: float,
    *,
    within: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, ``n_class`` and ``n_class_test``, assigning exactly ``n_class_test`` rows per class to 'test'.

    Each ``within`` group is split independently, and ``id_cols`` must be unique within it. Labels must not be
    null. A class's test rows are those with the smallest random keys, which depend only on the IDs and seed.

    This avoids a full sort of each class. The class size tightly bounds the cutoff, so only about
    10 * sqrt(size) candidate keys are shuffled and ranked (Meng, "Scalable Simple Random Sampling and
    Stratified Sampling", 2013). Each row is then assigned by comparing its key with the cutoff.
    """
    if not 0 < test_fraction < 1:
        raise InvalidInput(
            f"The test share must lie between 0 and 1, not {test_fraction}."
        )
    stratum_cols = [*within, label_col]
    random_key = uniform([*within, *id_cols], "split", seed).alias("draw")
    keyed_df = df.withColumn(
        "_ticket", F.struct(random_key, F.struct(*id_cols).alias("id"))
    )
    quotas_df = class_quotas(
        df.groupBy(*stratum_cols).agg(F.count("*").alias("n_class")),
        label_col,
        test_fraction,
        within,
    )
    cutoffs_df = _find_stratum_cutoffs(
        lookup_join(
            keyed_df.select(*stratum_cols, "_ticket"),
            quotas_df,
            stratum_cols,
            spread_by=["_ticket"],
        ),
        stratum_cols,
    )
    split = (
        F.when(F.col("_ticket") <= F.col("_cut_off"), TEST)
        .otherwise(TRAIN)
        .alias("split")
    )
    return lookup_join(keyed_df, cutoffs_df, stratum_cols, spread_by=id_cols).select(
        *df.columns, split, "n_class", "n_class_test"
    )


def compute_test_size(n_rows: Column, test_fraction: float) -> Column:
    """Compute ceil(test_fraction * n_rows) with integer arithmetic, since ceil(0.07 * 100) is 8 in floating point."""
    numerator, denominator = (
        Fraction(test_fraction).limit_denominator().as_integer_ratio()
    )
    return F.call_function(
        "div", n_rows * numerator + (denominator - 1), F.lit(denominator)
    )


def class_quotas(
    class_sizes_df: DataFrame,
    label_col: str,
    test_fraction: float,
    within: Sequence[str] = (),
) -> DataFrame:
    """Allocate test rows in proportion to ``n_class`` by the largest remainder method. Ties go to the lowest label."""
    totals_df = running_totals(
        class_sizes_df, within, [label_col], {"rows": F.col("n_class")}
    )
    # Use decimals because the product of two row counts overflows a bigint at a few billion rows.
    numerator_sql = "CAST(n_class AS DECIMAL(18)) * CAST(n_test AS DECIMAL(18))"
    quotas_df = totals_df.withColumn(
        "n_test", compute_test_size(F.col("rows_total"), test_fraction)
    )
    quotas_df = quotas_df.selectExpr(
        "*",
        f"{numerator_sql} div rows_total AS granted",
        f"{numerator_sql} % rows_total AS remainder",
    )
    measures = {"labels": F.lit(1), "given": F.col("granted")}
    ranked_df = running_totals(
        quotas_df, within, [F.desc("remainder"), label_col], measures
    )
    rounds_up = F.col("labels_before") < F.col("n_test") - F.col("given_total")
    return ranked_df.select(
        *within,
        label_col,
        "n_class",
        (F.col("granted") + rounds_up.cast("int")).alias("n_class_test"),
    )


def _find_stratum_cutoffs(keys_df: DataFrame, stratum_cols: list[str]) -> DataFrame:
    """Return the sort key of the last test row in each stratum, or null if its quota is 0."""
    quota = F.col("n_class_test")
    offset = (F.col("_ticket.draw") - quota / F.col("n_class")) * F.sqrt("n_class")
    # Rows below the margin are always test rows. Aggregate them into one count under a null key, which sorts first.
    candidate_key = F.when(offset >= -CUTOFF_MARGIN_SIGMAS, F.col("_ticket")).alias(
        "_ticket"
    )
    counts_df = (
        keys_df.filter(offset <= CUTOFF_MARGIN_SIGMAS)
        .groupBy(*stratum_cols, "n_class", "n_class_test", candidate_key)
        .count()
    )
    ranked_df = counts_df.withColumn(
        "rank",
        F.sum("count").over(Window.partitionBy(*stratum_cols).orderBy("_ticket")),
    )
    cutoff = F.max(F.when(F.col("rank") == quota, F.col("_ticket")))
    validated_cutoff = F.when(
        quota > 0,
        F.coalesce(cutoff, F.raise_error("An exact split needs unique row ids.")),
    )
    return ranked_df.groupBy(*stratum_cols, "n_class", "n_class_test").agg(
        validated_cutoff.alias("_cut_off")
    )


def is_test() -> Column:
    """Return a predicate that matches rows in the test set."""
    return F.col("split") == TEST


def overlap_share(split_df: DataFrame, feature_cols: Sequence[str]) -> float:
    """Return the fraction of test rows whose features also appear in the training set and could be memorised."""
    return _overlap_ratio(_group_by_features(split_df, feature_cols))


def with_overlap(
    split_df: DataFrame, id_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Add ``n_same`` (count of rows with identical features), ``seen_in_train`` (test rows only) and ``overlap_share``."""
    split_df = materialize(split_df)
    feature_counts_df = materialize(_group_by_features(split_df, feature_cols))
    joined_df = lookup_join(
        split_df,
        feature_counts_df.filter("n_same > 1"),
        feature_cols,
        spread_by=id_cols,
    )
    return joined_df.select(
        *split_df.columns,
        F.coalesce("n_same", F.lit(1)).alias("n_same"),
        F.when(is_test(), F.coalesce("_trained", F.lit(False))).alias("seen_in_train"),
        F.lit(_overlap_ratio(feature_counts_df)).alias("overlap_share"),
    )


def _group_by_features(split_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Aggregate by feature vector to count duplicates without a pairwise join."""
    return split_df.groupBy(*feature_cols).agg(
        F.count("*").alias("n_same"),
        F.count_if(is_test()).alias("_n_test"),
        F.bool_or(~is_test()).alias("_trained"),
    )


def _overlap_ratio(feature_counts_df: DataFrame) -> float:
    return feature_counts_df.agg(
        share(F.sum(F.when(F.col("_trained"), F.col("_n_test"))), F.sum("_n_test"))
    ).first()[0]
