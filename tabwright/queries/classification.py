"""Queries that evaluate individual classifiers on held-out data or use them to score new wines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabwright.classifiers.base import Learner
from tabwright.classifiers.holdout import predict_holdout
from tabwright.domains import purchases, wines
from tabwright.domains.tables import read_table
from tabwright.operators.features import Preprocessor
from tabwright.operators.neighbours import NeighbourIndex
from tabwright.operators.points import PointSet
from tabwright.plans.purchase_targets import FOREST, split_purchases
from tabwright.plans.scoring import REQUEST_ID
from tabwright.plans.wine_grading import (
    BALANCED_FOREST,
    BOOSTING,
    NEIGHBOURS,
    measure_leakage,
    split_wines,
)
from tabwright.queries.datasets import (
    read_all_wines,
    neighbour_classifier,
    usable_wines,
    valid_wine_requests,
)
from tabwright.queries.datasets_sql import WINE_RECORDS_SQL, WINES_SQL, each

# Searching this fraction of the exact radius scans far fewer cells while keeping recall high.
APPROXIMATE_RADIUS_FACTOR = 0.4


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the payment method of held-out purchases with a 300-tree random forest."""
    features = replace(purchases.FEATURES, targets=("payment_method",))
    split_df = split_purchases(
        read_table(spark, data_dir, "purchases"), features
    ).withColumnRenamed("label", "actual")
    return predict_holdout(split_df, [purchases.ID], features, "actual", FOREST)


def _predict_held_out_grades(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    split_df = split_wines(read_all_wines(spark, data_dir))
    return predict_holdout(split_df, wines.IDS, wines.FEATURES, wines.LABEL, learner)


def random_forest_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out wine grades with a 200-tree random forest, using class weights to offset class imbalance."""
    return _predict_held_out_grades(spark, data_dir, BALANCED_FOREST)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out wine grades with 100 stages of multiclass gradient-boosted trees."""
    return _predict_held_out_grades(spark, data_dir, BOOSTING)


def duplicate_leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate wines inflate test scores by evaluating the same forest with and without them."""
    return measure_leakage(usable_wines(spark, data_dir))


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid wine request's grade by a distance-weighted vote of its 15 nearest labelled neighbours."""
    predictions_df = neighbour_classifier(spark, data_dir).predict(
        valid_wine_requests(spark, data_dir), [REQUEST_ID]
    )
    return predictions_df.select(
        REQUEST_ID, "predicted", "confidence", "nearest", "n_voters"
    )


_WINE_POINT_SQL = (
    f"[{each('(@ - mean_@) / deviation_@', wines.FEATURES.names)}] AS point"
)

NEAREST_WINES_SQL = f"""{WINES_SQL}, {WINE_RECORDS_SQL},
neighbours AS (
    SELECT request_id, tipo, sample_id, quality, list_distance(asked.point, graded.point) AS distance
    FROM (SELECT request_id, {_WINE_POINT_SQL} FROM valid_wines, wine_scale) asked,
         (SELECT tipo, sample_id, quality, {_WINE_POINT_SQL} FROM usable_wines, wine_scale) graded
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(distance, 9), tipo, sample_id) <= 15
),
voters AS (
    SELECT *, if(distance = 0, 1, 1 / distance) AS weight FROM neighbours
    QUALIFY distance = 0 OR min(distance) OVER (PARTITION BY request_id) > 0
),
shares AS (
    SELECT request_id, quality, sum(weight) / sum(sum(weight)) OVER (PARTITION BY request_id) AS probability
    FROM voters GROUP BY request_id, quality
),
verdicts AS (
    SELECT request_id, quality AS predicted, probability AS confidence FROM shares
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(probability, 9) DESC, quality) = 1
)"""

KNN_CLASSIFY_SQL = f"""
WITH {NEAREST_WINES_SQL}
SELECT request_id, predicted, confidence, min(distance) AS "nearest", count(*)::INT AS n_voters
FROM verdicts JOIN voters USING (request_id) GROUP BY ALL"""


def predict_with_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-grade k-NN probabilities (k=15) for each valid wine request, flagging the predicted grade."""
    model = neighbour_classifier(spark, data_dir)
    probabilities_df = model.class_probabilities(
        valid_wine_requests(spark, data_dir), [REQUEST_ID]
    )
    return probabilities_df.withColumnRenamed("label", wines.LABEL)


PREDICT_WITH_CONFIDENCE_SQL = f"""
WITH {NEAREST_WINES_SQL}
SELECT request_id, quality, coalesce(probability, 0) AS probability, quality = predicted AS is_predicted
FROM (FROM verdicts, (SELECT DISTINCT quality FROM usable_wines)) LEFT JOIN shares USING (request_id, quality)"""


def knn_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours (k=15) for each valid wine request, at a fraction of exact search's cost."""
    labelled_df = usable_wines(spark, data_dir)
    preprocessor = Preprocessor.fit(labelled_df, wines.FEATURES)
    index = NeighbourIndex.build(
        PointSet(preprocessor.transform(labelled_df), wines.IDS, preprocessor.n_rows),
        NEIGHBOURS.k,
    )
    neighbours_df = index.search(
        preprocessor.transform(valid_wine_requests(spark, data_dir)),
        [REQUEST_ID],
        APPROXIMATE_RADIUS_FACTOR,
    )
    return neighbours_df.select(REQUEST_ID, "neighbour_no", "neighbour.*", "distance")
