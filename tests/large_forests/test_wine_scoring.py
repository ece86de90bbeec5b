from tabwright.classifiers.model import Classifier
from tabwright.domains import wines
from tabwright.domains.tables import table_path
from tabwright.plans import wine_grading
from tabwright.queries.datasets import usable_wines, valid_wine_requests
from tests.comparison import assert_same_rows
from tests.large_forests.conftest import FEW_TREES


def test_save_load_round_trip_preserves_predictions(spark, odd_tables, tmp_path):
    model = Classifier.fit(
        usable_wines(spark, odd_tables),
        wines.IDS,
        wines.FEATURES,
        wines.LABEL,
        FEW_TREES,
    )
    wine_grading.publish_model(spark, model, f"{tmp_path}/model")
    result = wine_grading.score(
        spark,
        f"{tmp_path}/model",
        table_path(odd_tables, "wine_requests"),
        f"{tmp_path}/out",
    )
    expected = model.predict(
        valid_wine_requests(spark, odd_tables), ["request_id"]
    ).drop("probabilities")
    assert_same_rows(result.scored.drop("model").collect(), expected.collect())
