"""Fixtures for random forest training jobs that treat small tables as too large for Spark ML."""

import pytest
from pyspark.ml.classification import RandomForestClassifier

from tabwright.classifiers.forest import SMALL_FOREST_ROWS, RandomForest
from tabwright.domains.tables import table_path
from tabwright.plans import purchase_targets

FEW_TREES = RandomForest(n_trees=8)


@pytest.fixture(scope="package", autouse=True)
def as_if_large(spark):
    spark.conf.set(SMALL_FOREST_ROWS.setting, "0")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            RandomForestClassifier,
            "fit",
            lambda *_: pytest.fail("Spark ML was given a large table."),
        )
        yield
    spark.conf.unset(SMALL_FOREST_ROWS.setting)


@pytest.fixture(scope="package")
def purchase_model(as_if_large, spark, odd_tables, tmp_path_factory):
    """Train the purchase models and return the model directory and the training report."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    return model_dir, purchase_targets.train(
        spark, table_path(odd_tables, "purchases"), model_dir, learner=FEW_TREES
    )
