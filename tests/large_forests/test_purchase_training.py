import numpy as np
import pytest

from tabwright.classifiers.binned_forest import unpack_tree
from tabwright.domains import purchases
from tabwright.plans.purchase_targets import PurchaseScorer


def test_each_target_saves_all_trees_bootstrapped_from_full_training_set(
    spark, purchase_model
):
    model_dir, report = purchase_model
    models = PurchaseScorer.load(spark, model_dir).models
    n_train = dict(report.select("target", "n_train").collect())
    for target in purchases.TARGETS:
        sample_sizes = [
            unpack_tree(tree).counts.sum() for tree in models[target].scorer.trees
        ]
        assert len(sample_sizes) == 8 and np.mean(sample_sizes) == pytest.approx(
            n_train[target], rel=0.15
        )
