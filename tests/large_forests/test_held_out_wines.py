from tabwright.queries.classification import random_forest_balanced
from tests.brute_force import macro_f1


def test_balanced_class_weights_meet_accuracy_and_macro_f1_thresholds(
    spark, medium_tables
):
    predictions_pdf = random_forest_balanced(spark, medium_tables).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert (
        test_pdf.predicted == test_pdf.quality
    ).mean() >= test_pdf.quality.value_counts(normalize=True).max() + 0.15
    assert (
        macro_f1(
            test_pdf.quality.tolist(),
            test_pdf.predicted.tolist(),
            set(predictions_pdf.quality),
        )
        >= 0.3
    )
