from tabwright.queries.classification import random_forest


def test_payment_method_accuracy_exceeds_majority_baseline(spark, medium_tables):
    test_pdf = random_forest(spark, medium_tables).where("split = 'test'").toPandas()
    assert (
        test_pdf.predicted == test_pdf.actual
    ).mean() >= test_pdf.actual.value_counts(normalize=True).max() + 0.08
