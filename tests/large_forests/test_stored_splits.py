from tabwright.domains import purchases
from tabwright.domains.tables import read_table
from tabwright.plans.purchase_targets import split_purchases, stored_splits
from tests.comparison import assert_same_rows


def test_splits_are_stored_unpartitioned_to_avoid_sort(spark, odd_tables):
    purchases_df = read_table(spark, odd_tables, "purchases")
    splits = stored_splits(purchases_df)
    columns = ["target", purchases.ID, "label", "split", *purchases.FEATURES.names]
    expected = split_purchases(purchases_df).select(columns).collect()
    assert list(splits) == purchases.TARGETS
    for target, split_df in splits.items():
        assert_same_rows(
            split_df.select(columns).collect(),
            [row for row in expected if row.target == target],
        )
        assert {path.split("/")[-2] for path in split_df.inputFiles()} == {"table"}
