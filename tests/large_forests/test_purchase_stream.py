from functools import partial

from tabwright.domains.tables import table_path
from tabwright.plans import purchase_targets
from tabwright.queries.streams import score_stream_purchases
from tests.comparison import assert_same_rows
from tests.large_forests.conftest import FEW_TREES


def test_streaming_scores_match_batch_with_separately_trained_model(
    spark, odd_tables, purchase_model, tmp_path, monkeypatch
):
    requests_path = table_path(odd_tables, "purchase_requests")
    batch_scores_df = purchase_targets.score(
        spark, purchase_model[0], requests_path, str(tmp_path)
    ).scored
    monkeypatch.setattr(
        purchase_targets, "train", partial(purchase_targets.train, learner=FEW_TREES)
    )
    stream_scores_df = score_stream_purchases(spark, odd_tables)
    assert_same_rows(
        stream_scores_df.collect(),
        batch_scores_df.drop("baseline", "is_placeholder").collect(),
    )
