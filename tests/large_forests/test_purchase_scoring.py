from tabwright.domains.tables import table_path
from tabwright.plans import purchase_targets
from tabwright.queries.validation import PURCHASE_VALIDATION_GATE_SQL
from tests.comparison import assert_same_rows, fetch_sql_rows


def test_saved_forests_score_every_accepted_request(
    spark, odd_tables, purchase_model, tmp_path
):
    requests_path = table_path(odd_tables, "purchase_requests")
    scored_rows = purchase_targets.score(
        spark, purchase_model[0], requests_path, str(tmp_path)
    ).scored.collect()
    accepted_ids = fetch_sql_rows(
        f"SELECT request_id FROM ({PURCHASE_VALIDATION_GATE_SQL}) WHERE accepted",
        odd_tables,
    )
    assert_same_rows([row[:1] for row in scored_rows], accepted_ids * 3)
    assert all(0 < row.confidence <= 1 for row in scored_rows)
