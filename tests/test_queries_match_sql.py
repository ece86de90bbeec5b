"""Check that every query with reference SQL returns the same rows as that SQL does in DuckDB."""

import importlib
import pkgutil

import pytest

import tabwright.queries
from tabwright.errors import InvalidInput
from tests.comparison import assert_matches_sql


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(
        tabwright.queries.__path__, "tabwright.queries."
    ):
        members = vars(importlib.import_module(module_info.name))
        for name, query in members.items():
            is_public_definition = getattr(
                query, "__module__", None
            ) == module_info.name and not name.startswith("_")
            if is_public_definition and (sql := members.get(f"{name.upper()}_SQL")):
                yield pytest.param(query, sql, id=name)


QUERIES_WITH_SQL = list(discover_queries_with_sql())

QUERIES_REQUIRING_TRAINING_ROWS = {
    "knn_classify",
    "predict_with_confidence",
    "score_stream_wines",
}


@pytest.mark.parametrize("query, sql", QUERIES_WITH_SQL)
def test_matches_sql_on_small_tables(spark, small_tables, query, sql):
    assert_matches_sql(query(spark, small_tables), sql, small_tables)


@pytest.mark.parametrize("query, sql", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_and_skewed_data(
    spark, odd_tables, as_if_huge, query, sql
):
    assert_matches_sql(query(spark, odd_tables), sql, odd_tables)


@pytest.mark.parametrize("query, sql", QUERIES_WITH_SQL)
def test_matches_sql_or_raises_on_empty_tables(spark, empty_tables, query, sql):
    if query.__name__ in QUERIES_REQUIRING_TRAINING_ROWS:
        with pytest.raises(InvalidInput, match="no usable rows"):
            query(spark, empty_tables)
    else:
        assert_matches_sql(query(spark, empty_tables), sql, empty_tables)
