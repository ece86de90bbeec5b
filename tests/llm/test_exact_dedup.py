from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import queries
from tabwright.llm.corpus import build_corpus
from tabwright.llm.cuckoo import CuckooFilter
from tabwright.llm.exact_dedup import (
    DigestIndex,
    find_exact_duplicates,
    remove_exact_duplicates,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    generate_prose,
)

TEXTS = assign_doc_ids(
    EDGE_CASE_TEXTS * 2
    + [generate_prose(0)] * 60
    + [generate_prose(n % 50) for n in range(70)]
    + [generate_prose(1, 50_000), "a", "a "]
)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.booleans(), st.lists(st.integers(-300, 300), unique=True)))
)
def test_cuckoo_filter_has_no_false_negatives_after_inserts_and_deletes(operations):
    cuckoo, live_counts = CuckooFilter(), Counter()
    for is_insert, keys in operations:
        cuckoo = CuckooFilter(*cuckoo.to_bytes())
        (cuckoo.insert if is_insert else cuckoo.delete)(
            np.array(keys, np.int64), np.ones(len(keys), np.int64)
        )
        live_counts = (
            live_counts + Counter(keys) if is_insert else live_counts - Counter(keys)
        )
        assert cuckoo.may_contain(np.array(list(live_counts), np.int64)).all()
        assert np.count_nonzero(cuckoo.table) == len(live_counts)


def test_cuckoo_filter_resizes_and_deletes_with_low_false_positive_rate():
    cuckoo, keys = CuckooFilter(), np.arange(60_000)
    for batch in np.split(keys, 6):
        cuckoo.insert(batch, np.ones_like(batch))
    assert cuckoo.table.size == 2**16 and cuckoo.may_contain(keys).all()
    assert cuckoo.may_contain(-1 - keys).mean() < 0.001
    cuckoo.delete(keys[::2], np.ones_like(keys[::2]))
    assert (
        cuckoo.may_contain(keys[1::2]).all()
        and cuckoo.may_contain(keys[::2]).mean() < 0.001
    )


def test_query_matches_reference_sql(spark, medium_tables, sql_by_id):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    expected = sql_by_id(queries.EXACT_DUPLICATES_SQL, documents=docs)
    assert collect_by_id(queries.exact_duplicates(spark, medium_tables)) == expected


def test_skewed_group_and_edge_cases_match_reference_sql(spark, as_if_huge, sql_by_id):
    docs = documents(spark, TEXTS)
    assert collect_by_id(find_exact_duplicates(docs)) == sql_by_id(
        queries.EXACT_DUPLICATES_SQL, documents=docs.select("doc_id", "text")
    )


def test_digest_collisions_are_resolved_by_content(spark, sql_by_id):
    docs = documents(spark, TEXTS).select("doc_id", "text")
    _, result_df = DigestIndex.empty(spark, len(TEXTS), digest_bits=2).insert(
        build_corpus(docs)
    )
    assert collect_by_id(result_df) == sql_by_id(
        queries.EXACT_DUPLICATES_SQL, documents=docs
    )


def test_saved_index_deduplicates_new_batches_against_live_documents(spark, tmp_path):
    index, _ = DigestIndex.empty(spark, 10).insert(
        build_corpus(documents(spark, {1: "a b", 2: "a\tb", 3: "c", 4: "d"}))
    )
    index.delete(documents(spark, {1: None, 3: None, 99: None})).save(
        f"{tmp_path}/index"
    )
    loaded_index = DigestIndex.load(spark, f"{tmp_path}/index")
    assert (
        sum(len(CuckooFilter(*row[1:]).keys) for row in loaded_index.filters.collect())
        == 2
    )
    _, result_df = loaded_index.insert(
        build_corpus(documents(spark, {5: "a  b", 6: "c", 7: "d"}))
    )
    assert collect_by_id(result_df.drop("text_sha256")) == {
        5: (2, 2, False),
        6: (6, 1, True),
        7: (4, 2, False),
    }


def test_dedup_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    docs = documents(
        spark, [(None, "a"), (1, "b"), (1, "b"), (2, "b"), (3, None), (4, "")]
    )
    deduped_df = remove_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        row[:2] for row in deduped_df.collect()
    ) == [(1, "b"), (3, None)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, {})).collect() == []
