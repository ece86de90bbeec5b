from fractions import Fraction

from pyspark.sql import functions as F

import corpus_pipeline
from tabwright.runtime import staged
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    junk,
    generate_prose,
)


def test_each_stage_transforms_previous_stage_output(spark, library_ids):
    passage = generate_prose(900, 60)
    clean_texts = {n: generate_prose(n, 200) for n in range(40)} | {
        50: generate_prose(50, 30_000)
    }
    clean_texts |= {
        n: f"{generate_prose(n)} {passage} {generate_prose(-n - 1000)}"
        for n in (60, 61)
    }
    near_duplicates = {
        n: apply_random_edits(clean_texts[1], n, 2) + " more" * (n - 99)
        for n in range(100, 104)
    }
    exact_duplicates = {
        n: clean_texts[0].replace(" ", "\n", n - 200) for n in range(200, 230)
    }
    low_quality_texts = dict(enumerate([*map(junk, range(4)), *EDGE_CASE_TEXTS], 300))
    texts = clean_texts | near_duplicates | exact_duplicates | low_quality_texts
    docs = documents(
        spark, [*texts.items(), (2, clean_texts[2]), (None, generate_prose(999))]
    )
    docs = docs.withColumn("n_chars", F.lit(0).cast("long"))

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1] if results else docs, "unused")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, exact_deduped, near_deduped, stripped, packed = (
        result.collect() for result in results
    )

    assert {row.doc_id for row in filtered} == {None, *texts} - set(low_quality_texts)
    assert sorted(row.doc_id for row in exact_deduped) == sorted(
        clean_texts | near_duplicates
    )
    groups = brute_force.similarity_groups(
        clean_texts | near_duplicates, 5, Fraction(4, 5)
    )
    assert (
        sorted(row.doc_id for row in near_deduped)
        == sorted({group[1] for group in groups.values()})
        == sorted(clean_texts)
    )
    expected_texts = {
        doc_id: kept_bytes.decode(errors="ignore")
        for doc_id, (_, kept_bytes) in brute_force.remove_repeated_spans(
            clean_texts, 50
        ).items()
    }
    assert {row.doc_id: row.text for row in stripped} == expected_texts and all(
        row.n_chars == len(row.text) for row in stripped
    )
    assert passage in expected_texts[60] and passage not in expected_texts[61]
    assert sum(row.length for row in packed) == sum(
        len(library_ids(text)) for text in expected_texts.values()
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, {}).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and {"doc_id", "piece", "sequence_id", "offset"} < set(
        packed_df.columns
    )
