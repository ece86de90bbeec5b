"""Tests for reading and writing WARC files. All pages and archives, including the corrupt ones, are synthetic."""

import gzip
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabwright.errors import InvalidInput
from tabwright.llm import queries, warc
from tabwright.llm.warc_members import GZIP_MAGIC, WarcReader, encode_member
from tabwright.runtime import create_small_df
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, generate_prose


def pages(spark, rows: list[tuple]):
    df = create_small_df(spark, rows, "page_id long, url string, html string")
    return df.withColumns(
        dict.fromkeys(["payload", "original", "n"], F.lit("x"))
    ).coalesce(3)


def read_in_splits(archive: bytes, split_bytes: int) -> list:
    reader = WarcReader(pa.BufferReader(archive), "archive")
    return [
        record
        for start in range(0, len(archive), split_bytes)
        for record in reader.records(start, start + split_bytes)
    ]


def encode_resource_records(blocks: list[bytes]) -> bytes:
    return b"".join(encode_member({"WARC-Type": "resource"}, block) for block in blocks)


def test_round_trip_matches_reference_sql(spark, medium_tables, sql_by_id):
    expected = sql_by_id(
        queries.WARC_ROUND_TRIP_SQL,
        pages=spark.read.parquet(f"{medium_tables}/pages.parquet"),
    )
    assert collect_by_id(queries.warc_round_trip(spark, medium_tables)) == expected


@pytest.mark.parametrize("is_empty", [False, True])
def test_revisits_and_edge_case_pages_match_reference_sql(
    spark, tmp_path, as_if_huge, sql_by_id, is_empty
):
    html = (EDGE_CASE_TEXTS + ["x" * 999, "é" * 500, "\r\n\r\nWARC/1.1\r\n\r\n"]) * 2
    html += [generate_prose(0, 300)] * 60 + [generate_prose(1, 10**5)]
    urls = [None, "", "http://example.org/é x\r\nWARC-Type: forged"]
    pages_df = pages(
        spark,
        [] if is_empty else [(n - 5, urls[n % 3], page) for n, page in enumerate(html)],
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = sql_by_id(
        queries.WARC_ROUND_TRIP_SQL, pages=pages_df.select("page_id", "html")
    )
    assert collect_by_id(queries.warc_round_trip(spark, str(tmp_path))) == expected


def test_parallel_read_of_standard_gzip_returns_each_record_once(spark, tmp_path):
    rows = [(n, f"http://example.org/{n}", generate_prose(n)) for n in range(40)]
    warc.write_pages(
        pages(spark, [*rows, rows[0], (None, None, "no id")]), f"{tmp_path}/a b"
    )
    records_df = warc.read_records(spark, f"{tmp_path}/a b", split_bytes=1_500)
    actual_df = records_df.select(
        warc.parse_page_id("record_id"), "target_uri", F.col("payload").cast("string")
    )
    assert sorted(actual_df.collect()) == rows
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("a b/*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 40
    with pytest.raises(InvalidInput, match="not empty"):
        warc.write_pages(pages(spark, rows), f"{tmp_path}/a b")


@pytest.mark.parametrize("split", [1, 2, 3, 50, 10**6])
def test_every_split_size_gives_the_same_records(split):
    blocks = [b"", b"text", GZIP_MAGIC * 5, random.Random(0).randbytes(300)]
    assert [
        record.block
        for record in read_in_splits(encode_resource_records(blocks), split)
    ] == blocks


@pytest.mark.parametrize("split", [1_000, 7_777, 70_000])
def test_archive_nested_in_payload_is_not_parsed_as_records(split):
    inner = encode_resource_records(
        [random.Random(seed).randbytes(2_000) for seed in range(100)]
    )
    uncompressed = gzip.compress(
        gzip.decompress(encode_resource_records([inner])), compresslevel=0
    )
    archive = (
        encode_resource_records([b"first"])
        + uncompressed
        + encode_resource_records([b"between"])
        + uncompressed
    )
    assert [record.block for record in read_in_splits(archive, split)] == [
        b"first",
        inner,
        b"between",
        inner,
    ]


def test_reads_folded_headers_and_multiple_records_per_gzip_member():
    raw_record = b"WARC/1.0\r\nwarc-type:warcinfo\r\nNote: two\r\n  lines\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    records = read_in_splits(gzip.compress(raw_record * 2), 10)
    assert [(record.headers["note"], record.block) for record in records] == [
        ("two lines", b"hi")
    ] * 2


@pytest.mark.parametrize("split", [40, 10**6])
def test_raises_on_corruption_at_start_middle_or_end(split):
    archive = encode_resource_records([b"one", b"two", b"six"])
    for corrupted in (
        archive[:-3],
        b"junk" + archive,
        archive[:110] + b"\xff" * 4 + archive[114:],
    ):
        with pytest.raises(InvalidInput, match="byte"):
            read_in_splits(corrupted, split)
