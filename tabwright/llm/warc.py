"""Write web pages to WARC archives, and read archives of any size in parallel splits."""

import base64
import hashlib
import itertools
import string
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import filesystem
from tabwright.llm import task_files
from tabwright.llm.corpus import build_corpus, sanitise_text
from tabwright.llm.warc_members import WarcReader, WarcRecord, encode_member
from tabwright.operators.lookup import lookup_join

SPLIT_BYTES = 32 << 20
BATCH_BYTES = 8 << 20

# Values defined by the WARC 1.1 specification.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"

RECORDS_SCHEMA = "path string, offset long, headers map<string, string>, http_headers string, payload binary"


def write_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new folder at ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ``page_id`` is stored as a
    response record, and its duplicates as revisit records that refer to it. Null HTML becomes an empty payload, a
    null URL becomes ``about:blank``, and URL characters that are invalid in a header are percent-encoded. Null and
    duplicate IDs are handled by ``build_corpus``. Empty input produces no archives.
    """
    spark = pages.sparkSession
    folder = task_files.prepare_output_folder(spark, path)
    corpus_df = build_corpus(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).rows
    payloads_df = corpus_df.select(
        "page_id", "url", sanitise_text("html").cast("binary").alias("payload")
    )
    payloads_df = payloads_df.withColumn("payload_key", F.unhex(F.sha2("payload", 256)))
    by_payload = payloads_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "payload_key"
    )
    originals_df = (
        by_payload.agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    records_df = lookup_join(
        payloads_df, originals_df, ["payload_key"], spread_by=["page_id"]
    ).drop("payload_key")

    def write_partition(batches):
        members = (
            _member(date, *(value.as_py() for value in row))
            for batch in batches
            for row in zip(*batch.columns)
        )
        if first_member := next(members, None):
            with task_files.create_file(
                f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            ) as archive:
                archive.writelines(itertools.chain([first_member], members))
        return iter(())

    records_df.select("page_id", "url", "payload", "original").mapInArrow(
        write_partition, "unused int"
    ).count()
    filesystem.write_text(spark, f"{folder}/_SUCCESS", "")


def read_records(
    spark: SparkSession, path: str, *, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read every record in the ``.warc.gz`` files at ``path`` exactly once.

    Each task scans a split of ``split_bytes`` for the gzip magic bytes, validates candidates by decoding them, and
    reads the records that start in its split, even if they end beyond it. Returns ``path``, ``offset``,
    ``record_type``, ``record_id``, ``target_uri``, ``refers_to``, all ``headers`` keyed by lowercase name, and the
    content block as ``http_headers`` (null for non-HTTP records) and ``payload``. A corrupt archive fails the job.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .select("path", "length")
    )
    start_col = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes))
    ).alias("start")
    splits_df = files_df.filter("length > 0").select("path", start_col)

    def read_splits(batches):
        for split in (row for batch in batches for row in batch.to_pylist()):
            with task_files.open_file(split["path"]) as file:
                buffer, n_bytes = [], 0
                for record in WarcReader(file, split["path"]).records(
                    split["start"], split["start"] + split_bytes
                ):
                    buffer.append(record)
                    n_bytes += len(record.block) + 1000
                    if n_bytes > BATCH_BYTES:
                        yield _to_record_batch(split["path"], buffer)
                        buffer, n_bytes = [], 0
                yield _to_record_batch(split["path"], buffer)

    headers = F.col("headers")
    return (
        splits_df.repartitionByRange(max(1, splits_df.count()), "path", "start")
        .mapInArrow(read_splits, RECORDS_SCHEMA)
        .withColumns(
            {
                "record_type": headers["warc-type"],
                "record_id": headers["warc-record-id"],
                "target_uri": headers["warc-target-uri"],
                "refers_to": headers["warc-refers-to"],
            }
        )
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page ID from a record ID generated by ``write_pages``, or return null for any other format."""
    return F.regexp_extract(record_id, r"^<urn:x-page:(-?\d+)>$", 1).try_cast("long")


def _member(
    date: str, page_id: int, url: str | None, payload: bytes, original_id: int | None
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:x-page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": HTTP_RESPONSE,
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:x-page:{original_id}>",
        }
    return encode_member(
        headers, http_headers if is_revisit else http_headers + payload
    )


def _to_record_batch(path: str, records: list[WarcRecord]) -> pa.RecordBatch:
    http_headers, payloads = [], []
    for record in records:
        is_http = record.headers.get("content-type", "").startswith("application/http")
        header_bytes, _, body = record.block.partition(b"\r\n\r\n")
        http_headers.append(header_bytes.decode("latin-1") if is_http else None)
        payloads.append(body if is_http else record.block)
    return pa.record_batch(
        {
            "path": pa.array([path] * len(records), pa.string()),
            "offset": pa.array([record.offset for record in records], pa.int64()),
            "headers": pa.array(
                [record.headers for record in records],
                pa.map_(pa.string(), pa.string()),
            ),
            "http_headers": pa.array(http_headers, pa.string()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )
