"""Queries that apply each text operator to a full stored table, with equivalent reference SQL where possible.

Each query takes a Spark session and a directory containing the Parquet tables ``documents``, ``labels`` and ``pages``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.domains.tables import table_path
from tabwright.llm import (
    exact_dedup,
    jaccard_join,
    packing,
    quality_rules,
    repeated_spans,
    token_store,
    warc,
)
from tabwright.llm.corpus import sanitise_text
from tabwright.llm.quality_classifier import NeighbourVote
from tabwright.llm.sentence_pieces import UnigramModel
from tabwright.llm.tokens import tokenizer_file
from tabwright.llm.toxicity import Lexicon
from tabwright.operators.lookup import lookup_join
from tabwright.runtime import staged, temporary_path

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
END_ID = 2
SEQUENCE_TOKENS = 1024


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard_join.find_similarity_groups(
        _read_table(spark, sf_dir, "documents"), width=4, threshold=0.85
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(w[i:i + 3], ' ') FOR i IN generate_series(1, greatest(len(w) - 3, least(len(w), 1)))]
    ) AS shingles FROM words
),
members AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM members x JOIN members y ON x.shingle = y.shingle AND x.doc_id != y.doc_id
    GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 85 * (x.n + y.n - count(*))
),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sets"""


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality from its nearest labelled neighbours. 20% of the labels are held out."""
    docs = _read_table(spark, sf_dir, "documents")
    return _select_predictions(
        NeighbourVote.fit(docs, _read_training_labels(spark, sf_dir)).score(docs),
        threshold=0.3,
    )


def repeated_span_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document; return removal counts and a digest of the remainder."""
    return repeated_spans.remove_repeated_spans(
        _read_table(spark, sf_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, distances to the nearest language, and filter result."""
    return quality_rules.evaluate_quality(_read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return toxicity scores and contributing terms from a learned lexicon. 20% of the labels are held out."""
    docs = _read_table(spark, sf_dir, "documents")
    return _select_predictions(
        Lexicon.learn(docs, _read_training_labels(spark, sf_dir)).score(docs),
        "terms",
        threshold=0.5,
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation, and flag the one to keep in each group."""
    return exact_dedup.find_exact_duplicates(_read_table(spark, sf_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
    doc_id = min(doc_id) OVER equals AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW equals AS (PARTITION BY content)"""


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC and summarise the records read back. Revisits resolve to their response's payload."""
    path = temporary_path(spark, "archives")
    warc.write_pages(_read_table(spark, sf_dir, "pages"), path, min_revisit_bytes=1000)
    records = staged(
        warc.read_records(spark, path).select(
            warc.parse_page_id("record_id").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            warc.parse_page_id("refers_to").alias("refers_to"),
        )
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    payloads = responses.select(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    referenced_payloads = payloads.join(
        revisits.select("refers_to").distinct(), "refers_to"
    )
    return responses.unionByName(
        lookup_join(revisits, referenced_payloads, ["refers_to"], spread_by=["page_id"])
    )


WARC_ROUND_TRIP_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN original != page_id THEN 'revisit' ELSE 'response' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)"""


def token_store_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to a store, then list its keys and fetch every document through the index."""
    docs = _read_table(spark, sf_dir, "documents")
    path = temporary_path(spark, "tokens")
    store = token_store.write_store(docs, path, tokenizer_file(BPE_FILE), END_ID)
    return _with_checksum(store.fetch(store.keys(spark)))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document chunks into training sequences of 1,024 tokens, and return each chunk's position."""
    docs = _read_table(spark, sf_dir, "documents")
    chunks = packing.chunk_documents(
        docs, tokenizer_file(BPE_FILE), END_ID, SEQUENCE_TOKENS
    )
    return packing.pack_pieces(_with_checksum(chunks), SEQUENCE_TOKENS)


def sentence_piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, and whether decoding them reproduces its text."""
    model = UnigramModel.load(tokenizer_file(PIECE_FILE))
    round_trips = _read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", model.round_trip().alias("trip")
    )
    return round_trips.select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_pieces"),
        "trip.ids",
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        (F.col("trip.decoded") == sanitise_text()).alias("round_trip"),
    )


def _read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read_table(spark, sf_dir, "labels").filter(~_is_held_out())


def _select_predictions(
    scores: DataFrame, *extra_cols: str, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
