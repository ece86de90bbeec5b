"""Corpus preprocessing pipeline: quality filtering, exact, near-duplicate and span deduplication, and sequence packing.

Each stage writes Parquet to shared storage and the next stage reads it back, so losing an executor only requires
recomputing part of one stage. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.domains.tables import table_path
from tabwright.llm.exact_dedup import remove_exact_duplicates
from tabwright.llm.jaccard_join import remove_near_duplicates
from tabwright.llm.packing import chunk_documents, pack_pieces
from tabwright.llm.quality_rules import remove_low_quality
from tabwright.llm.queries import BPE_FILE, END_ID, SEQUENCE_TOKENS
from tabwright.llm.repeated_spans import strip_repeated_spans
from tabwright.llm.tokens import tokenizer_file
from tabwright.runtime import staged


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive, or match none of the corpus languages."""
    return remove_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the smallest id."""
    return remove_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return remove_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of at least 50 bytes that occur in an earlier document, and update ``n_chars`` if present."""
    deduped = strip_repeated_spans(docs, length=50)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, checksum each chunk's token ids, and pack the chunks into sequences."""
    chunks = chunk_documents(docs, tokenizer_file(BPE_FILE), END_ID, SEQUENCE_TOKENS)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_junk),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_spans),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
