"""Exact deduplication against a document index that supports batch inserts and deletes.

Each text is hashed to a 64-bit digest, which selects one shard of a cuckoo filter. A miss guarantees that the text
is new, so most texts are never compared. Hits are verified against the content stored in the digest's shard.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import quoted, with_column_once
from tabwright.llm.corpus import (
    Corpus,
    build_corpus,
    get_shuffle_partitions,
    sanitise_text,
)
from tabwright.llm.cuckoo import CuckooFilter
from tabwright.operators.lookup import lookup_join
from tabwright.runtime import create_small_df, staged

DIGESTS_PER_SHARD = 1_000_000

FILTERS_SCHEMA = "shard int, table binary, keys binary, copies binary"
CONTENT_SCHEMA = "shard int, digest long, doc_id long, content string"


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces, which are the common case."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of per-shard ``filters`` and normalised document ``content``. Updates return a new index.

    The shard count is fixed, and each shard resizes automatically. Reducing ``digest_bits`` produces more hits to
    verify but does not affect correctness.
    """

    filters: DataFrame
    content: DataFrame
    n_shards: int
    digest_bits: int = 64

    @classmethod
    def empty(
        cls, spark: SparkSession, expected_documents: int, digest_bits: int = 64
    ) -> "DigestIndex":
        n_shards = max(
            math.ceil(expected_documents / DIGESTS_PER_SHARD),
            4 * get_shuffle_partitions(spark),
        )
        return cls(
            create_small_df(spark, [], FILTERS_SCHEMA),
            create_small_df(spark, [], CONTENT_SCHEMA),
            n_shards,
            digest_bits,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        filters = spark.read.schema(FILTERS_SCHEMA).parquet(f"{path}/filters")
        content = spark.read.schema(CONTENT_SCHEMA).parquet(f"{path}/content")
        return cls(filters, content, *spark.read.parquet(f"{path}/layout").first())

    def save(self, path: str) -> None:
        """Write the index to a new directory, with content clustered by shard and sorted by digest."""
        self.filters.write.parquet(f"{path}/filters")
        self.content.repartition("shard").sortWithinPartitions(
            "shard", "digest"
        ).write.parquet(f"{path}/content")
        layout = [(self.n_shards, self.digest_bits)]
        create_small_df(
            self.filters.sparkSession, layout, "n_shards int, digest_bits int"
        ).write.parquet(f"{path}/layout")

    def insert(self, docs: Corpus) -> tuple["DigestIndex", DataFrame]:
        """Insert documents, whose ids must not already be indexed.

        Returns the new index and the documents' duplicate flags; see ``find_exact_duplicates``.
        """
        texts = with_column_once(
            docs.rows.select("doc_id", "text"),
            "content",
            normalise_whitespace(sanitise_text()),
        )
        digest = F.shiftright(F.xxhash64("content"), 64 - self.digest_bits).alias(
            "digest"
        )
        new_content = texts.select(digest, F.col("doc_id").cast("long"), "content")
        new_content = new_content.select(
            F.pmod("digest", F.lit(self.n_shards)).cast("int").alias("shard"), "*"
        )
        sha256 = F.sha2("content", 256).alias("text_sha256")
        digests = staged(new_content.select("shard", "digest", "doc_id", sha256))
        updated = self._update(digests, _insert)
        index = replace(
            self,
            filters=updated.drop("hits"),
            content=self.content.unionByName(new_content),
        )

        hits = updated.select(
            "shard", F.explode("hits").alias("digest"), F.lit(True).alias("is_hit")
        )
        candidates = lookup_join(
            index.content, hits, ["shard", "digest"], spread_by=["doc_id"]
        ).filter("is_hit")
        by_content = candidates.groupBy("shard", "digest", "content")
        groups = by_content.agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        ).select(sha256, "first", "n")
        keep_id = F.coalesce("first", "doc_id")
        return index, lookup_join(
            digests, groups, ["text_sha256"], spread_by=["doc_id"]
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("n", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )

    def delete(self, doc_ids: DataFrame) -> "DigestIndex":
        """Delete documents by ``doc_id``. A digest is removed from its filter once no document references it."""
        delete_ids = doc_ids.select("doc_id")
        deleted_docs = self.content.select("shard", "digest", "doc_id").join(
            delete_ids, "doc_id", "left_semi"
        )
        filters = self._update(deleted_docs, _delete).drop("hits")
        return replace(
            self,
            filters=filters,
            content=self.content.join(delete_ids, "doc_id", "left_anti"),
        )

    def _update(self, digests: DataFrame, operation: Callable) -> DataFrame:
        """Apply ``operation`` to each shard's filter and add a ``hits`` column of inserted digests that matched it."""

        def update_shard(group_key, stored, changes):
            state = (
                [stored[name][0].as_py() for name in ("table", "keys", "copies")]
                if len(stored)
                else []
            )
            shard = CuckooFilter(*state)
            keys, key_indices = np.unique(
                changes["digest"].to_numpy(), return_inverse=True
            )
            copies = np.bincount(
                key_indices, changes["n"].to_numpy(), len(keys)
            ).astype(np.int64)
            hits = operation(shard, keys, copies)
            columns = dict(
                zip(
                    ("table", "keys", "copies"), ([value] for value in shard.to_bytes())
                )
            )
            return pa.table(
                {
                    "shard": [group_key[0]],
                    **columns,
                    "hits": pa.array([hits], pa.list_(pa.int64())),
                }
            )

        digest_counts = digests.select("shard", "digest").mapInArrow(
            _count_per_batch, "shard int, digest long, n long"
        )
        shards = self.filters.groupBy("shard").cogroup(digest_counts.groupBy("shard"))
        return staged(
            shards.applyInArrow(update_shard, f"{FILTERS_SCHEMA}, hits array<long>")
        )


def _count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts before the shuffle, so that even a hot key produces only one row per batch."""
    for batch in batches:
        counts = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.rename_columns([*batch.column_names, "n"]).to_batches()


def _insert(shard: CuckooFilter, keys: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Insert digests and return the hits. First copies are inserted separately so that in-batch duplicates also hit."""
    hits = shard.insert(keys, np.ones_like(copies))
    hits[copies > 1] |= shard.insert(keys[copies > 1], copies[copies > 1] - 1)
    return keys[hits]


def _delete(shard: CuckooFilter, keys: np.ndarray, copies: np.ndarray) -> np.ndarray:
    shard.delete(keys, copies)
    return keys[:0]


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after ``normalise_whitespace``.

    Returns one row per document with ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size``,
    ``kept`` and ``text_sha256`` (the hash of the normalised text). Null and empty texts are treated as equal. Null
    and duplicate ids are handled by ``build_corpus``.
    """
    return _flag_duplicates(build_corpus(docs.select("doc_id", "text")))


def remove_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``find_exact_duplicates`` marks as kept."""
    corpus = build_corpus(docs)
    duplicate_ids = staged(_flag_duplicates(corpus).filter("NOT kept").select("doc_id"))
    return corpus.rows.join(duplicate_ids, "doc_id", "left_anti").select(
        *map(quoted, docs.columns)
    )


def _flag_duplicates(corpus: Corpus) -> DataFrame:
    return DigestIndex.empty(corpus.rows.sparkSession, corpus.n_rows).insert(corpus)[1]
