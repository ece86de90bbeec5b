"""Input preparation for the text operators: non-null text, unique IDs and size statistics for partitioning."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import quoted


def sanitise_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Corpus:
    """A DataFrame with one row per ID, along with its row count and text size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def texts(self) -> DataFrame:
        """The ``doc_id`` and sanitised ``text`` columns, cast to the types that tasks expect."""
        return self.rows.select(
            F.col("doc_id").cast("long"), sanitise_text().alias("text")
        )

    def n_blocks(self, block_bytes: int, row_bytes: int = 100) -> int:
        """Return a block count targeting ``block_bytes`` each, with at least one per shuffle partition if rows allow."""
        min_blocks = math.ceil((self.n_bytes + row_bytes * self.n_rows) / block_bytes)
        return max(
            1,
            min_blocks,
            min(self.n_rows, get_shuffle_partitions(self.rows.sparkSession)),
        )


def build_corpus(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> Corpus:
    """Compute size statistics for ``df`` and deduplicate it by ID, preserving all columns.

    Rows with a null ID cannot be referenced and are dropped. For duplicate IDs, the row with the lexicographically
    greatest text is kept. The text is only shuffled if duplicates exist.
    """
    docs_df = df.filter(F.col(id_col).isNotNull())
    n_rows, n_ids, n_bytes = docs_df.agg(
        F.count("*"), F.count_distinct(id_col), F.sum(F.octet_length(text_col))
    ).first()
    if n_ids < n_rows:
        row_struct = F.struct(*map(quoted, df.columns))
        selected_row = F.max_by(row_struct, F.struct(text_col, F.to_json(row_struct)))
        docs_df = (
            docs_df.groupBy(F.col(id_col).alias("id"))
            .agg(selected_row.alias("row"))
            .select("row.*")
        )
    return Corpus(docs_df, n_ids, n_bytes or 0)


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by ID hash, returning ``doc_id``, ``label`` and ``text``.

    Labels other than 0 and 1 are ignored, and conflicting labels for a document resolve to 1.
    """
    valid_labels_df = (
        labels_df.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    matched_labels_df = valid_labels_df.join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df = matched_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts_df = docs_df.select("doc_id", sanitise_text().alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )
    return texts_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
