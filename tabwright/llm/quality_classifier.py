"""Document quality scoring with a weighted k-nearest-neighbours classifier in a latent semantic space."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm import arrays
from tabwright.llm.corpus import sample_labelled_docs, sanitise_text
from tabwright.llm.words import (
    TokenizedTexts,
    hash_strings,
    factorize_rows,
    split_words,
)

# A document's terms are its words and their forms. A form combines the word shape with whether the bigram ending in
# that word is new to the document. Words and forms are hashed into separate feature columns.
N_WORD_FEATURES = 512
N_FORM_FEATURES = 512
N_TERMS = N_WORD_FEATURES + N_FORM_FEATURES

SLICE_BYTES = 4 << 20
BLOCK_ROWS = 64

# Softmax temperature: this much extra similarity multiplies a weight by e, so a few close neighbours dominate.
TEMPERATURE = 0.02

# Dot products of vectors quantised to this step are exact, so identical texts get identical scores in any batch.
VECTOR_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class NeighbourVote:
    """A k-NN classifier: labelled examples as unit ``vectors``, with the ``idf`` and ``basis`` used to embed texts."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        n_dimensions: int = 48,
        n_neighbours: int = 15,
        max_examples: int = 10_000,
    ) -> "NeighbourVote":
        """Compute IDF weights over all of ``docs``, and fit a truncated SVD basis to the labelled examples.

        ``max_examples`` limits what is collected and later broadcast; see ``sample_labelled_docs`` for invalid labels.
        """
        idf = _inverse_document_frequencies(docs)

        def vectorise(texts):
            return pa.ListArray.from_arrays(
                N_TERMS * np.arange(len(texts) + 1), _compute_tf_idf(texts, idf).ravel()
            )

        sample = sample_labelled_docs(docs, labels, label_col, max_examples)
        features = sample.select(
            "doc_id",
            "label",
            F.arrow_udf(vectorise, "array<float>")("text").alias("terms"),
        )
        examples = features.toArrow().sort_by("doc_id")
        tf_idf = pc.list_flatten(examples["terms"]).to_numpy().reshape(-1, N_TERMS)
        basis = np.linalg.eigh((tf_idf.T @ tf_idf).astype(np.float64))[1][
            :, -n_dimensions:
        ].copy()
        return cls(
            idf,
            basis,
            _embed(tf_idf, basis),
            examples["label"].to_numpy(),
            n_neighbours,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``: the mean label of its neighbours, weighted by cosine similarity.

        The search is exact and includes ties with the k-th neighbour. Null texts and texts without words score 0.
        A text with no similar example gets the mean label, or 0.5 if there are no examples.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        def score(texts):
            model = NeighbourVote(**broadcast_model.value)
            blocks = np.split(
                _compute_tf_idf(texts, model.idf),
                range(BLOCK_ROWS, len(texts), BLOCK_ROWS),
            )
            scores = [
                model._vote(_embed(tf_idf, model.basis)) * tf_idf.any(axis=1)
                for tf_idf in blocks
            ]
            return pa.array(np.concatenate(scores))

        return docs.select(
            "doc_id", F.arrow_udf(score, "double")(sanitise_text()).alias("score")
        )

    def _vote(self, embeddings: np.ndarray) -> np.ndarray:
        if len(self.labels) == 0:
            return np.full(len(embeddings), 0.5)
        similarity = embeddings @ self.vectors.T
        kth = max(0, len(self.labels) - self.n_neighbours)
        min_similarity = np.maximum(
            np.partition(similarity, kth, axis=1)[:, [kth]], VECTOR_QUANTIZATION_STEP**2
        )
        row, example = np.divmod(
            np.flatnonzero(similarity >= min_similarity), len(self.labels)
        )
        weights = np.exp(similarity[row, example] / TEMPERATURE)
        total, positive = (
            np.bincount(row, w, len(embeddings))
            for w in (weights, weights * self.labels[example])
        )
        return np.divide(
            positive,
            total,
            out=np.full(len(embeddings), self.labels.mean()),
            where=total > 0,
        )


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return a row of ``N_TERMS`` hashed term counts for each text."""
    words = split_words(texts)
    row = arrays.parent_indices(words.counts)
    word_bins = (
        hash_strings(pc.utf8_lower(words.vocabulary))[words.codes] % N_WORD_FEATURES
    )
    form_bins = (
        arrays.mix64(
            _hash_word_shapes(words.vocabulary)[words.codes]
            + _is_new_bigram(words, row)
        )
        % N_FORM_FEATURES
    )
    flat_indices = np.tile(row * N_TERMS, 2) + np.concatenate(
        [word_bins, N_WORD_FEATURES + form_bins]
    ).astype(np.int64)
    return np.bincount(flat_indices, minlength=len(texts) * N_TERMS).reshape(
        -1, N_TERMS
    )


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape, such as "Aa," for "Indeed,", together with a flag for short words."""
    is_short = pc.utf8_length(words).to_numpy() <= 4
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{N}+", "0"),
    ):
        words = pc.replace_substring_regex(words, pattern, replacement)
    return arrays.mix64(hash_strings(words) + is_short)


def _is_new_bigram(words: TokenizedTexts, row: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each (previous word, word) bigram within its text."""
    previous = np.roll(words.codes + 1, 1)
    previous[words.offsets[:-1][words.counts > 0]] = 0
    return arrays.is_first_occurrence(factorize_rows([row, previous, words.codes]))


def _iter_term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    return (
        term_counts(texts[rows])
        for rows in arrays.text_slices(texts, SLICE_BYTES, row_bytes=N_TERMS)
    )


def _compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Compute sqrt(TF) * IDF. Word and form features are normalised separately to give them equal weight."""
    halves = (
        np.split(np.sqrt(counts) * idf, [N_WORD_FEATURES], axis=1)
        for counts in _iter_term_counts(texts)
    )
    return np.concatenate(
        [
            np.hstack([_l2_normalise(half) for half in pair], dtype=np.float32)
            for pair in halves
        ]
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_partition(batches):
        doc_freq = np.zeros(N_TERMS + 1, np.int64)
        for counts in (
            counts for batch in batches for counts in _iter_term_counts(batch["text"])
        ):
            doc_freq += np.append(np.count_nonzero(counts, axis=0), len(counts))
        yield pa.record_batch({"term": np.arange(N_TERMS + 1), "n": doc_freq})

    totals = (
        docs.select(sanitise_text().alias("text"))
        .mapInArrow(count_partition, "term long, n long")
        .groupBy("term")
        .sum("n")
    )
    doc_freq = np.zeros(N_TERMS + 1)
    for term, n in totals.collect():
        doc_freq[term] = n
    return 1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))


def _embed(tf_idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return (
        np.rint(_l2_normalise(tf_idf @ basis) / VECTOR_QUANTIZATION_STEP)
        * VECTOR_QUANTIZATION_STEP
    )


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)
