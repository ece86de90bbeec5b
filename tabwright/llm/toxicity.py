"""Toxicity scoring with a weighted lexicon, learned from labelled documents and matched with Aho-Corasick."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tabwright.llm import arrays
from tabwright.llm.corpus import sample_labelled_docs, sanitise_text
from tabwright.llm.folding import normalise_text, normalise_texts
from tabwright.llm.words import factorize_rows, split_words
from tabwright.runtime import repartition_for_parallelism, staged

SLICE_BYTES = 8 << 20

# Harmless English phrases that contain a word also used as an insult.
ALLOWLISTED_PHRASES = (
    "circus clown",
    "clown fish",
    "garbage collection",
    "idiot proof",
    "pond scum",
    "trash can",
)

# Length normalisation threshold. Above it, term strengths are divided by the fourth root of (word count / threshold):
# long texts have more incidental matches, but length alone must not mask a few slurs.
FULL_WEIGHT_WORDS = 500

# Candidate terms are whole words and stems (prefixes) of these lengths. A candidate's share of occurrences in toxic
# texts must be significant at this p-value.
STEM_LENGTHS = range(4, 9)
MAX_P_VALUE = 0.002

# Repetition distinguishes abuse from a passing mention, but is capped so that a single text cannot qualify a term.
MAX_OCCURRENCES_PER_TEXT = 3

# Every rare word in a toxic text with many near-duplicates looks predictive. To limit overfitting, the regression uses
# only each text's top terms, and a text with enough selected terms no longer counts as support for new ones.
TERMS_PER_EXAMPLE = 64
TARGET_TERMS_PER_TEXT = 8
FLAT_PENALTY, PROPORTIONAL_PENALTY = 0.02, 0.05

# Cap the bias so that a text with no matches is never classified as toxic, regardless of class balance.
MAX_BIAS = -1.0

SCORE_RESULT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "strengths": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds weights for words and phrases. A term ending in ``*`` matches any word with that prefix."""

    weights: Mapping[str, float]
    bias: float = -3.0
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        *,
        exceptions: Sequence[str] = ALLOWLISTED_PHRASES,
        max_examples: int = 50_000,
        max_terms: int = 50_000,
    ) -> "Lexicon":
        """Select terms that predict toxicity and fit their weights with logistic regression.

        ``max_examples`` and ``max_terms`` limit the data collected to the driver. See ``sample_labelled_docs`` for
        label edge cases. Examples are deduplicated by text and label. Unless both classes are present, the lexicon
        is empty and classifies nothing as toxic.
        """
        grouped = sample_labelled_docs(docs, labels, label, max_examples).groupBy(
            "text", "label"
        )
        sample_df = repartition_for_parallelism(
            staged(grouped.agg(F.min("doc_id").alias("doc_id")))
        )
        n_examples, n_toxic = sample_df.agg(F.count("*"), F.sum("label")).first()
        if not n_toxic or n_toxic == n_examples:
            return cls({}, exceptions=exceptions)
        terms = _select_candidate_terms(sample_df, n_toxic / n_examples, max_terms)
        scored_df = cls(dict.fromkeys(terms, 0.0), exceptions=exceptions)._scored(
            sample_df, "doc_id", "label"
        )
        train_df = scored_df.withColumns(
            {
                name: F.slice(name, 1, TERMS_PER_EXAMPLE)
                for name in ("terms", "strengths")
            }
        )
        weights, bias = _fit_weights(train_df.toArrow().sort_by("doc_id"), terms)
        return cls(
            {
                term: weight
                for term, weight in zip(terms, weights.tolist())
                if weight > 0
            },
            bias,
            exceptions,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``score`` from 0 to 1, and matched ``terms`` with their ``strengths``.

        Texts and terms are normalised the same way, and matches inside an exception phrase are ignored. A term's
        strength grows logarithmically with its match count and decreases with text length. Texts with no matches,
        including null and empty texts, are scored from the bias alone.
        """
        return self._scored(docs, "doc_id")

    def _scored(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        matcher = _Matcher(self)

        def score_batch(texts):
            normalised = (
                text
                for rows in arrays.text_slices(texts, SLICE_BYTES)
                for text in normalise_texts(texts[rows])
            )
            return pa.array(
                [matcher.score(text.as_py()) for text in normalised], SCORE_RESULT_TYPE
            )

        result_col = F.arrow_udf(score_batch, from_arrow_type(SCORE_RESULT_TYPE))(
            sanitise_text()
        )
        return docs.select(*passthrough_cols, result_col.alias("scored")).select(
            *passthrough_cols, "scored.*"
        )


class _Matcher:
    """Aho-Corasick matcher for terms and exceptions. Patterns are space-padded to match on word boundaries."""

    def __init__(self, lexicon: Lexicon):
        self.terms = list(lexicon.weights)
        self.weights = list(lexicon.weights.values())
        self.bias = lexicon.bias
        self.automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(self.terms),
            *((None, phrase) for phrase in lexicon.exceptions),
        ]:
            if normalised := normalise_text(phrase):
                pattern = " " + (
                    normalised.rstrip() if phrase.endswith("*") else normalised
                )
                self.automaton.add_word(pattern, (term_id, len(pattern)))
        self.automaton.make_automaton()

    def score(self, normalised: str) -> tuple[float, list[str], list[float]]:
        """Score a normalised text, returning a ``SCORE_RESULT_TYPE`` row with terms in lexicon order."""
        raw_matches = (
            self.automaton.iter(" " + normalised) if len(self.automaton) else ()
        )
        matches = [
            (term_id, range(end - length + 2, end))
            for end, (term_id, length) in raw_matches
        ]
        allowlisted = {
            position
            for term_id, span in matches
            if term_id is None
            for position in span
        }
        counts = Counter(
            term_id
            for term_id, span in matches
            if not allowlisted.issuperset([span.start, *span])
        )

        term_ids = sorted(counts)
        length_norm = max(1, normalised.count(" ") / FULL_WEIGHT_WORDS) ** 0.25
        strengths = [
            (1 + math.log(counts[term_id])) / length_norm for term_id in term_ids
        ]
        log_odds = self.bias + sum(
            self.weights[term_id] * strength
            for term_id, strength in zip(term_ids, strengths)
        )
        return (
            (1 + math.tanh(log_odds / 2)) / 2,
            [self.terms[term_id] for term_id in term_ids],
            strengths,
        )


def _select_candidate_terms(
    sample_df: DataFrame, base_rate: float, max_terms: int
) -> list[str]:
    """Return words and stems significantly overrepresented in toxic texts, fewest non-toxic occurrences first."""

    def count_terms(batches):
        for batch in batches:
            for rows in arrays.text_slices(batch["text"], SLICE_BYTES):
                yield from _count_term_occurrences(
                    batch["text"][rows], batch["label"][rows].to_numpy()
                )

    counts_df = sample_df.select("text", "label").mapInArrow(
        count_terms, "term string, n long, n_toxic long"
    )
    totals_df = counts_df.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    toxic_rate = F.col("n_toxic") / F.col("n")
    # Significance is the Chernoff bound exponent for observing this rate by chance: n * KL(toxic_rate || base_rate).
    non_toxic_kl = F.when(
        toxic_rate < 1, (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    significance = F.col("n") * (
        toxic_rate * F.log(toxic_rate / base_rate) + non_toxic_kl
    )
    is_predictive = (toxic_rate > (1 + base_rate) / 2) & (
        significance > -math.log(MAX_P_VALUE)
    )
    candidates_df = totals_df.where(
        is_predictive & (F.col("n_toxic") > MAX_OCCURRENCES_PER_TEXT)
    )
    specificity_order = [F.col("term").endswith("*"), F.length("term").desc(), "term"]
    top_candidates = candidates_df.orderBy(
        significance.desc(), *specificity_order
    ).take(max_terms)
    non_toxic_counts = {row.term: row.n - row.n_toxic for row in top_candidates}
    return sorted(_drop_overlapping_terms(non_toxic_counts), key=non_toxic_counts.get)


def _drop_overlapping_terms(terms: Iterable[str]) -> Iterator[str]:
    """Yield terms in order, skipping any that match a word already covered by a selected term.

    With terms ranked by significance, an equally predictive word replaces its stem ("pathetic" over "path*"), and a
    more predictive stem replaces its rare word forms.
    """
    selected, overlapping_stems = set(), set()
    for term in terms:
        word = term.removesuffix("*")
        stems = {word[:n] + "*" for n in STEM_LENGTHS if n <= len(word)}
        if term not in overlapping_stems and selected.isdisjoint(stems):
            selected.add(term)
            overlapping_stems |= stems
            yield term


def _count_term_occurrences(
    texts: pa.Array, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield total and toxic occurrence counts per term: one batch for whole words, then one per stem length."""
    words = split_words(normalise_texts(texts))
    row_ids = arrays.parent_indices(words.counts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    _, first, word_counts = np.unique(
        factorize_rows([row_ids, words.codes]), return_index=True, return_counts=True
    )
    row_ids = row_ids[first]
    codes = words.codes[first]
    stems = {
        n: pc.utf8_replace_slice(words.vocabulary, n, 2**31 - 1, "*")
        for n in STEM_LENGTHS
    }
    for min_length, terms in {1: words.vocabulary, **stems}.items():
        encoded = terms.dictionary_encode()
        mask = lengths[codes] >= min_length
        term_ids = encoded.indices.to_numpy()[codes[mask]]
        _, first, inverse = np.unique(
            factorize_rows([row_ids[mask], term_ids]),
            return_index=True,
            return_inverse=True,
        )
        capped_counts = np.minimum(
            np.bincount(inverse, word_counts[mask]), MAX_OCCURRENCES_PER_TEXT
        )
        n = np.bincount(term_ids[first], capped_counts, len(encoded.dictionary)).astype(
            np.int64
        )
        n_toxic = np.bincount(
            term_ids[first], capped_counts * labels[row_ids[mask][first]], len(n)
        ).astype(np.int64)
        yield pa.record_batch(
            {"term": encoded.dictionary, "n": n, "n_toxic": n_toxic}
        ).filter(n > 0)


def _select_terms_by_coverage(
    row_ids: np.ndarray, term_ids: np.ndarray, n_rows: int, n_terms: int
) -> np.ndarray:
    """Greedily select terms from (row, term) pairs and return a boolean mask.

    A term is selected if at least two texts containing it have fewer than ``TARGET_TERMS_PER_TEXT`` selected terms.
    """
    rows_by_term = np.split(
        row_ids[np.argsort(term_ids)],
        np.cumsum(np.bincount(term_ids, minlength=n_terms)),
    )[:-1]
    n_selected = np.zeros(n_rows, np.int64)
    is_selected = np.zeros(n_terms, bool)
    for term_id, rows in enumerate(rows_by_term):
        is_selected[term_id] = (
            np.count_nonzero(n_selected[rows] < TARGET_TERMS_PER_TEXT) >= 2
        )
        n_selected[rows] += is_selected[term_id]
    return is_selected


def _fit_weights(
    sample: pa.Table, terms: list[str], n_steps: int = 400
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights using RMSProp, and return the weights and bias.

    L1 and L2 regularisation zero out terms that only occur in texts already explained by stronger terms.
    """
    row_ids = pc.list_parent_indices(sample["terms"].combine_chunks()).to_numpy()
    labels = sample["label"].to_numpy()
    term_ids = pc.index_in(
        pc.list_flatten(sample["terms"]), pa.array(terms, pa.string())
    ).to_numpy()
    is_toxic = labels[row_ids] == 1
    is_selected = _select_terms_by_coverage(
        row_ids[is_toxic], term_ids[is_toxic], len(labels), len(terms)
    )
    strengths = pc.list_flatten(sample["strengths"]).to_numpy() * is_selected[term_ids]
    params = np.zeros(len(terms) + 1)
    squared_gradients = np.full(len(terms) + 1, 1e-9)
    weights = params[:-1]
    for step in range(n_steps):
        log_odds = params[-1] + np.bincount(
            row_ids, weights[term_ids] * strengths, len(labels)
        )
        errors = (1 + np.tanh(log_odds / 2)) / 2 - labels
        penalty = FLAT_PENALTY + PROPORTIONAL_PENALTY * weights
        gradient = np.append(
            np.bincount(term_ids, errors[row_ids] * strengths, len(terms)) + penalty,
            errors.sum(),
        )
        squared_gradients = 0.9 * squared_gradients + gradient**2
        params -= (1 - step / n_steps) * gradient / np.sqrt(squared_gradients)
        np.maximum(weights, 0, out=weights)
    return weights, min(float(params[-1]), MAX_BIAS)
