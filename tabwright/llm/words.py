"""Tokenize batches of text into integer-encoded words and shingles (word n-grams)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabwright.llm.arrays import mix64, lengths_to_offsets, concat_ranges


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space, and tab through carriage return) and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(
        texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    )
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across tasks."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def factorize_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Encode each row of non-negative integers as a single key. Keys are equal if and only if the rows are equal."""
    keys = np.zeros(len(columns[0]), np.int64)
    key_bound = 1
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if key_bound * base >= 2**63:
            unique_keys, keys = np.unique(keys, return_inverse=True)
            key_bound = len(unique_keys)
        keys = keys * base + column
        key_bound = key_bound * base
    return keys


class ShingleSets(NamedTuple):
    """One shingle set per text. Set ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``, sorted in ascending order."""

    tokens: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def members(self, row: int) -> np.ndarray:
        return self.tokens[self.offsets[row] : self.offsets[row + 1]]


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, ngram_size: int, *, hashed: bool = True
) -> ShingleSets:
    """Return each text's distinct word n-grams after ASCII lowercasing.

    A non-empty text with fewer than ``ngram_size`` words produces one shingle. Hashed tokens are comparable across
    batches. Unhashed tokens are only valid within this batch, but never collide.
    """
    words = split_words(pc.ascii_lower(texts))
    word_ids = (
        hash_strings(words.vocabulary)[words.codes] if hashed else words.codes + 1
    )
    shingle_counts = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.insert(word_ids, np.repeat(words.offsets[1:], ngram_size - 1), 0)
    starts = concat_ranges(
        words.offsets[:-1] + (ngram_size - 1) * np.arange(len(shingle_counts)),
        shingle_counts,
    )
    if hashed:
        tokens = np.zeros(len(starts), np.uint64)
        for position in range(ngram_size):
            tokens = mix64(tokens + padded[position:][starts])
    else:
        tokens = factorize_rows(
            [padded[position:][starts] for position in range(ngram_size)]
        )

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        tokens[start:end].sort()
    is_first_occurrence = np.ones(len(tokens), bool)
    is_first_occurrence[1:] = tokens[1:] != tokens[:-1]
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return ShingleSets(
        tokens[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )
