"""A minimal perfect hash function using about 3.3 bits per key (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

from dataclasses import dataclass

import numpy as np

from tabwright.errors import InvalidInput
from tabwright.llm.arrays import mix64, lengths_to_offsets

BITS_PER_UNPLACED_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps each of n keys to a unique index in ``[0, n)``.

    Each level is a bit array. Keys that hash without a collision set their bit; colliding keys move to the next,
    smaller level. A key's index is the number of set bits before its own, precomputed per word in ``ranks``.
    """

    level_words: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if np.any(np.diff(np.sort(keys)) == 0):
            raise InvalidInput("A perfect hash needs distinct keys.")
        levels = []
        while len(keys):
            n_bits = -(-BITS_PER_UNPLACED_KEY * len(keys) // 64) * 64
            bits = (mix64(keys, seed=len(levels) + 1) % n_bits).astype(np.int64)
            is_unique = np.bincount(bits, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bits]]
        words = np.concatenate([np.zeros(0, "<u8"), *levels])
        return cls._with_ranks(np.array([len(level) for level in levels]), words)

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        values = np.frombuffer(data, "<u8")
        return cls._with_ranks(values[1 : 1 + values[0]], values[1 + values[0] :])

    def to_bytes(self) -> bytes:
        return (
            np.array([len(self.level_words), *self.level_words], "<u8").tobytes()
            + self.words.tobytes()
        )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's index in 1.6 probes on average. Unknown keys map to another key's index or -1."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (word_offset, n_words) in enumerate(
            zip(lengths_to_offsets(self.level_words), self.level_words.tolist())
        ):
            bits = mix64(keys[pending], seed=level + 1) % (64 * n_words)
            word_index = word_offset + (bits >> 6).astype(np.int64)
            bit_mask = np.uint64(1) << (bits & 63)
            found = self.words[word_index] & bit_mask > 0
            indices[pending[found]] = (
                self.ranks[word_index]
                + np.bitwise_count(self.words[word_index] & (bit_mask - 1))
            )[found]
            pending = pending[~found]
            if len(pending) == 0:
                break
        return indices

    @classmethod
    def _with_ranks(cls, level_words: np.ndarray, words: np.ndarray) -> "PerfectHash":
        return cls(
            level_words.astype(np.int64),
            words,
            lengths_to_offsets(np.bitwise_count(words).astype(np.int64)),
        )
