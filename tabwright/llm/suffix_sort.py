"""Bounded-depth suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from tabwright.llm.arrays import find_runs

# Length of the q-grams used for the initial buckets: one machine word.
Q = 8

# Approximate number of suffixes refined per batch. Each batch uses the pointers updated by earlier batches.
WAVE_SUFFIXES = 1 << 15


def q_grams(data: np.ndarray) -> np.ndarray:
    """Return the ``Q`` bytes at each position as an order-preserving integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(Q, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def gram_offsets(length: int) -> list[int]:
    """Return the offsets of q-grams that together cover exactly ``length`` bytes."""
    return [*range(0, length - Q, Q), length - Q]


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``, sorted by at least the first ``depth`` bytes of each suffix.

    A suffix's pointer is the first slot of its bucket. Suffixes with a common prefix of ``offset`` bytes are sorted by
    the pointers of the suffixes that start ``offset`` bytes later. Pointers are updated immediately, so sort keys become
    increasingly selective and later buckets are often resolved in a single step.
    """
    grams = q_grams(data).astype(np.uint64)
    order = np.argsort(grams)
    pointers = np.full(len(data) + depth, -1)

    def split_buckets(slots: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        run_starts, sizes = find_runs(sorted_keys)
        pointers[order[slots]] = np.repeat(slots[run_starts], sizes)
        return slots[np.repeat(sizes > 1, sizes)]

    tied_slots = split_buckets(np.arange(len(data)), grams[order])
    for slots in np.split(
        tied_slots, find_runs(pointers[order[tied_slots]] // WAVE_SUFFIXES)[0][1:]
    ):
        for offset in range(Q, depth, Q):
            suffixes = order[slots]
            keys = pointers[suffixes] * (len(data) + 1) + pointers[suffixes + offset]
            key_order = np.argsort(keys)
            order[slots] = suffixes[key_order]
            slots = split_buckets(slots, keys[key_order])
    return order


def prefix_classes(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Assign class ids to distinct positions. Two share an id if and only if their ``length``-byte prefixes match."""
    position_idx = np.full(len(data), -1)
    position_idx[positions] = np.arange(len(positions))
    order = sort_suffixes(data, length)
    order = order[position_idx[order] >= 0]

    grams = q_grams(data)
    duplicate_idx = np.arange(1, len(order))
    for offset in gram_offsets(length):
        duplicate_idx = duplicate_idx[
            grams[order[duplicate_idx] + offset]
            == grams[order[duplicate_idx - 1] + offset]
        ]
    is_new_class = np.ones(len(order), bool)
    is_new_class[duplicate_idx] = False
    class_ids = np.empty(len(positions), np.int64)
    class_ids[position_idx[order]] = np.cumsum(is_new_class) - 1
    return class_ids
