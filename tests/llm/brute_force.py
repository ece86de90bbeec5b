"""Pure-Python reference implementations of the operators, over a dictionary of texts keyed by document ID."""

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = WORD.findall((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def similarity_groups(
    texts: dict, shingle_size: int, threshold: Fraction
) -> dict[int, tuple[int, int, int]]:
    """Return each document's shingle count, connected component and degree in the Jaccard similarity graph."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    adjacency = {}
    for a, doc_shingles in shingle_sets.items():
        overlap_counts = Counter(
            b for shingle in doc_shingles for b in inverted_index[shingle] if b != a
        )
        adjacency[a] = [
            b
            for b, n in overlap_counts.items()
            if n >= threshold * (len(doc_shingles) + len(shingle_sets[b]) - n)
        ]
    component_ids = components(adjacency)
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            len(adjacency[doc_id]),
        )
        for doc_id in texts
    }


def components(adjacency: dict[int, list[int]]) -> dict[int, int]:
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids


def remove_repeated_spans(
    texts: dict, length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each document's removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, removal_mask = [
            data[i : i + length] for i in range(len(data) - length + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def span_digests(texts: dict, length: int) -> dict[int, tuple]:
    return {
        doc_id: (
            len(remaining) + (n_removed := sum(end - start for start, end in spans)),
            n_removed,
            len(spans),
            sha256(remaining),
        )
        for doc_id, (spans, remaining) in remove_repeated_spans(texts, length).items()
    }


def quality_counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeats = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeats > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def best_fit_decreasing(sizes: list[int], capacity: int) -> int:
    """Return the number of bins used by best-fit decreasing bin packing."""
    free_space = []
    for size in sorted(sizes, reverse=True):
        if candidates := [space for space in free_space if space >= size]:
            free_space[free_space.index(min(candidates))] -= size
        else:
            free_space.append(capacity - size)
    return len(free_space)
