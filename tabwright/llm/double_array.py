"""A double-array trie (Aoe, 1989) over byte strings, with prefix matching vectorised across text positions."""

import itertools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

ROOT = 0


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie in which node s transitions on byte b to ``t = base[s] + b`` if ``check[t] == s``.

    ``value`` is -1 for non-terminal nodes.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie, assigning each node the first base offset with free slots for all its children."""
        base, check, value = {}, {}, {}
        occupied, first_free = bytearray(b"\1" * 256), 256
        queue = [(ROOT, 0, sorted(values))]
        for node, depth, keys in queue:
            if keys and len(keys[0]) == depth:
                value[node] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in itertools.groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            if any(occupied[-512:]):
                occupied.extend(bytes(4096))
            min_byte, slot = min(children), (
                first_free := occupied.index(0, first_free)
            )
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.index(0, slot + 1)
            base[node] = slot - min_byte
            for byte, child_keys in children.items():
                occupied[base[node] + byte], check[base[node] + byte] = 1, node
                queue.append((base[node] + byte, depth + 1, child_keys))

        def to_dense(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, -1), to_dense(value, -1))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Find the keys that are prefixes of each ``data[start:end]``. Yield ``(starts, length, values)`` per length."""
        nodes = np.full(len(starts), ROOT, np.int32)
        for length in itertools.count(1):
            children = self.base[nodes] + data.take(starts + length - 1, mode="clip")
            is_valid = (self.check[children] == nodes) & (starts + length <= ends)
            starts = starts[is_valid]
            ends = ends[is_valid]
            nodes = children[is_valid]
            if len(starts) == 0:
                return
            values = self.value[nodes]
            yield starts[values >= 0], length, values[values >= 0]
