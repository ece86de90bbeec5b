"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) vectorised over arrays of 64-bit keys."""

import numpy as np

from tabwright.llm.arrays import is_first_occurrence, mix64

SLOTS_PER_BUCKET = 4
MAX_KICKS = 200


class CuckooFilter:
    """Stores a 16-bit fingerprint of each key in one of two buckets, either of which can be derived from the other.

    The full keys and their reference counts (``copies``) are stored alongside the table. They are needed to detect
    when a key's last copy is deleted and to rehash on overflow, which fingerprints alone cannot support.
    """

    def __init__(
        self,
        table: bytes = bytes(2 * SLOTS_PER_BUCKET),
        keys: bytes = b"",
        copies: bytes = b"",
    ):
        self.table = np.frombuffer(table, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        self.keys = np.frombuffer(keys, "<i8")
        self.copies = np.frombuffer(copies, "<i8").copy()

    def to_bytes(self) -> tuple[bytes, bytes, bytes]:
        """Serialise the filter as a tuple of constructor arguments."""
        return self.table.tobytes(), self.keys.tobytes(), self.copies.tobytes()

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test keys for membership, with no false negatives and a false positive rate of about 1 in 8,000."""
        fingerprints, buckets = self._place(keys)
        return (self._slots(buckets, fingerprints) == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """Add ``copies`` of each distinct key. Return a mask of the keys that matched the filter before insertion."""
        hits = self.may_contain(keys)
        is_present = hits.copy()
        is_present[hits] = np.isin(keys[hits], self.keys)
        self.copies[np.searchsorted(self.keys, keys[is_present])] += copies[is_present]

        order = np.argsort(keys[~is_present])
        new_keys = keys[~is_present][order]
        new_copies = copies[~is_present][order]
        positions = np.searchsorted(self.keys, new_keys)
        self.keys, self.copies = np.insert(self.keys, positions, new_keys), np.insert(
            self.copies, positions, new_copies
        )
        while len(self.keys) > self.table.size or not self._settle(new_keys):
            self.table, new_keys = (
                np.zeros((2 * len(self.table), SLOTS_PER_BUCKET), "<u2"),
                self.keys,
            )
        return hits

    def delete(self, keys: np.ndarray, copies: np.ndarray) -> None:
        """Remove ``copies`` of each distinct key. Unknown keys are ignored to protect other keys' fingerprints."""
        is_present = np.isin(keys, self.keys)
        self.copies[np.searchsorted(self.keys, keys[is_present])] -= copies[is_present]
        fingerprints, buckets = self._place(self.keys[self.copies <= 0])
        self.keys, self.copies = (
            self.keys[self.copies > 0],
            self.copies[self.copies > 0],
        )
        while len(fingerprints):
            slots = (
                self._slots(buckets, fingerprints) == fingerprints[:, None]
            ).argmax(axis=1)
            flat_indices = (
                np.where(
                    slots < SLOTS_PER_BUCKET,
                    buckets,
                    self._other(buckets, fingerprints),
                )
                * SLOTS_PER_BUCKET
                + slots % SLOTS_PER_BUCKET
            )
            self.table.flat[flat_indices] = 0
            # Keys with the same fingerprint and buckets occupy separate slots, so clear one per iteration.
            pending = ~is_first_occurrence(flat_indices)
            fingerprints = fingerprints[pending]
            buckets = buckets[pending]

    def _settle(self, keys: np.ndarray) -> bool:
        """Insert each key's fingerprint, evicting entries from full buckets. Return False if the table overflows."""
        fingerprints, buckets = self._place(keys)
        rng = np.random.default_rng(len(self.keys))
        for _ in range(MAX_KICKS):
            if len(fingerprints) == 0:
                break
            active = is_first_occurrence(buckets)
            targets = buckets[active]
            is_free = self.table[buckets[active]] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(targets)),
            )
            self.table[targets, slots], fingerprints[active] = (
                fingerprints[active],
                self.table[targets, slots],
            )
            pending = fingerprints > 0
            fingerprints, buckets = fingerprints[pending], self._other(
                buckets[pending], fingerprints[pending]
            )
        return len(fingerprints) == 0

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's fingerprint and primary bucket. Fingerprints are never 0, which marks an empty slot."""
        hashes = mix64(keys)
        return ((hashes >> 40) % 0xFFFF + 1).astype(np.uint16), (
            hashes % len(self.table)
        ).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix64(fingerprints) % len(self.table)).astype(np.int64)

    def _slots(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return np.hstack(
            [self.table[buckets], self.table[self._other(buckets, fingerprints)]]
        )
