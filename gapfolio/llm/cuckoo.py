"""A vectorized cuckoo filter over 64-bit digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014).

Each digest is stored as a 16-bit fingerprint in one of two buckets. Either bucket can be derived from the other
and the fingerprint, so fingerprints can be relocated and deleted without their digests. A larger table needs more
bits of each digest than the filter stores, so resizing requires a rebuild from the original keys.
"""

import numpy as np

from gapfolio.llm.batches import run_starts

SLOTS_PER_BUCKET = 4
MAX_KICKS = 200
INITIAL_LOAD_FACTOR = 0.8
EMPTY_SLOT = 0


class FilterOverflow(Exception):
    """No slot was found for a fingerprint. It is lost, so the filter must be rebuilt from the keys at a larger size."""


class CuckooFilter:
    """Approximate membership filter with no false negatives and a false positive rate of about 1 in 10,000."""

    def __init__(self, min_buckets: int = 1):
        self.table = np.zeros(
            (1 << (min_buckets - 1).bit_length(), SLOTS_PER_BUCKET), "<u2"
        )

    @classmethod
    def of(cls, digests: np.ndarray, min_buckets: int = 1) -> "CuckooFilter":
        """Build a filter with at least ``min_buckets`` buckets, doubling its size until all digests fit."""
        digests = np.unique(digests)
        cuckoo_filter = cls(
            max(
                min_buckets,
                int(len(digests) / INITIAL_LOAD_FACTOR / SLOTS_PER_BUCKET) + 1,
            )
        )
        while True:
            try:
                cuckoo_filter.insert(digests)
                return cuckoo_filter
            except FilterOverflow:
                cuckoo_filter = cls(2 * cuckoo_filter.buckets)

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialize a filter produced by ``to_bytes``."""
        cuckoo_filter = cls()
        cuckoo_filter.table = (
            np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        )
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the fingerprints in bucket order."""
        return self.table.tobytes()

    @property
    def buckets(self) -> int:
        return len(self.table)

    def __len__(self) -> int:
        return int(np.count_nonzero(self.table))

    def contains(self, digests: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the digests that may be in the filter."""
        fingerprints, buckets = self._home(digests)
        matches = (
            self.table[buckets] == fingerprints[:, None],
            self.table[self._other(buckets, fingerprints)] == fingerprints[:, None],
        )
        return np.logical_or(*matches).any(axis=1)

    def insert(self, digests: np.ndarray) -> None:
        """Insert digests that are not already in the filter. Raise ``FilterOverflow`` if they do not fit."""
        fingerprints, buckets = self._swap_in(*self._home(digests), adding=True)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            fingerprints, buckets = self._swap_in(
                fingerprints, self._other(buckets, fingerprints), adding=True
            )
            if not len(fingerprints):
                return
            # Evict one entry per full bucket. Evicted and unplaced fingerprints then try their alternate bucket.
            full_buckets, swap_idx = np.unique(buckets, return_index=True)
            if len(full_buckets) == self.buckets:
                break
            slots = rng.integers(SLOTS_PER_BUCKET, size=len(full_buckets))
            self.table[full_buckets, slots], fingerprints[swap_idx] = (
                fingerprints[swap_idx],
                self.table[full_buckets, slots],
            )
        raise FilterOverflow

    def delete(self, digests: np.ndarray) -> None:
        """Delete previously inserted digests. Deleting any other digest may remove a live digest's fingerprint."""
        fingerprints, buckets = self._swap_in(*self._home(digests), adding=False)
        self._swap_in(fingerprints, self._other(buckets, fingerprints), adding=False)

    def _swap_in(
        self, fingerprints: np.ndarray, buckets: np.ndarray, adding: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert or delete each fingerprint in its bucket. Return the fingerprints and buckets where that failed."""
        empty = np.full_like(fingerprints, EMPTY_SLOT)
        old_values, new_values = (
            (empty, fingerprints) if adding else (fingerprints, empty)
        )
        # Rank requests by (bucket, old value) so that the n-th request gets the n-th matching slot.
        group_keys = buckets << 16 | old_values
        order = np.argsort(group_keys, kind="stable")
        positions = np.arange(len(order))
        rank = np.empty_like(order)
        rank[order] = positions - np.maximum.accumulate(
            positions * run_starts(group_keys[order])
        )
        exceeds_rank = (
            np.cumsum(self.table[buckets] == old_values[:, None], axis=1)
            > rank[:, None]
        )
        has_slot = exceeds_rank[:, -1]
        self.table[buckets[has_slot], exceeds_rank.argmax(axis=1)[has_slot]] = (
            new_values[has_slot]
        )
        return fingerprints[~has_slot], buckets[~has_slot]

    def _home(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = _mix(digests)
        return np.maximum(hashes >> 48, 1).astype("<u2"), (
            hashes % self.buckets
        ).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (_mix(fingerprints) % self.buckets).astype(np.int64)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer. Digests in a shard share some bits, so this spreads the remaining entropy."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31
