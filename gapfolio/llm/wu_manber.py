"""Wu-Manber multi-pattern search for equal-length patterns in a sequence of word IDs.

S. Wu and U. Manber, "A fast algorithm for multi-pattern searching", 1994.
"""

import numpy as np

from gapfolio.llm.batches import expand_ranges, run_starts

LANE = 128
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash(words: np.ndarray, starts: np.ndarray, length: int, bits: int) -> np.ndarray:
    """Return a ``bits``-bit hash of ``words[start:start + length]`` for each start offset."""
    state = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        state = (state + words[starts + offset].astype(np.uint64)) * HASH_MULTIPLIER
    return (state >> np.uint64(64 - bits)).astype(np.int64)


class PatternSet:
    """Search index over the patterns ``source[start:start + length]``, each tagged with an owner ID.

    The ``shift`` table maps the hash of the search window's last block of words to the distance the window
    can safely advance. When the shift is zero, that hash selects a bucket of candidate patterns. Buckets are
    sorted by prefix hash, so lookups stay fast even when thousands of patterns share a suffix.
    """

    def __init__(
        self, source: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int
    ):
        self.source, self.length = source, length
        self.block = min(3, (length + 1) // 2)
        self.bits = min(26, (16 * len(starts) * length).bit_length())

        max_shift = length - self.block + 1
        self.shift = np.full(1 << self.bits, min(max_shift, 255), np.uint8)
        for offset in range(max_shift):
            self.shift[_hash(source, starts + offset, self.block, self.bits)] = min(
                max_shift - 1 - offset, 255
            )

        keys = self._bucket_keys(source, starts)
        order = np.argsort(keys)
        keys = keys[order]
        starts = starts[order]
        self.owners = owners[order]
        is_distinct = run_starts(keys)
        is_distinct[1:] |= ~self._equal(source, starts[1:], starts[:-1])
        self.keys = keys[is_distinct]
        self.starts = starts[is_distinct]
        self.owner_bounds = np.append(np.flatnonzero(is_distinct), len(is_distinct))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match in ``words``."""
        starts = self._possible_starts(words)
        keys = self._bucket_keys(words, starts)
        candidate_idx, pattern_idx = expand_ranges(
            np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        )
        is_match = self._equal(words, starts[candidate_idx], self.starts[pattern_idx])
        return starts[candidate_idx][is_match], pattern_idx[is_match]

    def owners_of(self, pattern_idx: np.ndarray) -> np.ndarray:
        """Return the owner IDs of the given patterns, including duplicates."""
        return self.owners[
            expand_ranges(
                self.owner_bounds[pattern_idx], self.owner_bounds[pattern_idx + 1]
            )[1]
        ]

    def _possible_starts(self, words: np.ndarray) -> np.ndarray:
        """Return the candidate start offsets that the shift table cannot skip.

        Each chunk of ``LANE`` positions has its own cursor so that NumPy can vectorize the scan.
        """
        n_positions = max(0, len(words) - self.length + 1)
        cursors = np.arange(0, n_positions, LANE)
        stops = np.minimum(cursors + LANE, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shift[
                _hash(words, cursors + self.length - self.block, self.block, self.bits)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.sort(np.concatenate(candidates))

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        prefix_len = self.length - self.block
        return _hash(words, starts + prefix_len, self.block, self.bits) << 32 | _hash(
            words, starts, prefix_len, 32
        )

    def _equal(
        self, words: np.ndarray, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), bool)
        for offset in range(self.length):
            is_equal &= words[starts + offset] == self.source[pattern_starts + offset]
        return is_equal
