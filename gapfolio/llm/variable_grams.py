"""Find string pairs at edit distance 1 using variable-length grams (Li, Wang and Yang, 2007).

Strings are compared within small groups (cells), and many cells are processed at once. Each cell's gram dictionary
is a frequency-pruned trie: a gram is extended only while it is frequent, so common substrings become long grams
and posting lists stay short. A string has one gram per position. An edit affects only the grams that cover it,
which gives a lower bound on the number of grams that matching strings must share. Merging the posting lists
produces candidate pairs, which are then verified.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gapfolio.llm.batches import expand_ranges, slices

CODE_POINT_BITS = 21
MERGE_BATCH_SIZE = 1 << 20
NO_GRAM = -1


@dataclass(frozen=True)
class GramConfig:
    """Length limits and frequency threshold for the gram dictionary.

    Grams have ``shortest`` to ``longest`` characters and are extended while they occur more than ``frequent``
    times in their cell. These settings affect only search cost, not results.
    """

    shortest: int = 1
    longest: int = 8
    frequent: int = 16


class StringBatch(NamedTuple):
    """A batch of strings stored as rows of code points.

    Each row holds a string of length ``width`` (``width - 1`` if ``short``) plus one lookahead character.
    Within a cell, full-width strings come first.
    """

    chars: np.ndarray
    short: np.ndarray
    cells: np.ndarray

    @property
    def width(self) -> int:
        return self.chars.shape[1] - 1


def find_near_pairs(
    strings: StringBatch, config: GramConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of distinct pairs within a cell that differ by one substitution or deletion."""
    grams, lengths = decompose_into_grams(strings, config)
    min_overlap = (grams != NO_GRAM).sum(axis=1) - count_max_affected_grams(lengths)
    for left, right in _merge_posting_lists(grams, strings.short, min_overlap):
        for chunk in slices(np.full(len(left), strings.width), MERGE_BATCH_SIZE):
            is_match = _is_one_edit_apart(strings, left[chunk], right[chunk])
            yield left[chunk][is_match], right[chunk][is_match]


def decompose_into_grams(
    strings: StringBatch, config: GramConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Build each cell's trie level by level and return the gram ID and length at every position.

    Gram length is capped at half the width, so each string has two disjoint grams and at least one is unaffected
    by any single edit. Grams that would extend past the end of the string are omitted.
    """
    n_rows, width = len(strings.chars), strings.width
    grams = np.repeat(strings.cells.astype(np.int64), width)
    lengths = np.zeros(n_rows * width, np.int64)
    active_idx = np.arange(n_rows * width)
    n_nodes = strings.cells.max() + 1
    for length in range(1, min(config.longest, width // 2) + 1):
        rows, starts = np.divmod(active_idx, width)
        in_bounds = starts + length <= width - strings.short[rows]
        grams[active_idx[~in_bounds]], lengths[active_idx[~in_bounds]] = NO_GRAM, 0
        active_idx = active_idx[in_bounds]
        last_chars = strings.chars[rows[in_bounds], starts[in_bounds] + length - 1]
        child_keys = grams[active_idx] << CODE_POINT_BITS | last_chars
        _, child_idx, frequency = np.unique(
            child_keys, return_inverse=True, return_counts=True
        )
        grams[active_idx], lengths[active_idx] = n_nodes + child_idx, length
        n_nodes += len(frequency)
        if length >= config.shortest:
            active_idx = active_idx[frequency[child_idx] > config.frequent]
    return grams.reshape(n_rows, width), lengths.reshape(n_rows, width)


def count_max_affected_grams(lengths: np.ndarray) -> np.ndarray:
    """Return the maximum number of grams one edit can affect in each string, i.e. the most covering one position."""
    rows, starts = np.nonzero(lengths)
    flat_idx = rows * (lengths.shape[1] + 1) + starts
    size = lengths.size + len(lengths)
    deltas = np.bincount(flat_idx, minlength=size) - np.bincount(
        flat_idx + lengths[rows, starts], minlength=size
    )
    return np.cumsum(deltas).reshape(len(lengths), -1).max(axis=1)


def _merge_posting_lists(
    grams: np.ndarray, is_short: np.ndarray, min_overlap: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of a full-width string and a later string that may share ``min_overlap`` grams with it.

    Posting lists are keyed by gram and position. A deletion shifts later positions by one, so short strings are
    indexed at both positions. Each string's longest ``min_overlap - 2`` lists are skipped, since a match must
    still appear in two of the remaining lists.
    """
    n_rows, width = grams.shape
    rows, starts = np.nonzero(grams != NO_GRAM)
    keys = grams[rows, starts] * (width + 1) + starts
    rows, keys = np.append(rows, rows[is_short[rows]]), np.append(
        keys, keys[is_short[rows]] + 1
    )
    order = np.lexsort((rows, keys))
    postings, keys = rows[order], keys[order]

    probes = np.flatnonzero(~is_short[postings])
    ends = np.searchsorted(keys, keys[probes], "right")
    longest_first = np.lexsort((probes - ends, postings[probes]))
    probes = probes[longest_first]
    ends = ends[longest_first]
    probe_rows = postings[probes]
    min_hits = np.minimum(min_overlap, 2)
    should_merge = (
        np.arange(len(probe_rows)) - np.searchsorted(probe_rows, probe_rows)
        >= (min_overlap - min_hits)[probe_rows]
    )
    probes = probes[should_merge]
    ends = ends[should_merge]
    probe_rows = probe_rows[should_merge]

    for chunk in slices(
        np.bincount(probe_rows, ends - probes).astype(np.int64), MERGE_BATCH_SIZE
    ):
        probe_slice = slice(*np.searchsorted(probe_rows, [chunk.start, chunk.stop]))
        probe_idx, posting_idx = expand_ranges(
            probes[probe_slice] + 1, ends[probe_slice]
        )
        pair_keys, hits = np.unique(
            probe_rows[probe_slice][probe_idx] * n_rows + postings[posting_idx],
            return_counts=True,
        )
        left, right = np.divmod(pair_keys, n_rows)
        is_candidate = hits >= min_hits[left]
        yield left[is_candidate], right[is_candidate]


def _is_one_edit_apart(
    strings: StringBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that differ by one substitution or deletion.

    A deletion within a run of repeated characters is ambiguous, so it counts only if the run ends within the width.
    """
    left_chars = strings.chars[left]
    right_chars = strings.chars[right]
    mismatches = left_chars != right_chars
    is_match = mismatches.sum(axis=1) == 1
    short_idx = np.flatnonzero(strings.short[right])
    is_shifted = np.logical_or.accumulate(mismatches[short_idx, :-1], axis=1)
    is_match[short_idx] = is_shifted[:, -1] & ~(
        is_shifted & (left_chars[short_idx, 1:] != right_chars[short_idx, :-1])
    ).any(axis=1)
    return is_match
