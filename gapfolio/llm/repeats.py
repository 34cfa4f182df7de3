"""Find maximal repeats in a symbol sequence using its suffix array and longest common prefix (LCP) array."""

import numpy as np

from gapfolio.llm.batches import run_starts

COMPARISON_BATCH_SIZE = 1 << 20


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of maximal repeat occurrences not contained in a longer one.

    Symbols must be non-negative integers. Suffixes that share a prefix form an LCP interval of the suffix array,
    and the prefix of the deepest interval containing a suffix is the longest repeat that starts there.
    That repeat is maximal unless the repeat at the previous position extends it to the left.
    """
    terminated = np.append(symbols, -1)
    suffix_array = build_suffix_array(terminated)
    lcp = np.append(build_lcp_array(terminated, suffix_array), 0)
    repeat_lengths = np.empty(len(terminated), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.roll(repeat_lengths, 1) <= repeat_lengths)
    )
    return starts, repeat_lengths[starts]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a sentinel smaller than all others."""
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    tied_indices = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    prefix_length = 1
    while len(tied_indices):
        is_run_start = run_starts(keys)
        rank[suffix_array[tied_indices]] = np.maximum.accumulate(
            np.where(is_run_start, tied_indices, 0)
        )
        tied_indices = tied_indices[~(is_run_start & np.append(is_run_start[1:], True))]
        suffixes = suffix_array[tied_indices]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[tied_indices], keys = suffixes[sort_order], keys[sort_order]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_array`` with its predecessor.

    If both are preceded by the same symbol, the value is one less than at the previous text position. Only the
    irreducible values need comparisons, and they sum to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    is_irreducible = symbols[suffix_array[1:] - 1] != symbols[suffix_array[:-1] - 1]
    starts = suffix_array[1:][is_irreducible]
    prev_starts = suffix_array[:-1][is_irreducible]
    ends = np.arange(len(symbols))
    width = 1
    while len(starts):
        positions = ends[starts, None] + np.arange(width)
        is_match = symbols.take(positions, mode="clip") == symbols.take(
            positions + (prev_starts - starts)[:, None], mode="clip"
        )
        n_matched = np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
        ends[starts] += n_matched
        starts = starts[n_matched == width]
        prev_starts = prev_starts[n_matched == width]
        width = max(1, min(2 * width, COMPARISON_BATCH_SIZE // max(1, len(starts))))
    return np.maximum.accumulate(ends)[suffix_array] - suffix_array
