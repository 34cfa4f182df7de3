"""Sparse suffix arrays, organized into levels that grow by the logarithmic method (Bentley and Saxe, 1980).

A suffix array cannot be extended in place, so each new batch gets its own array, is merge-scanned against
the existing levels for matches, and becomes a level. Two levels of equal size then merge into one of double
the size. After n batches, both the number of levels and the merges per suffix are at most log2(n) + 1.

A scan clears a window from its suffix when the same window occurs in a document with a smaller ID. Suffixes with
no windows left are dropped, so a passage is stored once however often it repeats. Batches may arrive in any order.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gapfolio.llm.batches import run_starts
from gapfolio.llm.suffix_sampling import SamplingConfig

SPAN_DTYPE = np.dtype(
    [("doc", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("length", "<i4")]
)


class Level(NamedTuple):
    """A suffix array covering ``batches`` consecutive batches, starting at ``first_batch``."""

    first_batch: int
    batches: int
    suffixes: np.ndarray


class ShardIndex:
    """The suffix array levels of one shard, largest first."""

    def __init__(self, sampling: SamplingConfig):
        self.sampling = sampling
        self.levels: list[Level] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Index a batch and return the newly found duplicate spans, which may be in this or earlier batches."""
        batch = suffixes.take(argsort_suffixes(suffixes, self.sampling))
        spans = [deduplicate_within_array(batch, self.sampling)]
        spans += [
            deduplicate_across_arrays(level.suffixes, batch, self.sampling)
            for level in self.levels
        ]

        new_level = Level(
            sum(level.batches for level in self.levels),
            1,
            batch.compress(batch["windows"] != 0),
        )
        while self.levels and self.levels[-1].batches == new_level.batches:
            old_level = self.levels.pop()
            new_level = Level(
                old_level.first_batch,
                2 * old_level.batches,
                merge(old_level.suffixes, new_level.suffixes, self.sampling),
            )
        self.levels.append(new_level)
        return merge_spans(np.concatenate(spans))


def argsort_suffixes(suffixes: np.ndarray, sampling: SamplingConfig) -> np.ndarray:
    """Return the indices that sort suffixes lexicographically, comparing only bytes covered by their windows."""
    return np.argsort(
        _extract_prefixes(suffixes, sampling, sampling.min_bytes), kind="stable"
    )


def merge(older: np.ndarray, newer: np.ndarray, sampling: SamplingConfig) -> np.ndarray:
    """Merge two suffix arrays. numpy's stable sort merges sorted runs in linear time."""
    combined = _concat_records(older, newer)
    order = argsort_suffixes(combined, sampling)
    return combined.take(order[combined["windows"][order] != 0])


def deduplicate_within_array(
    suffixes: np.ndarray, sampling: SamplingConfig
) -> np.ndarray:
    """Clear duplicate windows within one suffix array in place, and return their spans."""
    is_run_start = run_starts(
        _extract_prefixes(suffixes, sampling, sampling.anchor_bytes)
    )
    indices = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    candidates = suffixes.take(indices)
    spans = _deduplicate_windows(candidates, sampling)
    suffixes["windows"][indices] = candidates["windows"]
    return spans


def deduplicate_across_arrays(
    level: np.ndarray, batch: np.ndarray, sampling: SamplingConfig
) -> np.ndarray:
    """Clear windows shared by two suffix arrays from the later document in place, and return their spans.

    Suffixes that start with the same anchor are adjacent in the merged order. Only a run
    with suffixes from both arrays can contain a new match.
    """
    anchors = np.concatenate(
        [
            _extract_prefixes(suffixes, sampling, sampling.anchor_bytes)
            for suffixes in (level, batch)
        ]
    )
    order = np.argsort(anchors, kind="stable")
    run_offsets = np.append(np.flatnonzero(run_starts(anchors.take(order))), len(order))
    in_both = (order[run_offsets[:-1]] < len(level)) & (
        order[run_offsets[1:] - 1] >= len(level)
    )
    indices = order[np.repeat(in_both, np.diff(run_offsets))]
    level_indices = indices[indices < len(level)]
    batch_indices = indices[indices >= len(level)] - len(level)
    candidates = _concat_records(level.take(level_indices), batch.take(batch_indices))
    spans = _deduplicate_windows(candidates, sampling)
    level["windows"][level_indices], batch["windows"][batch_indices] = np.split(
        candidates["windows"], [len(level_indices)]
    )
    return spans


def collapse_periodic_suffixes(suffixes: np.ndarray, sampling: SamplingConfig) -> None:
    """Collapse a text's identical, overlapping suffixes (e.g. in a long line of dashes) into the first, in place."""
    gaps = np.diff(suffixes["at"])
    overlapping = 1 + np.flatnonzero(
        (np.diff(suffixes["doc"]) == 0) & (gaps > 0) & (gaps <= sampling.min_bytes)
    )
    fields = suffixes[["variant", "windows", "context"]]
    is_repeat = np.zeros(len(suffixes), bool)
    is_repeat[overlapping] = fields[overlapping] == fields[overlapping - 1]
    suffixes["stretch"][~is_repeat] = (
        suffixes["at"][~np.roll(is_repeat, -1)] - suffixes["at"][~is_repeat]
    )
    suffixes["windows"][is_repeat] = 0


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each text, and return them sorted."""
    spans = spans.take(np.lexsort((spans["start"], spans["variant"], spans["doc"])))
    # Put the text index in the high bits so a single running maximum works across all texts.
    starts = (
        np.cumsum(run_starts(spans["doc"]) | run_starts(spans["variant"])) << 32
        | spans["start"]
    )
    max_ends = np.maximum.accumulate(starts + spans["length"])
    is_run_start = starts > np.append(-1, max_ends)[:-1]
    merged = spans.compress(is_run_start)
    merged["length"] = max_ends[np.roll(is_run_start, -1)] - starts[is_run_start]
    return merged


def _extract_prefixes(
    suffixes: np.ndarray, sampling: SamplingConfig, length: int
) -> np.ndarray:
    prefixes = np.ascontiguousarray(
        suffixes["context"][:, sampling.lead : sampling.lead + length]
    )
    return prefixes.view(f"S{length}")[:, 0]


def _concat_records(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Concatenate records as raw bytes to avoid numpy's field-by-field copy."""
    return np.concatenate([first.view(np.uint8), second.view(np.uint8)]).view(
        first.dtype
    )


def _deduplicate_windows(
    candidates: np.ndarray, sampling: SamplingConfig
) -> np.ndarray:
    """Keep each window only under the smallest document ID that has it, and return the spans of cleared windows."""
    duplicate_mask = _find_duplicate_windows(candidates, sampling)
    candidates["windows"] ^= duplicate_mask

    # All windows of a suffix contain its anchor, so the cleared windows form one contiguous span.
    rows = np.flatnonzero(duplicate_mask)
    bits = 1 << np.arange(sampling.lead + 1)
    min_shift, max_shift = (
        np.searchsorted(bits, mask[rows], "right") - 1
        for mask in (duplicate_mask & -duplicate_mask, duplicate_mask)
    )
    spans = np.zeros(len(rows), SPAN_DTYPE)
    spans["doc"], spans["variant"] = (
        candidates["doc"][rows],
        candidates["variant"][rows],
    )
    spans["start"] = candidates["at"][rows] - max_shift
    spans["length"] = (
        max_shift - min_shift + sampling.min_bytes + candidates["stretch"][rows]
    )
    return spans


def _find_duplicate_windows(
    suffixes: np.ndarray, sampling: SamplingConfig
) -> np.ndarray:
    """Return a bitmask per suffix of the windows that also occur, byte for byte, in a document with a smaller ID.

    An exact copy of an earlier suffix has all its windows flagged at once. Otherwise the windows are split into two
    halves by offset. Each half overlaps in a common core, and only suffixes sharing a core are compared per window.
    """
    window_size = sampling.min_bytes
    lead = sampling.lead
    context = suffixes["context"]
    windows = suffixes["windows"].copy()
    doc_ids = suffixes["doc"].copy()
    duplicate_mask = windows * _occurs_in_earlier_doc(
        np.hstack([windows.view(np.uint8).reshape(-1, 8), context]), doc_ids
    )
    for min_shift, max_shift in ((0, lead // 2), (lead // 2 + 1, lead))[: lead + 1]:
        rows = np.flatnonzero(
            windows & ~duplicate_mask & ((2 << max_shift) - (1 << min_shift))
        )
        core_ids = _factorize_rows(
            context[rows, lead - min_shift : lead - max_shift + window_size]
        )
        candidate_rows = rows[np.bincount(core_ids)[core_ids] > 1]
        for shift in range(min_shift, max_shift + 1):
            rows = candidate_rows[windows[candidate_rows] & (1 << shift) != 0]
            duplicate_mask[
                rows[
                    _occurs_in_earlier_doc(
                        context[rows, lead - shift : lead - shift + window_size],
                        doc_ids[rows],
                    )
                ]
            ] |= (
                1 << shift
            )
    return duplicate_mask


def _factorize_rows(byte_rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode rows of bytes, so that equal rows get the same integer code."""
    data = pa.py_buffer(byte_rows.tobytes())
    rows = pa.Array.from_buffers(
        pa.binary(byte_rows.shape[1]), len(byte_rows), [None, data]
    )
    return rows.dictionary_encode().indices.to_numpy()


def _occurs_in_earlier_doc(byte_rows: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return whether each row of bytes also occurs with a smaller document ID."""
    codes = _factorize_rows(byte_rows)
    min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]
