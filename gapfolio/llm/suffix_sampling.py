"""Minimizer-based suffix sampling, which keeps the index small without missing any match.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is its shorter, fixed-length substring
with the smallest hash, the leftmost on ties. This depends only on the window's bytes, so equal windows have equal
anchors at the same offset. It is therefore enough to index the suffixes that start at anchors and partition
them into shards by anchor hash. Adjacent windows usually share an anchor: about 18 do for 50-byte windows.

An anchor inside boilerplate can occur in arbitrarily many contexts and skew its shard, so anchors are first
counted per hash slot. A window whose anchor is in a *hot* slot (listed in ``crowded``) is indexed at its own
start and partitioned by the hash of all its bytes. This rebalances work across tasks without changing results.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gapfolio.llm.batches import flatten_to_bytes, run_starts

CHUNK_BYTES = 1 << 16
POSITION_BITS = np.uint64(20)
POSITION_MASK = np.uint64((1 << 20) - 1)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHORTEST_MATCH, LONGEST_MATCH = 8, 4096


class TextChunk(NamedTuple):
    """A contiguous byte range of a text batch. Text ``i`` spans ``edges[i]:edges[i + 1]``, which may exceed the chunk."""

    data: np.ndarray
    edges: np.ndarray
    docs: np.ndarray
    variants: np.ndarray


class AnchorRuns(NamedTuple):
    """Runs of windows from ``first`` to ``last`` that share the anchor at offset ``anchor``, whose hash is ``route``."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    route: np.ndarray


@dataclass(frozen=True, eq=False)
class SamplingConfig:
    """Sampling and partitioning settings for an index. Only ``shards`` may change, and only to a multiple of itself."""

    min_bytes: int
    slots: int = 1
    shards: int = 1
    crowded: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __post_init__(self) -> None:
        if not SHORTEST_MATCH <= self.min_bytes <= LONGEST_MATCH:
            raise ValueError(
                f"min_bytes must be between {SHORTEST_MATCH} and {LONGEST_MATCH}."
            )

    @property
    def anchor_bytes(self) -> int:
        return max(8, self.min_bytes // 3, self.min_bytes - 62)

    @property
    def lead(self) -> int:
        """The maximum distance in bytes from the start of a window to its anchor."""
        return self.min_bytes - self.anchor_bytes

    @property
    def suffix_type(self) -> np.dtype:
        """The dtype of an indexed suffix, which starts at byte ``at`` of its text and at ``lead`` in ``context``.

        Bit ``b`` of ``windows`` represents the window that starts ``b`` bytes earlier. ``context`` stores the bytes
        of those windows, so comparisons never read the corpus. In periodic text, one suffix also represents its
        overlapping copies over the next ``stretch`` bytes.
        """
        scalar_fields = [
            ("doc", "<i8"),
            ("variant", "<i8"),
            ("windows", "<i8"),
            ("at", "<i4"),
            ("stretch", "<i4"),
        ]
        return np.dtype(
            [*scalar_fields, ("context", "u1", (self.lead + self.min_bytes,))]
        )

    def pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[TextChunk]:
        """Split rows of ``doc``, ``variant`` and ``text`` into overlapping chunks, with each window in exactly one."""
        for batch in batches:
            data, offsets = flatten_to_bytes(batch["text"])
            doc_ids = batch["doc"].to_numpy()
            variants = batch["variant"].to_numpy()
            for start in range(0, len(data) - self.min_bytes + 1, CHUNK_BYTES):
                stop = min(len(data), start + CHUNK_BYTES + self.min_bytes - 1)
                first_row = np.searchsorted(offsets, start, "right") - 1
                end_row = np.searchsorted(offsets, stop)
                yield TextChunk(
                    data[start:stop],
                    offsets[first_row : end_row + 1] - start,
                    doc_ids[first_row:end_row],
                    variants[first_row:end_row],
                )

    def signatures(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's slot and a hash of its surrounding windows."""
        runs = self._runs(chunk)
        boundary_hashes = [
            _hash_substrings(chunk.data, self.min_bytes, starts)
            for starts in (runs.first, runs.last)
        ]
        return (
            runs.route % self.slots,
            boundary_hashes[0] * HASH_MULTIPLIER + boundary_hashes[1],
        )

    def suffixes(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk's sampled suffixes and the shard of each."""
        first, last, anchor, anchor_hash = self._runs(chunk)
        text_indices = np.searchsorted(chunk.edges, anchor, "right") - 1
        records = np.zeros(len(anchor), self.suffix_type)
        records["doc"], records["variant"], records["at"] = (
            chunk.docs[text_indices],
            chunk.variants[text_indices],
            anchor - chunk.edges[text_indices],
        )
        records["windows"] = ((2 << (last - first)) - 1) << (anchor - last)
        width = self.lead + self.min_bytes
        prefix_masks = np.tri(width + 1, width, -1, np.uint8)
        context_mask = (
            prefix_masks[last - anchor + width]
            - prefix_masks[first - anchor + self.lead]
        )
        records["context"] = (
            sliding_window_view(np.pad(chunk.data, self.lead), width)[anchor]
            * context_mask
        )
        return records, anchor_hash % self.shards

    def shards_of(self, suffixes: np.ndarray) -> np.ndarray:
        """Recompute the shard of each indexed suffix by sampling one of its windows as a standalone text."""
        min_shift = (
            np.log2(suffixes["windows"] & -suffixes["windows"]).round().astype(np.int64)
        )
        views = sliding_window_view(suffixes["context"], self.min_bytes, axis=1)
        windows = views[np.arange(len(suffixes)), self.lead - min_shift]
        batch_size = CHUNK_BYTES // self.min_bytes
        batches = (
            windows[start : start + batch_size]
            for start in range(0, len(windows), batch_size)
        )
        chunks = (
            TextChunk(
                batch.ravel(), np.arange(len(batch) + 1) * self.min_bytes, None, None
            )
            for batch in batches
        )
        return (
            np.concatenate(
                [min_shift[:0], *[self._runs(chunk).route for chunk in chunks]]
            )
            % self.shards
        )

    def _runs(self, chunk: TextChunk) -> AnchorRuns:
        minimizers = _hash_substrings(
            chunk.data,
            self.anchor_bytes,
            slice(len(chunk.data) - self.anchor_bytes + 1),
        )
        minimizers &= ~POSITION_MASK
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        width = 1
        while width <= self.lead:
            step = min(width, self.lead + 1 - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        # No window can start in the last min_bytes - 1 bytes of a text.
        bounds = np.stack(
            [
                chunk.edges[:-1],
                np.maximum(chunk.edges[:-1], chunk.edges[1:] - self.min_bytes + 1),
            ],
            1,
        )
        lengths = np.diff(np.append(bounds.clip(0, len(minimizers)), len(minimizers)))
        window_starts = np.flatnonzero(
            np.repeat(np.tile([True, False], len(bounds)), lengths)
        )
        minimizers = minimizers[window_starts]
        first_indices = np.flatnonzero(run_starts(minimizers))
        if len(self.crowded):
            slots = (minimizers[first_indices] >> POSITION_BITS).astype(
                np.int64
            ) % self.slots
            is_hot_slot = (
                self.crowded.take(np.searchsorted(self.crowded, slots), mode="clip")
                == slots
            )
            is_hot_window = np.repeat(
                is_hot_slot, np.diff(np.append(first_indices, len(minimizers)))
            )
            window_hashes = _hash_substrings(
                chunk.data, self.min_bytes, window_starts[is_hot_window]
            )
            minimizers[is_hot_window] = (
                window_hashes & ~POSITION_MASK
            ) | window_starts[is_hot_window].astype(np.uint64)
            first_indices = np.flatnonzero(run_starts(minimizers))
        last_indices = np.append(first_indices, len(minimizers))[1:] - 1
        anchor = minimizers[first_indices] & POSITION_MASK
        anchor_hash = minimizers[first_indices] >> POSITION_BITS
        return AnchorRuns(
            window_starts[first_indices],
            window_starts[last_indices],
            anchor.astype(np.int64),
            anchor_hash.astype(np.int64),
        )


def _hash_substrings(
    data: np.ndarray, length: int, starts: np.ndarray | slice
) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset, eight bytes at a time."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    state = np.uint64(length)
    for offset in [*range(0, length - 8, 8), length - 8]:
        state ^= words[offset:][starts]
        state *= HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    state *= HASH_MULTIPLIER
    return state
