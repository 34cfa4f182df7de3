"""Hamming-distance self-join of 64-bit fingerprints, using a byte-position inverted index with count filtering.

Fingerprints at most ``d`` bits apart match in at least ``8 - d`` of their eight byte positions.
The index has a posting list for each position and byte value. Pairs that co-occur in enough lists
become candidates, which are then verified by computing their exact Hamming distance.

Counting pairs across all 2,048 lists would take quadratic time, so fingerprints are first grouped into
*buckets* that match in some leading positions. A pair within the distance also matches in one of the next
``d + 1`` positions, minus the number already skipped, so oversized buckets are split on those until small enough.
To avoid duplicates, a pair is emitted only by the one bucket where it differs at every skipped position.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.llm.batches import expand_ranges, run_starts, slices
from gapfolio.operators.relational import join_skewed, spread, union_all
from gapfolio.sources.storage import (
    materialize,
    materialize_with_count,
    release_scratch_tables,
)

BYTE_POSITIONS = 8
MAX_BUCKET_SIZE = 2048
MAX_COUNTS_PER_BATCH = 1 << 21
BUCKET_KEYS = ["agreed", "agreed_bytes"]


def find_pairs_within_distance(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return one ``src``, ``dst``, ``distance`` row per pair of ``fingerprint`` values within ``max_distance`` bits.

    Fingerprints must be distinct and non-null. Buckets hold at most ``max_bucket_size`` fingerprints, unless they
    already match in ``8 - max_distance`` positions, which bounds their size at ``256 ** max_distance``.
    """
    if not 0 <= max_distance < BYTE_POSITIONS:
        raise ValueError(f"max_distance must be between 0 and {BYTE_POSITIONS - 1}.")
    rows_to_split = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("agreed"), F.lit(0).alias("decided")
    )
    final_postings, scratch_tables = [], []
    for num_matched in range(1, BYTE_POSITIONS - max_distance + 1):
        postings = _split_buckets(
            rows_to_split, last_position=num_matched - 1 + max_distance
        )
        hot_keys, num_hot_keys = materialize_with_count(
            postings.groupBy(*BUCKET_KEYS)
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        scratch_tables.append(hot_keys)
        if not num_hot_keys or num_matched == BYTE_POSITIONS - max_distance:
            final_postings.append(postings)
            break
        final_postings.append(join_skewed(postings, hot_keys, BUCKET_KEYS, "left_anti"))
        rows_to_split = materialize(
            join_skewed(postings, hot_keys, BUCKET_KEYS, "left_semi")
        )
        scratch_tables.append(rows_to_split)

    def find_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            yield from _count_and_verify(batch, max_distance)

    sorted_postings = spread(
        union_all(final_postings), *BUCKET_KEYS
    ).sortWithinPartitions(*BUCKET_KEYS)
    pairs = materialize(
        sorted_postings.mapInArrow(
            find_partition_pairs, "src BIGINT, dst BIGINT, distance INT"
        )
    )
    release_scratch_tables(*scratch_tables)
    return pairs


def _split_buckets(df: DataFrame, last_position: int) -> DataFrame:
    """Explode each fingerprint into one sub-bucket per position that could be its next match with a near-duplicate.

    ``agreed`` is a bitmask of the bytes a bucket matches on; the first ``decided`` positions are matched or skipped.
    """
    exploded = df.withColumn(
        "position", F.explode(F.sequence("decided", F.lit(last_position)))
    )
    match_mask = F.expr("agreed | shiftleft(255L, 8 * position)")
    return exploded.select(
        "fingerprint",
        match_mask.alias("agreed"),
        match_mask.bitwiseAND(F.col("fingerprint")).alias("agreed_bytes"),
        (F.col("position") + 1).alias("decided"),
    )


def _bucket_starts(rows: pa.RecordBatch) -> np.ndarray:
    return run_starts(rows["agreed"].to_numpy()) | run_starts(
        rows["agreed_bytes"].to_numpy()
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no bucket is split across batches."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        last_bucket_start = np.flatnonzero(_bucket_starts(rows))[-1]
        yield rows[:last_bucket_start]
        carryover = [rows[last_bucket_start:]]
    yield from carryover


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8").view(np.uint8).reshape(-1, BYTE_POSITIONS)


def _count_and_verify(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    fingerprints = batch["fingerprint"].to_numpy()
    num_rows = len(batch)
    byte_values = _to_byte_matrix(fingerprints)
    matched = _to_byte_matrix(batch["agreed"].to_numpy()) > 0
    unchecked = np.arange(BYTE_POSITIONS) >= batch["decided"].to_numpy()[:, None]
    skipped = ~matched & ~unchecked
    # Buckets with enough matching positions need no count filter: their last matched position lists every pair.
    meets_threshold = matched.sum(axis=1) >= BYTE_POSITIONS - max_distance
    indexed = np.where(
        meets_threshold[:, None],
        np.arange(BYTE_POSITIONS) == batch["decided"].to_numpy()[:, None] - 1,
        unchecked,
    )
    min_counts = np.maximum(BYTE_POSITIONS - max_distance - matched.sum(axis=1), 1)

    row, position = np.nonzero(indexed)
    list_keys = (
        np.cumsum(_bucket_starts(batch))[row] * BYTE_POSITIONS + position
    ) * 256 + byte_values[row, position]
    sort_order = np.argsort(list_keys, kind="stable")
    sorted_rows = row[sort_order]
    rank = np.argsort(sort_order)
    list_end = np.searchsorted(list_keys[sort_order], list_keys, "right")
    row_offsets = np.searchsorted(row, np.arange(num_rows + 1))

    for probe_rows in slices(
        np.bincount(row, list_end - rank - 1, num_rows).astype(np.int64),
        MAX_COUNTS_PER_BATCH,
    ):
        probe_postings = slice(
            row_offsets[probe_rows.start], row_offsets[probe_rows.stop]
        )
        probe_idx, match_idx = expand_ranges(
            rank[probe_postings] + 1, list_end[probe_postings]
        )
        pair_keys, counts = np.unique(
            row[probe_postings][probe_idx] * num_rows + sorted_rows[match_idx],
            return_counts=True,
        )
        left, right = np.divmod(
            pair_keys[counts >= min_counts[pair_keys // num_rows]], num_rows
        )
        xor_bytes = byte_values[left] ^ byte_values[right]
        distance = np.unpackbits(xor_bytes, axis=1).sum(axis=1, dtype=np.int32)
        should_emit = (distance <= max_distance) & ~(
            skipped[left] & (xor_bytes == 0)
        ).any(axis=1)
        endpoints = np.sort(
            [fingerprints[left[should_emit]], fingerprints[right[should_emit]]], axis=0
        )
        yield pa.record_batch(
            {
                "src": endpoints[0],
                "dst": endpoints[1],
                "distance": distance[should_emit],
            }
        )
