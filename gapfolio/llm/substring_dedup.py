"""Exact substring deduplication: remove long passages that already occur in an earlier document.

Texts are UTF-8 bytes. A byte is removed if a substring of ``min_bytes`` that covers it also occurs in a document with
a smaller ID. Matches are verified byte for byte, never cross document boundaries and use the original input.

Map tasks sort their sampled suffixes, deduplicate them locally to collapse frequent passages before the shuffle,
and partition the rest into shards by content. Each shard inserts its suffixes batch by batch into a
logarithmic number of suffix arrays. The duplicate spans are then joined back to the texts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.llm.batches import (
    binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    run_starts,
    share,
    struct_array,
    slice_by_bytes,
)
from gapfolio.llm.columns import text_bytes, unique_column_name, with_struct_fields
from gapfolio.llm.parcels import (
    LEVEL,
    PARCEL_SCHEMA,
    SPANS,
    SUFFIXES,
    LevelFiles,
    Outbox,
    pack,
    unpack,
)
from gapfolio.llm.suffix_levels import (
    SPAN_DTYPE,
    ShardIndex,
    Level,
    collapse_periodic_suffixes,
    deduplicate_within_array,
    argsort_suffixes,
    merge_spans,
)
from gapfolio.llm.suffix_sampling import SamplingConfig
from gapfolio.operators.relational import join_skewed
from gapfolio.sources.storage import freeing_shuffles, materialize

MIN_BYTES = 50
SHARD_BYTES = 8 << 20
BATCHES_PER_SHARD = 8
SLOTS_PER_SHARD = 64
HOT_SLOT_FACTOR = 8
MAX_HOT_SLOTS = 1 << 20
SUFFIX_BATCH_SIZE = 1 << 18
MAX_TASKS = 100_000
MAX_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``removed``, the maximal removed byte ranges (0-based, end exclusive), and ``kept``, the remaining bytes.

    A range may split a character, so ``kept`` is binary. Duplicates within a document are preserved. Rows with the
    same integer ID are not deduplicated against each other, and a null ID sorts last. A task processes one shard
    at a time: the index of about ``shard_bytes`` of text, which needs twenty times as much memory while merging.
    Each individual text must fit in a task's memory.
    """
    keyed_df, key = with_text_keys(docs, doc_id, text)
    texts = keyed_df.select(f"{key}.*", text_bytes(text).alias("text"))
    with freeing_shuffles(docs.sparkSession):
        parcels = materialize(
            index_texts(
                texts, plan_sampling(texts, min_bytes, shard_bytes), shard_bytes
            )
        )
    return remove_spans(keyed_df, key, text, parcels)


def with_text_keys(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, str]:
    """Return ``docs`` with a (``doc``, ``variant``) struct key for each text, and the name of the key column.

    ``variant`` is a hash of the text for duplicate IDs, and otherwise zero to avoid storage overhead.
    """
    id_col = unique_column_name(docs, "doc")
    key = unique_column_name(docs, "key")
    with_ids = docs.withColumn(
        id_col, F.coalesce(F.col(doc_id).cast("long"), F.lit(MAX_ID))
    )
    duplicate_ids = materialize(
        with_ids.groupBy(id_col).agg(F.count("*").alias(key)).filter(F.col(key) > 1)
    )
    variant = F.when(F.col(key).isNotNull(), F.xxhash64(text_bytes(text))).otherwise(0)
    key_struct = F.struct(F.col(id_col).alias("doc"), variant.alias("variant"))
    return (
        join_skewed(with_ids, duplicate_ids, [id_col], "left")
        .withColumn(key, key_struct)
        .drop(id_col),
        key,
    )


def plan_sampling(
    texts: DataFrame, min_bytes: int, shard_bytes: int, growth: float = 1
) -> SamplingConfig:
    """Count anchors to detect hot slots and choose the shard count for ``growth`` times the input size."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    sampling = SamplingConfig(
        min_bytes, slots=SLOTS_PER_SHARD * max(1, math.ceil(total_bytes / shard_bytes))
    )

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Count duplicates once, since map tasks drop them before the shuffle.
        for slots, signatures in _coalesce_batches(
            map(sampling.signatures, sampling.pieces(batches)), SUFFIX_BATCH_SIZE
        ):
            order = np.argsort(signatures)
            slots, counts = np.unique(
                slots[order[run_starts(signatures[order])]], return_counts=True
            )
            # Counts of at most twice the mean sum to at most twice the overall mean, so they cannot hide a hot slot.
            is_candidate = counts * sampling.slots > 2 * counts.sum()
            yield pa.record_batch(
                {"slot": slots[is_candidate], "anchors": counts[is_candidate]}
            )

    partial_counts = texts.mapInArrow(count_anchors, "slot BIGINT, anchors BIGINT")
    slot_sizes = partial_counts.groupBy("slot").agg(
        (F.sum("anchors") * _bytes_per_suffix(sampling)).alias("bytes")
    )
    oversized_slots = slot_sizes.filter(
        F.col("bytes") > HOT_SLOT_FACTOR * shard_bytes / SLOTS_PER_SHARD
    )
    hot_slots = (
        oversized_slots.orderBy(F.desc("bytes"), "slot").limit(MAX_HOT_SLOTS).toArrow()
    )
    # Every window in a hot slot is indexed as a separate suffix.
    effective_bytes = total_bytes + hot_slots["bytes"].to_numpy().sum() * (
        _bytes_per_suffix(sampling) - 1
    )
    num_shards = max(
        math.ceil(growth * effective_bytes / shard_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    return replace(
        sampling, shards=num_shards, crowded=np.sort(hot_slots["slot"].to_numpy())
    )


def index_texts(
    texts: DataFrame,
    sampling: SamplingConfig,
    shard_bytes: int,
    index: tuple[DataFrame, LevelFiles] | None = None,
) -> DataFrame:
    """Find duplicate spans in rows of ``doc``, ``variant`` and ``text``, and return them serialized as parcels.

    If ``index`` (level parcels and files) is given, add the texts to it and also return the new levels.
    """
    shared_sampling = share(texts.sparkSession, sampling)
    batch_size = math.ceil(
        shard_bytes / _bytes_per_suffix(sampling) / BATCHES_PER_SHARD
    )
    levels, files = index or (None, None)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _partition_suffixes(batches, shared_sampling.value)

    def update_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in slice_by_bytes(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        for shard, parcels in groupby(rows, itemgetter("shard")):
            yield from _update_shard_index(
                shard, parcels, shared_sampling.value, batch_size, files
            )

    # Sort for determinism, so a retried task produces exactly the same output as the lost attempt.
    map_output = texts.sortWithinPartitions("doc", "variant").mapInArrow(
        partition_suffixes, PARCEL_SCHEMA
    )
    shuffle_input = map_output.unionByName(levels) if index else map_output
    by_shard = shuffle_input.repartitionById(min(sampling.shards, MAX_TASKS), "shard")
    return by_shard.sortWithinPartitions("shard", "kind", "first_batch").mapInArrow(
        update_shards, PARCEL_SCHEMA
    )


def remove_spans(
    keyed_df: DataFrame, key: str, text: str, parcels: DataFrame
) -> DataFrame:
    """Add ``removed`` and ``kept`` based on the spans in ``parcels``, and drop the join key ``key``."""

    def unpack_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (
            payload for batch in batches for payload in batch["payload"].to_pylist()
        ):
            spans = unpack(payload, SPAN_DTYPE)
            packed = spans["start"].astype(np.int64) << 32 | spans["length"]
            yield pa.record_batch(
                {"doc": spans["doc"], "variant": spans["variant"], "span": packed}
            )

    def remove_batch_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk in slice_by_bytes(texts):
                yield _remove_spans_from_texts(texts[chunk], spans[chunk])

    span_payloads = parcels.filter(F.col("kind") == SPANS).select("payload")
    spans = span_payloads.mapInArrow(
        unpack_spans, "doc BIGINT, variant BIGINT, span BIGINT"
    )
    spans_col = unique_column_name(keyed_df, "spans")
    spans_by_text = spans.groupBy(F.struct("doc", "variant").alias(key)).agg(
        F.collect_set("span").alias(spans_col)
    )
    remove_udf = F.arrow_udf(
        remove_batch_spans,
        "removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY",
    ).asNondeterministic()
    return with_struct_fields(
        join_skewed(keyed_df, spans_by_text, [key], "left"),
        remove_udf(text_bytes(text), spans_col),
    ).drop(key, spans_col)


def _bytes_per_suffix(sampling: SamplingConfig) -> int:
    """Return the mean distance between anchors, in bytes."""
    return (sampling.lead + 2) // 2


def _coalesce_batches(
    batches: Iterable[tuple[np.ndarray, ...]], size: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate tuples of parallel arrays into batches of at least ``size`` rows; the last may be smaller."""
    buffer, num_rows = [], 0
    for arrays in batches:
        buffer.append(arrays)
        num_rows += len(arrays[0])
        if num_rows >= size:
            combined, buffer, num_rows = (
                [np.concatenate(chunks) for chunks in zip(*buffer)],
                [],
                0,
            )
            yield combined
    if num_rows:
        yield [np.concatenate(chunks) for chunks in zip(*buffer)]


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch], sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    shuffle_buffer = Outbox(SUFFIXES, sampling.suffix_type, sampling.shards)
    for suffixes, shards in _coalesce_batches(
        map(sampling.suffixes, sampling.pieces(batches)), SUFFIX_BATCH_SIZE
    ):
        order = argsort_suffixes(suffixes, sampling)
        suffixes = suffixes.take(order)
        shards = shards[order]
        collapse_periodic_suffixes(suffixes, sampling)
        # Spans can pass through any shard; use an arbitrary suffix's shard to spread the load.
        yield pack(
            SPANS,
            merge_spans(deduplicate_within_array(suffixes, sampling)),
            shards[len(shards) // 2],
        )
        remaining = np.flatnonzero(suffixes["windows"])
        remaining = remaining[np.argsort(shards[remaining], kind="stable")]
        yield from shuffle_buffer.add(suffixes.take(remaining), shards[remaining])
    yield from shuffle_buffer.flush()


def _update_shard_index(
    shard: int,
    parcels: Iterable[dict],
    sampling: SamplingConfig,
    batch_size: int,
    files: LevelFiles | None,
) -> Iterator[pa.RecordBatch]:
    shard_index, stored_levels = ShardIndex(sampling), {}
    for kind, rows in groupby(parcels, itemgetter("kind")):
        if kind == LEVEL:
            stored_levels = {
                (row["first_batch"], row["batches"]): row["payload"] for row in rows
            }
            continue
        if kind == SUFFIXES:
            shard_index.levels = [
                Level(*level_key, files.load(filename, sampling.suffix_type))
                for level_key, filename in stored_levels.items()
            ]
        unpacked = (
            (
                unpack(
                    row["payload"],
                    SPAN_DTYPE if kind == SPANS else sampling.suffix_type,
                ),
            )
            for row in rows
        )
        for (batch,) in _coalesce_batches(unpacked, batch_size):
            yield pack(SPANS, batch if kind == SPANS else shard_index.add(batch), shard)
    for level in shard_index.levels:
        if files and level[:2] not in stored_levels:
            yield files.save(level.suffixes, shard, level.first_batch, level.batches)


def _remove_spans_from_texts(
    texts: pa.Array, span_lists: pa.ListArray
) -> pa.StructArray:
    packed = span_lists.flatten().to_numpy()
    spans = np.zeros(len(packed), SPAN_DTYPE)
    spans["doc"], spans["start"], spans["length"] = (
        pc.list_parent_indices(span_lists),
        packed >> 32,
        packed & 0xFFFFFFFF,
    )
    merged = merge_spans(spans)
    text_indices = merged["doc"]
    starts = merged["start"].astype(np.int64)
    lengths = merged["length"]
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))

    data, offsets = flatten_to_bytes(texts)
    boundaries = (offsets[text_indices] + [starts, starts + lengths]).T.ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    kept = binary_array(
        data[keep_mask], offsets - sizes_to_offsets(lengths)[span_offsets]
    ).cast(pa.binary())
    removed = pa.ListArray.from_arrays(
        span_offsets, struct_array(start=starts, end=starts + lengths)
    )
    return struct_array(removed=removed, kept=kept)
