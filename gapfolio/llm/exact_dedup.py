"""Exact deduplication of documents by text.

The texts' 64-bit digests are partitioned into shards, and each shard checks its digests against a cuckoo filter.
A digest with no filter hit is unique, so its text needs no comparison. Texts with a hit are duplicate candidates.
They are grouped by digest and compared byte for byte, so false positives and hash collisions never merge them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.llm.batches import run_starts
from gapfolio.llm.columns import unique_column_name
from gapfolio.llm.cuckoo import CuckooFilter, FilterOverflow
from gapfolio.operators.relational import (
    broadcast_if_small,
    first_per_key,
    join_skewed,
    union_all,
)
from gapfolio.sources.storage import materialize, release_scratch_tables

DIGESTS_PER_SHARD = 1 << 20
MAX_TASKS = 100_000

Digest = Callable[[Column], Column]


def exact_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_digests: int = DIGESTS_PER_SHARD,
    digest: Digest = F.xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are compared as bytes, valid UTF-8 or not, and null equals the empty string. Exactly one row per group
    is marked ``kept``: the one with the largest ID, with ties broken arbitrarily. Null IDs sort lowest.
    Each task holds the filter and keys for about ``shard_digests`` documents, and each text must fit in task memory.
    Non-candidate texts avoid a shuffle if the candidate digests can be broadcast; otherwise they are shuffled once.
    """
    texts = compute_text_digests(docs, doc_id, text, digest)
    candidate_digests = materialize(
        find_candidate_digests(texts, estimate_num_shards(docs, shard_digests))
    )
    flagged_df = materialize_candidate_content(texts, candidate_digests)
    release_scratch_tables(candidate_digests)
    return memberships(
        flagged_df, materialize(group_by_content(flagged_df.filter("suspect")))
    )


def drop_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_digests: int = DIGESTS_PER_SHARD,
    digest: Digest = F.xxhash64,
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``exact_duplicate_groups`` marks as ``kept``, unchanged."""
    join_key, flag_col, content_col = (
        unique_column_name(docs, name) for name in ("digest", "suspect", "content")
    )
    candidate_digests = find_candidate_digests(
        compute_text_digests(docs, doc_id, text, digest),
        estimate_num_shards(docs, shard_digests),
    )
    lookup_df = materialize(
        candidate_digests.select(
            F.col("digest").alias(join_key), F.lit(True).alias(flag_col)
        )
    )
    flagged_df = docs.withColumn(join_key, digest(content_bytes(text))).join(
        broadcast_if_small(lookup_df), join_key, "left"
    )
    candidates_df = flagged_df.filter(F.col(flag_col).isNotNull()).withColumn(
        content_col, content_bytes(text)
    )
    deduped_df = first_per_key(
        candidates_df, [join_key, content_col], [F.desc_nulls_last(doc_id)]
    ).drop(content_col)
    return (
        flagged_df.filter(F.col(flag_col).isNull())
        .union(deduped_df)
        .drop(join_key, flag_col)
    )


def content_bytes(text: str) -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")


def compute_text_digests(
    docs: DataFrame, doc_id: str, text: str, digest: Digest
) -> DataFrame:
    """Return ``doc_id``, ``content`` and ``digest`` for each row."""
    content = content_bytes(text)
    return docs.select(doc_id, content, digest(content).cast("long")).toDF(
        "doc_id", "content", "digest"
    )


def estimate_num_shards(docs: DataFrame, shard_digests: int) -> int:
    """Return the shard count for about ``shard_digests`` documents per shard, with at least one shard per core."""
    return max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(docs.count() / shard_digests),
    )


def find_candidate_digests(
    texts: DataFrame, num_shards: int, filters: DataFrame | None = None
) -> DataFrame:
    """Return the digests that repeat in ``texts`` or are in their shard's stored filter, plus a few false positives."""

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Shuffle at most two occurrences of each digest per batch, however many duplicates there are.
        for batch in batches:
            yield pa.record_batch(
                {"digest": np.concatenate(_first_two_occurrences(batch))}
            )

    digests_df = texts.select("digest").mapInArrow(preaggregate, "digest BIGINT")
    return apply_per_shard(
        digests_df, num_shards, filters, _probe_and_insert, "digest BIGINT"
    ).distinct()


def apply_per_shard(
    df: DataFrame,
    num_shards: int,
    filters: DataFrame | None,
    func: Callable[
        [int, CuckooFilter, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ],
    schema: str,
) -> DataFrame:
    """Partition ``df`` by ``digest`` and call ``func`` with each non-empty shard's ID, stored filter and batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stored = {}
        for (shard, is_filter), runs in groupby(_runs(batches), lambda run: run[0]):
            shard_batches = (batch for _, batch in runs)
            if is_filter:
                stored = {
                    shard: CuckooFilter.from_bytes(
                        next(shard_batches)["filter"][0].as_py()
                    )
                }
            else:
                yield from func(shard, stored.get(shard, CuckooFilter()), shard_batches)

    sharded_df = df.withColumns(
        {"shard": digest_shard_id(num_shards), "filter": F.lit(None).cast("binary")}
    )
    combined_df = (
        sharded_df
        if filters is None
        else union_all([sharded_df, filters.select("shard", "filter")])
    )
    partitioned_df = combined_df.repartitionById(min(num_shards, MAX_TASKS), "shard")
    return partitioned_df.sortWithinPartitions(
        "shard", F.col("filter").isNull()
    ).mapInArrow(process_partition, schema)


def digest_shard_id(num_shards: int) -> Column:
    """Return the shard ID for the ``digest`` column."""
    return F.pmod("digest", F.lit(num_shards)).cast("int")


def materialize_candidate_content(
    texts: DataFrame, candidate_digests: DataFrame, all_content: bool = False
) -> DataFrame:
    """Materialize texts with a unique ``row`` ID. Only ``suspect`` rows keep ``content``, unless ``all_content``."""
    joined_df = texts.join(
        broadcast_if_small(candidate_digests).withColumn("hit", F.lit(True)),
        "digest",
        "left",
    )
    is_candidate = F.col("hit").isNotNull()
    return materialize(
        joined_df.select(
            "doc_id",
            "digest",
            F.monotonically_increasing_id().alias("row"),
            is_candidate.alias("suspect"),
            F.sha2("content", 256).alias("text_sha256"),
            F.when(is_candidate | F.lit(all_content), F.col("content")).alias(
                "content"
            ),
        )
    )


def group_by_content(df: DataFrame, row_weight: Column | None = None) -> DataFrame:
    """Group by ``digest`` and ``content`` to compute ``keep_id``, ``keep_row`` and ``group_size``."""
    return df.groupBy("digest", "content").agg(
        F.max("doc_id").alias("keep_id"),
        F.coalesce(F.max_by("row", "doc_id"), F.max("row")).alias("keep_row"),
        F.sum(F.lit(1) if row_weight is None else row_weight).alias("group_size"),
    )


def memberships(
    flagged_df: DataFrame, groups: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Build ``exact_duplicate_groups`` output plus ``extra_cols`` from the candidates' ``group_by_content`` result."""
    singleton_cols = {
        "keep_id": F.col("doc_id"),
        "keep_row": F.col("row"),
        "group_size": F.lit(1).cast("long"),
    }
    verified_df = join_skewed(
        flagged_df.filter("suspect"), groups, ["digest", "content"]
    )
    combined_df = union_all(
        [flagged_df.filter("NOT suspect").withColumns(singleton_cols), verified_df]
    )
    is_kept = (F.col("row") == F.col("keep_row")).alias("kept")
    return combined_df.select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", *extra_cols
    )


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split batches into contiguous slices with the same ``(shard, is_filter)`` key, and yield each with its key."""
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_filter = batch["filter"].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(shard_ids) | run_starts(is_filter)), len(batch)]
        ):
            yield (int(shard_ids[start]), bool(is_filter[start])), batch[start:stop]


def _first_two_occurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct digests in a batch and the subset that occurs more than once."""
    digests, counts = np.unique(batch["digest"].to_numpy(), return_counts=True)
    return digests, digests[counts > 1]


def _probe_and_insert(
    shard: int, stored: CuckooFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield digests that hit either filter and insert the rest. Keys are retained only to rebuild on overflow."""
    seen, keys = CuckooFilter(), []
    for digests in chain.from_iterable(map(_first_two_occurrences, batches)):
        is_hit = seen.contains(digests) | stored.contains(digests)
        keys.append(digests[~is_hit])
        try:
            seen.insert(keys[-1])
        except FilterOverflow:
            seen = CuckooFilter.of(np.concatenate(keys), 2 * seen.buckets)
        yield pa.record_batch({"digest": digests[is_hit]})
