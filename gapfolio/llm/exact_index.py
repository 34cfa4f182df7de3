"""A persistent index of a corpus's live texts, for deduplicating each incoming batch against all previous ones.

The index directory holds two tables. ``contents`` stores each live text once, bucketed by digest. ``filters`` stores
one cuckoo filter of live digests per shard, at about three bytes per text. Each batch is checked against the filters
first, and only the hits are looked up in ``contents``. ``contents`` is committed first and ``filters`` is derived
from it, so if a job fails between the two commits, the next run rebuilds the filters.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.llm import exact_dedup
from gapfolio.llm.cuckoo import CuckooFilter, FilterOverflow
from gapfolio.operators.relational import join_skewed, union_all
from gapfolio.sources.keyed_table import KeyedTable
from gapfolio.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

CONTENTS_SCHEMA = "digest BIGINT, content BINARY, keep_id BIGINT, group_size BIGINT"
FILTERS_SCHEMA = "shard INT, filter BINARY, digests BIGINT"
STORED_ROW = -1
TEXTS_PER_FILE = 50_000


class ExactIndex:
    """Exact deduplication index stored at ``path``. Supports one writer at a time and requires integer document IDs.

    A filter that overflows is rebuilt from the stored digests at twice the size. When shards would exceed
    ``shard_digests`` digests each, a similar rebuild doubles the shard count, so task size stays bounded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shard_digests: int = exact_dedup.DIGESTS_PER_SHARD,
        digest: exact_dedup.Digest = F.xxhash64,
    ):
        self.shard_digests = shard_digests
        self.digest = digest
        self.contents = KeyedTable(
            spark,
            f"{path}/contents",
            CONTENTS_SCHEMA,
            ("digest",),
            rows_per_file=TEXTS_PER_FILE,
        )
        self.filters = KeyedTable(
            spark,
            f"{path}/filters",
            f"{FILTERS_SCHEMA}, shards INT",
            ("shard",),
            rows_per_file=32,
        )

    def add(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Index a batch and return its ``exact_duplicate_groups`` rows, computed across all live documents.

        An extra ``known`` column indicates whether the text was already indexed. Retrying the latest batch, e.g.
        after a failure, completes it and returns the same result. In all other cases, every input row is counted.
        """
        texts = exact_dedup.compute_text_digests(docs, doc_id, text, self.digest)
        count, checksum = texts.agg(
            F.count("*"), F.sum(F.xxhash64("doc_id", "content").cast("decimal(20)"))
        ).first()
        batch_id = f"{count}x{int(checksum or 0) % 2**64:x}"
        is_retry = batch_id in self.contents.notes()
        num_shards = self._prepare_filters(count, is_retry)
        version = self.contents.next_version() - is_retry
        candidate_digests = materialize(
            exact_dedup.find_candidate_digests(
                texts, num_shards, self.filters.read(before=version)
            )
        )
        stored_df = materialize(
            self.contents.rows_for(candidate_digests, before=version)
        )
        flagged_df = exact_dedup.materialize_candidate_content(
            texts, candidate_digests, all_content=True
        )

        existing_docs = stored_df.withColumnRenamed("keep_id", "doc_id").withColumn(
            "row", F.lit(STORED_ROW)
        )
        row_weight = F.coalesce("group_size", F.lit(1))
        grouped_df = exact_dedup.group_by_content(
            union_all([flagged_df.filter("suspect"), existing_docs]), row_weight
        )
        known_df = stored_df.select("digest", "content", F.lit(True).alias("known"))
        groups = materialize(grouped_df.join(known_df, ["digest", "content"], "left"))

        singletons_df = flagged_df.filter("NOT suspect").withColumns(
            {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
        )
        upserts_df = union_all([groups, singletons_df]).withColumn(
            "keep_id", F.col("keep_id").cast("long")
        )
        self.contents.upsert(version, upserts_df, notes=[batch_id])
        self._revise_filters(
            upserts_df.select("digest")
            .distinct()
            .join(stored_df, "digest", "left_anti"),
            num_shards,
            True,
        )
        release_scratch_tables(candidate_digests, stored_df)
        return exact_dedup.memberships(
            flagged_df, groups, F.col("known").isNotNull().alias("known")
        )

    def remove(self, docs: DataFrame, text: str = "text") -> int:
        """Delete texts and their duplicates so they count as new again. Return the number of distinct texts deleted."""
        texts = exact_dedup.compute_text_digests(docs, text, text, self.digest).drop(
            "doc_id"
        )
        num_shards = self._prepare_filters(docs.count())
        candidate_digests = materialize(
            exact_dedup.find_candidate_digests(texts, num_shards, self.filters.read())
        )
        deletes_df = (
            join_skewed(texts, candidate_digests, ["digest"], "left_semi")
            .distinct()
            .withColumn("gone", F.lit(True))
        )
        joined_df = self.contents.rows_for(candidate_digests).join(
            deletes_df, ["digest", "content"], "left"
        )
        stored_df, (num_removed,) = materialize_with_metrics(joined_df, F.count("gone"))
        if num_removed:
            self.contents.upsert(
                self.contents.next_version(), stored_df, delete_where="gone IS NOT NULL"
            )
            # Keep a digest in the filter as long as another live text shares it (hash collision).
            unused_digests = (
                stored_df.groupBy("digest")
                .agg(F.bool_and(F.col("gone").isNotNull()).alias("dead"))
                .filter("dead")
            )
            self._revise_filters(unused_digests.select("digest"), num_shards, False)
        release_scratch_tables(candidate_digests, stored_df)
        return num_removed

    def _prepare_filters(self, num_incoming: int, is_retry: bool = False) -> int:
        """Rebuild all filters if they are stale or would grow too large, and return the shard count."""
        version = self.contents.next_version() - is_retry
        num_shards, num_live = (
            self.filters.read(before=version)
            .agg(F.max("shards"), F.sum("digests"))
            .first()
        )
        is_stale = self.filters.next_version() < version
        num_live = self.contents.read().count() if is_stale else num_live or 0
        required_shards = max(
            num_shards or 1,
            1
            << (max(0, num_live + num_incoming - 1) // self.shard_digests).bit_length(),
        )
        if is_stale or (num_shards and required_shards > num_shards):
            # Bump both table versions, so that they match if and only if the filters are up to date.
            self.contents.upsert(
                self.contents.next_version(), self.contents.read().limit(0)
            )
            old_shards = self.filters.read().select("shard")
            self._store_filters(
                union_all(
                    [self._built(self.contents.read(), required_shards), old_shards]
                ),
                required_shards,
            )
        return required_shards

    def _revise_filters(
        self, digests: DataFrame, num_shards: int, is_insert: bool
    ) -> None:
        def update_filter(
            shard: int, cuckoo_filter: CuckooFilter, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            try:
                for batch in batches:
                    (cuckoo_filter.insert if is_insert else cuckoo_filter.delete)(
                        batch["digest"].to_numpy()
                    )
                yield _build_filter_row(shard, cuckoo_filter)
            except FilterOverflow:
                yield _build_filter_row(
                    shard, CuckooFilter(2 * cuckoo_filter.buckets), overflowed=True
                )

        schema = f"{FILTERS_SCHEMA}, overflowed BOOLEAN"
        results_df = exact_dedup.apply_per_shard(
            digests, num_shards, self.filters.read(), update_filter, schema
        )
        updated_filters, (num_overflows,) = materialize_with_metrics(
            results_df, F.count_if("overflowed")
        )
        filters = updated_filters.filter("NOT overflowed")
        if num_overflows:
            resized_filters = updated_filters.filter("overflowed")
            keys = self.contents.read().select(
                "digest", exact_dedup.digest_shard_id(num_shards).alias("shard")
            )
            filters = filters.union(
                self._built(
                    keys.join(resized_filters.select("shard"), "shard"),
                    num_shards,
                    resized_filters,
                )
            )
        self._store_filters(filters, num_shards)
        release_scratch_tables(updated_filters)

    def _built(
        self,
        keys: DataFrame,
        num_shards: int,
        min_size_filters: DataFrame | None = None,
    ) -> DataFrame:
        """Build one filter per shard from ``keys``, at least as large as its counterpart in ``min_size_filters``."""

        def build_filter(
            shard: int, empty_filter: CuckooFilter, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            digests = np.concatenate([batch["digest"].to_numpy() for batch in batches])
            yield _build_filter_row(
                shard, CuckooFilter.of(digests, empty_filter.buckets)
            )

        return exact_dedup.apply_per_shard(
            keys.select("digest"),
            num_shards,
            min_size_filters,
            build_filter,
            f"{FILTERS_SCHEMA}, overflowed BOOLEAN",
        )

    def _store_filters(self, filters: DataFrame, num_shards: int) -> None:
        upserts_df = filters.withColumn("shards", F.lit(num_shards))
        self.filters.upsert(
            self.contents.next_version() - 1, upserts_df, delete_where="filter IS NULL"
        )


def _build_filter_row(
    shard: int, cuckoo_filter: CuckooFilter, overflowed: bool = False
) -> pa.RecordBatch:
    values = {
        "filter": cuckoo_filter.to_bytes(),
        "digests": len(cuckoo_filter),
        "overflowed": overflowed,
    }
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            **{name: [v] for name, v in values.items()},
        }
    )
