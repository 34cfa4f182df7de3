"""Persistent suffix array index for deduplicating each incremental load against all earlier documents.

Each level is a file under ``levels``, read directly by its shard's task; only file names are shuffled. The folder
is append-only. ``step-N`` lists the levels that step N created or merged, and is committed once its ``state``
is written. A level is superseded by a later level in the same shard that starts at the same or an earlier batch.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapfolio.errors import InputError
from gapfolio.llm import substring_dedup
from gapfolio.llm.batches import share
from gapfolio.llm.columns import text_bytes
from gapfolio.llm.parcels import LEVEL, PARCEL_SCHEMA, LevelFiles
from gapfolio.llm.substring_dedup import (
    MIN_BYTES,
    SHARD_BYTES,
    remove_spans,
    index_texts,
    plan_sampling,
    with_text_keys,
)
from gapfolio.llm.suffix_sampling import SamplingConfig
from gapfolio.sources.files import COMMIT_OPTIONS, SUCCESS_MARKER
from gapfolio.sources.storage import exists, freeing_shuffles, glob, qualified_uri

STATE_SCHEMA = """
    sampling STRUCT<min_bytes: INT, slots: BIGINT, shards: INT, crowded: ARRAY<BIGINT>>,
    first_step STRING, text_bytes BIGINT, last_id BIGINT, last_delivery STRING
"""


class _IndexState(NamedTuple):
    """The current sampling config, the step at which it took effect, and ingestion progress."""

    sampling: SamplingConfig
    first_step: str = ""
    text_bytes: int = 0
    last_id: int | None = None
    last_delivery: str | None = None


class SubstringIndex:
    """Substring index stored under ``path``. Supports only one writer at a time.

    The first load fixes ``min_bytes`` and the set of hot slots. Whenever the indexed text exceeds
    ``shard_bytes`` per shard, every shard is split to provide capacity for ``growth`` times that text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_bytes: int = MIN_BYTES,
        shard_bytes: int = SHARD_BYTES,
        growth: float = 2,
    ):
        self.spark = spark
        self.path = path
        self.files = LevelFiles(qualified_uri(spark, f"{path}/levels"))
        self.min_bytes = min_bytes
        self.shard_bytes = shard_bytes
        self.growth = growth

    def add(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Index ``docs`` and return them deduplicated as by ``remove_repeated_passages`` over all documents so far.

        Earlier results cannot be revised, so a load with an ID below the highest indexed ID is rejected. An
        interrupted load leaves the index unchanged, and repeating the latest load is idempotent.
        """
        keyed_df, key = with_text_keys(docs, doc_id, text)
        texts = keyed_df.select(f"{key}.*", text_bytes(text).alias("text"))
        state = self._state() or _IndexState(
            plan_sampling(texts, self.min_bytes, self.shard_bytes, self.growth)
        )
        checksum_expr = F.sum(F.xxhash64("doc", "text").cast("decimal(20)")).cast(
            "string"
        )
        aggregates = F.min("doc"), F.max("doc"), F.sum(F.length("text")), checksum_expr
        min_id, max_id, new_bytes, checksum = texts.agg(*aggregates).first()
        if checksum not in (None, state.last_delivery):
            if state.last_id is not None and min_id < state.last_id:
                raise InputError(
                    f"The delivery has the ID {min_id}, but {self.path} has reached {state.last_id}."
                )
            state = self._with_room(state, state.text_bytes + new_bytes)
            state = state._replace(
                text_bytes=state.text_bytes + new_bytes,
                last_id=max_id,
                last_delivery=checksum,
            )
        parcels = index_texts(
            texts, state.sampling, self.shard_bytes, (self.levels(), self.files)
        )
        return remove_spans(
            keyed_df, key, text, self._commit(self._next_step(), parcels, state)
        )

    def levels(self) -> DataFrame:
        """Return one parcel per active level, with the level's file name as ``payload``."""
        state = self._state()
        folders = [
            f"{self.path}/{step}/parcels/kind={LEVEL}"
            for step in self._steps()
            if step >= state.first_step
        ]
        existing_folders = [folder for folder in folders if exists(self.spark, folder)]
        stored_levels = (
            self.spark.read.schema(PARCEL_SCHEMA)
            .parquet(*existing_folders)
            .withColumn("kind", F.lit(LEVEL))
        )
        # Window partitions stay small: each shard has only a few rows per load.
        latest_first = Window.partitionBy("shard").orderBy(
            F.desc(F.col("first_batch") + F.col("batches"))
        )
        batch_ranges = stored_levels.select(
            "shard",
            F.min("first_batch").over(latest_first).alias("first_batch"),
            "batches",
        )
        active_keys = batch_ranges.groupBy("shard", "first_batch").agg(
            F.max("batches").alias("batches")
        )
        return stored_levels.join(active_keys, active_keys.columns, "left_semi")

    def _with_room(self, state: _IndexState, total_bytes: int) -> _IndexState:
        """Split the shards if ``total_bytes`` exceeds capacity. Splitting preserves sort order, so no merge is needed."""
        load_factor = total_bytes / (state.sampling.shards * self.shard_bytes)
        if load_factor <= 1:
            return state
        new_sampling = replace(
            state.sampling,
            shards=state.sampling.shards * math.ceil(self.growth * load_factor),
        )
        files = self.files
        shared_sampling = share(self.spark, new_sampling)

        def split_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sampling = shared_sampling.value
            for level in (row for batch in batches for row in batch.to_pylist()):
                suffixes = files.load(level["payload"], sampling.suffix_type)
                shards = sampling.shards_of(suffixes)
                for shard in range(level["shard"], sampling.shards, old_num_shards):
                    yield files.save(
                        suffixes.compress(shards == shard),
                        shard,
                        level["first_batch"],
                        level["batches"],
                    )

        old_num_shards = state.sampling.shards
        step = self._next_step()
        by_shard = self.levels().repartitionById(
            min(old_num_shards, substring_dedup.MAX_TASKS), "shard"
        )
        state = state._replace(sampling=new_sampling, first_step=step)
        self._commit(step, by_shard.mapInArrow(split_levels, PARCEL_SCHEMA), state)
        return state

    def _commit(self, step: str, parcels: DataFrame, state: _IndexState) -> DataFrame:
        with freeing_shuffles(self.spark):
            parcels.write.options(**COMMIT_OPTIONS).partitionBy("kind").parquet(
                f"{self.path}/{step}/parcels"
            )
        sampling = asdict(state.sampling) | {"crowded": state.sampling.crowded.tolist()}
        state_df = self.spark.createDataFrame(
            [state._replace(sampling=sampling)], STATE_SCHEMA
        ).repartition(1)
        state_df.write.options(**COMMIT_OPTIONS).parquet(f"{self.path}/{step}/state")
        return self.spark.read.schema(PARCEL_SCHEMA).parquet(
            f"{self.path}/{step}/parcels"
        )

    def _state(self) -> _IndexState | None:
        if not (steps := self._steps()):
            return None
        (*sampling_args, hot_slots), *state_fields = (
            self.spark.read.schema(STATE_SCHEMA)
            .parquet(f"{self.path}/{steps[-1]}/state")
            .first()
        )
        return _IndexState(
            SamplingConfig(*sampling_args, np.array(hot_slots, np.int64)), *state_fields
        )

    def _steps(self) -> list[str]:
        return [
            marker.split("/")[-3]
            for marker in glob(self.spark, f"{self.path}/step-*/state/{SUCCESS_MARKER}")
        ]

    def _next_step(self) -> str:
        return f"step-{len(glob(self.spark, f'{self.path}/step-*')):06d}"
