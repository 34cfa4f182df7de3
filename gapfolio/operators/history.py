"""Track fact validity intervals (SCD Type 2). The rows of one authorship and ``harvested_at`` form a *version*.

A fact is valid from the first of a run of consecutive versions that contain it until the next version that does not.
Each interval stores its observation timestamps. These are enough to reconstruct the versions, so a late-arriving
version can split an interval, merge two, or replace the version with the same timestamp.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfolio.operators.relational import (
    repartition_by_row_count,
    known,
    union_all,
    semi_join,
)
from gapfolio.operators.upkeep import AUTHORSHIP_KEY

FACT_KEYS = (*AUTHORSHIP_KEY, "institution_ror", "year", "concept_id", "concept_level")
VERSION_KEYS = (*AUTHORSHIP_KEY, "harvested_at")


def get_fact_observations(facts: DataFrame) -> DataFrame:
    """Return the distinct fact and ``harvested_at`` pairs, excluding rows without a work ID.

    The result is partitioned by authorship, so ``build_validity_intervals`` needs no further shuffle.
    """
    observations = facts.filter(known("work_id")).select(*FACT_KEYS, "harvested_at")
    return repartition_by_row_count(
        observations, facts.count(), *AUTHORSHIP_KEY
    ).distinct()


def build_validity_intervals(observations: DataFrame) -> DataFrame:
    """Collapse observations into fact intervals: ``valid_from``, ``valid_to`` (exclusive; null if current), ``seen_at``.

    Each window partition covers one authorship, so its size is bounded by its concept count times its harvest count.
    """
    authorship_window = Window.partitionBy(*AUTHORSHIP_KEY)
    versioned = observations.withColumn(
        "version_no", F.dense_rank().over(authorship_window.orderBy("harvested_at"))
    )
    next_harvested_at = F.first("harvested_at").over(
        authorship_window.orderBy("version_no").rangeBetween(1, 1)
    )
    # Gaps and islands: the version number minus the fact's row number is constant across consecutive versions.
    island_id = F.col("version_no") - F.row_number().over(
        Window.partitionBy(*FACT_KEYS).orderBy("harvested_at")
    )
    return (
        versioned.withColumns({"next_instant": next_harvested_at, "run": island_id})
        .groupBy(*FACT_KEYS, "run")
        .agg(
            F.min("harvested_at").alias("valid_from"),
            F.max_by("next_instant", "version_no").alias("valid_to"),
            F.sort_array(F.collect_list("harvested_at")).alias("seen_at"),
        )
        .drop("run")
    )


def upsert_intervals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` observations into the ``existing`` intervals, replacing versions with the same key."""
    existing_observations = existing.select(
        *FACT_KEYS, F.explode("seen_at").alias("harvested_at")
    )
    return build_validity_intervals(
        existing_observations.join(
            incoming.select(*VERSION_KEYS), list(VERSION_KEYS), "left_anti"
        ).unionByName(incoming)
    )


def find_changed_authorships(updated: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows of ``updated`` for authorships whose intervals differ from those in ``existing``."""
    unmatched = (
        union_all([updated, existing])
        .groupBy(*updated.columns)
        .count()
        .filter("count = 1")
    )
    return semi_join(updated, unmatched, AUTHORSHIP_KEY)


def is_valid_at(timestamp: datetime) -> Column:
    """Return a predicate matching rows whose validity interval contains ``timestamp``."""
    has_ended = known("valid_to") & (F.col("valid_to") <= timestamp)
    return (F.col("valid_from") <= timestamp) & ~has_ended


def get_snapshot_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the facts valid at ``timestamp``, each with its validity interval."""
    return history.filter(is_valid_at(timestamp))


def diff_snapshots(history: DataFrame, earlier: datetime, later: datetime) -> DataFrame:
    """Return facts valid at only one of two timestamps, marked ``added`` or ``dropped``, to explain metric changes."""
    snapshots = [
        get_snapshot_as_of(history, timestamp).withColumn("sign", F.lit(sign))
        for timestamp, sign in ((earlier, -1), (later, 1))
    ]
    changes = (
        union_all(snapshots)
        .groupBy(*FACT_KEYS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )
    return changes.select(
        *FACT_KEYS,
        F.when(F.col("sign") > 0, "added").otherwise("dropped").alias("change")
    )
