"""Incrementally maintain counts per unit, concept and year, at a cost proportional to the changes in the fact store.

A distinct count cannot be updated from the changed rows alone, since another row may have the same work or author.
Two chained tables solve this: ``cell_members`` counts the fact rows of each work and author in a cell, and ``cells``
counts the members. Both are additive, so changes are applied as deltas. Version n of either table aggregates its
source as it was before version n, so each catches up independently after an interruption.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.jobs.fact_store import fact_store, store_facts
from gapfolio.jobs.upkeep import merge_updates
from gapfolio.operators import upkeep
from gapfolio.operators.panel import CELL_KEYS
from gapfolio.operators.relational import repartition_by_row_count, union_all
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources import files, schemas
from gapfolio.sources.keyed_table import KeyedTable
from gapfolio.sources.storage import materialize, release_scratch_tables

CELLS = "cells"
CELL_MEMBERS = "cell_members"
CELL_CHANGES = "cell_changes"


def cell_store(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Open the table of counts per unit, concept and year in ``store_dir``."""
    return KeyedTable(spark, f"{store_dir}/{CELLS}", schemas.CELLS, CELL_KEYS)


def member_store(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Open the table of fact row counts for each cell's works and authors."""
    return KeyedTable(
        spark, f"{store_dir}/{CELL_MEMBERS}", schemas.CELL_MEMBERS, upkeep.MEMBER_KEY
    )


def refresh_cells(
    facts: DataFrame, updates: DataFrame, store_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply ``updates`` to the stored cell counts and return the change feed.

    The first call initializes the store from ``facts``; later calls use only the stored data. The updates are merged
    in, then all changes made by any job since the last refresh are applied to the counts, so a repeated refresh returns
    an empty feed. The feed is written before it is applied, so no change is committed without being published.
    """
    fact_table, members, cells = (
        open_table(facts.sparkSession, store_dir)
        for open_table in (fact_store, member_store, cell_store)
    )
    is_new = not fact_table.next_version()
    store_facts(facts, store_dir)
    # Version 0 does not correspond to a source snapshot, so it triggers a full recompute.
    if members.next_version() <= int(is_new):
        partitioned_facts = repartition_by_row_count(
            facts, facts.count(), settings.unit_column, "concept_id", "year"
        )
        members.upsert(
            int(is_new), upkeep.cell_members(_with_sign(partitioned_facts, 1), settings)
        )
    if not cells.next_version():
        cells.upsert(
            members.next_version(), upkeep.member_counts(_with_sign(members.read(), 1))
        )
    merge_updates(updates, store_dir)

    member_deltas = _compute_pending_deltas(
        members, fact_table, lambda df: upkeep.cell_members(df, settings)
    )
    members.upsert(
        fact_table.next_version(),
        _sum_by_key(members, member_deltas, members.rows_for(member_deltas)),
        "fact_rows = 0",
    )

    version = members.next_version()
    cell_deltas = _compute_pending_deltas(cells, members, upkeep.member_counts)
    changes = upkeep.cell_changes(cells.rows_for(cell_deltas), cell_deltas)
    release_scratch_tables(member_deltas)
    if version < cells.next_version():
        return changes
    change_feed = files.store(changes, f"{store_dir}/{CELL_CHANGES}/version={version}")
    updated_cells = change_feed.withColumnsRenamed(
        {"works_after": "works", "authors_after": "authors_touching"}
    )
    cells.upsert(version, updated_cells, delete_where="change_type = 'delete'")
    release_scratch_tables(cell_deltas)
    return change_feed


def _compute_pending_deltas(
    target: KeyedTable, source: KeyedTable, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the per-key deltas needed for ``target`` to equal ``aggregate`` applied to the current source rows."""
    synced_version = target.next_version() - 1
    if (changed_keys := source.changed_keys(since=synced_version)) is None:
        negated_cols = {
            name: -F.col(name) for name in target.read().drop(*target.keys).columns
        }
        deltas = _sum_by_key(
            target,
            aggregate(_with_sign(source.read(), 1)),
            target.read().withColumns(negated_cols),
        )
    else:
        retractions = _with_sign(
            source.rows_for(materialize(changed_keys), before=synced_version), -1
        )
        deltas = aggregate(
            retractions.unionByName(_with_sign(source.read(since=synced_version), 1))
        )
    return materialize(
        deltas.filter(
            F.exists(F.array(*deltas.drop(*target.keys).columns), lambda n: n != 0)
        )
    )


def _sum_by_key(table: KeyedTable, *dfs: DataFrame) -> DataFrame:
    combined = union_all(dfs)
    return combined.groupBy(*table.keys).agg(
        *[F.sum(name).alias(name) for name in combined.drop(*table.keys).columns]
    )


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn("sign", F.lit(sign))
