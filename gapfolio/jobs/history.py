"""Jobs that maintain the fact history (SCD Type 2), used to reproduce metrics as of any earlier date."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gapfolio.errors import InputError
from gapfolio.jobs.fact_store import to_timed_facts
from gapfolio.operators import history, restatement
from gapfolio.operators.upkeep import AUTHORSHIP_KEY
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources import files, schemas
from gapfolio.sources.keyed_table import KeyedTable
from gapfolio.sources.storage import (
    materialize,
    materialize_with_count,
    release_scratch_tables,
)

log = logging.getLogger(__name__)

HISTORY = "history"
RESTATED_GAPS = "restated_gaps"
MOVED_WORKS = "moved_works"


def history_store(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Return the table of validity intervals under ``store_dir``, keyed by authorship."""
    return KeyedTable(
        spark, f"{store_dir}/{HISTORY}", schemas.FACT_HISTORY, AUTHORSHIP_KEY
    )


def extend_history(facts: DataFrame, store_dir: str) -> int:
    """Upsert a batch of fact versions, including late-arriving ones, and return the number of intervals written.

    Reads only the authorships in the batch and atomically writes only those that change. An interrupted run
    loses no data, and replaying the same batch writes nothing.
    """
    table = history_store(facts.sparkSession, store_dir)
    observations = history.get_fact_observations(to_timed_facts(facts))
    if not (version := table.next_version()):
        scratch_tables = [materialize(history.build_validity_intervals(observations))]
        written_count = table.replace(scratch_tables[0])
    else:
        incoming = materialize(observations)
        existing = materialize(table.rows_for(incoming))
        merged = materialize(history.upsert_intervals(existing, incoming))
        changed, written_count = materialize_with_count(
            history.find_changed_authorships(merged, existing)
        )
        scratch_tables = [incoming, existing, merged, changed]
        if written_count:
            table.upsert(version, changed)
    release_scratch_tables(*scratch_tables)
    log.info("Wrote %d intervals to %s", written_count, table.path)
    return written_count


def read_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read every fact version with its validity interval (``valid_from``, ``valid_to``)."""
    table = history_store(spark, store_dir)
    if not table.next_version():
        raise InputError(f"No history has been stored at {table.path}.")
    return table.read().drop("seen_at")


def facts_as_of(spark: SparkSession, store_dir: str, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the facts, with all columns needed to build the panel and scores."""
    return history.get_snapshot_as_of(read_history(spark, store_dir), as_of)


def restate_gaps(
    store_dir: str,
    baseline: DataFrame,
    published_at: datetime,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return how and why each gap score changed since ``published_at``; also write the works responsible."""
    intervals = read_history(baseline.sparkSession, store_dir)
    work_membership = materialize(
        restatement.compare_work_membership(intervals, published_at, settings)
    )
    files.write_dataset(
        restatement.moved_works(work_membership), f"{output_dir}/{MOVED_WORKS}"
    )
    gaps = files.store(
        restatement.restated_gaps(work_membership, baseline, settings),
        f"{output_dir}/{RESTATED_GAPS}",
    )
    release_scratch_tables(work_membership)
    return gaps
