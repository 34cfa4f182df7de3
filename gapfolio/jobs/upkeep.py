"""Jobs that update the fact table incrementally, without a full harvest."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.jobs import harvest, reports
from gapfolio.jobs.fact_store import (
    BASELINE,
    FACTS,
    fact_store,
    read_baseline,
    replace_facts,
    open_existing_store,
    to_timed_facts,
    write_baseline,
)
from gapfolio.operators import fact_files, units, upkeep
from gapfolio.operators.relational import known, bloom_semi_join, union_all, semi_join
from gapfolio.operators.roster import distinct_author_ids, validate_roster
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources import files, schemas, storage
from gapfolio.sources.curated import Curation
from gapfolio.sources.keyed_table import KeyedTable
from gapfolio.sources.storage import (
    materialize,
    materialize_with_count,
    release_scratch_tables,
)

log = logging.getLogger(__name__)

REJECTED = "rejected"
FILE_VALIDATION_RESULTS = "file_verdicts"
MISSING_WORK_ROWS = "without_work"
UNIT_REASSIGNMENTS = "moves"
ROSTER_CHANGES = "roster_changes"
AUTHORS_TO_FETCH = "authors_to_fetch"

# Fact table version tags: _SETTLED means deduplicated to one harvest per authorship; _SYNCED, written by a roster sync.
_SETTLED, _SYNCED = "settled", "synced"


def validate_fact_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Validate input CSV files from their raw ``lines``, then write and return the result for each file."""
    parsed = fact_files.parse_fact_files(lines)
    results = files.store(
        fact_files.file_verdicts(parsed), f"{output_dir}/{FILE_VALIDATION_RESULTS}"
    )
    release_scratch_tables(*parsed.scratch)
    log.info("Checked the fact files: %s", summarize_validation_results(results))
    return results


def summarize_validation_results(results: DataFrame) -> dict[str, int]:
    """Count files by validation status and total their malformed records and unparseable numbers."""
    counts = [
        F.count_if(F.col("verdict") == status).alias(status)
        for status in ("sound", "flawed", "refused")
    ]
    sums = [
        F.sum(name).alias(name) for name in ("malformed_records", "unreadable_numbers")
    ]
    return results.agg(*counts, *sums).fillna(0).first().asDict()


def load_fact_files(lines: DataFrame, output_dir: str) -> dict[str, int]:
    """Write the valid records from input CSV files as one typed table, and return the valid and rejected row counts.

    Invalid records go to ``rejected`` with their file, number, raw text and rejection reason. Columns missing from a
    file are filled with nulls, with a warning if the models require them; ``validate_fact_files`` lists those files.
    """
    parsed = fact_files.parse_fact_files(lines)
    if missing_columns_message := files.describe_missing_columns(
        parsed, schemas.MODEL_COLUMNS
    ):
        log.warning(
            "Rows of some files will be missing from the reports. %s",
            missing_columns_message,
        )
    rejected_text = F.when(known("reason"), F.col("record"))
    records = materialize(
        fact_files.validate_fact_records(parsed).withColumn("record", rejected_text)
    )
    valid = records.filter(F.col("reason").isNull()).select(
        "file_id", *schemas.FACT_COLUMNS
    )
    rejected = records.filter(known("reason")).drop(*schemas.FACT_COLUMNS)
    counts = files.write_datasets({FACTS: valid, REJECTED: rejected}, output_dir)
    release_scratch_tables(records, *parsed.scratch)
    return counts


def merge_updates(updates: DataFrame, store_dir: str) -> dict[str, int]:
    """Upsert updates into the fact table, keeping the distinct rows of each authorship's latest harvest.

    Reads only the stored rows relevant to the updates and writes only new and replaced authorships. The merge
    is atomic and idempotent: an interruption loses no data, a retry completes it, and further runs write
    nothing. Rows with a null ``work_id`` cannot be keyed and are quarantined in ``without_work``. Returns the
    counts of inserted, replaced, unchanged and stale authorships.
    """
    table = _open_deduplicated_store(updates.sparkSession, store_dir)
    updates = to_timed_facts(updates)
    _quarantine_rows_without_work(updates, store_dir)
    classified = materialize(upkeep.classify_updates(table.rows_near(updates), updates))
    action_counts = classified.groupBy("action").count()
    counts = {
        "inserted": 0,
        "replaced": 0,
        "unchanged": 0,
        "stale": 0,
        **dict(action_counts.collect()),
    }
    if counts["inserted"] or counts["replaced"]:
        table.upsert(
            table.next_version(),
            upkeep.get_upsert_rows(updates, classified),
            notes=[_SETTLED],
        )
    release_scratch_tables(classified)
    log.info("Merged authorships into %s: %s", table.path, counts)
    return counts


def _open_deduplicated_store(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Open the fact table, removing duplicates, superseded records and null ``work_id`` rows from a new harvest."""
    table = open_existing_store(spark, store_dir)
    if _SETTLED not in table.notes():
        harvested = table.read()
        _quarantine_rows_without_work(harvested, store_dir)
        null_work_keys = (
            harvested.filter(F.col("work_id").isNull())
            .select(*upkeep.AUTHORSHIP_KEY)
            .distinct()
        )
        deduplicated = upkeep.get_latest_harvests(
            upkeep.find_duplicate_authorships(harvested)
        )
        table.upsert(
            table.next_version(),
            union_all([deduplicated, null_work_keys]),
            "work_id IS NULL",
            [_SETTLED],
        )
    return table


def _quarantine_rows_without_work(facts: DataFrame, store_dir: str) -> None:
    """Append rows with a null ``work_id`` to the quarantine, skipping those already there."""
    spark = facts.sparkSession
    quarantine_dir = f"{store_dir}/{MISSING_WORK_ROWS}"
    version_dirs = [
        marker.rpartition("/")[0]
        for marker in storage.glob(spark, f"{quarantine_dir}/*/{files.SUCCESS_MARKER}")
    ]
    new_rows = facts.filter(F.col("work_id").isNull()).exceptAll(
        spark.read.schema(facts.schema).parquet(*version_dirs)
    )
    if not (version_dirs and new_rows.isEmpty()):
        files.write_dataset(
            new_rows, f"{quarantine_dir}/version={len(version_dirs):06d}"
        )


def reassign_units(
    aliases: DataFrame, overrides: DataFrame, store_dir: str
) -> DataFrame:
    """Apply the current unit mappings to the stored facts, keeping every row, then write and return the reassignments.

    The reassignments are written first, then only the changed authorships are upserted. A rerun reassigns nothing.
    """
    table = open_existing_store(aliases.sparkSession, store_dir)
    version = table.next_version()
    facts = table.read().withColumn("previous_unit_name", F.col("unit_name_auto"))
    reassigned = units.reassign_units(facts, aliases, overrides)
    same_unit, same_name = (
        F.col(f"{field}_auto").eqNullSafe(F.col(f"previous_{field}"))
        for field in units.UNIT_FIELDS
    )
    changed_keys, changed_count = materialize_with_count(
        reassigned.filter(~(same_unit & same_name)).select(*table.keys).distinct()
    )
    upsert_rows = materialize(
        semi_join(
            bloom_semi_join(reassigned, changed_keys, table.keys),
            changed_keys,
            table.keys,
        )
    )
    reassignments = files.store(
        units.unit_moves(upsert_rows),
        f"{store_dir}/{UNIT_REASSIGNMENTS}/version={version}",
    )
    if changed_count:
        table.upsert(version, upsert_rows, notes=table.notes() & {_SETTLED})
    release_scratch_tables(changed_keys, upsert_rows)
    return reassignments


def sync_roster(roster: DataFrame, store_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Delete the facts of authors not on the roster, recompute the baseline and queue the authors to fetch.

    Returns ``upkeep.roster_changes`` and the output row counts. The delete is atomic and the change log is
    written last, so a retry after an interruption resumes the same sync and returns the same changes.
    """
    validate_roster(roster)
    spark = roster.sparkSession
    table = open_existing_store(spark, store_dir)
    roster_ids = materialize(distinct_author_ids(roster))
    start_version = version = table.next_version()
    if _SYNCED in table.notes() and not files.is_write_complete(
        spark, f"{store_dir}/{ROSTER_CHANGES}/version={start_version - 1}"
    ):
        start_version -= 1

    keys_to_delete = (
        table.read()
        .select(*table.keys)
        .join(roster_ids, "author_id", "left_anti")
        .distinct()
    )
    if start_version == version or not keys_to_delete.isEmpty():
        table.delete(version, keys_to_delete, table.notes() | {_SYNCED})
    counts = {FACTS: table.read().count(), BASELINE: write_baseline(spark, store_dir)}
    changes = materialize(
        upkeep.roster_changes(
            table.read(before=start_version), table.read(), roster_ids
        )
    )
    fetch_queue = (
        changes.filter("action <> 'remove' AND rows_after = 0")
        .select("author_id")
        .orderBy("author_id")
    )
    counts[AUTHORS_TO_FETCH] = files.write_dataset(
        fetch_queue, f"{store_dir}/{AUTHORS_TO_FETCH}", "csv"
    )
    stored_changes = files.store(
        changes, f"{store_dir}/{ROSTER_CHANGES}/version={table.next_version() - 1}"
    )
    release_scratch_tables(roster_ids, changes)
    log.info("Synced %s with the roster: %s", table.path, counts)
    return stored_changes, counts


def maintain_portfolio(
    docs: DataFrame,
    curation: Curation,
    update_batches: Sequence[DataFrame],
    taxonomy: DataFrame,
    store_dir: str,
    settings: Settings = DEFAULTS,
) -> dict[str, int]:
    """Harvest, merge the update batches in order, reassign units and export the reports, all against one fact table.

    If the table already exists, the harvest is merged like any other batch, preserving earlier merges. Ties go to
    the later batch. Returns the row counts of the facts, baseline, unit reassignments and reports.
    """
    validate_roster(curation.roster)
    spark = docs.sparkSession
    is_initial_load = not fact_store(spark, store_dir).next_version()
    harvested = materialize(
        harvest.build_timed_facts(docs, curation, settings.start_date)
    )
    (replace_facts if is_initial_load else merge_updates)(harvested, store_dir)
    release_scratch_tables(harvested)
    table = _open_deduplicated_store(spark, store_dir)
    for batch in update_batches:
        merge_updates(batch, store_dir)
    reassignments = reassign_units(curation.aliases, curation.overrides, store_dir)
    counts = {
        FACTS: table.read().count(),
        BASELINE: write_baseline(spark, store_dir),
        UNIT_REASSIGNMENTS: reassignments.count(),
    }
    baseline = read_baseline(spark, store_dir)
    return counts | reports.run_export(
        table.read(), baseline, taxonomy, f"{store_dir}/{reports.EXPORTS}", settings
    )
