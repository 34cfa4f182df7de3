"""Fact table maintenance: loading files, merging harvests and applying new rules."""

from datetime import datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from gapfolio.jobs import cells, history, reports, upkeep
from gapfolio.jobs.fact_store import FACTS, fact_store, store_facts
from gapfolio.operators.metrics import build_gap_scorecard
from gapfolio.operators.roster import validate_roster
from gapfolio.operators.upkeep import preview_merge, verdict_changes
from gapfolio.plans.edition import EDITION_SETTINGS
from gapfolio.settings import Settings
from gapfolio.sources import files, schemas
from gapfolio.sources.csv_records import split_into_lines
from gapfolio.sources.storage import scratch_dir
from gapfolio.sources.tables import read_curation, read_table, read_tables


def fact_file_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each submitted CSV file is valid, has invalid records, or lacks a column the models require."""
    lines = split_into_lines(read_table(spark, data_dir, "fact_files"))
    return upkeep.validate_fact_files(
        lines, output_dir or scratch_dir(spark, "checked")
    ).drop("file_name")


def load_fact_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the submitted CSV files into one typed table and return it. Invalid records are quarantined."""
    output_dir = output_dir or scratch_dir(spark, "loaded")
    upkeep.load_fact_files(
        split_into_lines(read_table(spark, data_dir, "fact_files")), output_dir
    )
    return files.read_dataset(
        spark, f"{output_dir}/{FACTS}", f"file_id BIGINT, {schemas.FACTS}"
    )


def fact_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the fact store if needed, upsert the later harvests and return the table."""
    store_dir = output_dir or scratch_dir(spark, "fact-store")
    store_facts(read_table(spark, data_dir, "work_facts"), store_dir)
    upkeep.merge_updates(read_table(spark, data_dir, "fact_updates"), store_dir)
    return fact_store(spark, store_dir).read()


def incremental_cell_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Incrementally refresh the stored cells from the later harvests and return the change feed."""
    facts, updates = read_tables(spark, data_dir, "work_facts", "fact_updates")
    return cells.refresh_cells(
        facts, updates, output_dir or scratch_dir(spark, "cell-store"), settings
    )


def pending_verdict_changes(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Preview the gap, specialisation and critical mass verdicts that merging the updates would add or remove."""
    facts, updates, baseline = read_tables(
        spark, data_dir, "work_facts", "fact_updates", "concept_baseline"
    )
    before, after = (
        build_gap_scorecard(df, baseline, settings)
        for df in (facts, preview_merge(facts, updates))
    )
    return verdict_changes(before, after)


def reassign_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the fact store if needed, apply current overrides and alias rules and return the reassignments."""
    store_dir = output_dir or scratch_dir(spark, "fact-store")
    store_facts(read_table(spark, data_dir, "work_facts"), store_dir)
    return upkeep.reassign_units(
        *read_tables(spark, data_dir, "unit_aliases", "author_overrides"), store_dir
    )


def roster_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete stored facts for authors not on the roster and return who is kept, removed or still to be fetched."""
    store_dir = output_dir or scratch_dir(spark, "fact-store")
    roster = read_table(spark, data_dir, "roster")
    validate_roster(roster)
    store_facts(read_table(spark, data_dir, "work_facts"), store_dir)
    return upkeep.sync_roster(roster, store_dir)[0]


def fact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the fact history if needed, apply the later harvests and return each fact's validity intervals."""
    store_dir = output_dir or scratch_dir(spark, "fact-store")
    if not history.history_store(spark, store_dir).next_version():
        history.extend_history(read_table(spark, data_dir, "work_facts"), store_dir)
    history.extend_history(read_table(spark, data_dir, "fact_updates"), store_dir)
    return history.read_history(spark, store_dir)


def figures_as_published(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Compare each gap score at the start of the as-of date with its current value and attribute the difference."""
    store_dir = output_dir or scratch_dir(spark, "fact-store")
    baseline = read_table(spark, data_dir, "concept_baseline")
    fact_history(spark, data_dir, store_dir)
    published_at = datetime.combine(settings.as_of, time(), timezone.utc)
    return history.restate_gaps(store_dir, baseline, published_at, store_dir, settings)


def portfolio_upkeep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Harvest, merge both fact tables, reassign units and export using one stored table. Return the exported gaps."""
    store_dir = output_dir or scratch_dir(spark, "portfolio")
    docs, nodes, *batches = read_tables(
        spark, data_dir, "work_docs", "taxonomy_nodes", "work_facts", "fact_updates"
    )
    upkeep.maintain_portfolio(
        docs, read_curation(spark, data_dir), batches, nodes, store_dir, settings
    )
    return reports.read_gap_overview(spark, f"{store_dir}/{reports.EXPORTS}")
