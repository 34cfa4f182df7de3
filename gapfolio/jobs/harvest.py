"""Harvest jobs that build the fact table from work documents or saved response pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.jobs.fact_store import (
    BASELINE,
    FACTS,
    fact_store,
    replace_facts,
    write_baseline,
)
from gapfolio.operators import pages as page_operators
from gapfolio.operators import reconciliation
from gapfolio.operators.harvest import (
    build_facts_from_fetched,
    global_concept_counts,
    build_harvest_list,
    work_concept_rows,
)
from gapfolio.operators.roster import filter_valid_roster_rows, validate_roster
from gapfolio.operators.rules import compile_alias_rules
from gapfolio.settings import DEFAULTS
from gapfolio.sources import files, schemas
from gapfolio.sources.curated import Curation, CurationFiles
from gapfolio.sources.storage import materialize, release_scratch_tables

SKIPPED_AUTHORS = "skipped_authors"
FETCH_PLAN = "fetch_plan"
FETCH_QUEUE = "fetch_queue"
DOCUMENTS = "documents"
BROKEN_PAGES = "broken_pages"
DISPUTED_WORKS = "disputed_works"


def run_harvest(
    spark: SparkSession,
    documents_dir: str,
    curation_files: CurationFiles,
    output_dir: str,
    start_date: date = DEFAULTS.start_date,
    file_format: str = "parquet",
) -> dict[str, int]:
    """Build the fact table and its yearly concept counts from JSON work documents, overwriting both.

    The roster is validated before anything is written. Return the row count of each table.
    """
    curation = curation_files.load(spark)
    validate_roster(curation.roster)
    facts = build_timed_facts(
        files.scan_works_json(spark, documents_dir), curation, start_date
    )
    return write_fact_tables(facts, output_dir, file_format)


def build_timed_facts(
    docs: DataFrame, curation: Curation, start_date: date = DEFAULTS.start_date
) -> DataFrame:
    """Build fact rows from work documents, using each document's ``fetched_at`` as ``harvested_at``."""
    authors = build_harvest_list(curation.roster, curation.overrides)
    alias_rules = compile_alias_rules(curation.aliases)
    timestamped_docs = docs.withColumnRenamed("fetched_at", "harvested_at")
    return work_concept_rows(
        timestamped_docs, authors, alias_rules, start_date, ["harvested_at"]
    )


def run_page_harvest(
    pages: DataFrame, curation: Curation, output_dir: str, file_format: str = "parquet"
) -> dict[str, int]:
    """Build the fact table and its baseline from saved response pages.

    A partial fetch would understate an author's output, so authors with incomplete fetches are
    excluded and written to ``skipped_authors``. Return the row counts of all three tables.
    """
    validate_roster(curation.roster)
    skipped_path = f"{output_dir}/{SKIPPED_AUTHORS}"
    incomplete_fetches = page_operators.build_resume_plan(
        pages, curation.roster
    ).filter(F.col("state") != "complete")
    skipped_count = files.write_dataset(incomplete_fetches, skipped_path)
    skipped = files.read_dataset(pages.sparkSession, skipped_path, "author_id STRING")

    authors = build_harvest_list(
        filter_valid_roster_rows(curation.roster).join(
            skipped, "author_id", "left_anti"
        ),
        curation.overrides,
    )
    fetched_docs = page_operators.unpack_result_pages(pages).withColumnRenamed(
        "fetched_at", "harvested_at"
    )
    facts = build_facts_from_fetched(
        fetched_docs, authors, compile_alias_rules(curation.aliases), ["harvested_at"]
    )
    return {
        **write_fact_tables(facts, output_dir, file_format),
        SKIPPED_AUTHORS: skipped_count,
    }


def write_fact_tables(
    facts: DataFrame, output_dir: str, file_format: str = "parquet"
) -> dict[str, int]:
    """Overwrite the fact table and its baseline, and return their row counts.

    Parquet output is a fact store that later jobs can merge into. CSV output is for export.
    """
    spark = facts.sparkSession
    if file_format == "parquet":
        # Fail fast, before running the harvest, if the directory uses another storage layout.
        fact_store(spark, output_dir).next_version()
        staged_facts = materialize(facts)
        counts = {
            FACTS: replace_facts(staged_facts, output_dir),
            BASELINE: write_baseline(spark, output_dir),
        }
    else:
        staged_facts = materialize(facts.select(*schemas.FACT_COLUMNS))
        tables = {FACTS: staged_facts, BASELINE: global_concept_counts(staged_facts)}
        counts = {
            name: files.write_dataset(df, f"{output_dir}/{name}", file_format)
            for name, df in tables.items()
        }
    release_scratch_tables(staged_facts)
    return counts


def plan_resumed_fetch(
    pages: DataFrame, roster: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return each author's fetch state, and write the pending cursors to a CSV queue."""
    plan = files.store(
        page_operators.build_resume_plan(pages, roster), f"{output_dir}/{FETCH_PLAN}"
    )
    queue = plan.filter(F.col("state") != "complete").select(
        "author_id", "resume_cursor", "state"
    )
    files.write_dataset(queue, f"{output_dir}/{FETCH_QUEUE}", "csv")
    return plan


def unpack_pages(pages: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the nested documents from accepted pages, and quarantine broken pages."""
    files.write_dataset(
        page_operators.broken_pages(pages), f"{output_dir}/{BROKEN_PAGES}"
    )
    return files.store(
        page_operators.unpack_result_pages(pages), f"{output_dir}/{DOCUMENTS}"
    )


def reconcile_fetches(
    pages: DataFrame, roster: DataFrame, output_dir: str
) -> DataFrame:
    """Write all missing and unexpected author-work pairs, and return summary counts for each roster author."""
    fetch_states = materialize(
        page_operators.build_resume_plan(pages, roster).select("author_id", "state")
    )
    pairs = materialize(
        reconciliation.build_author_work_pairs(
            page_operators.unpack_result_pages(pages), fetch_states
        )
    )
    disputed = files.store(
        reconciliation.disputed_works(pairs), f"{output_dir}/{DISPUTED_WORKS}"
    )
    return reconciliation.summarize_author_counts(fetch_states, pairs, disputed)
