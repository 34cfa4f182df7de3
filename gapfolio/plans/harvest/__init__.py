"""Harvest queries that build fact rows from the roster, work documents and saved response pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.jobs import harvest as jobs
from gapfolio.jobs.fact_store import read_facts
from gapfolio.operators import documents, harvest, roster
from gapfolio.operators.rules import compile_alias_rules
from gapfolio.operators.units import resolve_unit
from gapfolio.plans.edition import EDITION_SETTINGS
from gapfolio.settings import Settings
from gapfolio.sources.storage import scratch_dir
from gapfolio.sources.tables import read_curation, read_table, read_tables


def roster_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the roster and return its valid rows, each with its stripped ID and that ID's occurrence count."""
    return roster.roster_ids(read_table(spark, data_dir, "roster"))


def work_dates(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return each record's publication date and year, and whether it is within the harvest date range."""
    dated_docs = documents.with_dates(read_table(spark, data_dir, "work_docs"))
    in_scope = documents.in_scope(settings.start_date).alias("in_scope")
    return dated_docs.select(
        "record_id", F.col("id").alias("work_id"), "published_date", "year", in_scope
    )


def work_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's valid concepts into rows with their array index and display name."""
    return documents.explode_concepts(read_table(spark, data_dir, "work_docs")).select(
        "record_id",
        "concept_index",
        F.col("id").alias("work_id"),
        "concept_id",
        "concept_level",
        "concept_name",
    )


def resolve_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the unit for each roster author and record, and report which resolution step matched."""
    curation = read_curation(spark, data_dir)
    authors = harvest.build_harvest_list(
        roster.distinct_author_ids(curation.roster), curation.overrides
    )
    authorships = harvest.join_roster_works(
        read_table(spark, data_dir, "work_docs"), authors
    )
    return resolve_unit(authorships, compile_alias_rules(curation.aliases)).select(
        "record_id",
        "author_id",
        "resolved_by",
        "unit_id_auto",
        "unit_name_auto",
        "institution_ror",
        "raw_affiliation",
    )


def work_concept_rows(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Build fact rows from the work documents without writing them."""
    curation = read_curation(spark, data_dir)
    authors = harvest.build_harvest_list(curation.roster, curation.overrides)
    docs = read_table(spark, data_dir, "work_docs")
    return harvest.work_concept_rows(
        docs, authors, compile_alias_rules(curation.aliases), settings.start_date
    )


def unpack_result_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents from all accepted response pages and return a summary of each document."""
    pages = read_table(spark, data_dir, "result_pages")
    docs = jobs.unpack_pages(pages, output_dir or scratch_dir(spark, "unpacked"))
    return documents.summarize_documents(docs, ["page_id", "result_index", "author_id"])


def harvest_resume_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each roster author's fetch state and resume cursor, and write the queue of pending fetches."""
    pages, roster_df = read_tables(spark, data_dir, "result_pages", "roster")
    return jobs.plan_resumed_fetch(
        pages, roster_df, output_dir or scratch_dir(spark, "resume")
    )


def harvest_from_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the fact table for authors whose saved pages are complete."""
    output_dir = output_dir or scratch_dir(spark, "harvest")
    jobs.run_page_harvest(
        read_table(spark, data_dir, "result_pages"),
        read_curation(spark, data_dir),
        output_dir,
    )
    return read_facts(spark, output_dir)


def harvest_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each roster author, report works missing from their fetch results and fetched works that do not list them."""
    pages, roster_df = read_tables(spark, data_dir, "result_pages", "roster")
    return jobs.reconcile_fetches(
        pages, roster_df, output_dir or scratch_dir(spark, "reconciliation")
    )
