"""Streaming jobs over a data directory. Each processes all available files and returns its output table.

Rerunning with the same ``output_dir`` resumes from the checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from gapfolio.plans.edition import EDITION_SETTINGS
from gapfolio.settings import Settings
from gapfolio.sources.storage import scratch_dir
from gapfolio.sources.tables import read_curation, read_table, stream_table
from gapfolio.streaming import documents, facts, pages


def stream_harvest_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Extract fact rows from incoming work documents and append each exactly once."""
    docs = stream_table(spark, data_dir, "work_docs")
    curation = read_curation(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, "stream")
    return documents.harvest_facts(
        docs, curation, output_dir, settings.start_date
    ).catch_up()


def stream_work_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record for each work from a stream with duplicate and revised documents."""
    docs = stream_table(spark, data_dir, "work_docs")
    return documents.current_works(
        docs, output_dir or scratch_dir(spark, "stream")
    ).catch_up()


def stream_concept_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count works per concept and year, retracting outdated contributions when a document is revised."""
    docs = stream_table(spark, data_dir, "work_docs")
    return documents.concept_counts(
        docs, output_dir or scratch_dir(spark, "stream")
    ).catch_up()


def stream_unit_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Update each unit's yearly work counts, author counts and concept shares as fact rows arrive."""
    fact_stream = stream_table(spark, data_dir, "work_facts")
    return facts.unit_cells(
        fact_stream, output_dir or scratch_dir(spark, "stream"), settings
    ).catch_up()


def stream_critical_mass_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Emit one alert per unit and concept when its distinct author count first reaches the threshold."""
    fact_stream = stream_table(spark, data_dir, "work_facts")
    return facts.critical_mass_alerts(
        fact_stream, output_dir or scratch_dir(spark, "stream"), settings
    ).catch_up()


def stream_late_works(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Detect late-arriving works in closed years, whose published figures then need restating."""
    updates = stream_table(spark, data_dir, "fact_updates")
    published = read_table(spark, data_dir, "work_facts")
    return facts.late_works(
        updates, published, output_dir or scratch_dir(spark, "stream"), settings
    ).catch_up()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count a harvest's throttled, rejected and failed responses per hour."""
    result_pages = stream_table(spark, data_dir, "result_pages")
    return pages.fetch_health(
        result_pages, output_dir or scratch_dir(spark, "stream")
    ).catch_up()
