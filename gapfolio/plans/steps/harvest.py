"""Intermediate harvest steps, for tracing how a work's year, institution and unit are resolved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.functions import documents as expressions
from gapfolio.jobs import harvest as jobs
from gapfolio.jobs.fact_store import read_baseline, read_facts
from gapfolio.jobs.warehouse import row_counts
from gapfolio.operators import dashboard, documents, harvest, roster, rules, units
from gapfolio.operators.relational import union_all
from gapfolio.plans.edition import EDITION_SETTINGS
from gapfolio.settings import Settings
from gapfolio.sources.schemas import FACT_COLUMNS
from gapfolio.sources.storage import scratch_dir
from gapfolio.sources.tables import read_table, read_tables


def stage_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the roster table as author rows without filtering."""
    return roster.stage_authors(read_table(spark, data_dir, "roster"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the roster's career metrics and return each raw value with its parsed numeric value."""
    raw_metrics = read_table(spark, data_dir, "roster").unpivot(
        "line_no", roster.CAREER_METRICS, "figure", "typed"
    )
    return dashboard.coerce_numeric(
        raw_metrics.withColumn("number", F.col("typed")), {"number": "double"}
    )


def dedupe_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the override table, keeping the effective row for each author."""
    return rules.dedupe_overrides(read_table(spark, data_dir, "author_overrides"))


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid roster row with an override flag and the override unit, if any."""
    roster_df, overrides = read_tables(spark, data_dir, "roster", "author_overrides")
    roster_rows = rules.apply_overrides(
        roster.filter_valid_roster_rows(roster_df), overrides
    )
    return roster_rows.select(
        "line_no",
        "author_id",
        F.col("override").isNotNull().alias("overridden"),
        "override.*",
    )


def publication_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's three source date fields and the resolved publication date."""
    venue_date = F.col("host_venue.published_date").alias("venue_date")
    dated_docs = documents.with_dates(read_table(spark, data_dir, "work_docs"))
    return dated_docs.select(
        "record_id",
        "publication_date",
        "from_publication_date",
        venue_date,
        "published_date",
    )


def publication_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's date string, source publication year and resolved year."""
    dated_docs = documents.with_dates(read_table(spark, data_dir, "work_docs"))
    return dated_docs.select("record_id", "published_date", "publication_year", "year")


def works_since(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Summarise the records that pass the start date filter."""
    recent_docs = documents.filter_works_since(
        read_table(spark, data_dir, "work_docs"), settings.start_date
    )
    return documents.summarize_documents(recent_docs, ["record_id", "year"])


def humanize_concept_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a fallback name from each distinct concept ID, for use when the concept's name is missing."""
    concepts = (
        documents.explode_concepts(read_table(spark, data_dir, "work_docs"))
        .select("concept_id")
        .distinct()
    )
    return concepts.withColumn(
        "fallback_name", expressions.humanize_concept_id(F.col("concept_id"))
    )


def works_for_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid roster row to every record that lists its author."""
    docs, roster_df = read_tables(spark, data_dir, "work_docs", "roster")
    roster_works = harvest.join_roster_works(
        docs, roster.filter_valid_roster_rows(roster_df)
    )
    return roster_works.select(
        "line_no", "author_id", "record_id", F.col("id").alias("work_id")
    )


def own_authorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and affiliation from the authorship selected for each roster author and record."""
    return _roster_authorships(spark, data_dir).select(
        "record_id",
        "author_id",
        "authorship.author.display_name",
        "authorship.raw_affiliation_string",
    )


def best_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate institution selected for each roster authorship."""
    authorships = units.with_affiliation(_roster_authorships(spark, data_dir))
    candidate_cols = F.col("candidate.id").alias("candidate_id"), F.col(
        "candidate.name"
    ).alias("candidate_name")
    return authorships.select("record_id", "author_id", *candidate_cols)


def affiliation_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text that alias rules are matched against for each roster authorship."""
    return units.with_affiliation(_roster_authorships(spark, data_dir)).select(
        "record_id", "author_id", "search_text"
    )


def match_alias_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching alias rule for each roster authorship, even if an override takes precedence."""
    alias_rules = rules.compile_alias_rules(read_table(spark, data_dir, "unit_aliases"))
    rule_matches = units.match_alias_rules(
        _roster_authorships(spark, data_dir), alias_rules
    )
    return rule_matches.select("record_id", "author_id", "rule.*")


def union_harvests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored facts with the updates from later harvests, without merging or deduplicating."""
    return union_all(read_tables(spark, data_dir, "work_facts", "fact_updates"))


def write_fact_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored facts and their baseline as a harvest does, then read both back and return row counts."""
    output_dir = output_dir or scratch_dir(spark, "harvest")
    jobs.write_fact_tables(
        read_table(spark, data_dir, "work_facts").select(*FACT_COLUMNS), output_dir
    )
    return row_counts(
        {
            "works": read_facts(spark, output_dir),
            "globals": read_baseline(spark, output_dir),
        }
    )


def _roster_authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, roster_df = read_tables(spark, data_dir, "work_docs", "roster")
    return harvest.join_roster_works(docs, roster.distinct_author_ids(roster_df))
