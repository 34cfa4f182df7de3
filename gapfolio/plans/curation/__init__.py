"""Data quality checks and queries for maintaining the roster, rules and taxonomy."""

from pyspark.sql import DataFrame, SparkSession

from gapfolio.jobs import review
from gapfolio.operators import (
    affiliations,
    identity,
    peers,
    quality,
    reconciliation,
    taxonomy,
)
from gapfolio.plans.edition import EDITION_SETTINGS
from gapfolio.settings import Settings
from gapfolio.sources.storage import scratch_dir
from gapfolio.sources.tables import read_curation, read_table, read_tables


def work_docs_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all validation errors in the work documents and write the flagged records to a review directory."""
    docs = read_table(spark, data_dir, "work_docs")
    return review.validate_documents(docs, output_dir or scratch_dir(spark, "review"))


def fact_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Count the fact rows per year that are duplicated, incomplete or excluded from the reports."""
    return quality.build_fact_quality_report(
        *read_tables(spark, data_dir, "work_facts", "concept_baseline"), settings
    )


def alias_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each alias rule matches and is selected across all authorships, to find unused and shadowed rules."""
    return quality.alias_rule_coverage(
        *read_tables(spark, data_dir, "work_docs", "unit_aliases")
    )


def unit_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map resolved units to the institutions that the reports group by."""
    return quality.build_unit_crosswalk(read_table(spark, data_dir, "work_facts"))


def unresolved_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affiliation strings that did not resolve to a unit, with the institution each maps to in other records."""
    return affiliations.find_unresolved_affiliations(
        read_table(spark, data_dir, "work_facts")
    )


def affiliation_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster affiliation spelling variants within each institution so that one rule can cover each cluster."""
    return affiliations.cluster_affiliation_variants(
        read_table(spark, data_dir, "work_facts")
    )


def affiliation_review_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a reproducible sample of 20 authorships per resolved unit and write it to CSV for manual review."""
    facts = read_table(spark, data_dir, "work_facts")
    return review.draw_affiliation_sample(
        facts, output_dir or scratch_dir(spark, "review")
    )


def roster_id_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate catalogue author IDs for roster rows with a missing ID, matching on name."""
    return identity.find_roster_id_candidates(
        *read_tables(spark, data_dir, "roster", "work_docs")
    )


def author_profile_audit(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Flag author IDs that appear to merge several people or split one person, since both distort headcounts."""
    return identity.audit_author_profiles(
        *read_tables(spark, data_dir, "work_docs", "roster"), settings
    )


def peer_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each free-text peer name to an institution in the fact table."""
    return peers.match_peer_names(
        *read_tables(spark, data_dir, "peer_units", "work_facts")
    )


def taxonomy_keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each work with the taxonomy nodes whose keywords match its title."""
    return taxonomy.keyword_tags(
        *read_tables(spark, data_dir, "work_docs", "taxonomy_nodes")
    )


def concept_taxonomy_links(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Link each harvested concept to the curated topic with the most similar set of works."""
    return taxonomy.concept_links(
        *read_tables(spark, data_dir, "work_docs", "taxonomy_nodes"), settings
    )


def roster_omissions(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Find authors who publish from a harvested unit but are not on the roster, and the works missed as a result."""
    docs = read_table(spark, data_dir, "work_docs")
    curation = read_curation(spark, data_dir)
    return reconciliation.find_roster_omissions(docs, curation, settings.start_date)
