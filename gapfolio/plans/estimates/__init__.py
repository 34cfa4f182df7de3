"""Queries that return estimates from data sketches, machine learning models and resampling."""

from pyspark.sql import DataFrame, SparkSession

from gapfolio.learning import archetypes, forecast, placement, recommend, themes
from gapfolio.operators import metrics, panel, resampling, sketches
from gapfolio.plans.edition import (
    EDITION_SETTINGS,
    HELD_OUT_FROM,
    RECENT_YEARS,
    REPORT_YEAR,
)
from gapfolio.settings import Settings, Years
from gapfolio.sources import files
from gapfolio.sources.storage import scratch_dir
from gapfolio.sources.tables import read_table, read_tables


def approx_concept_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of works and authors per concept and year."""
    return sketches.concept_reach(read_table(spark, data_dir, "work_facts"))


def approx_rolling_headcount(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Write an author sketch per unit, concept and year, then estimate rolling headcounts from the sketches alone."""
    author_sketches = sketches.author_sketches(
        read_table(spark, data_dir, "work_facts"), settings
    )
    stored_sketches = files.store(
        author_sketches,
        f"{output_dir or scratch_dir(spark, 'sketches')}/author_sketches",
    )
    return sketches.rolling_headcount(stored_sketches, settings)


def approx_lq_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Estimate location quotient percentiles per year, as a reference for interpreting individual values."""
    facts, baseline = read_tables(spark, data_dir, "work_facts", "concept_baseline")
    return sketches.lq_quantiles(panel.build_panel(facts, baseline, settings))


def frequent_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent affiliation strings using bounded memory, as top candidates for alias rules."""
    return sketches.frequent_affiliations(read_table(spark, data_dir, "work_docs"))


def learn_institution_from_affiliation(
    spark: SparkSession,
    data_dir: str,
    held_out_from: int = HELD_OUT_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a classifier and predict each affiliation string's institution, so unresolved authorships can be reported."""
    facts = read_table(spark, data_dir, "work_facts")
    return placement.train_institution_classifier(
        facts, held_out_from, output_dir or scratch_dir(spark, "institutions")
    )


def learn_field_from_title(
    spark: SparkSession,
    data_dir: str,
    held_out_from: int = HELD_OUT_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a classifier on titles alone and predict the top-level field of recent works and unlabelled works."""
    docs = read_table(spark, data_dir, "work_docs")
    return placement.train_field_classifier(
        docs, held_out_from, output_dir or scratch_dir(spark, "fields")
    )


def forecast_unit_output(
    spark: SparkSession,
    data_dir: str,
    held_out_from: int = REPORT_YEAR,
    output_dir: str | None = None,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Return forecast and actual work counts per unit and concept for the first held-out year."""
    facts = read_table(spark, data_dir, "work_facts")
    return forecast.forecast_output(
        facts, held_out_from, output_dir or scratch_dir(spark, "forecast"), settings
    )


def unit_archetypes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Cluster units into eight portfolio archetypes to form fair comparison groups."""
    facts = read_table(spark, data_dir, "work_facts")
    return archetypes.cluster_unit_archetypes(
        facts, output_dir or scratch_dir(spark, "archetypes"), settings=settings
    )


def recommend_concepts(
    spark: SparkSession,
    data_dir: str,
    held_out_from: int = HELD_OUT_FROM,
    output_dir: str | None = None,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Recommend 10 new concepts per researcher and flag those they published in during the held-out period."""
    output_dir = output_dir or scratch_dir(spark, "suggestions")
    facts = read_table(spark, data_dir, "work_facts")
    return recommend.recommend_concepts(
        facts, held_out_from, output_dir, settings=settings
    )


def gap_staff_candidates(
    spark: SparkSession,
    data_dir: str,
    years: Years = RECENT_YEARS,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """For each positive gap, recommend up to three of the unit's own researchers who could fill it."""
    facts, baseline = read_tables(spark, data_dir, "work_facts", "concept_baseline")
    gaps = metrics.build_gap_scorecard(facts, baseline, settings)
    return recommend.gap_staff_candidates(facts, gaps, years, settings=settings)


def discover_research_themes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract themes from titles and return each institution's mix and how much of each theme is outside the taxonomy."""
    docs, nodes = read_tables(spark, data_dir, "work_docs", "taxonomy_nodes")
    return themes.discover_themes(
        docs, nodes, output_dir or scratch_dir(spark, "themes")
    )


def gap_stability(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Bootstrap the works to estimate the probability and mean score of each gap in a growing concept."""
    return resampling.bootstrap_gap_stability(
        *read_tables(spark, data_dir, "work_facts", "concept_baseline"), settings
    )
