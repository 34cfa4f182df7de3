"""Analysis queries beyond the standard reports: trends, researchers, peer benchmarks and output breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from gapfolio.operators import output, panel, peers, people, taxonomy, trends
from gapfolio.plans.edition import EDITION_SETTINGS, RECENT_YEARS, TREND_YEARS
from gapfolio.settings import Settings, Years
from gapfolio.sources.tables import read_table, read_tables


def calendar_growth(
    spark: SparkSession,
    data_dir: str,
    years: Years = TREND_YEARS,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Compute calendar-year growth and a fitted trend per unit and concept, treating missing years as zero."""
    return trends.calendar_growth(
        read_table(spark, data_dir, "work_facts"), years, settings
    )


def untouched_rising_concepts(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """For each unit, return the 50 fastest-growing concepts among those it has never published in."""
    facts, baseline = read_tables(spark, data_dir, "work_facts", "concept_baseline")
    return trends.untouched_rising_concepts(facts, baseline, settings=settings)


def gap_history(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return the gap score as of each past year, along with the subsequent publication output."""
    facts, baseline = read_tables(spark, data_dir, "work_facts", "concept_baseline")
    return trends.gap_history(
        panel.build_panel(facts, baseline, settings), baseline, settings
    )


def settings_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Measure the sensitivity of each unit's staffed and growing concepts to the threshold and lookback settings."""
    cells = panel.aggregate_unit_cells(
        read_table(spark, data_dir, "work_facts"), settings
    )
    return trends.settings_sensitivity(cells, settings=settings)


def unit_diversity(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Measure each unit's yearly portfolio concentration and how quickly its concept mix changes."""
    return trends.unit_diversity(read_table(spark, data_dir, "work_facts"), settings)


def concept_bursts(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Detect years in which a concept's share of all works spikes, including for concepts with a short history."""
    return trends.concept_bursts(read_table(spark, data_dir, "work_facts"), settings)


def distinct_headcount(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute critical mass from distinct authors across calendar years instead of summed yearly author counts."""
    return people.distinct_headcount(
        read_table(spark, data_dir, "work_facts"), settings
    )


def key_person_risk(
    spark: SparkSession,
    data_dir: str,
    years: Years = RECENT_YEARS,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Identify staffed concepts that depend on a single researcher or on retired and visiting staff."""
    return people.key_person_risk(
        *read_tables(spark, data_dir, "work_facts", "roster"), years, settings
    )


def concept_experts(
    spark: SparkSession,
    data_dir: str,
    years: Years = RECENT_YEARS,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Return the top 10 authors per concept by recent publication output."""
    return people.concept_experts(
        read_table(spark, data_dir, "work_facts"), years, settings=settings
    )


def author_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when authors changed institution, to help explain sudden portfolio shifts."""
    return people.author_moves(read_table(spark, data_dir, "work_facts"))


def author_citation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each roster author's work count, citation count, h-index and i10-index from the work documents."""
    return people.citation_metrics(*read_tables(spark, data_dir, "work_docs", "roster"))


def fractional_lq(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute fractional location quotients, weighting works equally regardless of author and concept counts."""
    return output.fractional_lq(read_table(spark, data_dir, "work_facts"), settings)


def research_group_portfolio(
    spark: SparkSession,
    data_dir: str,
    years: Years = RECENT_YEARS,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Compute specialisation and critical mass for each research group in the roster."""
    return output.research_group_portfolio(
        *read_tables(spark, data_dir, "work_facts", "roster"), years, settings
    )


def output_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct works, authors and concepts at each rollup level, from unit and year to grand total."""
    return output.build_output_rollup(read_table(spark, data_dir, "work_facts"))


def concept_leaders(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return the top 10 units per concept and year, with their shares and previous ranks."""
    return output.rank_concept_leaders(
        read_table(spark, data_dir, "work_facts"), settings=settings
    )


def unit_citation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute field-normalised citation impact per institution and year, which work counts do not capture."""
    return output.citation_impact(read_table(spark, data_dir, "work_docs"))


def taxonomy_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Roll up each unit's yearly output to every taxonomy node, counting each work once per node."""
    return taxonomy.taxonomy_rollup(
        *read_tables(spark, data_dir, "work_facts", "taxonomy_nodes"), settings
    )


def peer_benchmark(
    spark: SparkSession,
    data_dir: str,
    years: Years = RECENT_YEARS,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Benchmark each unit's recent portfolio against the listed peer organisations."""
    return peers.benchmark_against_peers(
        *read_tables(spark, data_dir, "work_facts", "peer_units"), years, settings
    )


def growth_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Decompose each unit's yearly change in output into overall growth, concept mix and unit-specific effects."""
    return trends.growth_attribution(
        *read_tables(spark, data_dir, "work_facts", "concept_baseline"), settings
    )
