"""Network queries: co-authorship, unit collaboration, concept co-occurrence and profile similarity."""

from pyspark.sql import DataFrame, SparkSession

from gapfolio.operators import communities, cooccurrence, metrics, network, similarity
from gapfolio.plans.edition import EDITION_SETTINGS, HOME_UNIT, RECENT_YEARS
from gapfolio.settings import Settings, Years
from gapfolio.sources.tables import read_table, read_tables


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's connected component in the co-authorship graph and their co-author count."""
    graph = network.build_network(read_table(spark, data_dir, "work_facts"))
    return network.author_components(graph).join(
        network.count_coauthors(graph), "author_id"
    )


def coauthor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's weighted PageRank in the co-authorship graph."""
    return network.influence(
        network.build_network(read_table(spark, data_dir, "work_facts"))
    )


def collaboration_distance(
    spark: SparkSession,
    data_dir: str,
    unit_id: str = HOME_UNIT,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Return each author's distance from a unit in co-authorship hops, and a unit member who could introduce them."""
    return network.collaboration_distance(
        read_table(spark, data_dir, "work_facts"), unit_id, settings
    )


def connected_critical_mass(
    spark: SparkSession,
    data_dir: str,
    years: Years = RECENT_YEARS,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Check whether a unit's authors in each concept are connected by co-authorship or work independently."""
    return network.connected_critical_mass(
        read_table(spark, data_dir, "work_facts"), years, settings
    )


def coauthor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the co-authorship graph for comparison with the official units."""
    return communities.detect_coauthor_communities(
        read_table(spark, data_dir, "work_facts")
    )


def community_unit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between co-author communities and institutions to show where they differ."""
    facts = read_table(spark, data_dir, "work_facts")
    return communities.community_unit_overlap(
        communities.detect_coauthor_communities(facts), facts
    )


def unit_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-authored works between institutions, including those of external co-authors."""
    return cooccurrence.unit_collaboration(read_table(spark, data_dir, "work_docs"))


def gap_partners(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """For each positive gap, find up to three collaborating units that have critical mass in the concept."""
    facts, baseline = read_tables(spark, data_dir, "work_facts", "concept_baseline")
    return cooccurrence.find_gap_partners(
        facts, metrics.build_gap_scorecard(facts, baseline, settings), settings=settings
    )


def concept_cooccurrence(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Find concepts that co-occur on works and measure how much more often they do so than expected by chance."""
    return cooccurrence.concept_cooccurrence(
        read_table(spark, data_dir, "work_facts"), settings
    )


def frequent_concept_sets(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Mine frequent itemsets of concepts across works, as candidates for curated topics."""
    return cooccurrence.mine_frequent_concept_sets(
        read_table(spark, data_dir, "work_facts"), settings=settings
    )


def similar_units(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Find each unit's 10 nearest neighbours by portfolio similarity."""
    return similarity.similar_units(
        read_table(spark, data_dir, "work_facts"), settings=settings
    )


def similar_authors(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Find each author's five approximate nearest neighbours, as potential collaborators."""
    return similarity.similar_authors(
        read_table(spark, data_dir, "work_facts"), settings=settings
    )
