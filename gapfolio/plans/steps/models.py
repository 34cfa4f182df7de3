"""Intermediate model steps: the totals, shares and time series endpoints used in location quotients and gap scores.

A cell is one (unit, concept, year) row of the panel.
"""

from pyspark.sql import DataFrame, SparkSession

from gapfolio.functions import measures
from gapfolio.jobs import reports
from gapfolio.operators import dashboard, metrics, panel, taxonomy
from gapfolio.operators.panel import CELL_KEYS, PAIR_KEYS
from gapfolio.plans import portfolio
from gapfolio.plans.edition import EDITION_SETTINGS, HOME_UNIT
from gapfolio.settings import Settings
from gapfolio.sources.tables import read_table


def filter_concept_levels(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Filter fact rows to the concept levels configured as topics."""
    return panel.filter_concept_levels(
        read_table(spark, data_dir, "work_facts"), settings.levels
    )


def recent_works(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Count works published since the start of the previous year, per unit and concept."""
    return panel.count_recent_works(
        read_table(spark, data_dir, "work_facts"), PAIR_KEYS, settings
    )


def unit_totals(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute each unit's yearly total, the denominator of its concept shares."""
    return panel.unit_totals(_cells(spark, data_dir, settings))


def join_unit_totals(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Join each cell to its unit's yearly total."""
    return panel.join_unit_totals(_cells(spark, data_dir, settings))


def unit_share(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute each cell's share of its unit's yearly total."""
    return panel.with_unit_share(_cells(spark, data_dir, settings)).select(
        *CELL_KEYS, "works", "works_all", "share_unit"
    )


def join_globals(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Join each cell to the baseline work count for its concept and year."""
    return panel.join_globals(
        _cells(spark, data_dir, settings),
        read_table(spark, data_dir, "concept_baseline"),
    )


def global_share(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute the baseline share for each concept and year with at least one active unit."""
    baseline = read_table(spark, data_dir, "concept_baseline")
    return panel.baseline_shares(_cells(spark, data_dir, settings), baseline, settings)


def location_quotient(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return the location quotient, unit share and baseline share for every cell, not just the latest."""
    yearly_lq = metrics.with_lq(portfolio.unit_concept_panel(spark, data_dir, settings))
    return yearly_lq.select(*CELL_KEYS, "share_unit", "share_global", "lq")


def rolling_author_hits(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return each cell's author count and the rolling sum of those counts used as the headcount."""
    return panel.with_rolling_author_hits(
        _cells(spark, data_dir, settings), settings
    ).drop("works")


def latest_per_key(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return the latest cell for each unit and concept."""
    return metrics.latest_per_key(_cells(spark, data_dir, settings), PAIR_KEYS)


def nth_latest_per_key(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return the cell at the start of the growth lookback window for each unit and concept."""
    return metrics.nth_latest_per_key(
        _cells(spark, data_dir, settings), PAIR_KEYS, settings.lookback
    )


def pair_latest_prior(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return the year and work count at both endpoints of the growth lookback window, per unit and concept."""
    yearly_works = _cells(spark, data_dir, settings).drop("authors_touching")
    return metrics.pair_latest_prior(
        yearly_works, PAIR_KEYS, "works", settings.lookback
    )


def compound_growth(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute the compound growth of each unit's total output, as a reference for its per-concept growth."""
    totals = unit_totals(spark, data_dir, settings)
    endpoints = metrics.pair_latest_prior(
        totals, ["unit_id"], "works_all", settings.lookback
    )
    return endpoints.withColumn(
        "growth_rate",
        measures.compound_growth("works_latest", "works_prior", settings.lookback),
    )


def concepts_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the concept dimension table, with one harvested label per concept."""
    return taxonomy.concepts_dim(read_table(spark, data_dir, "work_facts"))


def label_concepts(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Join each cell to its concept's display label."""
    return taxonomy.label_concepts(
        _cells(spark, data_dir, settings), portfolio.concept_labels(spark, data_dir)
    )


def label_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Build a label lookup table for the concepts that appear in the reports."""
    return dashboard.build_label_lookup(label_concepts(spark, data_dir, settings))


def join_momentum(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Join each unit's growth in a concept to that concept's baseline growth."""
    baseline = read_table(spark, data_dir, "concept_baseline")
    return metrics.join_momentum(
        portfolio.lq_growth(spark, data_dir, settings), baseline, settings
    )


def gap_score(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return each gap score with its inputs: the location quotient and baseline growth."""
    score_inputs = join_momentum(spark, data_dir, settings).select(
        *PAIR_KEYS, "lq", "global_growth"
    )
    return score_inputs.withColumn(
        "gap_score", measures.gap_score("global_growth", "lq")
    )


def matrix_points(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return the labelled points for each unit's specialisation vs. headcount chart."""
    matrix = portfolio.critical_mass_matrix(spark, data_dir, settings)
    return dashboard.matrix_points(matrix, portfolio.concept_labels(spark, data_dir))


def gaps_with_headcount(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return the full gap report with the headcount for each unit and concept."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("work_facts", "concept_baseline", "taxonomy_nodes")
    ]
    reports_by_name = reports.build_reports(*tables, settings)
    return dashboard.gaps_with_headcount(
        reports_by_name[reports.GAPS], reports_by_name[reports.MATRIX]
    )


def unit_slice(
    spark: SparkSession,
    data_dir: str,
    unit_id: str = HOME_UNIT,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Filter the labelled ``unit_concept_latest`` report to one unit."""
    return dashboard.filter_by_unit(
        portfolio.unit_concept_latest(spark, data_dir, settings), unit_id
    )


def _cells(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return panel.aggregate_unit_cells(
        read_table(spark, data_dir, "work_facts"), settings
    )
