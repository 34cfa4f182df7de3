"""Queries for the portfolio models and dashboard reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.jobs import reports, seed
from gapfolio.operators import dashboard, harvest, metrics, panel, taxonomy
from gapfolio.operators.panel import PAIR_KEYS
from gapfolio.plans.edition import EDITION_SETTINGS, HOME_UNIT
from gapfolio.settings import Settings
from gapfolio.sources.storage import scratch_dir
from gapfolio.sources.tables import read_table, read_tables


def global_concept_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct works per concept and year over the whole fact table."""
    return harvest.global_concept_counts(read_table(spark, data_dir, "work_facts"))


def concept_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one display label per concept, with the label's source."""
    return taxonomy.concept_labels(
        *read_tables(spark, data_dir, "work_facts", "taxonomy_nodes")
    )


def taxonomy_seed_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the taxonomy as a flat CSV seed and read it back as a staging table."""
    output_dir = output_dir or scratch_dir(spark, "seed")
    seed.build_seed(read_table(spark, data_dir, "taxonomy_nodes"), output_dir)
    return seed.read_seed(spark, f"{output_dir}/{seed.SEED}")


def concept_period_facts(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Count distinct works, recent works and authors per unit, concept and year."""
    return panel.concept_period_facts(
        read_table(spark, data_dir, "work_facts"), settings
    )


def unit_concept_panel(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute the unit share, baseline share and rolling headcount per unit, concept and year."""
    return panel.build_panel(
        *read_tables(spark, data_dir, "work_facts", "concept_baseline"), settings
    )


def unit_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return the latest specialisation, output, growth and critical mass per unit and concept."""
    return metrics.build_scorecard(
        unit_concept_panel(spark, data_dir, settings), settings
    )


def lq_growth(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return the latest location quotient, latest output and compound growth per unit and concept."""
    return metrics.lq_growth(unit_scorecard(spark, data_dir, settings))


def critical_mass(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Check whether each unit meets the active researcher threshold in each of its concepts."""
    cells = panel.aggregate_unit_cells(
        read_table(spark, data_dir, "work_facts"), settings
    )
    return metrics.critical_mass(
        panel.with_rolling_author_hits(cells, settings), settings
    )


def critical_mass_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return the latest specialisation and rolling headcount per unit and concept."""
    return metrics.critical_mass_matrix(unit_scorecard(spark, data_dir, settings))


def matrix_extents(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Summarise each unit's critical mass matrix in one row: axis extents and concepts per quadrant."""
    return dashboard.matrix_extents(
        critical_mass_matrix(spark, data_dir, settings), settings
    )


def concept_momentum(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute each concept's compound growth in the baseline."""
    return metrics.concept_momentum(
        read_table(spark, data_dir, "concept_baseline"), settings
    )


def unit_concept_latest(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Build the labelled report of each unit's latest specialisation, output and critical mass."""
    return metrics.unit_concept_latest(
        unit_scorecard(spark, data_dir, settings), concept_labels(spark, data_dir)
    )


def gaps_portfolio(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Build the main report: growing concepts in which each unit is under-represented, by descending gap score."""
    baseline = read_table(spark, data_dir, "concept_baseline")
    return metrics.gaps_portfolio(
        unit_concept_latest(spark, data_dir, settings), baseline, settings
    )


def gaps_by_resolved_unit(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute gap scores for units resolved by aliases and overrides, counting each concept once in the baseline."""
    settings = replace(settings, unit_column="unit_id_auto", denominator="concepts")
    gaps = metrics.build_gap_scorecard(
        *read_tables(spark, data_dir, "work_facts", "concept_baseline"), settings
    )
    return gaps.select(
        *PAIR_KEYS, "latest_period", "works_latest", "lq", "global_growth", "gap_score"
    )


def top_gaps_per_unit(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return each unit's top 50 gaps by score, with labels and headcounts."""
    gaps = metrics.build_gap_scorecard(
        *read_tables(spark, data_dir, "work_facts", "concept_baseline"), settings
    )
    return taxonomy.label_concepts(
        dashboard.top_gaps_per_unit(gaps), concept_labels(spark, data_dir)
    ).select(
        *PAIR_KEYS,
        "gap_rank",
        "concept_label",
        "lq",
        F.col("active_hits").alias("headcount"),
        "global_growth",
        "gap_score",
    )


def portfolio_treemap(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return each unit's latest work count per concept label for the treemap."""
    cells = panel.aggregate_unit_cells(
        read_table(spark, data_dir, "work_facts"), settings
    )
    latest_cells = metrics.latest_per_key(cells, PAIR_KEYS).withColumnRenamed(
        "works", "works_latest"
    )
    return dashboard.portfolio_treemap(
        taxonomy.label_concepts(latest_cells, concept_labels(spark, data_dir))
    )


def export_dashboard_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Export the four dashboard reports as CSV and return audit metrics for the files."""
    return reports.audit_export(spark, _export(spark, data_dir, output_dir, settings))


def unit_dashboard(
    spark: SparkSession,
    data_dir: str,
    unit_id: str = HOME_UNIT,
    output_dir: str | None = None,
    settings: Settings = EDITION_SETTINGS,
) -> DataFrame:
    """Export the reports and read back one unit's matrix points, treemap tiles and top gaps."""
    return reports.read_dashboard(
        spark, _export(spark, data_dir, output_dir, settings), unit_id
    )


def _export(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> str:
    export_dir = output_dir or scratch_dir(spark, "exports")
    inputs = read_tables(
        spark, data_dir, "work_facts", "concept_baseline", "taxonomy_nodes"
    )
    reports.run_export(*inputs, export_dir, settings)
    return export_dir
