"""Export the four dashboard reports as CSV and read them back."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.errors import InputError
from gapfolio.operators import dashboard, metrics
from gapfolio.operators.panel import PAIR_KEYS, build_panel
from gapfolio.operators.relational import zero_if_null, union_all
from gapfolio.operators.taxonomy import concept_labels, label_concepts
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources import files
from gapfolio.sources.storage import materialize

EXPORTS = "exports"
LATEST = "unit_concept_latest"
MATRIX = "critical_mass_matrix"
TREEMAP = "portfolio_treemap"
GAPS = "gaps_opportunities"

# Maps each report to the column summed for its control total.
CONTROL_COLUMNS = {
    LATEST: "works_latest",
    MATRIX: "headcount",
    TREEMAP: "size",
    GAPS: "works_latest",
}
REPORTS = tuple(CONTROL_COLUMNS)

GAPS_SCHEMA = """
    unit_id STRING, concept_id STRING, concept_label STRING, lq DOUBLE, works_latest BIGINT,
    global_growth DOUBLE, gap_score DOUBLE
"""


def build_reports(
    facts: DataFrame,
    baseline: DataFrame,
    taxonomy: DataFrame,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Build the four reports, keyed by name. They share a materialized scorecard, so the models run only once."""
    scores = metrics.build_scorecard(build_panel(facts, baseline, settings), settings)
    labelled_scores = materialize(
        label_concepts(scores, concept_labels(facts, taxonomy))
    )
    return {
        LATEST: labelled_scores.select(*metrics.LATEST_COLUMNS),
        MATRIX: metrics.critical_mass_matrix(labelled_scores),
        TREEMAP: dashboard.portfolio_treemap(labelled_scores),
        GAPS: metrics.gaps_portfolio(labelled_scores, baseline, settings),
    }


def export_reports(reports: Mapping[str, DataFrame], export_dir: str) -> dict[str, int]:
    """Overwrite each report as CSV, with headers and empty fields for nulls, and return the row counts.

    A sorted report keeps its order when its part files are read in filename order.
    """
    return files.write_datasets(reports, export_dir, "csv")


def run_export(
    facts: DataFrame,
    baseline: DataFrame,
    taxonomy: DataFrame,
    export_dir: str,
    settings: Settings = DEFAULTS,
) -> dict[str, int]:
    """Build and export the four reports, and return their row counts."""
    return export_reports(
        build_reports(facts, baseline, taxonomy, settings), export_dir
    )


def read_reports(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Read the exported reports with all columns as strings; raise ``InputError`` if any is missing or incomplete."""
    if missing := [
        name
        for name in REPORTS
        if not files.is_write_complete(spark, f"{export_dir}/{name}")
    ]:
        raise InputError(
            f"Missing or unfinished under {export_dir}: {', '.join(missing)}. Run the export job first."
        )
    return {
        name: files.scan_csv_text(spark, f"{export_dir}/{name}") for name in REPORTS
    }


def read_gaps(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported gap report with ``GAPS_SCHEMA``, treating empty fields as null."""
    return files.scan_csv_typed(spark, f"{export_dir}/{GAPS}", GAPS_SCHEMA)


def read_gap_overview(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the gap report and left-join ``latest_period`` and ``headcount`` from the latest and matrix reports."""
    gaps = read_gaps(spark, export_dir)
    for name, column_ddl in (
        (LATEST, "latest_period INT"),
        (MATRIX, "headcount BIGINT"),
    ):
        report = files.scan_csv_typed(
            spark,
            f"{export_dir}/{name}",
            f"unit_id STRING, concept_id STRING, {column_ddl}",
        )
        gaps = gaps.join(report, list(PAIR_KEYS), "left")
    return gaps.select(
        *PAIR_KEYS,
        "concept_label",
        "latest_period",
        "lq",
        "works_latest",
        "headcount",
        "global_growth",
        "gap_score",
    )


def audit_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read back each exported report and compute its row count, distinct units, null LQ count and control total."""

    def select_audit_columns(name: str, report: DataFrame) -> DataFrame:
        is_lq_null = F.col("lq").isNull() if "lq" in report.columns else F.lit(False)
        amount = F.col(CONTROL_COLUMNS[name]).cast("long")
        return report.select(
            F.lit(name).alias("report"),
            "unit_id",
            is_lq_null.alias("lacks_lq"),
            amount.alias("amount"),
        )

    audit_dfs = [
        select_audit_columns(name, report)
        for name, report in read_reports(spark, export_dir).items()
    ]
    # Include every report name so that an empty report still gets a row of zeros.
    report_names = spark.range(1).select(
        F.explode(F.lit(list(REPORTS))).alias("report")
    )
    return (
        union_all([*audit_dfs, report_names])
        .groupBy("report")
        .agg(
            F.count("lacks_lq").alias("row_count"),
            F.count_distinct("unit_id").alias("units"),
            F.count_if("lacks_lq").alias("null_lq"),
            zero_if_null(F.sum("amount")).alias("total"),
        )
    )


def read_dashboard(spark: SparkSession, export_dir: str, unit_id: str) -> DataFrame:
    """Return a unit's matrix points, treemap tiles and top gaps, using only the exported files."""
    reports = read_reports(spark, export_dir)
    return dashboard.build_unit_dashboard(
        reports[LATEST], reports[MATRIX], reports[TREEMAP], reports[GAPS], unit_id
    )
