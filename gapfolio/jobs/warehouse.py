"""Build the twelve staging, intermediate and report models, and persist them for querying by name."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.jobs.fact_store import read_baseline_table, read_fact_table
from gapfolio.jobs.seed import read_seed
from gapfolio.operators import metrics, panel
from gapfolio.operators.relational import union_all
from gapfolio.operators.roster import stage_authors
from gapfolio.operators.taxonomy import concept_labels
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources import curated, files
from gapfolio.sources.storage import materialize

MODELS = (
    "works",
    "globals",
    "authors",
    "taxonomy",
    "concept_labels",
    "concept_period_facts",
    "unit_concept_panel",
    "lq_growth",
    "critical_mass",
    "critical_mass_matrix",
    "unit_concept_latest",
    "gaps_portfolio",
)


@dataclass(frozen=True)
class WarehouseInputs:
    """Paths of the four inputs. ``file_format`` applies to the facts and baseline; the other two are CSV."""

    facts: str
    baseline: str
    roster: str
    taxonomy_seed: str
    file_format: str = "csv"
    renames: Mapping[str, str] | None = None


def build_warehouse(
    spark: SparkSession,
    inputs: WarehouseInputs,
    warehouse_dir: str,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Overwrite all models under ``warehouse_dir``, register them as temp views and return them by name.

    Each layer reads the persisted upstream layers, so the input files are parsed only once. If a fact file
    is missing a required column, the build fails before anything is written.
    """
    facts = read_fact_table(
        spark, inputs.facts, inputs.file_format, inputs.renames, settings
    )
    baseline = read_baseline_table(
        spark, inputs.baseline, inputs.file_format, inputs.renames
    )
    roster = curated.load_roster(spark, inputs.roster, inputs.renames)
    seed = read_seed(spark, inputs.taxonomy_seed)
    models = {}

    def write_model(name: str, df: DataFrame) -> DataFrame:
        return files.store(
            df,
            f"{warehouse_dir}/{name}",
            partition_by=["year"] if name == "works" else [],
        )

    def build_layer(**layer: DataFrame) -> None:
        models.update(files.write_concurrently(layer, write_model))

    build_layer(
        works=facts, globals=baseline, authors=stage_authors(roster), taxonomy=seed
    )
    build_layer(
        concept_labels=concept_labels(models["works"], models["taxonomy"]),
        concept_period_facts=panel.concept_period_facts(models["works"], settings),
    )
    cells = panel.filter_reportable_cells(models["concept_period_facts"])
    build_layer(
        unit_concept_panel=panel.build_panel_from_cells(
            cells, models["globals"], settings
        )
    )
    scores = materialize(
        metrics.build_scorecard(models["unit_concept_panel"], settings)
    )
    latest = metrics.unit_concept_latest(scores, models["concept_labels"])
    build_layer(
        lq_growth=metrics.lq_growth(scores),
        critical_mass=scores.select(*metrics.CRITICAL_MASS_COLUMNS),
        critical_mass_matrix=metrics.critical_mass_matrix(scores),
        unit_concept_latest=latest,
        gaps_portfolio=metrics.gaps_portfolio(latest, models["globals"], settings),
    )
    return _register_views(models)


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """Register previously built models as temp views in this session, and return them by name."""
    return _register_views(
        {name: spark.read.parquet(f"{warehouse_dir}/{name}") for name in MODELS}
    )


def _register_views(models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return models


def row_counts(models: Mapping[str, DataFrame]) -> DataFrame:
    """Read each model and return one row per ``model`` with its ``row_count``."""
    return union_all(
        df.select(F.lit(name).alias("model"), F.count("*").alias("row_count"))
        for name, df in models.items()
    )
