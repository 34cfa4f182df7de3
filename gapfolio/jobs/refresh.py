"""Resumable end-to-end pipeline, from raw work documents to exported reports.

A completed stage writes a marker file to each of its output directories, identifying the input files and
settings it used. A restart skips stages whose markers still match and reruns the others from scratch.
Directories are fully overwritten, so partial output is never treated as complete.
"""

import hashlib
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gapfolio.jobs import harvest, reports, seed
from gapfolio.jobs.fact_store import (
    BASELINE,
    FACTS,
    fact_store,
    read_baseline,
    read_facts,
)
from gapfolio.operators.roster import validate_roster
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources import curated, storage

log = logging.getLogger(__name__)


def refresh_portfolio(
    spark: SparkSession,
    documents_dir: str,
    curation_files: harvest.CurationFiles,
    taxonomy_path: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> dict[str, int]:
    """Run the harvest, taxonomy seed and report export stages, and return the row count of each output.

    The reports use a baseline computed from the harvested facts. Changing only the lookback
    or the threshold reuses the existing harvest.
    """
    validate_roster(
        curated.load_roster(spark, curation_files.roster, curation_files.renames)
    )
    nodes = curated.load_taxonomy(spark, taxonomy_path)
    export_dir = f"{output_dir}/{reports.EXPORTS}"

    def run_harvest() -> dict[str, int]:
        return harvest.run_harvest(
            spark, documents_dir, curation_files, output_dir, settings.start_date
        )

    def get_harvest_dirs() -> dict[str, str]:
        return {
            FACTS: fact_store(spark, output_dir).latest_folder(),
            BASELINE: f"{output_dir}/{BASELINE}",
        }

    def run_export() -> dict[str, int]:
        facts = read_facts(spark, output_dir)
        baseline = read_baseline(spark, output_dir)
        taxonomy = seed.read_seed(spark, f"{output_dir}/{seed.SEED}")
        return reports.run_export(facts, baseline, taxonomy, export_dir, settings)

    curation_paths = (
        curation_files.roster,
        curation_files.aliases,
        curation_files.overrides,
    )
    harvest_key = _digest(
        _fingerprint_files(spark, documents_dir, *curation_paths),
        curation_files,
        settings.start_date,
    )
    seed_key = _digest(_fingerprint_files(spark, taxonomy_path))
    export_key = _digest(harvest_key, seed_key, settings)
    seed_dirs = {seed.SEED: f"{output_dir}/{seed.SEED}"}
    report_dirs = {name: f"{export_dir}/{name}" for name in reports.REPORTS}
    return {
        **_run_stage_if_needed(spark, get_harvest_dirs, harvest_key, run_harvest),
        **_run_stage_if_needed(
            spark,
            lambda: seed_dirs,
            seed_key,
            lambda: seed.build_seed(nodes, output_dir),
        ),
        **_run_stage_if_needed(spark, lambda: report_dirs, export_key, run_export),
    }


def _fingerprint_files(spark: SparkSession, *paths: str | None) -> int | None:
    """Hash the path, size and modification time of all files under ``paths`` without opening them."""
    existing_paths = [path for path in paths if path and storage.exists(spark, path)]
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:20]


def _run_stage_if_needed(
    spark: SparkSession,
    get_dirs: Callable[[], Mapping[str, str]],
    cache_key: str,
    run: Callable[[], dict[str, int]],
) -> dict[str, int]:
    """Run a stage unless all its current output directories have a marker for ``cache_key``; return the row counts."""
    marker_prefix = f"_RECEIPT-{cache_key}-"
    markers = {
        name: storage.glob(spark, f"{directory}/{marker_prefix}*")
        for name, directory in get_dirs().items()
    }
    if all(markers.values()):
        log.info("Keeping %s from an earlier run", ", ".join(markers))
        return {
            name: int(paths[0].rpartition("-")[2]) for name, paths in markers.items()
        }
    counts = run()
    for name, directory in get_dirs().items():
        storage.touch(spark, f"{directory}/{marker_prefix}{counts[name]}")
    return {name: counts[name] for name in markers}
