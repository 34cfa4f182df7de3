"""Flatten the curated taxonomy into a CSV seed for the models to load."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gapfolio.operators.taxonomy import (
    find_invalid_ids,
    flatten_taxonomy,
    stage_taxonomy,
)
from gapfolio.sources import files, schemas

log = logging.getLogger(__name__)

SEED = "taxonomy_seed"
INVALID_IDS = "taxonomy_faulty_ids"


def build_seed(nodes: DataFrame, output_dir: str) -> dict[str, int]:
    """Overwrite the seed and its report of null and duplicate IDs, and return both row counts.

    Invalid nodes stay in the seed because they do not break labelling and only a curator can correct them.
    """
    seed = flatten_taxonomy(nodes)
    counts = files.write_datasets(
        {SEED: seed, INVALID_IDS: find_invalid_ids(stage_taxonomy(seed))},
        output_dir,
        "csv",
    )
    if counts[INVALID_IDS]:
        log.warning(
            "%d taxonomy IDs are null or repeated; see %s/%s",
            counts[INVALID_IDS],
            output_dir,
            INVALID_IDS,
        )
    return counts


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read a taxonomy seed with its schema and apply the staging transformations."""
    return stage_taxonomy(files.scan_csv_typed(spark, path, schemas.TAXONOMY_SEED))
