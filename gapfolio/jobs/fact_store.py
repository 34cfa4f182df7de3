"""The fact store: one table per directory, created by harvests, updated by merges and corrections, and read by reports.

``<store_dir>/facts`` is a ``KeyedTable`` keyed by authorship, and ``<store_dir>/baseline`` holds its work counts per
concept and year. Every change to the facts is atomic. A marker file records which version the baseline was computed
from, and readers recompute a stale baseline, so reports always use a baseline that is consistent with the facts.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.errors import InputError
from gapfolio.operators.harvest import global_concept_counts
from gapfolio.operators.upkeep import AUTHORSHIP_KEY
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources import files, schemas, storage
from gapfolio.sources.keyed_table import KeyedTable, keyed_table_exists

log = logging.getLogger(__name__)

FACTS = "facts"
BASELINE = "baseline"


def fact_store(spark: SparkSession, store_dir: str) -> KeyedTable:
    """The stored fact table under this folder. Any use of it fails if facts in another layout are there."""
    return _open_fact_table(spark, f"{store_dir}/{FACTS}")


def open_existing_store(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Open the fact table, raising if it is uninitialized so that a mistyped path is not read as an empty table."""
    return _require_initialized(fact_store(spark, store_dir))


def to_timed_facts(facts: DataFrame) -> DataFrame:
    """Select the fact store columns. A missing ``harvested_at`` defaults to the Unix epoch, so later rows supersede it."""
    harvested_at = (
        F.col("harvested_at") if "harvested_at" in facts.columns else F.lit(None)
    )
    return facts.select(
        *schemas.FACT_COLUMNS,
        F.coalesce(harvested_at, F.timestamp_seconds(F.lit(0))).alias("harvested_at"),
    )


def replace_facts(facts: DataFrame, store_dir: str) -> int:
    """Overwrite the fact table without deduplicating and return the row count. ``facts`` is read twice."""
    row_count = fact_store(facts.sparkSession, store_dir).replace(to_timed_facts(facts))
    log.info("Wrote %d rows to %s/%s", row_count, store_dir, FACTS)
    return row_count


def store_facts(facts: DataFrame, store_dir: str) -> None:
    """Initialize the fact table from ``facts``. Do nothing if it is already initialized."""
    if not fact_store(facts.sparkSession, store_dir).next_version():
        replace_facts(facts, store_dir)


def write_baseline(spark: SparkSession, store_dir: str) -> int:
    """Recompute the baseline from the current facts, overwrite it and return its row count."""
    table = open_existing_store(spark, store_dir)
    marker_path = _baseline_marker_path(table, store_dir)
    row_count = files.write_dataset(
        global_concept_counts(table.read()), f"{store_dir}/{BASELINE}"
    )
    storage.touch(spark, marker_path)
    return row_count


def read_facts(
    spark: SparkSession, store_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the current facts in ``store_dir``, regardless of which job wrote them."""
    return read_fact_table(spark, f"{store_dir}/{FACTS}", file_format)


def read_baseline(
    spark: SparkSession, store_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the work counts per concept and year for the facts in ``store_dir``."""
    return read_baseline_table(spark, f"{store_dir}/{BASELINE}", file_format)


def read_fact_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    renames: Mapping[str, str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read facts from a ``KeyedTable`` or from plain Parquet or CSV files.

    Each CSV file is parsed using its own header. If one lacks a column the models require, the error names that file.
    """
    if keyed_table_exists(spark, path):
        return (
            _require_initialized(_open_fact_table(spark, path))
            .read()
            .select(*schemas.FACT_COLUMNS)
        )
    required_cols = sorted({*schemas.MODEL_COLUMNS, settings.unit_column})
    if file_format != "csv":
        return files.read_dataset(
            spark, path, schemas.FACTS, file_format, required=required_cols
        )
    return files.scan_csv_typed(
        spark, path, schemas.FACTS, renames, required_cols, exact_headers=True
    )


def read_baseline_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the baseline at ``path``, recomputing it if it belongs to a fact store and is stale."""
    store_dir, _, name = storage.qualified_path(spark, path).rpartition("/")
    if name == BASELINE and keyed_table_exists(spark, f"{store_dir}/{FACTS}"):
        table = open_existing_store(spark, store_dir)
        if not storage.exists(spark, _baseline_marker_path(table, store_dir)):
            log.info("%s is behind its facts, which are counted instead", path)
            return global_concept_counts(table.read())
    return files.read_dataset(spark, path, schemas.BASELINE, file_format, renames)


def _open_fact_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.TIMED_FACTS, AUTHORSHIP_KEY)


def _require_initialized(table: KeyedTable) -> KeyedTable:
    if not table.next_version():
        raise InputError(
            f"No facts have been stored at {table.path}; run a harvest first, or let it finish."
        )
    return table


def _baseline_marker_path(table: KeyedTable, store_dir: str) -> str:
    return f"{store_dir}/{BASELINE}/_COUNTS-{table.latest_folder().rpartition('/')[2]}"
