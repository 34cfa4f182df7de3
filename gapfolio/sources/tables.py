"""Readers for a data directory with one Parquet file or folder ``<name>.parquet`` per input table."""

from pyspark.sql import DataFrame, SparkSession

from gapfolio.sources import schemas
from gapfolio.sources.curated import Curation

TABLE_SCHEMAS = {
    "work_docs": schemas.WORK_DOCS,
    "result_pages": schemas.RESULT_PAGES,
    "work_facts": schemas.TIMED_FACTS,
    "fact_updates": schemas.TIMED_FACTS,
    "fact_files": schemas.FACT_FILES,
    "roster": schemas.ROSTER,
    "author_overrides": schemas.OVERRIDES,
    "unit_aliases": schemas.ALIASES,
    "taxonomy_nodes": schemas.TAXONOMY_NODES,
    "concept_baseline": schemas.BASELINE,
    "peer_units": schemas.PEER_UNITS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the data directory, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_curation(spark: SparkSession, data_dir: str) -> Curation:
    """Read the roster, alias rules and overrides from the data directory."""
    return Curation(
        *read_tables(spark, data_dir, "roster", "unit_aliases", "author_overrides")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory as a file stream."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return stream_landing(spark, f"{data_dir}/{{{name}.parquet}}", name)


def stream_landing(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet or JSON Lines files from a landing directory, using the schema of ``table``."""
    # By default Spark would skip a file that is moved in with a timestamp over a week old.
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        "mode": "FAILFAST",
    }
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**options)
        .format(file_format)
        .load(path)
    )
