"""Loaders for manually curated inputs: the roster, alias rules, overrides and taxonomy."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.errors import InputError
from gapfolio.sources import schemas, storage
from gapfolio.sources.files import (
    conform_to_schema,
    read_dataset,
    require_input,
    scan_csv_text,
)

log = logging.getLogger(__name__)


class Curation(NamedTuple):
    """The three seed tables that determine whose works are harvested and which unit they are assigned to."""

    roster: DataFrame
    aliases: DataFrame
    overrides: DataFrame


@dataclass(frozen=True)
class CurationFiles:
    """Paths to the seed CSV files. ``renames`` maps source headers to the expected column names."""

    roster: str
    aliases: str | None = None
    overrides: str | None = None
    renames: Mapping[str, str] | None = None

    def load(self, spark: SparkSession) -> Curation:
        """Load the seed tables, matching columns by name. A missing alias or override file yields an empty table."""
        return Curation(
            load_roster(spark, self.roster, self.renames),
            load_aliases(spark, self.aliases, self.renames),
            load_overrides(spark, self.overrides, self.renames),
        )


def load_roster(
    spark: SparkSession, path: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Load the staff roster as strings. The file must exist and have an ``author_id`` column."""
    return _parse_numbered_seed(
        scan_csv_text(spark, path, renames), path, schemas.ROSTER, ["author_id"]
    )


def load_aliases(
    spark: SparkSession, path: str | None, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Load the optional alias rules that map affiliation text to units."""
    return load_seed(spark, path, schemas.ALIASES, ["pattern"], renames)


def load_overrides(
    spark: SparkSession, path: str | None, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Load the optional per-author unit overrides."""
    return load_seed(spark, path, schemas.OVERRIDES, ["author_id"], renames)


def load_seed(
    spark: SparkSession,
    path: str | None,
    schema: str,
    required: Sequence[str] = (),
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load an optional seed CSV, recording row order in ``line_no``. A missing file yields an empty table."""
    if path is None or not storage.exists(spark, path):
        log.info("No list at %s; going on without it", path)
        return conform_to_schema(spark.range(0), schema)
    text = scan_csv_text(spark, path, renames)
    return _parse_numbered_seed(text, path, schema, required if text.columns else ())


def _parse_numbered_seed(
    text: DataFrame, path: str, schema: str, required: Sequence[str]
) -> DataFrame:
    for column in required:
        if column not in text.columns:
            raise InputError(
                f"{path} has no {column} column; its columns are {text.columns}."
            )
    if "line_no" not in text.columns:
        # Multi-line CSV files are not splittable, so these IDs are consecutive for a single file.
        if len(text.inputFiles()) > 1:
            raise InputError(
                f"{path} is kept in several files, so it needs a line_no column to order its lines."
            )
        text = text.withColumn(
            "line_no", (F.monotonically_increasing_id() + 1).cast("string")
        )
    return conform_to_schema(text, schema)


def load_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    """Load the curated taxonomy from a YAML node list, Parquet or JSON Lines, based on the file extension."""
    if path.endswith((".yaml", ".yml")):
        require_input(spark, path)
        json_col = F.udf(_yaml_to_json, "string", useArrow=True)("value")
        nodes = F.from_json(
            json_col, f"ARRAY<STRUCT<{schemas.TAXONOMY_NODES}>>", {"mode": "FAILFAST"}
        )
        return spark.read.text(path, wholetext=True).select(F.inline(nodes))
    return read_dataset(
        spark,
        path,
        schemas.TAXONOMY_NODES,
        "parquet" if path.endswith(".parquet") else "json",
    )


def _yaml_to_json(text: str) -> str:
    import yaml

    return json.dumps(yaml.safe_load(text) or [], default=str)
