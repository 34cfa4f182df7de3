"""Builders for test input rows. All people, places and works in the tests are fictional."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapfolio.sources.tables import TABLE_SCHEMAS


def make_arrow_table(table_or_ddl: str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table using an input table's schema or a DDL string. Omitted fields are null."""
    schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(table_or_ddl, table_or_ddl))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: list[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_or_ddl, rows))


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2026-01-01 00:00 UTC."""
    return datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_fact(work, author, unit="u1", concept="CA", year=2023, **overrides) -> dict:
    return {
        "work_id": work,
        "year": year,
        "author_id": author,
        "unit_id_auto": unit or f"author:{author}",
        "unit_name_auto": unit or f"Author {author}",
        "institution_ror": unit,
        "concept_id": concept,
        "concept_level": 2,
        "harvested_at": at(0),
        **overrides,
    }


def authorship(author, affiliation=None, *institutions, name=None) -> dict:
    """Build an authorship record. Each institution is a (catalogue ID, ROR ID, name) tuple or None."""
    return {
        "author": {"id": author, "display_name": name},
        "raw_affiliation_string": affiliation,
        "institutions": [
            inst and dict(zip(("id", "ror", "display_name"), inst))
            for inst in institutions
        ],
    }


def concept(id_, level=2, name=None) -> dict:
    return {"id": id_, "level": level, "display_name": name}


def work(id_, authorships=(), concepts=(), **overrides) -> dict:
    return {"id": id_, "authorships": authorships, "concepts": concepts, **overrides}


def doc(record_id, id_, authorships=(), concepts=(), **overrides) -> dict:
    return {
        "record_id": record_id,
        "fetched_at": at(0),
        **work(id_, authorships, concepts, **overrides),
    }


def page(
    page_id,
    author,
    cursor="*",
    results=(),
    next_cursor=None,
    status=200,
    hour=0,
    **overrides,
) -> dict:
    return {
        "page_id": page_id,
        "author_id": author,
        "page_cursor": cursor,
        "http_status": status,
        "fetched_at": at(hour),
        "body": json.dumps({"meta": {"next_cursor": next_cursor}, "results": results}),
        **overrides,
    }


def with_line_numbers(*rows: tuple) -> list[tuple]:
    """Prepend a 1-based line number to each row of a manually maintained list."""
    return [(line_no, *row) for line_no, row in enumerate(rows, 1)]


def make_roster(*author_ids: str | None) -> list[dict]:
    return [
        {"line_no": line_no, "author_id": author_id}
        for line_no, author_id in enumerate(author_ids, 1)
    ]
