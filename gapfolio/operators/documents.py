"""Flatten nested work documents into dates, authorships and concepts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.dates import published_since, written_year
from gapfolio.functions.documents import (
    deduplicate_authorships,
    humanize_concept_id,
    is_usable_concept,
)
from gapfolio.functions.text import first_non_empty, non_empty
from gapfolio.operators.relational import first_per_key, known, zero_if_null


def with_dates(docs: DataFrame) -> DataFrame:
    """Add ``published_date`` (the first non-empty date) and its ``year``, falling back to ``publication_year``."""
    date_text = first_non_empty(
        "publication_date", "from_publication_date", "host_venue.published_date"
    )
    year = F.coalesce(written_year(F.col("published_date")), "publication_year")
    return docs.withColumn("published_date", date_text).withColumn("year", year)


def in_scope(start_date: date) -> Column:
    """Return a predicate matching ``with_dates`` rows that are undated or published on or after ``start_date``."""
    return published_since(F.col("published_date"), F.col("year"), start_date)


def filter_works_since(docs: DataFrame, start_date: date) -> DataFrame:
    """Add date columns and keep documents that are undated or published on or after ``start_date``."""
    return with_dates(docs).filter(in_scope(start_date))


def explode_concepts(docs: DataFrame) -> DataFrame:
    """Return one row per concept entry that has an ID and a level; missing names are derived from the ID."""
    concept = F.col("concept")
    exploded = docs.select(
        "*", F.posexplode("concepts").alias("concept_index", "concept")
    )
    concept_columns = {
        "concept_id": concept["id"],
        "concept_level": concept["level"],
        "concept_name": F.coalesce(
            non_empty(concept["display_name"]), humanize_concept_id(concept["id"])
        ),
    }
    return (
        exploded.filter(is_usable_concept(concept))
        .withColumns(concept_columns)
        .drop("concepts", "concept")
    )


def explode_authorships(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``authorship``, including duplicates."""
    return _explode_byline(docs, F.col("authorships")).filter(known("authorship"))


def explode_authors(docs: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``author_id``, with that author's first ``authorship``."""
    exploded = _explode_byline(docs, deduplicate_authorships(F.col("authorships")))
    return exploded.withColumn("author_id", F.col("authorship.author.id")).filter(
        known("author_id")
    )


def _explode_byline(docs: DataFrame, authorships: Column) -> DataFrame:
    return docs.select(
        *docs.drop("authorships").columns, F.explode(authorships).alias("authorship")
    )


def get_latest_records(docs: DataFrame) -> DataFrame:
    """Return the most recently fetched record per non-null work ID, breaking ties by highest ``record_id``."""
    return first_per_key(
        docs.filter(known("id")), ["id"], [F.desc("fetched_at"), F.desc("record_id")]
    )


def summarize_documents(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one flat row per document with its keys, ID, title, date, and authorship and concept counts."""
    return docs.select(
        *keys,
        F.col("id").alias("work_id"),
        "title",
        "publication_date",
        zero_if_null(F.array_size("authorships")).alias("authorship_count"),
        zero_if_null(F.array_size("concepts")).alias("concept_count"),
    )
