"""Build the fact table from work documents: one row per roster entry, work and concept.

Facts are not deduplicated here; all downstream measures count distinct works and authors. Documents
are joined only to the roster, and units are resolved before concepts are exploded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.documents import find_authorship
from gapfolio.operators.documents import (
    explode_authors,
    explode_concepts,
    with_dates,
    filter_works_since,
)
from gapfolio.operators.relational import join_skewed
from gapfolio.operators.roster import filter_valid_roster_rows
from gapfolio.operators.rules import AliasRule, apply_overrides
from gapfolio.operators.units import resolve_unit
from gapfolio.settings import DEFAULTS
from gapfolio.sources.schemas import FACT_COLUMNS
from gapfolio.sources.storage import materialize


def build_harvest_list(roster: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return the ``author_id`` and ``override`` of every valid roster row.

    The result is materialized so the planner knows its size: if it is small enough to broadcast, the
    documents are never shuffled.
    """
    return materialize(
        apply_overrides(filter_valid_roster_rows(roster).select("author_id"), overrides)
    )


def join_roster_works(docs: DataFrame, authors: DataFrame) -> DataFrame:
    """Join each row of ``authors`` to every document that lists that exact ``author_id``."""
    return join_skewed(explode_authors(docs), authors, ["author_id"])


def work_concept_rows(
    docs: DataFrame,
    authors: DataFrame,
    rules: Sequence[AliasRule],
    start_date: date = DEFAULTS.start_date,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build fact rows from a batch or stream of documents for the authors from ``build_harvest_list``.

    ``carry`` lists document columns to pass through ahead of the fact columns.
    """
    return _build_fact_rows(
        join_roster_works(filter_works_since(docs, start_date), authors), rules, carry
    )


def build_facts_from_fetched(
    fetched_docs: DataFrame,
    authors: DataFrame,
    rules: Sequence[AliasRule],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build fact rows from documents fetched for the author in their ``author_id`` column.

    The request already filtered by author and date, so a document is kept even if it is old or does
    not list the author. In the latter case it resolves like an authorship with no affiliation.
    """
    authorships = with_dates(fetched_docs).withColumn(
        "authorship", find_authorship(F.col("authorships"), F.col("author_id"))
    )
    return _build_fact_rows(authorships.join(authors, "author_id"), rules, carry)


def _build_fact_rows(
    authorships: DataFrame, rules: Sequence[AliasRule], carry: Sequence[str]
) -> DataFrame:
    concept_rows = explode_concepts(resolve_unit(authorships, rules))
    return concept_rows.withColumnRenamed("id", "work_id").select(*carry, *FACT_COLUMNS)


def global_concept_counts(facts: DataFrame) -> DataFrame:
    """Derive a baseline from the facts by counting distinct works per concept and year across all levels and units."""
    return facts.groupBy("concept_id", F.col("year").alias("period")).agg(
        F.count_distinct("work_id").alias("global_works")
    )
