"""Detect silent harvest errors: works not credited to their authors, and authors missing from the roster."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.operators.documents import (
    explode_authors,
    get_latest_records,
    filter_works_since,
)
from gapfolio.operators.relational import join_skewed, zero_if_null, union_all
from gapfolio.operators.roster import distinct_author_ids
from gapfolio.operators.rules import apply_overrides, compile_alias_rules
from gapfolio.operators.units import resolve_unit
from gapfolio.settings import DEFAULTS
from gapfolio.sources.curated import Curation
from gapfolio.sources.storage import materialize


def build_author_work_pairs(docs: DataFrame, states: DataFrame) -> DataFrame:
    """Pair each author in ``states`` with the works ``fetched`` for them or on which they are ``listed`` in any page.

    As in a harvest, a fetched work is ``credited`` only if the author's ``state`` is complete. Both relations are
    computed in a single pass, so response bodies are parsed once.
    """
    queried = F.array(F.struct("author_id", F.lit(True).alias("is_fetch")))
    listed = F.transform(
        F.array_distinct(F.coalesce(F.col("authorships.author.id"), F.array())),
        lambda author_id: F.struct(
            author_id.alias("author_id"), F.lit(False).alias("is_fetch")
        ),
    )
    exploded = docs.filter(F.col("id") != "").select(
        F.col("id").alias("work_id"), F.inline(F.concat(queried, listed))
    )
    relation_flags = F.bool_or("is_fetch").alias("fetched"), F.bool_or(
        ~F.col("is_fetch")
    ).alias("listed")
    pairs = (
        exploded.groupBy("author_id", "work_id")
        .agg(*relation_flags)
        .join(states, "author_id")
    )
    return pairs.withColumn(
        "credited", F.col("fetched") & (F.col("state") == "complete")
    )


def disputed_works(pairs: DataFrame) -> DataFrame:
    """Return mismatched pairs with a ``problem``: ``foreign`` if credited but not listed, ``missed`` if the reverse.

    A missed work is ``lost`` if no author is credited with it, which excludes it from every report.
    """
    harvested_works = (
        pairs.filter("credited")
        .select("work_id")
        .distinct()
        .withColumn("harvested", F.lit(True))
    )
    mismatches = join_skewed(
        pairs.filter(F.col("credited") != F.col("listed")),
        harvested_works,
        ["work_id"],
        "left",
    )
    problem = F.when(F.col("credited"), "foreign").otherwise("missed").alias("problem")
    return mismatches.select(
        "author_id", "work_id", "state", problem, F.isnull("harvested").alias("lost")
    )


def summarize_author_counts(
    states: DataFrame, pairs: DataFrame, mismatches: DataFrame
) -> DataFrame:
    """Return each author's fetch state and counts of fetched, listed, foreign, missed and lost works."""
    conditions = {
        "fetched_works": F.col("fetched"),
        "listed_works": F.col("listed"),
        "foreign_works": F.col("problem") == "foreign",
        "missed_works": F.col("problem") == "missed",
        "lost_works": F.col("lost"),
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return (
        union_all([states, pairs, mismatches])
        .groupBy("author_id", "state")
        .agg(*counts)
    )


def find_roster_omissions(
    docs: DataFrame, curation: Curation, start_date: date = DEFAULTS.start_date
) -> DataFrame:
    """Find non-roster authors who publish from a unit that has roster authors in the harvest.

    Every author on a work's latest record is resolved as if they were on the roster. ``works`` counts the author's
    works from that unit, between ``first_year`` and ``last_year``, and ``missed_works`` counts those the unit is not
    credited with because they have no roster author from that unit. Joining on covered (work, unit) pairs avoids a
    self-join of co-authors.
    """
    authors = explode_authors(
        filter_works_since(get_latest_records(docs), start_date).select(
            "id", "year", "authorships"
        )
    )
    curated_authors = apply_overrides(
        authors.filter(F.col("author_id") != ""), curation.overrides
    )
    resolved = resolve_unit(curated_authors, compile_alias_rules(curation.aliases))
    roster_ids = distinct_author_ids(curation.roster).withColumn(
        "is_listed", F.lit(True)
    )
    flagged = join_skewed(
        resolved.select("id", "year", "author_id", "unit_id_auto"),
        roster_ids,
        ["author_id"],
        "left",
    )
    flagged = materialize(flagged)

    covered_pairs = flagged.filter("is_listed").select("id", "unit_id_auto").distinct()
    non_roster = flagged.filter(F.col("is_listed").isNull())
    works = join_skewed(
        non_roster,
        covered_pairs.withColumn("covered", F.lit(1)),
        ["id", "unit_id_auto"],
        "left",
    )
    author_stats = works.groupBy("unit_id_auto", "author_id").agg(
        F.count("*").alias("works"),
        F.count_if(zero_if_null("covered") == 0).alias("missed_works"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return join_skewed(
        author_stats, covered_pairs.select("unit_id_auto").distinct(), ["unit_id_auto"]
    )
