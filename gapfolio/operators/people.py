"""Author metrics for a portfolio: headcounts, experts, key-person risk, institution changes and citations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapfolio.functions.measures import share
from gapfolio.operators.documents import get_latest_records
from gapfolio.operators.panel import CELL_KEYS, PAIR_KEYS, filter_topic_rows
from gapfolio.operators.relational import (
    first_per_key,
    repartition_by_row_count,
    known,
    top_per_key,
)
from gapfolio.operators.roster import leaving_authors, distinct_author_ids
from gapfolio.settings import DEFAULTS, Settings, Years

TOP_EXPERTS = 10


def distinct_headcount(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each cell's ``authors``, rolling distinct ``headcount`` over calendar years, and ``newcomers``.

    Each active year is forward-filled until the author's next active year or the end of the rolling window, so
    plain counts give exact distinct counts without collecting a set of authors per cell.
    """
    topic_rows = filter_topic_rows(facts, settings, having=CELL_KEYS).select(
        *CELL_KEYS, "author_id"
    )
    active_years = repartition_by_row_count(
        topic_rows, topic_rows.count(), *PAIR_KEYS, "author_id"
    ).distinct()
    author_window = Window.partitionBy(*PAIR_KEYS, "author_id").orderBy("period")
    period = F.col("period").cast("long")
    filled_years = active_years.select(
        *CELL_KEYS,
        F.lag("period").over(author_window).isNull().alias("is_first"),
        F.least(
            F.lead("period").over(author_window) - period,
            F.lit(settings.rolling_periods),
        ).alias("years"),
    ).withColumn("age", F.explode(F.sequence(F.lit(0), F.col("years") - 1)))

    is_current = F.col("age") == 0
    counts = filled_years.groupBy(
        *PAIR_KEYS, (period + F.col("age")).try_cast("int").alias("period")
    ).agg(
        F.count_if(is_current).alias("authors"),
        F.count("*").alias("headcount"),
        F.count_if(is_current & F.col("is_first")).alias("newcomers"),
    )
    return counts.filter(F.col("authors") > 0).withColumn(
        "has_critical_mass", F.col("headcount") >= settings.threshold
    )


def key_person_risk(
    facts: DataFrame, roster: DataFrame, years: Years, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the top author's share of works for each unit-concept pair that meets the headcount threshold.

    A pair is ``at_risk`` if it would fall below the threshold without its departing authors.
    """
    topic_rows = filter_topic_rows(
        facts, settings, having=["unit_id", "work_id"], years=years
    )
    work_count = F.count_distinct("work_id").alias("works")
    departing_authors = leaving_authors(roster).withColumn("leaves", F.lit(True))
    eligible_pairs = (
        topic_rows.groupBy(*PAIR_KEYS, "author_id")
        .agg(work_count)
        .join(departing_authors, "author_id", "left")
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("authors"),
            F.count_if(F.col("leaves").isNull()).alias("staying"),
            F.min(
                F.struct((-F.col("works")).alias("most_first"), "author_id", "works")
            ).alias("top"),
        )
        .filter(F.col("authors") >= settings.threshold)
    )
    return eligible_pairs.join(
        topic_rows.groupBy(*PAIR_KEYS).agg(work_count), list(PAIR_KEYS)
    ).select(
        *PAIR_KEYS,
        "authors",
        "works",
        F.col("top.author_id").alias("top_author_id"),
        share("top.works", "works").alias("top_share"),
        "staying",
        (F.col("staying") < settings.threshold).alias("at_risk"),
    )


def concept_experts(
    facts: DataFrame, years: Years, k: int = TOP_EXPERTS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each concept's top ``k`` authors by work count, with the resolved unit from their latest year."""
    author_stats = (
        filter_topic_rows(facts, settings, having=["work_id"], years=years)
        .groupBy("concept_id", "author_id")
        .agg(
            F.count_distinct("work_id").alias("works"),
            F.max("period").alias("last_year"),
            F.min(F.struct(-F.col("period"), "unit_id_auto"))["unit_id_auto"].alias(
                "unit_id"
            ),
        )
    )
    ranked = top_per_key(
        author_stats,
        ["concept_id"],
        [F.desc("works"), F.desc("last_year"), "author_id"],
        k,
        "expert_rank",
    )
    return ranked.select(
        "concept_id", "author_id", "expert_rank", "works", "last_year", "unit_id"
    )


def get_main_institutions(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``institution_ror`` with the most distinct ``works`` per key, breaking ties by lowest ID."""
    valid_rows = facts.filter(known("work_id", "institution_ror", *keys))
    work_counts = valid_rows.groupBy(*keys, "institution_ror").agg(
        F.count_distinct("work_id").alias("works")
    )
    return first_per_key(work_counts, keys, [F.desc("works"), "institution_ror"])


def author_moves(facts: DataFrame) -> DataFrame:
    """Return the years in which an author's main institution differs from that of their previous active year."""
    author_window = Window.partitionBy("author_id").orderBy("year")
    transitions = get_main_institutions(facts, ["author_id", "year"]).select(
        "author_id",
        F.col("year").alias("period"),
        F.lag("year").over(author_window).alias("previous_period"),
        F.lag("institution_ror").over(author_window).alias("from_unit"),
        F.col("institution_ror").alias("to_unit"),
        "works",
    )
    return transitions.filter(F.col("from_unit") != F.col("to_unit"))


def citation_metrics(docs: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute each roster author's work count, citations, h-index and i10-index from the latest records.

    The h-index is derived from a histogram of citation counts to avoid sorting an author's works in one task.
    """
    latest_docs = get_latest_records(
        docs.withColumn("author_ids", F.array_distinct("authorships.author.id"))
    )
    histogram = (
        latest_docs.select(
            F.explode("author_ids").alias("author_id"),
            F.greatest("cited_by_count", F.lit(0)).alias("citations"),
        )
        .groupBy("author_id", "citations")
        .agg(F.count("*").alias("works"))
        .withColumn(
            "cited_as_often",
            F.sum("works").over(
                Window.partitionBy("author_id").orderBy(F.desc("citations"))
            ),
        )
    )
    metrics = histogram.groupBy("author_id").agg(
        F.sum("works").alias("works_count"),
        F.sum(F.col("works") * F.col("citations")).alias("total_citations"),
        F.max(F.least("citations", "cited_as_often")).alias("h_index"),
        F.sum(F.when(F.col("citations") >= 10, F.col("works"))).alias("i10_index"),
    )
    return distinct_author_ids(roster).join(metrics, "author_id", "left").fillna(0)
