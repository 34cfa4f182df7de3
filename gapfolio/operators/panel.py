"""Build the unit x concept x year panel used by all portfolio reports.

A *cell* is a (unit, concept, year) combination that has fact rows; missing years are not filled in.
Distinct counts shuffle on the full cell key or also on the counted ID, which avoids skew from large units.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfolio.functions.dates import parse_iso_date, start_of_previous_year
from gapfolio.functions.measures import share
from gapfolio.operators.relational import repartition_by_row_count, known, union_all
from gapfolio.settings import DEFAULTS, Settings, Years
from gapfolio.sources.storage import materialize

PAIR_KEYS = ("unit_id", "concept_id")
CELL_KEYS = (*PAIR_KEYS, "period")
PANEL_COLUMNS = (
    *CELL_KEYS,
    "works",
    "works_all",
    "global_works",
    "share_unit",
    "share_global",
    "active_author_hits",
)


def filter_concept_levels(
    facts: DataFrame, levels: Sequence[int] = DEFAULTS.levels
) -> DataFrame:
    """Filter fact rows to the given concept levels."""
    return facts.filter(F.col("concept_level").isin(*levels))


def with_unit_and_period(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``unit_id`` from the configured unit column and ``period`` from ``year``."""
    return facts.withColumns(
        {"unit_id": F.col(settings.unit_column), "period": F.col("year")}
    )


def filter_topic_rows(
    facts: DataFrame,
    settings: Settings = DEFAULTS,
    having: Sequence[str] = (),
    years: Years | None = None,
) -> DataFrame:
    """Filter fact rows to the configured topic levels and add ``unit_id`` and ``period``.

    ``having`` lists the columns that must not be null, and ``years`` is an optional inclusive year range.
    """
    topic_rows = with_unit_and_period(
        filter_concept_levels(facts, settings.levels), settings
    ).filter(known(*having))
    return topic_rows.filter(F.col("period").between(*years)) if years else topic_rows


def count_works(
    facts: DataFrame,
    keys: Sequence[str],
    settings: Settings = DEFAULTS,
    years: Years | None = None,
) -> DataFrame:
    """Count distinct ``works`` per key over topic rows with a non-null work ID and key."""
    topic_rows = filter_topic_rows(
        facts, settings, having=["work_id", *keys], years=years
    )
    return topic_rows.groupBy(*keys).agg(F.count_distinct("work_id").alias("works"))


def _was_published_recently(settings: Settings) -> Column:
    return parse_iso_date(F.col("published_date")) >= start_of_previous_year(
        settings.as_of
    )


def count_recent_works(
    facts: DataFrame, keys: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``works_lastyear`` per key: distinct works with a full date on or after the start of last year."""
    recent_count = F.count_distinct(
        F.when(_was_published_recently(settings), F.col("work_id"))
    )
    return (
        filter_topic_rows(facts, settings)
        .groupBy(*keys)
        .agg(recent_count.alias("works_lastyear"))
    )


def concept_period_facts(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count distinct works, recent works and authors per unit, concept and year, including null units and years."""
    is_recent = _was_published_recently(settings).alias("is_recent")
    topic_rows = filter_topic_rows(facts, settings).select(
        *CELL_KEYS, "work_id", "author_id", is_recent
    )
    work_id, author_id = (
        F.when(F.col("kind") == kind, F.col("member")) for kind in (0, 1)
    )
    return (
        repartition_by_row_count(topic_rows, 2 * topic_rows.count(), *CELL_KEYS)
        .select(
            *CELL_KEYS,
            "is_recent",
            F.posexplode(F.array("work_id", "author_id")).alias("kind", "member")
        )
        .groupBy(*CELL_KEYS, "kind", "member")
        .agg(F.bool_or("is_recent").alias("is_recent"))
        .groupBy(*CELL_KEYS)
        .agg(
            F.count(work_id).alias("works"),
            F.count(F.when(F.col("is_recent"), work_id)).alias("works_lastyear"),
            F.count(author_id).alias("authors_touching"),
        )
    )


def filter_reportable_cells(period_facts: DataFrame) -> DataFrame:
    """Filter the output of ``concept_period_facts`` to rows with a non-null unit and year, as reports require."""
    return period_facts.filter(known("unit_id", "period")).select(
        *CELL_KEYS, "works", "authors_touching"
    )


def aggregate_unit_cells(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count distinct ``works`` and ``authors_touching`` per cell."""
    return filter_reportable_cells(concept_period_facts(facts, settings))


def unit_totals(cells: DataFrame) -> DataFrame:
    """Compute ``works_all`` per unit and year. A work counts once for each of its concepts."""
    return cells.groupBy("unit_id", "period").agg(F.sum("works").alias("works_all"))


def join_unit_totals(cells: DataFrame) -> DataFrame:
    """Add ``works_all`` to each cell. Each window partition has one row per concept, regardless of unit size."""
    return cells.withColumn(
        "works_all", F.sum("works").over(Window.partitionBy("unit_id", "period"))
    )


def with_unit_share(cells: DataFrame) -> DataFrame:
    """Add ``works_all`` and ``share_unit``, the concept's share of the unit's output for that year."""
    return join_unit_totals(cells).withColumn("share_unit", share("works", "works_all"))


def global_totals(baseline: DataFrame) -> DataFrame:
    """Aggregate the baseline to one row per concept and period, summing counts split across rows."""
    return baseline.groupBy("concept_id", "period").agg(
        F.sum("global_works").alias("global_works")
    )


def join_globals(cells: DataFrame, baseline: DataFrame) -> DataFrame:
    """Left join the baseline's ``global_works``, which is null if the concept and year have no match."""
    return cells.join(global_totals(baseline), ["concept_id", "period"], "left")


def baseline_shares(
    cells: DataFrame, baseline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``global_works`` and ``share_global`` for each concept and year present in ``cells``.

    The share is computed per concept before it is joined to the cells, so each year's window
    partition has one row per concept, regardless of the number of units.
    """
    active_concepts = (
        union_all([cells.select(*CELL_KEYS), baseline])
        .groupBy("concept_id", "period")
        .agg(
            F.count("unit_id").alias("units"),
            F.sum("global_works").alias("global_works"),
        )
        .filter(F.col("units") > 0)
    )
    weight = F.col("units") if settings.denominator == "cells" else F.lit(1)
    year_total = F.sum(F.col("global_works") * weight).over(
        Window.partitionBy("period")
    )
    return active_concepts.withColumn(
        "share_global", share("global_works", year_total)
    ).drop("units")


def with_rolling_author_hits(
    cells: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``active_author_hits``, a trailing rolling sum of author counts per unit and concept.

    This measures author-years over observed years, so an author counts once in every cell they appear in.
    """
    window = (
        Window.partitionBy(*PAIR_KEYS)
        .orderBy(F.desc("period"))
        .rowsBetween(0, settings.rolling_periods - 1)
    )
    return cells.withColumn(
        "active_author_hits", F.sum("authors_touching").over(window)
    )


def build_panel_from_cells(
    cells: DataFrame, baseline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the panel with each cell's unit share, baseline share and rolling headcount.

    ``cells`` is read twice, so it should be materialized.
    """
    shares = with_unit_share(cells).join(
        baseline_shares(cells, baseline, settings), ["concept_id", "period"]
    )
    return with_rolling_author_hits(shares, settings).select(*PANEL_COLUMNS)


def build_panel(
    facts: DataFrame, baseline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the panel from fact rows, materializing the cells so the facts are aggregated only once."""
    return build_panel_from_cells(
        materialize(aggregate_unit_cells(facts, settings)), baseline, settings
    )
