"""Streaming jobs over fact rows: current cells, critical-mass alerts and late-arriving works for closed years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.dates import utc_year
from gapfolio.operators.panel import (
    CELL_KEYS,
    PAIR_KEYS,
    filter_topic_rows,
    with_unit_share,
    with_unit_and_period,
)
from gapfolio.operators.relational import (
    known,
    zero_if_null,
    top_per_key,
    union_all,
    without_keys,
)
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources import schemas
from gapfolio.sources.keyed_table import KeyedTable
from gapfolio.sources.storage import cached, materialize
from gapfolio.streaming.runner import StreamJob, deduplicate_members, for_each_batch

# A year's figures are published during the following year, and closed in the one after.
CLOSED_AFTER_YEARS = 2

UNIT_CELLS_SCHEMA = f"{schemas.CELLS}, works_all BIGINT, share_unit DOUBLE"
ALERTS_SCHEMA = """
    unit_id STRING, concept_id STRING, first_seen_at TIMESTAMP, reached_at TIMESTAMP,
    fourth_author_id STRING, authors BIGINT
"""
RESTATEMENTS_SCHEMA = """
    unit_id STRING, period INT, late_works BIGINT, known_works BIGINT,
    first_harvested_at TIMESTAMP, last_harvested_at TIMESTAMP
"""
_EARLIEST_AUTHORS_SCHEMA = "unit_id STRING, concept_id STRING, place INT, author_id STRING, joined_at TIMESTAMP, authors BIGINT"
_UNIT_WORKS_SCHEMA = "unit_id STRING, period INT, work_id STRING"
_UNIT_YEAR_KEY = ("unit_id", "period")


def unit_cells(
    facts: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Maintain each cell's exact distinct work and author counts, and its share of the unit's output that year.

    A change to one cell affects the shares of all cells for that unit and year, so they are upserted together.
    """
    table = KeyedTable(
        facts.sparkSession,
        f"{output_dir}/cells",
        UNIT_CELLS_SCHEMA,
        CELL_KEYS,
        located_by=_UNIT_YEAR_KEY,
    )
    member_columns = {"works": "work_id", "authors_touching": "author_id"}
    counts_df = (
        deduplicate_members(
            filter_topic_rows(facts, settings, having=CELL_KEYS),
            CELL_KEYS,
            member_columns,
        )
        .groupBy(*CELL_KEYS)
        .agg(
            *[F.count_if(F.col("kind") == kind).alias(kind) for kind in member_columns]
        )
    )

    def upsert_cells(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.rows_for(batch_df, before=batch_id).select(
            *batch_df.columns
        )
        table.upsert(
            batch_id,
            with_unit_share(
                without_keys(existing_df, batch_df, CELL_KEYS).unionByName(batch_df)
            ),
        )

    return StreamJob(for_each_batch(counts_df, upsert_cells), output_dir, table.read)


def critical_mass_alerts(
    facts: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Maintain one alert per unit and concept, recording when and with which author it reached the threshold.

    An author's ``joined_at`` is their earliest ``harvested_at``, so a late row with an earlier timestamp corrects
    the alert. These timestamps can only decrease, so the state needs only the earliest ``threshold`` authors
    per pair. ``fourth_author_id`` is named after the default threshold of four.
    """
    spark = facts.sparkSession
    state_table = KeyedTable(
        spark, f"{output_dir}/founders", _EARLIEST_AUTHORS_SCHEMA, PAIR_KEYS
    )
    alerts_table = KeyedTable(spark, f"{output_dir}/alerts", ALERTS_SCHEMA, PAIR_KEYS)

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = state_table.rows_for(batch_df, before=batch_id)
        with cached(
            _update_earliest_authors(existing_df, batch_df, settings.threshold)
        ) as earliest_authors_df:
            state_table.upsert(batch_id, earliest_authors_df)
            alerts_table.upsert(
                batch_id, _build_alerts(earliest_authors_df, settings.threshold)
            )

    topic_facts_df = filter_topic_rows(facts, settings, having=["unit_id"])
    new_authors_df = deduplicate_members(
        topic_facts_df, PAIR_KEYS, {"author": "author_id"}
    )
    events_df = union_all(
        [
            topic_facts_df.select(
                *PAIR_KEYS, "author_id", F.col("harvested_at").alias("joined_at")
            ),
            new_authors_df.select(
                *PAIR_KEYS,
                F.col("member").alias("author_id"),
                F.lit(1).alias("authors"),
            ),
        ]
    )
    return StreamJob(
        for_each_batch(events_df, upsert_alerts), output_dir, alerts_table.read
    )


def _update_earliest_authors(
    existing_df: DataFrame, batch_df: DataFrame, threshold: int
) -> DataFrame:
    """Merge a batch of ``joined_at`` timestamps and ``authors`` increments into each pair's earliest authors."""
    timestamps_df = union_all([batch_df.filter(known("joined_at")), existing_df])
    first_seen_df = timestamps_df.groupBy(*PAIR_KEYS, "author_id").agg(
        F.min("joined_at").alias("joined_at")
    )
    counts_df = union_all(
        [batch_df.filter(known("authors")), existing_df.filter(F.col("place") == 1)]
    )
    totals_df = counts_df.groupBy(*PAIR_KEYS).agg(F.sum("authors").alias("authors"))
    return top_per_key(
        first_seen_df, PAIR_KEYS, ["joined_at", "author_id"], threshold, "place"
    ).join(totals_df, list(PAIR_KEYS))


def _build_alerts(earliest_authors_df: DataFrame, threshold: int) -> DataFrame:
    return (
        earliest_authors_df.filter(F.col("authors") >= threshold)
        .groupBy(*PAIR_KEYS, "authors")
        .agg(
            F.min("joined_at").alias("first_seen_at"),
            F.max("joined_at").alias("reached_at"),
            F.max_by("author_id", "place").alias("fourth_author_id"),
        )
    )


def late_works(
    updates: DataFrame,
    published: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> StreamJob:
    """Maintain counts of late-arriving works missing from the ``published`` facts, per unit and closed year.

    Each row also has the work count that the published figures were based on. The published works are
    written to a keyed table on the first start, so each batch looks up only its own works.
    """

    def prepare_facts(facts: DataFrame) -> DataFrame:
        return with_unit_and_period(facts, settings).filter(
            known(*_UNIT_YEAR_KEY, "work_id")
        )

    spark = updates.sparkSession
    work_keys = (*_UNIT_YEAR_KEY, "work_id")
    table = KeyedTable(
        spark, f"{output_dir}/restatements", RESTATEMENTS_SCHEMA, _UNIT_YEAR_KEY
    )
    published_table = KeyedTable(
        spark, f"{output_dir}/published", _UNIT_WORKS_SCHEMA, work_keys
    )
    if not published_table.next_version():
        published_table.upsert(
            0, prepare_facts(published).select(*work_keys).distinct()
        )
    published_counts_df = materialize(
        published_table.read().groupBy(*_UNIT_YEAR_KEY).count()
    )

    def upsert_restatements(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            without_keys(batch_df, published_table.rows_for(batch_df), work_keys)
        ) as late_df:
            totals_df = (
                union_all([late_df, table.rows_for(late_df, before=batch_id)])
                .groupBy(*_UNIT_YEAR_KEY)
                .agg(
                    F.sum("late_works").alias("late_works"),
                    F.min("first_harvested_at").alias("first_harvested_at"),
                    F.max("last_harvested_at").alias("last_harvested_at"),
                )
            )
            restatements_df = totals_df.join(
                published_counts_df, list(_UNIT_YEAR_KEY), "left"
            )
            table.upsert(
                batch_id,
                restatements_df.withColumn("known_works", zero_if_null("count")),
            )

    closed_years_df = prepare_facts(updates).filter(
        F.col("period") <= utc_year("harvested_at") - CLOSED_AFTER_YEARS
    )
    timestamps_df = closed_years_df.select(
        *work_keys,
        *[
            F.col("harvested_at").alias(f"{prefix}_harvested_at")
            for prefix in ("first", "last")
        ],
    )
    new_works_df = (
        closed_years_df.select(*work_keys)
        .dropDuplicates()
        .withColumn("late_works", F.lit(1))
    )
    return StreamJob(
        for_each_batch(union_all([timestamps_df, new_works_df]), upsert_restatements),
        output_dir,
        table.read,
    )
