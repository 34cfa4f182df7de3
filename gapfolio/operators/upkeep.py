"""Upsert incremental harvests into stored facts. An *authorship* is a (work, author) pair.

A harvest always contains an authorship's full concept list, so the latest harvest replaces all its rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapfolio.functions.measures import round_for_comparison
from gapfolio.operators.panel import CELL_KEYS, PAIR_KEYS, filter_topic_rows
from gapfolio.operators.relational import (
    repartition_by_row_count,
    known,
    bloom_semi_join,
    zero_if_null,
    union_all,
    semi_join,
    without_rare_keys,
)
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources.storage import materialize

AUTHORSHIP_KEY = ("work_id", "author_id")
MEMBER_KEY = (*CELL_KEYS, "kind", "member")

_HARVEST_KEY = (*AUTHORSHIP_KEY, "harvested_at")
# Maps each cell metric to the column whose distinct values it counts.
_DISTINCT_COUNT_COLUMNS = {"works": "work_id", "authors_touching": "author_id"}
_VERDICT_TYPE = "STRUCT<verdict: STRING, holds: BOOLEAN, figure: DOUBLE>"


def get_latest_harvests(facts: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each authorship's latest harvest, dropping rows with a null ``work_id``.

    Few authorships have multiple harvests. They are found using three columns, so full rows are shuffled only once.
    """
    valid_facts = facts.filter(known("work_id"))
    time_bounds = F.min("harvested_at").alias("oldest"), F.max("harvested_at").alias(
        "newest"
    )
    reharvested = materialize(
        valid_facts.groupBy(*AUTHORSHIP_KEY)
        .agg(*time_bounds)
        .filter(F.col("oldest") < F.col("newest"))
    )
    is_latest = F.col("harvested_at") == F.coalesce("newest", "harvested_at")
    return (
        valid_facts.join(reharvested, list(AUTHORSHIP_KEY), "left")
        .filter(is_latest)
        .select(*facts.columns)
        .distinct()
    )


def find_duplicate_authorships(facts: DataFrame) -> DataFrame:
    """Return rows of authorships that ``get_latest_harvests`` may change: multiple harvests or a duplicate concept.

    Detection uses hashes, which are cheap to shuffle. A collision only adds an authorship that will not change.
    """
    keyed_facts = facts.filter(known(*AUTHORSHIP_KEY)).withColumn(
        "lot", F.xxhash64(*AUTHORSHIP_KEY)
    )
    hashed = keyed_facts.select(
        "lot", F.hash("concept_id").alias("concept"), "harvested_at"
    )
    by_key_hash = repartition_by_row_count(hashed, facts.count(), "lot").groupBy("lot")
    has_multiple_harvests = F.min("harvested_at") < F.max("harvested_at")
    is_duplicate = (
        has_multiple_harvests | (F.count("*") > F.count_distinct("concept"))
    ).alias("is_repeated")
    duplicate_keys = materialize(by_key_hash.agg(is_duplicate).filter("is_repeated"))
    return materialize(
        semi_join(
            bloom_semi_join(keyed_facts, duplicate_keys, ["lot"]),
            duplicate_keys,
            ["lot"],
        ).drop("lot")
    )


def classify_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest incoming ``harvested_at`` and the merge ``action`` for each authorship in ``updates``.

    ``stored`` only needs the rows of the authorships in ``updates``. The action is ``inserted`` for a new
    authorship, ``stale`` if the stored one is newer, ``unchanged`` if the rows match, otherwise ``replaced``. Rows with
    the same authorship and timestamp are compared by a 64-bit hash to avoid shuffling their text columns.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*updates.columns, *map(F.isnull, updates.columns)).alias(
        "digest"
    )
    tagged_inputs = stored.withColumn("is_stored", F.lit(True)), updates.withColumn(
        "is_stored", F.lit(False)
    )
    hashed = (
        union_all(tagged_inputs)
        .filter(known(*AUTHORSHIP_KEY))
        .select(*_HARVEST_KEY, row_hash, "is_stored")
    )
    source_flags = F.bool_or("is_stored").alias("is_stored"), F.bool_or(
        ~F.col("is_stored")
    ).alias("is_incoming")
    distinct_rows = (
        repartition_by_row_count(hashed, 2 * updates.count(), *AUTHORSHIP_KEY)
        .groupBy(*_HARVEST_KEY, "digest")
        .agg(*source_flags)
    )
    stored_at = F.max(F.when(F.col("is_stored"), F.col("harvested_at")))
    incoming_at = F.max(F.when(F.col("is_incoming"), F.col("harvested_at")))
    # Older harvests in the updates are never stored, so only a new row in the latest harvest counts as a change.
    new_row_at = F.max(F.when(~F.col("is_stored"), F.col("harvested_at")))
    action = (
        F.when(stored_at.isNull(), "inserted")
        .when(incoming_at < stored_at, "stale")
        .when(
            F.bool_and("is_incoming") & ~new_row_at.eqNullSafe(incoming_at), "unchanged"
        )
        .otherwise("replaced")
    )
    actions = distinct_rows.groupBy(*AUTHORSHIP_KEY).agg(
        incoming_at.alias("harvested_at"), action.alias("action")
    )
    return actions.filter(known("harvested_at"))


def get_upsert_rows(updates: DataFrame, classified: DataFrame) -> DataFrame:
    """Return the deduplicated rows of the harvests that ``classify_updates`` marked ``inserted`` or ``replaced``."""
    upsert_keys = classified.filter(
        F.col("action").isin("inserted", "replaced")
    ).select(*_HARVEST_KEY)
    candidates = repartition_by_row_count(
        bloom_semi_join(updates, upsert_keys, _HARVEST_KEY),
        updates.count(),
        *_HARVEST_KEY,
    )
    return (
        candidates.join(upsert_keys.hint("shuffle_hash"), list(_HARVEST_KEY))
        .select(*updates.columns)
        .distinct()
    )


def cell_members(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count ``fact_rows`` for each work and each author in a cell, weighting each row by its ``sign``."""
    members_by_kind = F.create_map(
        *[
            part
            for kind, column in _DISTINCT_COUNT_COLUMNS.items()
            for part in (F.lit(kind), column)
        ]
    )
    topic_rows = filter_topic_rows(facts, settings, having=[*CELL_KEYS, "work_id"])
    member_rows = topic_rows.select(
        *CELL_KEYS, "sign", F.explode(members_by_kind).alias("kind", "member")
    )
    return member_rows.groupBy(*MEMBER_KEY).agg(F.sum("sign").alias("fact_rows"))


def member_counts(members: DataFrame) -> DataFrame:
    """Count each cell's works and authors, weighting each member by its ``sign``."""
    counts = [
        F.sum(F.when(F.col("kind") == kind, F.col("sign")).otherwise(0)).alias(kind)
        for kind in _DISTINCT_COUNT_COLUMNS
    ]
    return members.groupBy(*CELL_KEYS).agg(*counts)


def cell_changes(stored_cells: DataFrame, deltas: DataFrame) -> DataFrame:
    """Build the change feed (``insert``, ``update`` or ``delete``) from applying ``deltas`` to the stored cells."""
    before = stored_cells.select(
        *CELL_KEYS, F.struct("works", "authors_touching").alias("before")
    )
    works = zero_if_null("before.works")
    authors = zero_if_null("before.authors_touching")
    counts = deltas.join(before, list(CELL_KEYS), "left").select(
        *CELL_KEYS,
        works.alias("works_before"),
        (works + F.col("works")).alias("works_after"),
        authors.alias("authors_before"),
        (authors + F.col("authors_touching")).alias("authors_after"),
    )
    change_type = (
        F.when(F.col("works_before") == 0, "insert")
        .when(F.col("works_after") == 0, "delete")
        .otherwise("update")
    )
    return counts.select(
        *CELL_KEYS, change_type.alias("change_type"), *counts.drop(*CELL_KEYS).columns
    )


def roster_changes(before: DataFrame, after: DataFrame, roster: DataFrame) -> DataFrame:
    """Summarise a roster sync for every author who is in ``roster`` or had facts.

    The ``action`` is ``keep`` for roster authors with facts, ``fetch`` for those without and ``remove`` for all others.
    ``works_lost`` counts the author's works missing from ``after``, so it excludes works shared with a roster author.
    """
    authorships = before.groupBy(*AUTHORSHIP_KEY).agg(F.count("*").alias("rows_before"))
    removed_works = authorships.filter(known("work_id")).join(
        after.select("work_id").distinct(), "work_id", "left_anti"
    )
    one = F.lit(1).cast("long")
    partial_counts = [
        authorships.drop("work_id"),
        after.select("author_id", one.alias("rows_after")),
        removed_works.select("author_id", one.alias("works_lost")),
        roster.select("author_id", one.alias("listings")),
    ]
    metric_cols = ("rows_before", "rows_after", "works_lost")
    author_counts = (
        union_all(partial_counts)
        .groupBy("author_id")
        .agg(*[zero_if_null(F.sum(c)).alias(c) for c in (*metric_cols, "listings")])
    )
    action = (
        F.when(F.col("listings") == 0, "remove")
        .when(F.col("rows_before") == 0, "fetch")
        .otherwise("keep")
    )
    return author_counts.select("author_id", action.alias("action"), *metric_cols)


def preview_merge(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the result of merging ``updates`` into ``facts``, without writing or deduplicating it."""
    combined = (
        union_all(
            [
                facts.withColumn("is_update", F.lit(0)),
                updates.withColumn("is_update", F.lit(1)),
            ]
        ).filter(known("work_id", "harvested_at"))
        # A single version number orders harvests by timestamp and breaks ties in favour of the update.
        .withColumn("version", F.unix_micros("harvested_at") * 2 + F.col("is_update"))
    )
    version_key = [*AUTHORSHIP_KEY, "version"]
    versions = repartition_by_row_count(
        combined.filter(known("author_id")).select(*version_key),
        combined.count(),
        *AUTHORSHIP_KEY,
    ).distinct()
    with_latest_version = versions.withColumn(
        "winner", F.max("version").over(Window.partitionBy(*AUTHORSHIP_KEY))
    )
    stale_versions = materialize(
        with_latest_version.filter(F.col("version") < F.col("winner"))
    )
    return without_rare_keys(combined, stale_versions, version_key).select(
        *facts.columns
    )


def verdict_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two scorecards with gap scores and return the verdicts ``gained`` or lost per unit and concept.

    The verdicts are ``specialised``, ``critical_mass`` and ``gap``. Each row includes the underlying
    metric before and after, null where the pair is missing or has no score.
    """

    def unpivot_verdicts(scores: DataFrame, suffix: str) -> DataFrame:
        criteria = {
            "specialised": (round_for_comparison("lq") >= 1, F.col("lq")),
            "critical_mass": (
                F.col("has_critical_mass"),
                F.col("active_hits").cast("double"),
            ),
            "gap": (round_for_comparison("gap_score") > 0, F.col("gap_score")),
        }
        structs = [
            F.struct(F.lit(name), condition, metric).cast(_VERDICT_TYPE)
            for name, (condition, metric) in criteria.items()
        ]
        return scores.select(
            *PAIR_KEYS,
            F.inline(F.array(*structs)).alias(
                "verdict", f"holds_{suffix}", f"figure_{suffix}"
            ),
        )

    holds_before = F.col("holds_before").eqNullSafe(True)
    holds_after = F.col("holds_after").eqNullSafe(True)
    joined = unpivot_verdicts(before, "before").join(
        unpivot_verdicts(after, "after"), [*PAIR_KEYS, "verdict"], "full"
    )
    return joined.filter(holds_before != holds_after).select(
        *PAIR_KEYS,
        "verdict",
        holds_after.alias("gained"),
        "figure_before",
        "figure_after",
    )
