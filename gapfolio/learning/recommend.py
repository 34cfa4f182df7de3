"""Recommend new concepts that each researcher is likely to publish on.

The model is a sparse concept co-occurrence table. An author's works contribute to the scores of
related concepts, and the highest-scoring concepts that are new to the author are recommended.

Popular concepts co-occur with almost all others, so a join would produce a row for every author, existing
concept and related concept. Instead, the data is partitioned into tiles (a block of authors by a band of
related concepts); each task accumulates its tile's scores as vectors and emits only the top candidates.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gapfolio.functions.measures import round_for_comparison
from gapfolio.learning.evaluation import MODEL, PREDICTIONS, report_scores
from gapfolio.operators.cooccurrence import count_shared_works_between
from gapfolio.operators.panel import PAIR_KEYS, count_works, filter_topic_rows
from gapfolio.operators.relational import (
    top_unseen_per_owner,
    repartition_by_row_count,
    join_exploded,
    known,
    join_skewed,
    number_rows,
    spread,
    top_per_key,
    union_all,
    with_total,
)
from gapfolio.settings import DEFAULTS, Settings, Years
from gapfolio.sources import files
from gapfolio.sources.storage import materialize, materialize_with_count

NUM_RECOMMENDATIONS = 10
NUM_STAFF_CANDIDATES = 3
AUTHORS_PER_BLOCK = 8192
BAND_CONCEPTS = 2048
TEAM_AUTHORS = 512

# Added to a concept's work count to down-weight co-occurrences seen only once or twice.
_SHRINKAGE = 3
# Strengths are rounded and scores are summed as integers, so ranks do not depend on summation order.
_STRENGTH_DECIMALS = 6
_SCORE_SCALE = 10**8
_POPULARITY_POINTS = 10**5
_CANDIDATE_SCHEMA = "unit_id STRING, author_id STRING, number BIGINT, points BIGINT"

# Maps a concept index to the in-band offsets and points of its related concepts.
Relations = dict[int, tuple[np.ndarray, np.ndarray]]
CandidateSelector = Callable[[dict, range, Relations], Iterator[tuple]]


def concept_affinity(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute affinity ``points`` from each concept to every ``related`` concept in ``targets.concept_id``.

    Each work on a concept splits a weight of one across its other concepts, so a work with many
    concepts contributes little to each. No minimum affinity is applied: the table size is bounded by
    the concept vocabulary, regardless of the number of works.
    """
    topics = materialize(
        history.select("work_id", F.col("concept_id").alias("member")).distinct()
    )
    work_counts = topics.groupBy(F.col("member").alias("a")).count()
    affinity = F.round("strength", _STRENGTH_DECIMALS) / (F.col("count") + _SHRINKAGE)
    return (
        count_shared_works_between(
            topics, work_counts.select("a"), targets.select("concept_id").distinct()
        )
        .join(work_counts, "a")
        .select(
            F.col("a").alias("concept_id"),
            F.col("b").alias("related"),
            F.ceil(affinity * _SCORE_SCALE).alias("points"),
        )
    )


def _index_concepts(*dfs: DataFrame) -> DataFrame:
    """Assign each distinct concept a zero-based index, ``number``, ordered by concept ID."""
    concepts = (
        union_all(df.select("concept_id") for df in dfs)
        .filter(known("concept_id"))
        .distinct()
    )
    return materialize(
        number_rows(concepts, ["concept_id"], "number").withColumn(
            "number", F.col("number") - 1
        )
    )


def _assign_block(df: DataFrame, authors: int, *keys: str) -> Column:
    """Hash the keys into blocks of about ``AUTHORS_PER_BLOCK`` authors, or fewer if needed to use every core."""
    num_blocks = max(
        math.ceil(authors / AUTHORS_PER_BLOCK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return F.pmod(F.xxhash64(*keys), F.lit(num_blocks))


def _select_candidates_by_tile(
    df: DataFrame, model: DataFrame, concepts: DataFrame, selector: CandidateSelector
) -> DataFrame:
    """Apply ``selector`` to each row of a (``block``, ``band``) tile and add ``concept_id`` and ``score`` to the results.

    Each tile receives only the relations from its rows' ``numbers`` to concepts in its band.
    """
    band_size = BAND_CONCEPTS
    indexed_model = model.join(concepts, "concept_id").join(
        concepts.toDF("related", "target"), "related"
    )
    links = F.collect_list(
        F.struct((F.col("target") % band_size).alias("offset"), "points")
    ).alias("links")
    band_links = indexed_model.groupBy(
        "number", F.expr(f"target div {band_size}").alias("band")
    ).agg(links)
    required_keys = df.select(
        "block", "band", F.explode("numbers").alias("number")
    ).distinct()
    relations = spread(required_keys, "number", "band").join(
        band_links.hint("merge"), ["number", "band"]
    )

    def process_tile(
        key: tuple[pa.Scalar, ...], tile: pa.Table, tile_relations: pa.Table
    ) -> pa.Table:
        band = range(key[1].as_py() * band_size, (key[1].as_py() + 1) * band_size)
        vectors = (
            [cell.values.to_numpy() for cell in tile_relations[name]]
            for name in ("offset", "points")
        )
        relations_by_concept = dict(
            zip(tile_relations["number"].to_pylist(), zip(*vectors))
        )
        records = (
            record for batch in tile.to_batches(1) for record in batch.to_pylist()
        )
        candidate_rows = [
            row
            for record in records
            for row in selector(record, band, relations_by_concept)
        ]
        fields = {
            "unit_id": pa.string(),
            "author_id": pa.string(),
            "number": pa.int64(),
            "points": pa.int64(),
        }
        return pa.table(
            [[row[i] for row in candidate_rows] for i in range(len(fields))],
            pa.schema(fields),
        )

    def group_by_tile(input_df: DataFrame) -> GroupedData:
        return spread(input_df.toDF(*input_df.columns), "block", "band").groupBy(
            "block", "band"
        )

    inputs = df.drop("numbers"), relations.select(
        "block", "band", "number", "links.offset", "links.points"
    )
    candidates = (
        group_by_tile(inputs[0])
        .cogroup(group_by_tile(inputs[1]))
        .applyInArrow(process_tile, _CANDIDATE_SCHEMA)
    )
    return join_exploded(candidates, concepts, "number").withColumn(
        "score", F.col("points") / _SCORE_SCALE
    )


def _compute_band_points(
    seeds: list[dict], band: range, relations: Relations
) -> np.ndarray:
    """Compute an author's points per concept in a band, 0 for existing concepts. A seed has either ``works`` or a ``bonus``."""
    points = np.zeros(len(band), np.int64)
    for seed in seeds:
        if seed["works"] and seed["number"] in relations:
            offsets, weights = relations[seed["number"]]
            points[offsets] += seed["works"] * weights
        elif not seed["works"] and seed["number"] in band:
            points[seed["number"] - band.start] += seed["bonus"]
    points[
        [
            seed["number"] - band.start
            for seed in seeds
            if seed["works"] and seed["number"] in band
        ]
    ] = 0
    return points


def _score_candidates(
    author_concepts: DataFrame, popular: DataFrame, model: DataFrame, k: int
) -> DataFrame:
    """Score related and popular concepts and return each author's top ``k`` per band."""
    concepts = _index_concepts(author_concepts)
    bonus = F.ceil(_POPULARITY_POINTS / F.col("popularity_rank")).alias("bonus")
    seeds = union_all(
        [author_concepts, popular.select("author_id", "concept_id", bonus)]
    ).join(concepts, "concept_id")
    seed_list = F.collect_list(F.struct("number", "works", "bonus")).alias("seeds")
    by_author = repartition_by_row_count(seeds, seeds.count(), "author_id").groupBy(
        "author_id"
    )
    profiles, num_authors = materialize_with_count(by_author.agg(seed_list))
    bands = F.sequence(
        F.lit(0).cast("long"), F.lit(max(concepts.count() - 1, 0) // BAND_CONCEPTS)
    )
    block_profiles = profiles.withColumns(
        {
            "block": _assign_block(author_concepts, num_authors, "author_id"),
            "numbers": F.col("seeds.number"),
        }
    )

    def select_top_concepts(
        profile: dict, band: range, relations: Relations
    ) -> Iterator[tuple]:
        points = _compute_band_points(profile["seeds"], band, relations)
        kth = -min(k, len(band))
        top_offsets = np.flatnonzero(points >= max(np.partition(points, kth)[kth], 1))
        for offset in top_offsets[
            np.argsort(-points[top_offsets], kind="stable")[:k]
        ].tolist():
            yield None, profile["author_id"], band[offset], int(points[offset])

    candidates = _select_candidates_by_tile(
        block_profiles.withColumn("band", F.explode(bands)),
        model,
        concepts,
        select_top_concepts,
    )
    return candidates.select("author_id", "concept_id", "score")


def recommend_concepts(
    facts: DataFrame,
    held_out_from: int,
    output_dir: str,
    k: int = NUM_RECOMMENDATIONS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend ``k`` new concepts per author from the years before ``held_out_from``; ``taken_up`` flags holdout hits.

    The most popular concepts get a small bonus to backfill short lists. Reports the hit rate
    alongside that of a popularity-only baseline.
    """
    keys = ["author_id", "concept_id"]
    topic_rows = filter_topic_rows(facts, settings, having=["work_id", "period"])
    topic_rows = materialize(
        topic_rows.select(
            *keys, "work_id", (F.col("period") < held_out_from).alias("is_past")
        ).distinct()
    )
    history = topic_rows.filter("is_past")
    author_concepts = materialize(
        history.groupBy(*keys).agg(F.count("*").alias("works"))
    )
    model = files.store(
        concept_affinity(history, author_concepts), f"{output_dir}/{MODEL}"
    )

    popularity_ranking = number_rows(
        author_concepts.groupBy("concept_id").count(),
        [F.desc("count"), "concept_id"],
        "place",
    )
    popular = materialize(
        top_unseen_per_owner(
            author_concepts, popularity_ranking, *keys, k, "popularity_rank"
        )
    )
    candidates = _score_candidates(author_concepts, popular, model, k)
    top_candidates = top_per_key(
        candidates, ["author_id"], [F.desc("score"), "concept_id"], k, "suggestion_rank"
    )

    holdout = (
        topic_rows.filter("NOT is_past")
        .select(*keys, F.lit(True).alias("taken_up"))
        .distinct()
    )

    def with_outcome(df: DataFrame) -> DataFrame:
        return df.join(holdout, keys, "left").withColumn("taken_up", known("taken_up"))

    columns = ("author_id", "suggestion_rank", "concept_id", "score", "taken_up")
    recommendations = files.store(
        with_outcome(top_candidates).select(*columns), f"{output_dir}/{PREDICTIONS}"
    )
    hit_rate = F.avg(F.col("taken_up").cast("int"))
    metrics = recommendations.agg(hit_rate.alias("hit_rate"))
    report_scores(
        metrics.withColumn(
            "popular_hit_rate", with_outcome(popular).agg(hit_rate).scalar()
        ),
        output_dir,
    )
    return recommendations


def gap_staff_candidates(
    facts: DataFrame,
    gaps: DataFrame,
    years: Years,
    k: int = NUM_STAFF_CANDIDATES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """For each positive gap, return the ``k`` researchers whose recent work in the unit is closest to the concept.

    ``closeness`` is the affinity-weighted sum of their works on related concepts. Researchers who already
    publish on the concept in the unit are excluded, since they would not increase its author count.
    """
    keys = [*PAIR_KEYS, "author_id"]
    author_concepts = materialize(count_works(facts, keys, settings, years))
    positive_gaps = materialize(
        gaps.filter(round_for_comparison("gap_score") > 0).select(
            *PAIR_KEYS, "gap_score"
        )
    )
    model = materialize(
        concept_affinity(
            filter_topic_rows(facts, settings, having=["work_id"]), positive_gaps
        )
    )
    candidates = _rank_closest_staff(author_concepts, positive_gaps, model, k).select(
        *keys, F.col("score").alias("closeness")
    )
    ranked = top_per_key(
        candidates, PAIR_KEYS, [F.desc("closeness"), "author_id"], k, "candidate_rank"
    )
    return ranked.join(positive_gaps.hint("merge"), list(PAIR_KEYS)).select(
        *keys, "candidate_rank", "closeness", "gap_score"
    )


def _rank_closest_staff(
    author_concepts: DataFrame, gaps: DataFrame, model: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` authors per gap and team, a hash bucket of about ``TEAM_AUTHORS`` of the unit's authors."""
    concepts = _index_concepts(author_concepts, gaps)
    by_author = repartition_by_row_count(
        author_concepts.join(concepts, "concept_id"),
        author_concepts.count(),
        "unit_id",
        "author_id",
    )
    seed_list = F.collect_list(F.struct("number", "works")).alias("seeds")
    profiles, num_authors = materialize_with_count(
        by_author.groupBy("unit_id", "author_id").agg(seed_list)
    )
    team_no = F.pmod(
        F.xxhash64("author_id"), F.ceil(F.col("staff") / TEAM_AUTHORS)
    ).alias("team_no")
    members = F.sort_array(F.collect_list(F.struct("author_id", "seeds"))).alias(
        "members"
    )
    teams = (
        with_total(profiles, ["unit_id"], F.lit(1), "staff")
        .groupBy("unit_id", team_no)
        .agg(members)
    )
    gaps_by_band = gaps.join(concepts, "concept_id").groupBy(
        "unit_id", F.expr(f"number div {BAND_CONCEPTS}").alias("band")
    )
    team_gaps = join_skewed(
        teams, gaps_by_band.agg(F.collect_set("number").alias("gaps")), ["unit_id"]
    )
    seed_indices = F.array_distinct(F.flatten("members.seeds")["number"])
    tile_rows = materialize(
        team_gaps.withColumns(
            {
                "block": _assign_block(
                    author_concepts, num_authors, "unit_id", "team_no"
                ),
                "numbers": seed_indices,
            }
        )
    )

    def select_top_authors(
        team: dict, band: range, relations: Relations
    ) -> Iterator[tuple]:
        offsets = np.array(team["gaps"]) - band.start
        points = np.column_stack(
            [
                _compute_band_points(member["seeds"], band, relations)[offsets]
                for member in team["members"]
            ]
        )
        top_indices = np.argsort(-points, kind="stable")[:, :k]
        for gap, member_indices, totals in zip(
            team["gaps"],
            top_indices.tolist(),
            np.take_along_axis(points, top_indices, 1).tolist(),
        ):
            for member_index, total in zip(member_indices, totals):
                if total:
                    yield team["unit_id"], team["members"][member_index][
                        "author_id"
                    ], gap, total

    return _select_candidates_by_tile(tile_rows, model, concepts, select_top_authors)
