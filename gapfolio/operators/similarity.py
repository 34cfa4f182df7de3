"""Nearest-neighbour search over unit and author concept profiles.

Popular concepts appear in almost every profile, so a self-join on concept would approach a cross
join. Instead, profiles are partitioned into fixed-size tiles; each task scores its tile with one
matrix product and emits only the top-k neighbours per profile.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gapfolio.functions.measures import COMPARISON_DECIMALS, round_for_comparison
from gapfolio.operators.panel import PAIR_KEYS, count_works, filter_topic_rows
from gapfolio.operators.relational import (
    repartition_by_row_count,
    join_exploded,
    number_rows,
    zero_if_null,
    spread,
    top_per_key,
)
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources.storage import materialize, materialize_with_count

TOP_PEERS = 10
TOP_NEIGHBOURS = 5
UNIT_BLOCK = 256
AUTHOR_BLOCK = 512
AUTHOR_ORDERINGS = 10

_NEIGHBOURS_SCHEMA = "id STRING, other STRING, similarity DOUBLE, shared BIGINT"
_MIN_HASHES = 6
_COLUMNS_PER_PRODUCT = 4096
_QUERY_BLOCKS_PER_TASK = 8
# Cosine similarities within this margin may tie once rounded for ranking.
_TIE_MARGIN = 2 * 10**-COMPARISON_DECIMALS


def similar_units(
    facts: DataFrame,
    k: int = TOP_PEERS,
    settings: Settings = DEFAULTS,
    block_size: int = UNIT_BLOCK,
) -> DataFrame:
    """Find each unit's exact top ``k`` peers by cosine similarity of work counts per concept.

    Units are blocked by their dominant concept, and a within-block search gives each ``k`` initial peers.
    Each block's maximum weight per concept gives an upper bound on similarity, so a unit is then scored
    only against blocks that could contain a better peer. Blocks hold at most ``block_size`` units, or
    fewer if needed to give every core a block.
    """
    cells = count_works(facts, PAIR_KEYS, settings).withColumn(
        "concept", F.xxhash64("concept_id")
    )
    entries = F.sort_array(
        F.collect_list(F.struct("works", "concept")), asc=False
    ).alias("entries")
    profiles = cells.groupBy(F.col("unit_id").alias("id")).agg(
        entries, F.sqrt(F.sum(F.pow("works", 2))).alias("norm")
    )
    profiles, unit_count = materialize_with_count(profiles)
    block_size = min(
        block_size,
        max(
            k + 1,
            math.ceil(unit_count / facts.sparkSession.sparkContext.defaultParallelism),
        ),
    )
    numbered = number_rows(profiles, [F.slice("entries.concept", 1, 2), "id"], "number")
    candidates = materialize(
        numbered.withColumn("block", F.expr(f"(number - 1) div {block_size}"))
    )
    local_top_k = materialize(_top_k_per_block(candidates, candidates, k, block_size))

    lower_bounds = local_top_k.groupBy("id").agg(
        F.when(F.count("*") == k, F.min("similarity")).alias("floor")
    )
    weights = candidates.select("id", "block", "norm", F.inline("entries")).withColumn(
        "weight", F.expr("works / norm")
    )
    max_weights = materialize(
        weights.groupBy("concept", F.col("block").alias("visited")).agg(
            F.max("weight").alias("peak")
        )
    )
    blocks_to_probe = (
        join_exploded(spread(weights, "id"), max_weights, "concept")
        .where(F.col("visited") != F.col("block"))
        .groupBy("id", "visited")
        .agg(
            F.least(
                F.sum(F.col("weight") * F.col("peak")),
                F.sqrt(F.sum(F.pow("weight", 2))),
            ).alias("ceiling")
        )
        .join(lower_bounds, "id", "left")
        .where(F.col("ceiling") + _TIE_MARGIN >= zero_if_null("floor"))
    )
    queries = materialize(
        candidates.drop("block").join(
            blocks_to_probe.select("id", F.col("visited").alias("block")), "id"
        )
    )
    neighbours = local_top_k.unionByName(
        _top_k_per_block(queries, candidates, k, block_size)
    )
    ranked = top_per_key(
        neighbours,
        ["id"],
        [round_for_comparison("similarity").desc(), "other"],
        k,
        "rank",
    )
    return ranked.select("id", "other", "rank", "similarity", "shared").toDF(
        "unit_id", "peer_id", "peer_rank", "similarity", "shared_concepts"
    )


def _top_k_per_block(
    queries: DataFrame, candidates: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return each query's top ``k`` candidates in its ``block``, scoring queries in batches of bounded size."""

    def score_tile(query_batch: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        cosines = _inner_products(query_batch, block, "works") / np.outer(
            query_batch["norm"], block["norm"]
        )
        return _top_k_neighbours(
            query_batch["id"],
            block["id"],
            cosines,
            _inner_products(query_batch, block),
            k,
        )

    def group_by_tile(df: DataFrame) -> GroupedData:
        projected = df.select(
            "block", "party", "id", "norm", "entries.concept", "entries.works"
        )
        tiles = projected.toDF("block", "party", "id", "norm", "concepts", "works")
        return spread(tiles, "block", "party").groupBy("block", "party")

    batched_queries = queries.withColumn(
        "party", F.expr(f"(number - 1) div {_QUERY_BLOCKS_PER_TASK * block_size}")
    )
    replicated_candidates = candidates.join(
        batched_queries.select("block", "party").distinct(), "block"
    )
    return (
        group_by_tile(batched_queries)
        .cogroup(group_by_tile(replicated_candidates))
        .applyInPandas(score_tile, _NEIGHBOURS_SCHEMA)
    )


def similar_authors(
    facts: DataFrame,
    k: int = TOP_NEIGHBOURS,
    settings: Settings = DEFAULTS,
    block_size: int = AUTHOR_BLOCK,
    num_orderings: int = AUTHOR_ORDERINGS,
) -> DataFrame:
    """Find each author's approximate ``k`` nearest neighbours by Jaccard similarity of their concepts.

    Sorting by MinHash signature places similar profiles next to each other. Each of several orderings is
    split into tiles, so the cost is linear in the number of authors and identical profiles cause no skew.
    Neighbour selection is approximate; the similarities are exact.
    """
    rows = filter_topic_rows(facts, settings).select(
        F.col("author_id").alias("id"), F.xxhash64("concept_id").alias("concept")
    )
    by_author = repartition_by_row_count(rows, rows.count(), "id").groupBy("id")
    profiles, author_count = materialize_with_count(
        by_author.agg(F.collect_set("concept").alias("concepts"))
    )
    hashes = F.transform("concepts", lambda concept: F.xxhash64("ordering", concept))
    min_hashes = F.slice(F.sort_array(hashes), 1, _MIN_HASHES)
    replicated_profiles = profiles.withColumn(
        "ordering", F.explode(F.sequence(F.lit(1), F.lit(num_orderings)))
    )
    sort_keys = ["ordering", "min_hashes", F.xxhash64("ordering", "id"), "id"]
    tiled_profiles = number_rows(
        replicated_profiles.withColumn("min_hashes", min_hashes), sort_keys, "number"
    ).select("id", "concepts", F.expr(f"(number - 1) div {block_size}").alias("tile"))

    def score_tile(tile: pd.DataFrame) -> pd.DataFrame:
        # A tile can span consecutive orderings, so it may contain duplicate authors.
        tile = tile.drop_duplicates("id").sort_values("id")
        shared_counts = _inner_products(tile, tile).astype(float)
        sizes = shared_counts.diagonal()
        return _top_k_neighbours(
            tile["id"],
            tile["id"],
            shared_counts / (sizes[:, None] + sizes - shared_counts),
            shared_counts,
            k,
        )

    max_pairs = author_count * num_orderings * k
    neighbours = (
        repartition_by_row_count(tiled_profiles, max_pairs, "tile")
        .groupBy("tile")
        .applyInPandas(score_tile, _NEIGHBOURS_SCHEMA)
    )
    deduplicated = (
        repartition_by_row_count(neighbours, max_pairs, "id")
        .select("id", "other", "similarity")
        .distinct()
    )
    ranked = top_per_key(
        deduplicated, ["id"], [F.desc("similarity"), "other"], k, "rank"
    )
    return ranked.select("id", "other", "rank", "similarity").toDF(
        "author_id", "neighbour_id", "neighbour_rank", "similarity"
    )


def _inner_products(
    left: pd.DataFrame, right: pd.DataFrame, value_column: str | None = None
) -> np.ndarray:
    """Compute pairwise inner products of sparse rows in column chunks. Without ``value_column``, entries are 1."""
    combined = pd.concat([left, right])
    rows = np.repeat(np.arange(len(combined)), combined["concepts"].map(len))
    columns, vocabulary = pd.factorize(np.concatenate(combined["concepts"].to_list()))
    entries = (
        np.concatenate(combined[value_column].to_list()).astype(float)
        if value_column
        else np.ones(len(rows), np.float32)
    )
    products = np.zeros((len(left), len(right)), entries.dtype)
    for start in range(0, len(vocabulary), _COLUMNS_PER_PRODUCT):
        chunk = np.zeros(
            (len(combined), min(_COLUMNS_PER_PRODUCT, len(vocabulary) - start)),
            entries.dtype,
        )
        in_chunk = (columns >= start) & (columns < start + chunk.shape[1])
        chunk[rows[in_chunk], columns[in_chunk] - start] = entries[in_chunk]
        products += chunk[: len(left)] @ chunk[len(left) :].T
    return products


def _top_k_neighbours(
    query_ids: pd.Series,
    sorted_candidate_ids: pd.Series,
    similarity: np.ndarray,
    shared_counts: np.ndarray,
    k: int,
) -> pd.DataFrame:
    """Return each query's top ``k`` candidates with positive similarity, excluding itself; ties go to the lowest ID."""
    query_ids = query_ids.to_numpy()
    candidate_ids = sorted_candidate_ids.to_numpy()
    rows = np.arange(len(query_ids))
    remaining = np.where(similarity > 0, similarity.round(COMPARISON_DECIMALS), -1.0)
    self_idx = pd.Index(candidate_ids).get_indexer(query_ids)
    remaining[rows[self_idx >= 0], self_idx[self_idx >= 0]] = -1
    selected_pairs = []
    for _ in range(k):
        best_idx = remaining.argmax(axis=1)
        selected_pairs.append(
            np.stack([rows, best_idx])[:, remaining[rows, best_idx] >= 0]
        )
        remaining[rows, best_idx] = -1
    query_idx, candidate_idx = np.hstack(selected_pairs)
    metrics = {
        "similarity": similarity[query_idx, candidate_idx],
        "shared": shared_counts[query_idx, candidate_idx].astype(np.int64),
    }
    return pd.DataFrame(
        {"id": query_ids[query_idx], "other": candidate_ids[candidate_idx], **metrics}
    )
