"""Benchmark units against a manually curated list of peer organisations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.measures import location_quotient, share
from gapfolio.functions.text import words
from gapfolio.operators.output import compute_rank_offsets
from gapfolio.operators.panel import PAIR_KEYS, count_works
from gapfolio.operators.relational import first_per_key, grand_total, known, with_total
from gapfolio.settings import DEFAULTS, Settings, Years
from gapfolio.sources.storage import materialize

MIN_NAME_SIMILARITY = 0.5


def match_peer_names(
    peers: DataFrame, facts: DataFrame, min_similarity: float = MIN_NAME_SIMILARITY
) -> DataFrame:
    """Match each peer to the institution with the highest Jaccard similarity of name tokens.

    The match columns are null if no institution reaches ``min_similarity``.
    """

    def explode_tokens(df: DataFrame, name_col: str, size_col: str) -> DataFrame:
        tokenized = df.withColumn(
            "words", F.array_distinct(words(name_col))
        ).withColumn(size_col, F.size("words"))
        return tokenized.select(
            *df.columns, size_col, F.explode_outer("words").alias("word")
        )

    institutions = (
        facts.filter(F.col("unit_id_auto") == F.col("institution_ror"))
        .select(
            F.col("institution_ror").alias("unit_id"),
            F.col("unit_name_auto").alias("matched_name"),
        )
        .distinct()
    )
    overlap = F.count("*")
    candidates = (
        explode_tokens(institutions, "matched_name", "own_words")
        .join(explode_tokens(peers, "peer_name", "peer_words"), "word")
        .groupBy("line_no", "unit_id", "matched_name")
        .agg(
            (
                overlap / (F.max(F.col("own_words") + F.col("peer_words")) - overlap)
            ).alias("similarity")
        )
        .filter(F.col("similarity") >= min_similarity)
    )
    best_matches = first_per_key(
        candidates, ["line_no"], [F.desc("similarity"), "unit_id", "matched_name"]
    )
    return peers.select("line_no").join(best_matches, "line_no", "left")


def benchmark_against_peers(
    facts: DataFrame, peers: DataFrame, years: Years, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each unit's concept shares with those of the matched peers, excluding the unit itself."""
    peer_ids = (
        match_peer_names(peers, facts)
        .select("unit_id", F.lit(True).alias("is_peer"))
        .distinct()
    )
    work_counts = count_works(facts, PAIR_KEYS, settings, years).join(
        peer_ids, "unit_id", "left"
    )
    cells = materialize(work_counts.withColumn("is_peer", known("is_peer")))

    peer_indicator = F.col("is_peer").cast("int")
    peer_works = F.col("field_works") - peer_indicator * F.col("works")
    peer_total = grand_total(
        cells, peer_indicator * F.col("works")
    ) - peer_indicator * F.col("unit_works")
    share_unit = share("works", "unit_works")
    share_peers = share(peer_works, peer_total)
    return (
        with_total(cells, ["unit_id"], "works", "unit_works")
        .join(
            compute_rank_offsets(cells, ["concept_id"], F.col("is_peer")),
            ["concept_id", "works"],
        )
        .select(
            *PAIR_KEYS,
            "works",
            share_unit.alias("share_unit"),
            peer_works.alias("peer_works"),
            share_peers.alias("share_peers"),
            location_quotient(share_unit, share_peers).alias("peer_lq"),
            F.col("ahead").cast("int").alias("peers_ahead"),
        )
    )
