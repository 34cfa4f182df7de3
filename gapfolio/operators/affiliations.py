"""Affiliation reports that help curators write alias rules and review unit assignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.documents import is_author_fallback_unit
from gapfolio.functions.text import plain_text
from gapfolio.operators.components import with_component
from gapfolio.operators.relational import (
    first_per_key,
    max_text_per_key,
    known,
    join_skewed,
    top_per_key,
    with_row_ids,
)
from gapfolio.operators.spelling import build_edit_distance_edges
from gapfolio.sources.storage import materialize

SAMPLE_SIZE = 20


def _normalize_affiliations(facts: DataFrame) -> DataFrame:
    """Return authorships with a non-empty, plain-text ``affiliation``, normalized per authorship, not per concept."""
    columns = (
        "work_id",
        "author_id",
        "institution_ror",
        is_author_fallback_unit(F.col("unit_id_auto")).alias("unresolved"),
    )
    raw = (
        facts.filter(known("work_id", "raw_affiliation"))
        .select("raw_affiliation", *columns)
        .distinct()
    )
    normalized = raw.withColumn("affiliation", plain_text("raw_affiliation")).drop(
        "raw_affiliation"
    )
    return materialize(normalized).filter(F.col("affiliation") != "")


def find_unresolved_affiliations(facts: DataFrame) -> DataFrame:
    """Return affiliations that fell back to a per-author unit, with their most frequent institution elsewhere."""
    affiliations = _normalize_affiliations(facts)
    authorship_count = F.count_distinct("work_id", "author_id")
    unresolved = (
        affiliations.filter("unresolved")
        .groupBy("affiliation")
        .agg(
            authorship_count.alias("authorships"),
            F.count_distinct("author_id").alias("authors"),
        )
    )
    support = (
        affiliations.filter(known("institution_ror"))
        .groupBy("affiliation", F.col("institution_ror").alias("suggested_ror"))
        .agg(authorship_count.alias("support"))
    )
    suggestions = first_per_key(
        support, ["affiliation"], [F.desc("support"), "suggested_ror"]
    )
    return unresolved.join(suggestions, "affiliation", "left").fillna(0, ["support"])


def cluster_affiliation_variants(facts: DataFrame) -> DataFrame:
    """Cluster each institution's affiliation spellings by transitively linking those within edit distance 2.

    The ``canonical`` spelling of a cluster is the one with the most authorships.
    """
    variant_counts = (
        _normalize_affiliations(facts.filter(known("institution_ror")))
        .groupBy(
            F.col("institution_ror").alias("unit_id"),
            F.col("affiliation").alias("variant_text"),
        )
        .agg(F.count_distinct("work_id", "author_id").alias("authorships"))
    )
    variants = with_row_ids(variant_counts, "node")
    edges = build_edit_distance_edges(
        variants.select("node", "unit_id", "variant_text").toDF("node", "scope", "text")
    )
    members = with_component(variants, edges)
    clusters = members.groupBy("component").agg(
        F.min(F.struct(-F.col("authorships"), "variant_text"))["variant_text"].alias(
            "canonical"
        ),
        F.count("*").alias("cluster_size"),
    )
    return join_skewed(members, clusters, ["component"]).select(
        "unit_id", "variant_text", "authorships", "canonical", "cluster_size"
    )


def sample_for_review(
    facts: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` authorships per resolved unit, each with its sampling ``weight``.

    Sampling uses a seeded hash of the authorship, so row order and duplicates do not affect it.
    """
    keys = ("unit_id_auto", "work_id", "author_id")
    authorships = materialize(
        max_text_per_key(
            facts.filter(known("work_id")), keys, "raw_affiliation", "raw_affiliation"
        )
    )
    populations = authorships.groupBy("unit_id_auto").agg(
        F.count("*").alias("population")
    )
    sampled = top_per_key(
        authorships,
        ["unit_id_auto"],
        [F.xxhash64(F.lit(seed), *keys), *keys[1:]],
        sample_size,
        "draw",
    )
    weight = F.col("population") / F.least("population", F.lit(sample_size))
    return sampled.join(populations, "unit_id_auto").select(
        *keys, "raw_affiliation", "population", weight.alias("weight")
    )
