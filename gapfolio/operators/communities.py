"""Detect communities in the co-authorship network and compare them with the official units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.measures import share
from gapfolio.operators.modularity import Graph
from gapfolio.operators.network import (
    author_components,
    build_network,
    assign_group_ids,
)
from gapfolio.operators.people import get_main_institutions
from gapfolio.operators.relational import join_skewed, with_total
from gapfolio.sources.storage import materialize


def detect_coauthor_communities(facts: DataFrame) -> DataFrame:
    """Return each author's ``community_id`` and ``community_size``. The grouping is deterministic.

    Modularity is never lower than that of the baseline grouping by main institution: if the first
    run scores lower, detection is rerun, seeded with the institutions split by connected component.
    Authors without an institution are seeded by their largest work, or as singletons if that scores below the baseline.
    """
    network = build_network(facts)
    graph = Graph.of(
        network.bylines.select(
            "work_id", F.col("author_id").alias("node"), F.lit(1).alias("mass")
        )
    )
    communities = graph.communities()

    main_institutions = network.authors.join(
        get_main_institutions(facts, ["author_id"]), "author_id", "left"
    )
    baseline_modularity = graph.modularity(
        main_institutions.select(
            "author_id", _institution_key_with_fallback("author_id")
        )
    )
    if graph.modularity(communities) < baseline_modularity:
        connected_authors = graph.nodes.select(
            F.col("node").alias("author_id"), "largest_work"
        )
        components = materialize(
            main_institutions.join(author_components(network), "author_id").join(
                connected_authors, "author_id"
            )
        )
        work_seed, singleton_seed = (
            components.select(
                "author_id",
                F.concat(_institution_key_with_fallback(column), "component_id"),
            )
            for column in ("largest_work", "author_id")
        )
        communities = graph.communities(
            work_seed
            if graph.modularity(work_seed) >= baseline_modularity
            else singleton_seed
        )

    assignments = assign_group_ids(
        communities.withColumnRenamed("node", "author_id"), "community"
    )
    return network.authors.join(assignments, "author_id", "left").select(
        "author_id",
        F.coalesce("community_id", "author_id").alias("community_id"),
        F.coalesce("community_size", F.lit(1)).alias("community_size"),
    )


def _institution_key_with_fallback(fallback_column: str) -> Column:
    return F.to_json(
        F.array(
            "institution_ror",
            F.when(F.col("institution_ror").isNull(), F.col(fallback_column)),
        )
    )


def community_unit_overlap(communities: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the ``authors`` per community and main institution, and compute their share of each.

    A consistently low ``share_of_unit`` indicates a fragmented unit; a low ``share_of_community``
    indicates a community that spans several units. Authors without an institution are excluded.
    """
    main_institutions = get_main_institutions(facts, ["author_id"]).withColumnRenamed(
        "institution_ror", "unit_id"
    )
    overlap = materialize(
        communities.join(main_institutions, "author_id")
        .groupBy("community_id", "unit_id")
        .count()
    )
    unit_totals = overlap.groupBy("unit_id").agg(F.sum("count").alias("in_unit"))
    return join_skewed(
        with_total(overlap, ["community_id"], "count", "in_community"),
        unit_totals,
        ["unit_id"],
    ).select(
        "community_id",
        "unit_id",
        F.col("count").alias("authors"),
        share("count", "in_community").alias("share_of_community"),
        share("count", "in_unit").alias("share_of_unit"),
    )
