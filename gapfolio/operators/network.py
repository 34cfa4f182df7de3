"""The co-authorship network: two authors have one edge for every work they share.

A work with n authors implies n(n-1)/2 edges, so edges are never materialized. The network is stored as
a bipartite graph of author-work memberships, and values propagate from authors to works and back.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.operators.components import build_star_edges, with_component
from gapfolio.operators.panel import PAIR_KEYS, filter_topic_rows
from gapfolio.operators.relational import (
    first_per_key,
    known,
    join_skewed,
    number_rows,
    zero_if_null,
    spread,
    union_all,
    with_row_ids,
    with_total,
)
from gapfolio.settings import DEFAULTS, Settings, Years
from gapfolio.sources.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release_scratch_tables,
)

DAMPING = 0.85
_WORD_BITS = 64


class Network(NamedTuple):
    """Materialized tables that describe the network.

    Attributes:
        authors: every ``author_id``, with their ``joint_works`` and total ``link_weight``.
        bylines: ``work_id``, ``author_id`` and author count (``size``) for works with multiple authors.
    """

    authors: DataFrame
    bylines: DataFrame


def build_network(facts: DataFrame) -> Network:
    """Build the network of all authors in the facts, without filtering by level, unit or year."""
    memberships = materialize(facts.select("work_id", "author_id").distinct())
    with_sizes = with_total(
        memberships.filter(known("work_id")), ["work_id"], F.lit(1), "size"
    )
    bylines = materialize(with_sizes.filter(F.col("size") > 1))
    authors = (
        union_all([bylines, memberships.select("author_id")])
        .groupBy("author_id")
        .agg(
            F.count("size").alias("joint_works"),
            zero_if_null(F.sum(F.col("size") - 1)).alias("link_weight"),
        )
    )
    return Network(materialize(authors), bylines)


def assign_group_ids(members: DataFrame, group_col: str) -> DataFrame:
    """Replace an arbitrary group label with ``<group_col>_id`` (its minimum author ID) and ``<group_col>_size``."""
    groups = members.groupBy(group_col).agg(
        F.min("author_id").alias(f"{group_col}_id"),
        F.count("*").alias(f"{group_col}_size"),
    )
    return join_skewed(members, groups, [group_col]).select(
        "author_id", f"{group_col}_id", f"{group_col}_size"
    )


def author_components(network: Network) -> DataFrame:
    """Return each author's connected component as ``component_id`` and ``component_size``."""
    edges = build_star_edges(
        network.bylines.withColumnRenamed("author_id", "node"), ["work_id"]
    )
    return assign_group_ids(
        with_component(network.authors.withColumn("node", F.col("author_id")), edges),
        "component",
    )


def assign_representatives(memberships: DataFrame) -> DataFrame:
    """Return each author's ``works`` count and representative (``stand_in``): the minimum ID with identical works.

    Most authors on a very large byline have identical works, so quadratic operations run once per representative.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "work_id")) for seed in (0, 1)]
    fingerprints = memberships.groupBy("author_id").agg(
        F.count("*").alias("works"), F.struct(*hashes).alias("profile")
    )
    representatives = fingerprints.groupBy("profile").agg(
        F.min("author_id").alias("stand_in")
    )
    return join_skewed(fingerprints, representatives, ["profile"]).drop("profile")


def count_coauthors(network: Network) -> DataFrame:
    """Compute the exact number of distinct ``coauthors`` per author.

    Counts are computed once per representative (see ``assign_representatives``). An author's largest work is
    counted from its size and never exploded. Their other works add only the co-authors not on that work.
    Bylines are compared as bitsets of 64 authors per row, numbered so that the authors of a large work are
    contiguous. Authors whose largest work is a different one are joined to a work's bitsets in slices
    distributed across tasks.
    """
    largest_works = first_per_key(
        network.bylines, ["author_id"], [F.desc("size"), "work_id"]
    )
    author_profiles = largest_works.withColumnRenamed("work_id", "home").join(
        assign_representatives(network.bylines), "author_id"
    )
    indexed_authors = number_rows(
        author_profiles, ["home", "stand_in", "author_id"], "number"
    )
    indexed_bylines = network.bylines.drop("size").join(indexed_authors, "author_id")
    word_index = F.expr(f"number div {_WORD_BITS}")
    bit_mask = F.expr(f"shiftleft(1L, int(number % {_WORD_BITS}))")
    bit_sets = materialize(
        indexed_bylines.groupBy("work_id", word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )
    representative_slices = (
        indexed_bylines.filter(
            (F.col("work_id") != F.col("home"))
            & (F.col("author_id") == F.col("stand_in"))
        )
        .groupBy("work_id", "home", word_index.alias("slice_no"))
        .agg(F.collect_list("stand_in").alias("visitors"))
    )
    other_work_bits = (
        spread(
            join_skewed(representative_slices, bit_sets, ["work_id"]),
            "slice_no",
            "word",
        )
        .withColumn("stand_in", F.explode("visitors"))
        .groupBy("slice_no", "word", "stand_in", "home")
        .agg(F.bit_or("bits").alias("bits"))
    )
    extra_coauthor_count = F.bit_count(
        F.col("bits").bitwiseAND(F.bitwise_not(zero_if_null("home_bits")))
    )
    joined_bits = join_skewed(
        other_work_bits,
        bit_sets.toDF("home", "word", "home_bits"),
        ["home", "word"],
        "left",
    )
    counts = join_skewed(
        indexed_authors,
        joined_bits.groupBy("stand_in").agg(
            F.sum(extra_coauthor_count).alias("strangers")
        ),
        ["stand_in"],
        "left",
    )
    coauthor_count = zero_if_null(F.col("size") - 1) + zero_if_null("strangers")
    return network.authors.join(counts, "author_id", "left").select(
        "author_id", coauthor_count.alias("coauthors")
    )


def influence(
    network: Network, damping: float = DAMPING, tolerance: float = 0.01
) -> DataFrame:
    """Compute weighted PageRank, scaled to a mean of 1, with each value's relative error within ``tolerance``.

    Isolated authors redistribute their rank uniformly, which only scales the result, so this
    solves rank = 1 + damping * (incoming rank) and rescales at the end. In that form the maximum
    residual bounds every relative error. The graph is undirected, so Chebyshev semi-iteration
    applies and needs under a third of the steps of plain power iteration.
    """
    has_edges = F.col("link_weight") > 0
    author_count, linked_count, mean_weight = network.authors.agg(
        F.count("*"),
        F.count_if(has_edges),
        F.avg(F.when(has_edges, F.col("link_weight"))),
    ).first()
    initial_rank = 1 + damping / (1 - damping) * F.col("link_weight") / (
        mean_weight or 1
    )
    # Replace the long IDs with numeric surrogate keys to reduce shuffle size in each iteration.
    authors = with_row_ids(network.authors, "author")
    works = with_row_ids(network.bylines.select("work_id").distinct(), "work")
    bylines = materialize(
        network.bylines.join(authors, "author_id")
        .join(works, "work_id")
        .select("author", "work")
    )
    initial_state = authors.filter(has_edges).select(
        "author", "joint_works", "link_weight", initial_rank.alias("rank")
    )

    scale = (1 - damping) / (
        1 - damping * (author_count - linked_count) / max(author_count, 1)
    )
    ranked = authors.join(
        _iterate_pagerank(initial_state, bylines, damping, tolerance), "author", "left"
    )
    release_scratch_tables(works, bylines)
    return ranked.select(
        "author_id",
        (F.coalesce("rank", F.lit(1.0)) * scale).alias("influence"),
        "link_weight",
    )


def _iterate_pagerank(
    initial_state: DataFrame, bylines: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate until no rank changes by more than ``tolerance``.

    Each iteration sums rank contributions per work. Authors receive their works' totals minus their own contributions.
    """
    state = initial_state.withColumn("previous", F.col("rank"))
    scratch_table = initial_state
    acceleration = 1.0
    for iteration in count(1):
        contributions = state.withColumn("offer", F.col("rank") / F.col("link_weight"))
        work_totals = (
            bylines.join(contributions, "author")
            .groupBy("work")
            .agg(F.sum("offer").alias("pool"))
        )
        # Union the author state into the aggregation of work totals to avoid an extra join.
        messages = union_all(
            [contributions, join_skewed(bylines, work_totals, ["work"]).drop("work")]
        )
        author_totals = messages.groupBy("author").agg(
            *[F.sum(name).alias(name) for name in messages.drop("author").columns]
        )
        next_rank = 1 + damping * (
            F.col("pool") - F.col("offer") * F.col("joint_works")
        )
        next_state, (residual,) = materialize_with_metrics(
            author_totals.select(*state.columns, next_rank.alias("next")),
            F.max(F.abs(F.col("next") - F.col("rank"))),
        )
        release_scratch_tables(scratch_table)
        scratch_table = next_state
        if (residual or 0) <= tolerance:
            break
        accelerated_rank = F.col("previous") + acceleration * (
            F.col("next") - F.col("previous")
        )
        state = next_state.withColumns(
            {"rank": accelerated_rank, "previous": F.col("rank")}
        ).drop("next")
        acceleration = 1 / (
            1 - damping**2 * acceleration / (2 if iteration == 1 else 4)
        )
    return next_state.select("author", F.col("next").alias("rank"))


def collaboration_distance(
    facts: DataFrame, unit_id: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each author's ``hops`` to the unit's nearest member (``contact_id``); both are null if unreachable.

    Runs a multi-source breadth-first search from all unit members until the frontier is empty.
    """
    network = build_network(facts)
    members = (
        facts.filter(F.col(settings.unit_column) == unit_id)
        .select("author_id")
        .distinct()
    )
    frontier, frontier_size = materialize_with_count(
        members.withColumns({"hops": F.lit(0), "contact_id": F.col("author_id")})
    )
    layers = [frontier]
    min_contact_id = F.min("contact_id").alias("contact_id")
    while frontier_size:
        works = (
            network.bylines.join(frontier, "author_id")
            .groupBy("work_id")
            .agg(min_contact_id)
        )
        # Any neighbour that has already been visited is in one of the last two layers.
        unvisited = join_skewed(network.bylines, works, ["work_id"]).join(
            union_all(layers[-2:]), "author_id", "left_anti"
        )
        frontier, frontier_size = materialize_with_count(
            unvisited.groupBy("author_id").agg(
                F.lit(len(layers)).alias("hops"), min_contact_id
            )
        )
        layers.append(frontier)
    return network.authors.select("author_id").join(
        union_all(layers), "author_id", "left"
    )


def connected_critical_mass(
    facts: DataFrame, years: Years, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count teams (connected components of co-authors) per unit and concept, and flag if any reaches the threshold."""
    topic_rows = filter_topic_rows(
        facts, settings, having=["unit_id", "work_id"], years=years
    )
    memberships = materialize(
        topic_rows.select(*PAIR_KEYS, "work_id", "author_id").distinct()
    )
    node_key = F.to_json(F.array(*PAIR_KEYS, "author_id"))
    nodes = memberships.drop("work_id").distinct().withColumn("node", node_key)
    edges = build_star_edges(
        memberships.withColumn("node", node_key), [*PAIR_KEYS, "work_id"]
    )
    teams = (
        with_component(nodes, edges)
        .groupBy(*PAIR_KEYS, "component")
        .agg(F.count("*").alias("members"))
    )
    return teams.groupBy(*PAIR_KEYS).agg(
        F.sum("members").alias("authors"),
        F.count("*").alias("teams"),
        F.max("members").alias("largest_team"),
        (F.max("members") >= settings.threshold).alias("has_connected_mass"),
    )
