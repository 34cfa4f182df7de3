"""Test graph algorithms against brute-force references, using small blocks to exercise multi-block code paths."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gapfolio.operators import communities, network
from gapfolio.operators.components import with_component
from gapfolio.operators.cooccurrence import shared_works
from gapfolio.operators.modularity import Graph
from gapfolio.operators.relational import number_rows, union_all
from gapfolio.sources.tables import read_table
from tests import brute_force
from tests.builders import make_fact, make_df
from tests.comparing import assert_rows


def generate_random_network():
    """Generate fact rows with small teams, two large overlapping works, a hub, a disconnected pair and isolated authors."""
    rng = random.Random(2)
    author_lists = [rng.sample(range(300), rng.randint(1, 4)) for _ in range(120)]
    author_lists += [
        range(150),
        range(100, 230),
        [900, 901],
        [902],
        *[[7, n] for n in range(400, 440)],
    ]
    rows = [
        make_fact(f"w{n}", f"a{author}")
        for n, authors in enumerate(author_lists)
        for author in authors
    ]
    return [
        *rows,
        *rows[:20],
        make_fact(None, "a903"),
        make_fact(None, "a904"),
        make_fact(None, "a7"),
    ]


def test_connected_components_handle_chains_hubs_and_loops_across_blocks(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(600)] + [(700, n) for n in range(700, 1000)]
    edges += [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(300)
    ]
    nodes = spark.range(1650).toDF("node")
    result = with_component(
        nodes, make_df(spark, "src BIGINT, dst BIGINT", edges * 2), block_edges=60
    ).collect()
    components = brute_force.group_by_key((row.component, row.node) for row in result)
    assert len(result) == 1650
    assert set(map(frozenset, components.values())) == brute_force.connected_components(
        range(1650), edges
    )


def test_coauthor_counts_are_exact_with_large_overlapping_works(spark):
    rows = generate_random_network()
    expected = Counter(author for author, _ in brute_force.coauthor_edge_weights(rows))
    counts = network.count_coauthors(
        network.build_network(make_df(spark, "work_facts", rows))
    )
    assert_rows(
        counts,
        [(author, expected[author]) for author in {row["author_id"] for row in rows}],
    )


def test_coauthor_counts_avoid_pair_explosion_for_large_work(spark):
    facts = spark.range(100_000).select(
        F.lit("w").alias("work_id"), F.col("id").cast("string").alias("author_id")
    )
    counts = network.count_coauthors(network.build_network(facts))
    assert_rows(counts.groupBy("coauthors").count(), [(99_999, 100_000)])


def test_coauthor_counts_avoid_pair_explosion_for_large_overlapping_works(spark):
    author_dfs = [
        spark.range(0, 100_000).withColumn("work_id", F.lit("w1")),
        spark.range(50_000, 140_000),
    ]
    facts = (
        union_all(author_dfs)
        .fillna("w2")
        .select("work_id", F.col("id").cast("string").alias("author_id"))
    )
    counts = network.count_coauthors(network.build_network(facts))
    assert_rows(
        counts.groupBy("coauthors").count(),
        [(99_999, 50_000), (139_999, 50_000), (89_999, 40_000)],
    )


def test_influence_is_within_one_percent_of_exact_pagerank(spark):
    rows = generate_random_network()
    author_index = {
        author: n for n, author in enumerate(sorted({row["author_id"] for row in rows}))
    }
    weights = np.zeros((len(author_index), len(author_index)))
    for (left, right), weight in brute_force.coauthor_edge_weights(rows).items():
        weights[author_index[left], author_index[right]] = weight
    weighted_degrees = weights.sum(axis=0)
    transition_matrix = np.where(
        weighted_degrees > 0,
        weights / np.maximum(weighted_degrees, 1),
        1 / len(author_index),
    )
    expected = np.linalg.solve(
        np.eye(len(author_index)) - 0.85 * transition_matrix,
        np.full(len(author_index), 0.15),
    )

    result = sorted(
        network.influence(
            network.build_network(make_df(spark, "work_facts", rows))
        ).collect()
    )
    assert [row.influence for row in result] == pytest.approx(list(expected), rel=0.01)
    assert [row.link_weight for row in result] == list(weighted_degrees)


def test_influence_without_edges(spark):
    graph = network.build_network(
        make_df(spark, "work_facts", [make_fact("w", "a1"), make_fact(None, "a2")])
    )
    assert_rows(network.influence(graph), [("a1", 1.0, 0), ("a2", 1.0, 0)])


def test_distance_traverses_full_chain_and_returns_smallest_contact_id(spark):
    chain = [
        make_fact(f"w{n}", f"c{n + step}", "elsewhere")
        for n in range(6)
        for step in (0, 1)
    ]
    links = [
        make_fact("x", "m2", "home"),
        make_fact("x", "c0", None),
        make_fact("y", "m1", None),
        make_fact("y", "c0", None),
    ]
    facts = make_df(
        spark,
        "work_facts",
        [*chain, *links, make_fact(None, "m1", "home"), make_fact("z", "far")],
    )
    assert_rows(
        network.collaboration_distance(facts, "home"),
        [
            ("m1", 0, "m1"),
            ("m2", 0, "m2"),
            ("far", None, None),
            *[(f"c{n}", n + 1, "m1") for n in range(7)],
        ],
    )


def test_detects_communities_within_single_institution(spark):
    teams = [[f"{team}{n}" for n in range(6)] for team in "abcd"]
    author_lists = [trio for team in teams for trio in combinations(team, 3)] + [
        ("a0", "b0"),
        ("b1", "c1"),
        ("alone",),
    ]
    rows = [
        make_fact(f"w{n}", author)
        for n, authors in enumerate(author_lists)
        for author in authors
    ]
    assert_rows(
        communities.detect_coauthor_communities(make_df(spark, "work_facts", rows)),
        [
            ("alone", "alone", 1),
            *[(author, team[0], 6) for team in teams for author in team],
        ],
    )


def test_communities_are_connected_and_at_least_as_modular_as_institutions(
    spark, medium_dir
):
    rows = pq.read_table(f"{medium_dir}/work_facts.parquet").to_pylist()
    weights = brute_force.coauthor_edge_weights(rows)
    affiliations = {
        (row["author_id"], row["institution_ror"], row["work_id"]) for row in rows
    }
    work_counts = Counter(
        (author, unit) for author, unit, work in affiliations if unit and work
    )
    institution_by_author = {row["author_id"]: row["author_id"] for row in rows}
    institution_by_author.update(
        sorted(
            work_counts, key=lambda pair: (-work_counts[pair], pair[1]), reverse=True
        )
    )

    result = communities.detect_coauthor_communities(
        read_table(spark, medium_dir, "work_facts")
    ).collect()
    labels = {row.author_id: row.community_id for row in result}
    assert (
        len(result) == len(institution_by_author)
        and labels.keys() == institution_by_author.keys()
    )
    assert brute_force.modularity(weights, labels) >= brute_force.modularity(
        weights, institution_by_author
    )
    assert all(
        labels[author] in component
        for component in brute_force.connected_components(labels, weights)
        for author in component
    )


def test_communities_are_independent_of_partitioning_and_no_merge_improves_modularity(
    spark,
):
    rows = [
        row
        for row in generate_random_network()
        if row["work_id"] not in (None, "w120", "w121")
    ]
    memberships = list({(row["work_id"], row["author_id"], 1) for row in rows})
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.enabled", False)
    membership_dfs = [
        make_df(spark_session, "work_id STRING, node STRING, mass INT", memberships)
        for spark_session in (spark, session)
    ]
    graphs = Graph.of(membership_dfs[0]), Graph.of(membership_dfs[1], slice_members=2)
    assignments, repartitioned_assignments = (graph.communities() for graph in graphs)
    assert_rows(assignments, repartitioned_assignments.collect())

    labels = dict(assignments.collect())
    weights = brute_force.coauthor_edge_weights(rows)
    modularity = brute_force.modularity(weights, labels)
    assert graphs[0].modularity(assignments) == pytest.approx(modularity)
    for target_label, source_label in {
        (labels[left], labels[right]) for left, right in weights
    }:
        merged = {
            node: target_label if label == source_label else label
            for node, label in labels.items()
        }
        assert brute_force.modularity(weights, merged) <= modularity + 1e-12


def test_community_detection_avoids_pair_explosion_for_large_work_without_institutions(
    spark,
):
    # A self-join on this work's authors would produce 2.5 billion rows.
    large_work = spark.range(50_000).selectExpr(
        "'huge' AS work_id", "concat('m', id) AS author_id"
    )
    small_work = make_df(
        spark, "work_facts", [make_fact("w1", "a1"), make_fact("w1", "a2", "u2")]
    )
    result = communities.detect_coauthor_communities(
        union_all([small_work, large_work])
    )
    assert_rows(
        result.groupBy("community_id", "community_size").count(),
        [("m0", 50_000, 50_000), ("a1", 2, 2)],
    )


def test_community_detection_restarts_from_institutions_when_modularity_is_lower(
    spark, monkeypatch
):
    original_communities = Graph.communities

    def assign_single_community_unless_seeded(graph, start=None):
        return (
            graph.nodes.select("node", F.lit(1))
            if start is None
            else original_communities(graph, start)
        )

    monkeypatch.setattr(Graph, "communities", assign_single_community_unless_seeded)
    rows = [
        make_fact(work, f"{work}{n}", unit)
        for work, unit in (("a", "u1"), ("b", "u2"), ("c", None))
        for n in range(3)
    ]
    result = communities.detect_coauthor_communities(make_df(spark, "work_facts", rows))
    assert_rows(result, [(row["author_id"], f"{row['work_id']}0", 3) for row in rows])


def test_community_unit_overlap(spark):
    unit_by_author = {"a1": "u1", "a2": "u1", "a3": "u2", "a4": "u2", "a5": None}
    facts = make_df(
        spark,
        "work_facts",
        [make_fact("w", author, unit) for author, unit in unit_by_author.items()] * 2,
    )
    assignments = make_df(
        spark,
        "author_id STRING, community_id STRING",
        list(zip(unit_by_author, ["a1", "a1", "a1", "a4", "a4"])),
    )
    assert_rows(
        communities.community_unit_overlap(assignments, facts),
        [
            ("a1", "u1", 2, 2 / 3, 1.0),
            ("a1", "u2", 1, 1 / 3, 0.5),
            ("a4", "u2", 1, 1.0, 0.5),
        ],
    )


def test_pairs_are_counted_once_when_work_is_sliced(spark):
    all_members = [f"m{n:02}" for n in range(23)]
    members_by_work = {
        "large": all_members,
        "copy": ["m01", "m02"],
        "again": ["m01", "m02"],
        "one": ["m01"],
    }
    memberships = [
        (work, member)
        for work, members in members_by_work.items()
        for member in members
    ]
    expected = {
        pair: (1, 1 / 22) for pair in combinations(members_by_work["large"], 2)
    } | {("m01", "m02"): (3, 2 + 1 / 22)}
    pairs = shared_works(
        make_df(spark, "work_id STRING, member STRING", memberships), slice_members=4
    )
    assert_rows(pairs, [(*pair, *metrics) for pair, metrics in expected.items()])


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_rows(
        number_rows(session.range(500), [F.desc("id")], "number"),
        [(n, 500 - n) for n in range(500)],
    )
