"""Tests for nearest-neighbour search and fuzzy string matching, checked against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq

from gapfolio.operators import similarity
from gapfolio.operators.affiliations import cluster_affiliation_variants
from gapfolio.operators.spelling import build_edit_distance_edges
from gapfolio.plans.curation import affiliation_variant_clusters
from gapfolio.plans.definitions import definition
from gapfolio.sources.tables import read_table
from tests import brute_force
from tests.builders import make_fact, make_df
from tests.comparing import assert_matches_sql, assert_rows

SPELLINGS = [
    "ab",
    "aaaa",
    "école",
    "lab of north hill",
    "lab of north hills x",
    "school of optics université du nord",
]


def test_similar_units_are_exact_across_many_blocks(spark, odd_dir):
    peers = similarity.similar_units(
        read_table(spark, odd_dir, "work_facts"), block_size=5
    )
    assert_matches_sql(peers, definition("similar_units"), odd_dir)


def test_similar_authors_reach_90_percent_of_optimum_with_small_blocks(
    spark, medium_dir
):
    rows = pq.read_table(f"{medium_dir}/work_facts.parquet").to_pylist()
    profiles = brute_force.group_by_key(
        (r["author_id"], r["concept_id"]) for r in rows if r["concept_level"] in (2, 3)
    )

    def jaccard(left, right):
        return len(profiles[left] & profiles[right]) / len(
            profiles[left] | profiles[right]
        )

    optimal_total = sum(
        sum(sorted(jaccard(a, b) for b in profiles if b != a)[-5:]) for a in profiles
    )
    actual = similarity.similar_authors(
        read_table(spark, medium_dir, "work_facts"), block_size=32
    ).collect()
    assert all(
        row.similarity == jaccard(row.author_id, row.neighbour_id) > 0 for row in actual
    )
    assert sum(row.similarity for row in actual) >= 0.9 * optimal_total
    for author, neighbours in brute_force.group_by_key(
        (row.author_id, row) for row in actual
    ).items():
        ordered = sorted(
            neighbours, key=lambda row: (-row.similarity, row.neighbour_id)
        )
        assert [row.neighbour_rank for row in ordered] == [1, 2, 3, 4, 5][
            : len(ordered)
        ]
        assert len({author, *(row.neighbour_id for row in ordered)}) == len(ordered) + 1


def test_identical_profiles_get_five_neighbours_and_disjoint_profile_gets_none(spark):
    rows = [make_fact(None, f"a{n}", None) for n in range(300)] + [
        make_fact("w", "loner", concept="CB")
    ]
    neighbours_df = similarity.similar_authors(
        make_df(spark, "work_facts", rows), block_size=32
    )
    assert_rows(neighbours_df.groupBy("similarity").count(), [(1.0, 300 * 5)])


def add_typos(text, rng):
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(text))
        inserted = rng.choice(["", "a", "é", "\N{DESERET SMALL LETTER BEE}"])
        text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
    return text


def collect_similarity_links(spark, texts):
    rows = [(node, *scoped_text) for node, scoped_text in enumerate(texts)]
    edges = (
        build_edit_distance_edges(
            make_df(spark, "node BIGINT, scope STRING, text STRING", rows)
        )
        .filter("src <> dst")
        .distinct()
    )
    return [(texts[src], texts[dst]) for src, dst in edges.collect()]


def test_pair_is_linked_iff_within_edit_distance_two(spark):
    rng = random.Random(2)
    pairs = {
        (text, add_typos(text, rng))
        for base in SPELLINGS * 400
        for text in [add_typos(base, rng)]
    }
    scoped_pairs = [
        ((str(n), left), (str(n), right))
        for n, (left, right) in enumerate(sorted(pairs))
        if left != right
    ]
    assert_rows(
        collect_similarity_links(
            spark, [text for pair in scoped_pairs for text in pair]
        ),
        [
            (left, right)
            for left, right in scoped_pairs
            if brute_force.within_edit_distance(left[1], right[1], 2)
        ],
    )


def test_edges_preserve_components_for_short_long_and_templated_texts(spark):
    rng = random.Random(3)
    spellings = {add_typos(base, rng) for base in SPELLINGS * 50}
    spellings |= {f"hall of physics {rng.randrange(10**6)}" for _ in range(400)}
    texts = [("u1", text) for text in sorted(spellings)] + [
        ("u2", text) for text in SPELLINGS
    ]
    reference_edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if a[0] == b[0] and brute_force.within_edit_distance(a[1], b[1], 2)
    ]
    edges = collect_similarity_links(spark, texts)
    assert set(edges) <= set(reference_edges)
    assert brute_force.connected_components(
        texts, edges
    ) == brute_force.connected_components(texts, reference_edges)


def test_near_duplicates_are_connected_with_linear_edge_count(spark):
    letters = [chr(code) for code in range(0x4E00, 0x4E00 + 70)]
    texts = [
        ("u1", f"department of optics room {a} floor {b}")
        for a in letters
        for b in letters
    ]
    edges = collect_similarity_links(spark, texts)
    assert len(edges) <= 3 * len(texts)
    assert len(brute_force.connected_components(texts, edges)) == 1


def test_variant_clusters(spark, odd_dir):
    authorships = {
        (row["institution_ror"], variant, row["work_id"], row["author_id"])
        for row in pq.read_table(f"{odd_dir}/work_facts.parquet").to_pylist()
        if row["institution_ror"] and row["work_id"]
        if (
            variant := re.sub(
                r"[\W_]+", " ", (row["raw_affiliation"] or "").lower()
            ).strip()
        )
    }
    counts = Counter(authorship[:2] for authorship in authorships)
    edges = [
        (a, b)
        for a, b in combinations(counts, 2)
        if a[0] == b[0] and brute_force.within_edit_distance(a[1], b[1], 2)
    ]
    expected = [
        (
            *variant,
            counts[variant],
            min(cluster, key=lambda member: (-counts[member], member))[1],
            len(cluster),
        )
        for cluster in brute_force.connected_components(counts, edges)
        for variant in cluster
    ]
    assert edges
    assert_rows(affiliation_variant_clusters(spark, odd_dir), expected)


def test_variants_cluster_transitively_per_unit_ignoring_case_duplicates_and_blanks(
    spark,
):
    raw_affiliations = [
        "North Hill",
        "NORTH, hill!",
        "north hillab",
        "north hillabcd",
        "nörth väll",
        "?!",
        None,
    ]
    rows = [
        make_fact(f"w{n}", "a1", raw_affiliation=text)
        for n, text in enumerate(raw_affiliations)
    ]
    rows += [
        make_fact(work, "a1", unit, raw_affiliation="north hills")
        for work, unit in [("w", "u2"), (None, "u1")]
    ]
    assert_rows(
        cluster_affiliation_variants(
            make_df(
                spark,
                "work_facts",
                [*rows, *rows[2:], make_fact("w", "a1", None, raw_affiliation="x")],
            )
        ),
        [
            ("u1", "north hill", 2, "north hill", 3),
            ("u1", "north hillab", 1, "north hill", 3),
            ("u1", "north hillabcd", 1, "north hill", 3),
            ("u1", "nörth väll", 1, "nörth väll", 1),
            ("u2", "north hills", 1, "north hills", 1),
        ],
    )
