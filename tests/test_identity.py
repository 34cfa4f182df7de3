"""Test that the author audit flags synthetic blended and split profiles, but not normal profiles or name collisions."""

import random
from itertools import combinations

from gapfolio.operators import identity
from gapfolio.operators.identity import audit_author_profiles
from tests import brute_force
from tests.builders import authorship, concept, doc, make_df
from tests.comparing import assert_rows


def test_detects_blended_and_split_profiles(spark):
    def make_authorship(author, name, institution_id):
        return authorship(author, None, (institution_id, None, None), name=name)

    works = [
        *[([make_authorship("blend", "Al Vo", "north")], "optics")] * 2,
        *[([make_authorship("blend", "Al Vo", "south")], "soil")] * 2,
        *[([make_authorship("mover", "Bea Ix", "north")], "optics")] * 2,
        *[([make_authorship("mover", "Bea Ix", "south")], "optics")] * 2,
        *[([make_authorship("main", "Cy Moor", "east")], "tides")] * 2,
        ([make_authorship("duplicate", "MOOR, Cy", "east")], "waves"),
        ([make_authorship("namesake", "Cy Moor", "west")], "verse"),
        (
            [
                make_authorship("parent", "Di Lund", "east"),
                None,
                make_authorship("child", "Di Lund", "east"),
            ],
            "tides",
        ),
    ]
    docs = [
        doc(n, f"w{n}", authorships, [concept(topic)])
        for n, (authorships, topic) in enumerate(works)
    ]
    docs += [doc(99, "bare", None, None)]
    # These ORCIDs are synthetic.
    orcids = [
        ("blend", "9-1"),
        ("shared", "9-2"),
        ("shared", "9-3"),
        ("mover", "x/9-4"),
        ("alias", " 9-4"),
    ]
    orcids += [("parent", "nan"), ("child", "nan")]
    roster = [
        {"line_no": n, "author_id": author, "orcid": orcid}
        for n, (author, orcid) in enumerate(orcids)
    ]

    assert_rows(
        audit_author_profiles(
            make_df(spark, "work_docs", docs), make_df(spark, "roster", roster)
        ),
        [
            ("blend", "blended", "unrelated_works", 2, None, 4, True),
            ("shared", "blended", "several_orcids", 2, None, 0, True),
            ("main", "split", "same_name_and_circle", 2, "main", 2, False),
            ("duplicate", "split", "same_name_and_circle", 2, "main", 1, False),
            ("mover", "split", "same_orcid", 2, "mover", 4, True),
            ("alias", "split", "same_orcid", 2, "mover", 0, True),
        ],
    )


def test_audit_uses_all_coauthors_and_detects_splits_despite_name_collisions(spark):
    def make_work_doc(record_id, author, name, coauthor, topic):
        authorships = [
            authorship(f"first{record_id}"),
            authorship(author, name=name),
            authorship(coauthor),
        ]
        return doc(
            record_id,
            f"w{record_id}",
            [*authorships, authorship(f"last{record_id}")],
            [concept(topic)],
        )

    works = [
        ("main", "Cy Moor", "friend", "tides"),
        ("duplicate", "Cy Moor", "friend", "waves"),
        ("stranger", "Cy Moor", "nobody", "verse"),
        *[
            ("broad", "Al Vo", "mentor", topic)
            for topic in ("optics", "optics", "soil", "soil")
        ],
    ]
    docs = [make_work_doc(record_id, *fields) for record_id, fields in enumerate(works)]
    docs += [
        doc(
            99,
            "joint",
            [authorship("parent", name="Cy Moor"), authorship("child", name="Cy Moor")],
        )
    ]
    audit_df = audit_author_profiles(
        make_df(spark, "work_docs", docs), make_df(spark, "roster", [])
    )
    assert_rows(
        audit_df.select("author_id", "finding"),
        [("main", "split"), ("duplicate", "split")],
    )


def test_works_sharing_only_a_coauthor_form_a_cluster(spark):
    optics = [("optics", None)] * 2
    soil = [("soil", None)] * 2
    works_by_author = {
        "second": [*optics, ("tides", "ann"), ("verse", "ann")],
        "third": [*optics, *soil, ("tides", "bob"), ("verse", "bob")],
        "both": [
            ("optics", "cat"),
            ("soil", "cat"),
            ("tides", "dan"),
            ("verse", "dan"),
        ],
        "strays": [*optics, ("tides", "eve"), ("verse", "fay")],
        "joined": [*optics, ("optics", "gus"), ("tides", "gus"), ("verse", "gus")],
    }
    works = [
        (author, *fields)
        for author, author_works in works_by_author.items()
        for fields in author_works
    ]
    docs = [
        doc(
            n,
            f"w{n}",
            [authorship(author), authorship(coauthor or f"guest{n}")],
            [concept(topic)],
        )
        for n, (author, topic, coauthor) in enumerate(works)
    ]
    audit_df = audit_author_profiles(
        make_df(spark, "work_docs", docs), make_df(spark, "roster", [])
    )
    assert_rows(
        audit_df.select("author_id", "reason", "profiles"),
        [
            ("second", "unrelated_works", 2),
            ("third", "unrelated_works", 3),
            ("both", "unrelated_works", 2),
        ],
    )


def test_cluster_counts_match_brute_force_when_most_works_exceed_coauthor_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(identity, "LEADING_COAUTHORS", 1)
    rng = random.Random(4)
    author_sets = [
        {f"a{n}" for n in rng.sample(range(90), rng.choice([2, 3, 3, 7]))}
        for _ in range(190)
    ]
    expected = []
    for author in set().union(*author_sets):
        works = [n for n, authors in enumerate(author_sets) if author in authors]
        edges = [
            (left, right)
            for left, right in combinations(works, 2)
            if len(author_sets[left] & author_sets[right]) > 1
        ]
        num_clusters = sum(
            len(component) > 1
            for component in brute_force.connected_components(works, edges)
        )
        expected += [(author, num_clusters)] * (num_clusters > 1)
    docs = [
        doc(n, f"w{n}", list(map(authorship, authors)))
        for n, authors in enumerate(author_sets)
    ]
    audit_df = audit_author_profiles(
        make_df(spark, "work_docs", docs), make_df(spark, "roster", [])
    )
    assert len(expected) > 10
    assert_rows(audit_df.select("author_id", "profiles"), expected)
