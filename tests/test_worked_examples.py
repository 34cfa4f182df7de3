"""Test named queries on small datasets against hand-computed results, including ties, nulls and thresholds."""

import math
from functools import partial

import pyarrow.parquet as pq
import pytest

from gapfolio.plans import analysis, curation, harvest, network
from gapfolio.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    make_arrow_table,
    at,
    authorship,
    concept,
    doc,
    make_fact,
    with_line_numbers,
    page,
    make_roster,
    work,
)
from tests.comparing import assert_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes tables to Parquet and runs a query on them. Omitted tables are empty."""

    def run_query(query, **tables):
        for name in TABLE_SCHEMAS:
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        return query(spark, str(tmp_path))

    return run_query


def works(count, unit="u1", concept="CA", year=2023, **overrides):
    """Build fact rows for `count` works in one unit, concept and year, each with a distinct author."""
    return [
        make_fact(
            f"{unit}{concept}{year}-{n}",
            f"{unit}a{n}",
            unit,
            concept,
            year,
            **overrides,
        )
        for n in range(count)
    ]


def baseline(concept_id, *counts):
    """Build concept baseline rows for consecutive years ending in 2023."""
    return [
        (concept_id, year, count)
        for year, count in enumerate(counts, 2024 - len(counts))
    ]


def staff(*records):
    return [{"line_no": line_no, **record} for line_no, record in enumerate(records, 1)]


def test_gap_history_ignores_later_years(run):
    facts = [
        *works(2, year=2020),
        *works(1),
        *works(3, concept="CB"),
        *works(1, year=2024),
    ]
    baseline_rows = [*baseline("CA", 1, 1, 1, 1, 1, 1, 1, 256), *baseline("CB", 256)]
    assert_rows(
        run(analysis.gap_history, work_facts=facts * 2, concept_baseline=baseline_rows),
        [
            ("u1", "CA", 2020, 2, 1.0, None, 0.0, 1),
            ("u1", "CA", 2023, 1, 0.5, 1.0, 0.5, 1),
            ("u1", "CB", 2023, 3, 1.5, None, 0.0, 0),
            ("u1", "CA", 2024, 1, None, 1.0, 1.0, 0),
        ],
    )


def test_settings_sensitivity(run):
    facts = [
        *works(1, year=2020),
        *works(3),
        *works(1, concept="CB", year=2020),
        *works(1, concept="CB"),
    ]
    facts += [
        make_fact(None, "a", concept="CC", year=2020),
        *works(1, concept="CC"),
        make_fact("w", "a", "undated", year=None),
    ]
    critical_mass_counts = {2: 3, 4: 1, 6: 0, 8: 0}
    assert_rows(
        run(analysis.settings_sensitivity, work_facts=facts),
        [
            (
                "u1",
                threshold,
                lookback,
                3,
                count,
                *((2, 1, int(threshold <= 4)) if lookback == 2 else (0, 0, 0)),
            )
            for threshold, count in critical_mass_counts.items()
            for lookback in (2, 4, 6, 8)
        ],
    )


def test_unit_diversity(run):
    facts = [
        *works(1, year=2020),
        *works(1, concept="CB", year=2020),
        *works(3, concept="CB", year=2021),
    ]
    facts += [
        *works(1, concept="CC", year=2021),
        *works(2),
        make_fact(None, "a", concept="CB"),
    ]
    assert_rows(
        run(analysis.unit_diversity, work_facts=facts),
        [
            ("u1", 2020, 2, 0.5, math.log(2), "CA", None),
            (
                "u1",
                2021,
                2,
                0.625,
                -0.75 * math.log(0.75) - 0.25 * math.log(0.25),
                "CB",
                0.5,
            ),
            ("u1", 2023, 1, 1.0, 0.0, "CA", None),
        ],
    )


def test_concept_bursts_require_five_works_and_twice_expected_count(run):
    prior_facts = [
        *works(4, year=2020),
        *works(5, concept="CB", year=2020),
        *works(19, concept="old", year=2020),
    ]
    current_facts = [*works(5, None), *works(5, concept="CB"), *works(4, concept="new")]
    assert_rows(
        run(analysis.concept_bursts, work_facts=prior_facts + current_facts),
        [("CA", 2023, 5, 4, 2.5, 2.0, 2020)],
    )


def test_key_person_risk(run):
    facts = [
        *works(4),
        make_fact("extra", "u1a3"),
        make_fact("extra", "u1a2"),
        *works(5, concept="CB"),
        *works(3, concept="CC"),
    ]
    roster = staff(
        {"author_id": " u1a0", "appointment": " RETIRED "},
        {"author_id": "u1a1", "appointment": "Visiting"},
        {"author_id": "u1a1"},
    )
    assert_rows(
        run(
            analysis.key_person_risk,
            work_facts=[*facts, *works(9, year=2021)],
            roster=roster,
        ),
        [
            ("u1", "CA", 4, 5, "u1a2", 0.4, 3, True),
            ("u1", "CB", 5, 5, "u1a0", 0.2, 4, False),
        ],
    )


def test_author_citation_metrics(run):
    duplicate_authorships = [authorship("a"), authorship("a")]
    docs = [
        doc(n, f"w{n}", duplicate_authorships, cited_by_count=count)
        for n, count in enumerate([10, 9, 3, 3, -5, None])
    ]
    docs += [
        doc(8, "w0", duplicate_authorships, cited_by_count=99, fetched_at=at(-1)),
        doc(9, None, duplicate_authorships, cited_by_count=50),
    ]
    result_df = run(
        analysis.author_citation_metrics,
        work_docs=docs,
        roster=make_roster("a ", "a", "idle", "nan", None),
    )
    assert_rows(result_df, [("a", 6, 25, 3, 1), ("idle", 0, 0, 0, 0)])


def test_fractional_lq(run):
    coauthored_facts = [
        make_fact("w1", author, unit, concept_id)
        for author, unit in (("a", "u1"), ("b", "u2"))
        for concept_id in ("CA", "CB")
    ]
    assert_rows(
        run(
            analysis.fractional_lq,
            work_facts=[
                *coauthored_facts,
                *coauthored_facts,
                make_fact("w2", "a"),
                make_fact("w2", "c", None),
            ],
        ),
        [
            ("u1", "CA", 2023, 1.25, 10 / 9),
            ("u1", "CB", 2023, 0.25, 2 / 3),
            ("u2", "CA", 2023, 0.25, 2 / 3),
            ("u2", "CB", 2023, 0.25, 2.0),
        ],
    )


def test_research_group_portfolio(run):
    members = [
        {"author_id": f"u1a{n}", "rg1": " Optics", "rg2": "OPTICS", "rg3": " "}
        for n in range(4)
    ]
    roster = staff(
        *members,
        {"author_id": "u1a0", "rg4": "soil"},
        {"author_id": "nan", "rg1": "ghost"},
    )
    facts = [
        *works(5),
        make_fact("w", "u1a0", None, "CB"),
        make_fact("old", "u1a0", year=2021),
    ]
    assert_rows(
        run(analysis.research_group_portfolio, work_facts=facts, roster=roster),
        [
            ("optics", "CA", 4, 4, (4 / 5) / (5 / 7), True),
            ("optics", "CB", 1, 1, (1 / 5) / (2 / 7), False),
            ("soil", "CA", 1, 1, (1 / 2) / (5 / 7), False),
            ("soil", "CB", 1, 1, (1 / 2) / (2 / 7), False),
        ],
    )


def test_concept_leaders_include_ties_and_previous_ranks_outside_top_ten(run):
    work_counts = {
        **{f"top{n}": 3 for n in range(9)},
        "tied1": 2,
        "tied2": 2,
        "last": 1,
    }
    facts = [
        row
        for unit, count in work_counts.items()
        for row in works(count, unit, year=2022)
    ]
    assert_rows(
        run(
            analysis.concept_leaders,
            work_facts=[*facts, *works(3, "last"), *works(1, "new")],
        ),
        [
            *[("CA", 2022, f"top{n}", 1, 3, 3 / 32, None) for n in range(9)],
            *[("CA", 2022, unit, 10, 2, 2 / 32, None) for unit in ("tied1", "tied2")],
            ("CA", 2023, "last", 1, 3, 0.75, 12),
            ("CA", 2023, "new", 2, 1, 0.25, None),
        ],
    )


def test_unit_citation_impact(run):
    def make_cited_doc(index, unit, citations, field="F"):
        metadata = {"cited_by_count": citations, "publication_year": 2020}
        return doc(
            index,
            f"w{index}",
            [authorship("a", None, (unit,))],
            [concept(field, 0)],
            **metadata,
        )

    docs = [
        make_cited_doc(0, "star", 12),
        *[make_cited_doc(n, "plain", 1) for n in range(1, 9)],
        make_cited_doc(9, "plain", None),
    ]
    assert_rows(
        run(
            analysis.unit_citation_impact,
            work_docs=[*docs, make_cited_doc(10, "unread", -1, "G")],
        ),
        [
            ("star", 2020, 1, 12, 6.0, 1),
            ("plain", 2020, 9, 8, 4 / 9, 0),
            ("unread", 2020, 1, 0, None, 0),
        ],
    )


def test_peer_name_matches(run):
    unit_names = {
        "u1": "North Hill College",
        "u2": "North Hill School",
        "u3": "École Sud",
    }
    facts = [
        make_fact("w", "a", unit, unit_name_auto=name)
        for unit, name in unit_names.items()
    ]
    facts += [
        make_fact("w", "a", "u4", unit_id_auto="unit:x", unit_name_auto="Hill, north")
    ]
    peers = with_line_numbers(
        ("hill, NORTH",), ("sud",), ("Ecole Sud",), (None,), ("--",)
    )
    assert_rows(
        run(curation.peer_name_matches, work_facts=facts, peer_units=peers),
        [
            (1, "u1", unit_names["u1"], 2 / 3),
            (2, "u3", unit_names["u3"], 0.5),
            *[(n, None, None, None) for n in (3, 4, 5)],
        ],
    )


def test_peer_benchmark_excludes_unit_from_its_own_peers(run):
    facts = [
        *works(1),
        *works(1, concept="CB"),
        *works(2, concept="CC"),
        *works(3, "peer"),
        *works(1, "peer", "CB"),
    ]
    assert_rows(
        run(
            analysis.peer_benchmark,
            work_facts=facts,
            peer_units=with_line_numbers(("peer",), ("PEER",)),
        ),
        [
            ("u1", "CA", 1, 0.25, 3, 0.75, 1 / 3, 1),
            ("u1", "CB", 1, 0.25, 1, 0.25, 1.0, 0),
            ("u1", "CC", 2, 0.5, 0, 0.0, None, 0),
            ("peer", "CA", 3, 0.75, 0, None, None, 0),
            ("peer", "CB", 1, 0.25, 0, None, None, 0),
        ],
    )


def test_untouched_rising_concepts(run):
    latest_counts = {"CA": 256, "CB": 256, "fast": 6561, "flat": 1, "unused": 256}
    baseline_rows = [
        row
        for concept_id, count in latest_counts.items()
        for row in baseline(concept_id, *[1] * 7, count)
    ]
    facts = [
        *[
            make_fact("w", "a", "all", concept_id)
            for concept_id in ("CA", "CB", "fast", "flat")
        ],
        make_fact(None, "a", year=None),
    ]
    assert_rows(
        run(
            analysis.untouched_rising_concepts,
            work_facts=[*facts, *works(1, "u2", "flat")],
            concept_baseline=baseline_rows,
        ),
        [
            *[("u1", "fast", 1, 2.0), ("u1", "CB", 2, 1.0)],
            *[("u2", "fast", 1, 2.0), ("u2", "CA", 2, 1.0), ("u2", "CB", 3, 1.0)],
        ],
    )


def test_gap_partners(run):
    author_counts = {
        "close": 4,
        "large": 5,
        "tied1": 4,
        "tied2": 4,
        "small": 3,
        "stranger": 9,
    }
    facts = [
        row
        for unit, count in author_counts.items()
        for row in works(count, unit, year=2022)
    ]
    units_by_work = {
        "j1": ["u1", "close", "large", "tied1", "tied2", "small"],
        "j2": ["u1", "close", "small"],
    }
    facts += [
        make_fact(work_id, "a", unit, concept_level=0)
        for work_id, units in units_by_work.items()
        for unit in units
    ]
    facts += [*works(1), *works(3, concept="CB")]
    baseline_rows = [*baseline("CA", *[1] * 7, 256), *baseline("CB", 256)]
    assert_rows(
        run(network.gap_partners, work_facts=facts, concept_baseline=baseline_rows),
        [
            ("u1", "CA", "close", 1, 2, 4, 0.5),
            ("u1", "CA", "large", 2, 1, 5, 0.5),
            ("u1", "CA", "tied1", 3, 1, 4, 0.5),
        ],
    )


def test_frequent_concept_sets(run):
    baskets = [*["ABC"] * 5, "AB", *["CD"] * 4]
    facts = [
        make_fact(f"w{n}", author, None, concept_id)
        for n, concept_ids in enumerate(baskets)
        for concept_id in concept_ids
        for author in "ab"
    ]
    assert_rows(
        run(network.frequent_concept_sets, work_facts=facts),
        [
            ("A|B", 2, 6, 0.6),
            ("A|C", 2, 5, 0.5),
            ("B|C", 2, 5, 0.5),
            ("A|B|C", 3, 5, 0.5),
        ],
    )


def test_connected_critical_mass(run):
    teams_by_concept = {"CA": ["ab", "bc", "cd", "e"], "CB": ["ab", "cd"]}
    facts = [
        make_fact(team, author, concept=concept_id)
        for concept_id, teams in teams_by_concept.items()
        for team in teams
        for author in team
    ]
    facts += [make_fact("early", author, concept="CB", year=2021) for author in "bc"]
    result_df = run(network.connected_critical_mass, work_facts=facts)
    assert_rows(result_df, [("u1", "CA", 5, 2, 4, True), ("u1", "CB", 4, 2, 2, False)])


def test_similar_units(run):
    facts = [
        *works(3),
        *works(4, concept="CB", year=None),
        *works(1, "u2"),
        *works(2, "u3"),
        *works(1, "alone", "CC"),
    ]
    assert_rows(
        run(network.similar_units, work_facts=facts),
        [
            *[("u1", "u2", 1, 0.6, 1), ("u1", "u3", 2, 0.6, 1)],
            *[("u2", "u3", 1, 1.0, 1), ("u2", "u1", 2, 0.6, 1)],
            *[("u3", "u2", 1, 1.0, 1), ("u3", "u1", 2, 0.6, 1)],
        ],
    )


def test_fact_quality_report(run):
    facts = [
        make_fact("w1", "a"),
        make_fact("w1", "a", "u2"),
        make_fact("w2", "a", None, "CB"),
        make_fact("w3", "a", concept_level=0),
    ]
    facts += [
        make_fact(None, "a"),
        make_fact(None, "a"),
        make_fact("w1", "a", year=None),
    ]
    baseline_rows = [("CA", 2023, 1), ("CB", 2023, 0), ("CA", None, 5)]
    result_df = run(
        curation.fact_quality_report, work_facts=facts, concept_baseline=baseline_rows
    )
    assert_rows(result_df, [(2023, 6, 2, 1, 3, 2, 1), (None, 1, 0, 0, 1, 0, 1)])


def test_alias_rule_coverage(run):
    rules = with_line_numbers(
        ("lab", "u", "U", 1),
        ("laser", "u", "U", 1),
        ("moon", "u", "U", 9),
        ("(", "u", "U", None),
    )
    authorships = [
        authorship("a", "laser lab"),
        authorship(None, None, ("I", None, "soil lab")),
        None,
        authorship("b", ""),
    ]
    assert_rows(
        run(
            curation.alias_rule_coverage,
            work_docs=[doc(1, "w", authorships), doc(2, "w", authorships[:1])],
            unit_aliases=rules,
        ),
        [
            (1, 2, 3, 3, "active"),
            (2, 3, 2, 0, "shadowed"),
            (3, 1, 0, 0, "dead"),
            (4, 4, 0, 0, "unusable"),
        ],
    )


def test_unit_crosswalk(run):
    rows = [
        ("w1", None, "A"),
        ("w1", None, "A"),
        ("w2", "r2", "B"),
        ("w3", "r1", "A"),
        (None, "r2", "Z"),
    ]
    facts = [
        make_fact(work_id, "a", institution, unit_id_auto="x", unit_name_auto=name)
        for work_id, institution, name in rows
    ]
    expected = [
        ("x", institution, "B", 1, 1 / 3, institution == "r1")
        for institution in (None, "r1", "r2")
    ]
    assert_rows(run(curation.unit_crosswalk, work_facts=facts), expected)


def test_unresolved_affiliations(run):
    rows = [("w1", None, "North-Lab!"), ("w2", None, " north  LAB")]
    rows += [("w3", "r2", "north lab"), ("w4", "r1", "North lab")]
    rows += [
        ("w5", None, "Nörth lab"),
        (None, None, "no work"),
        ("w6", None, "?!"),
        ("w7", "r1", "resolved"),
    ]
    facts = [
        make_fact(work_id, "a", institution, raw_affiliation=affiliation)
        for work_id, institution, affiliation in rows
    ]
    result_df = run(curation.unresolved_affiliations, work_facts=facts * 2)
    assert_rows(result_df, [("north lab", 2, 1, "r1", 1), ("nörth lab", 1, 1, None, 0)])


def test_roster_id_candidates(run):
    roster = staff(
        {"name": "KING, Ada", "author_id": " nan"},
        {"name": "Ada King", "author_id": "a2 "},
        {"name": "42"},
    )
    authorships = [
        authorship("a1", name="Ada King"),
        authorship("a3", name="Áda King"),
        authorship("", name="Ada King"),
    ]
    docs = [
        doc(1, "w", authorships),
        doc(2, "w", authorships),
        doc(3, None, [authorship("a2", name="ada-king")]),
    ]
    result_df = run(curation.roster_id_candidates, roster=roster, work_docs=docs)
    assert_rows(result_df, [(1, "a1", 1, False), (1, "a2", 0, True)])


def test_taxonomy_keyword_tags(run):
    nodes = [
        {"id": "T", "include_keywords": ["laser*", "Laser*", "thin film", None, "*"]},
        {"id": "T", "include_keywords": ["laser*"], "exclude_keywords": ["printer"]},
        {"include_keywords": ["film"]},
    ]
    titles = [
        "Lasers on THIN-film",
        "Thin films",
        "Film, thin",
        "Laser printer",
        "Laser printers",
        None,
    ]
    docs = [doc(n, f"w{n}", title=title) for n, title in enumerate(titles)]
    result_df = run(
        curation.taxonomy_keyword_tags, work_docs=docs, taxonomy_nodes=nodes
    )
    assert_rows(result_df, [("w0", "T", 3), ("w4", "T", 2)])


def test_taxonomy_rollup_deduplicates_works_across_diamonds_and_cycles(run):
    parents_by_node = {
        "leaf": ["left", "right", "unknown"],
        "left": ["top"],
        "right": ["top"],
        "top": ["right"],
    }
    nodes = [
        {"id": node_id, "parents": parent_ids}
        for node_id, parent_ids in parents_by_node.items()
    ]
    facts = [
        make_fact("w1", "a", concept="leaf"),
        make_fact("w1", "b", concept="left"),
        make_fact("w2", "a", concept="top"),
    ]
    assert_rows(
        run(analysis.taxonomy_rollup, work_facts=facts, taxonomy_nodes=nodes).drop(
            "unit_id", "period"
        ),
        [("leaf", 1, 1, 1), ("left", 1, 2, 1), ("right", 2, 2, 0), ("top", 2, 2, 1)],
    )


def test_growth_attribution_decomposes_into_overall_mix_and_unit_factors(run):
    prior_facts = [
        *works(2, year=2022),
        *works(1, concept="CB", year=2022),
        *works(1, concept="unrated", year=2022),
    ]
    facts = [*prior_facts, *works(6), *works(1, "u2", "CB", 2022), *works(1, "new")]
    baseline_rows = [
        *baseline("CA", 10, 15),
        ("CA", 2023, 15),
        *baseline("CB", 10, 0),
        *baseline("unrated", 0, 99),
    ]
    assert_rows(
        run(
            analysis.growth_attribution,
            work_facts=facts * 2,
            concept_baseline=baseline_rows,
        ),
        [
            ("u1", 2023, 4, 6, 7.5, 1.5, 1.25, 0.8),
            ("u2", 2023, 1, 0, 0.0, 1.5, 0.0, None),
        ],
    )


def test_roster_omissions_include_only_harvested_units(run):
    def make_authorships(*pairs):
        return [authorship(author, None, (unit, None, None)) for author, unit in pairs]

    docs = [
        doc(
            1,
            "w1",
            make_authorships(("listed", "u1"), ("x", "u1"), ("x", "u2"), ("far", "u2")),
            publication_year=2020,
        ),
        doc(
            2,
            "w2",
            make_authorships(("listed", "u1"), ("x", "u1")),
            publication_year=2021,
        ),
        doc(
            3,
            "w2",
            make_authorships(("listed", "u3"), ("x", "u1"), ("", "u1")),
            publication_year=2022,
        ),
        doc(4, "w3", make_authorships(("x", "u1")), publication_year=2001),
        doc(5, "w4", make_authorships(("forced", "u2"))),
        doc(6, None, make_authorships(("x", "u1"))),
    ]
    reference_tables = {
        "roster": make_roster("listed", " listed"),
        "author_overrides": with_line_numbers(("forced", "u3")),
    }
    result_df = run(curation.roster_omissions, work_docs=docs, **reference_tables)
    assert_rows(
        result_df, [("u1", "x", 2, 1, 2020, 2022), ("u3", "forced", 1, 1, None, None)]
    )


def test_concept_taxonomy_links_select_highest_overlap_then_lowest_node_id(run):
    titles_and_concepts = [
        ("laser", ["CA", "CA", "CB"]),
        ("laser lens", ["CA"]),
        ("lens", []),
    ]
    titles_and_concepts += [(None, ["CA", "CC"]), ("soil", ["CD"])]
    docs = [
        doc(n, f"w{n}", [], list(map(concept, concept_ids)), title=title)
        for n, (title, concept_ids) in enumerate(titles_and_concepts)
    ]
    docs.append(doc(9, "w9", [], [concept("CE", 1)]))
    keywords = {
        "T:laser": "laser",
        "T:lens": "lens",
        "CD": "soil",
        "B:soil": "soil",
        "CC": "absent",
    }
    nodes = [
        {"id": node_id, "include_keywords": [keyword]}
        for node_id, keyword in keywords.items()
    ]
    assert_rows(
        run(curation.concept_taxonomy_links, work_docs=docs, taxonomy_nodes=nodes * 2),
        [
            ("CA", 3, "T:laser", 2, 2 / 3, False),
            ("CB", 1, "T:laser", 1, 0.5, False),
            ("CC", 1, None, 0, None, True),
            ("CD", 1, "B:soil", 1, 1.0, True),
        ],
    )


def test_harvest_reconciliation_summarizes_fetches_and_writes_disputed_works(
    spark, run, tmp_path
):
    coauthored_work = work("both", [authorship("a1"), authorship("a2"), None])
    a2_only_work = work("theirs", [authorship("a2")] * 2)
    pages = [
        page(
            1,
            "a1",
            results=[
                coauthored_work,
                coauthored_work,
                work("foreign", None),
                work("", [authorship("a3")]),
            ],
        ),
        page(2, "a2", results=[coauthored_work, a2_only_work], next_cursor="more"),
        page(3, "unlisted", results=[work("elsewhere", [authorship("a1")])]),
    ]
    query = partial(harvest.harvest_reconciliation, output_dir=str(tmp_path))
    assert_rows(
        run(query, result_pages=pages, roster=make_roster("a1", "a1", "a2", "a3")),
        [
            ("a1", "complete", 2, 2, 1, 1, 1),
            ("a2", "interrupted", 2, 2, 0, 2, 1),
            ("a3", "unstarted", 0, 0, 0, 0, 0),
        ],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "disputed_works")).select(
            "author_id", "work_id", "problem"
        ),
        [
            ("a1", "foreign", "foreign"),
            ("a1", "elsewhere", "missed"),
            ("a2", "both", "missed"),
            ("a2", "theirs", "missed"),
        ],
    )
