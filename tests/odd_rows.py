"""Synthetic edge-case rows to append to the sample tables, including deliberately corrupted text."""

from tests.builders import at, authorship, concept, doc, make_fact, page, work

NBSP = "\N{NO-BREAK SPACE}"
NORTH_INSTITUTION = ("I1", "R1", "North")
SPECIAL_CHARS_LABEL = ' Say "hi",\r\nback\\slash É '

_FACTS = [
    *[
        make_fact(
            "w1",
            "a1",
            concept_name=SPECIAL_CHARS_LABEL,
            raw_affiliation="Optics Lab, North",
        )
    ]
    * 3,
    make_fact("w1", "a1", year=2024, harvested_at=at(-5), published_date="2024-02-30"),
    make_fact(
        "w1",
        "a2",
        "u2",
        "CB",
        2024,
        published_date="2024-01-01T00:00:00+14:00",
        concept_name="alpha",
    ),
    make_fact(
        "w2",
        "a2",
        "u2",
        "CB",
        2025,
        published_date="20250101",
        concept_name="Beta",
        raw_affiliation="?!",
    ),
    make_fact("w2", "a3", None, "CB", None, raw_affiliation="OPTICS  lab north"),
    make_fact(None, "a4", "only-null-works", "CB", 2025),
    make_fact(None, "a4", "u2", "CA", 2025),
    make_fact("w3", "a5", "u1", "CA", 2030, concept_level=3),
    make_fact("w3", "a5", "u1", "not-in-baseline", 2022),
    make_fact("w3", "a5", "u1", "CA", 2022, concept_level=0),
    *[make_fact(f"y{year}", "a6", "u2", "CA", year) for year in range(2008, 2026, 2)],
    *[make_fact("team", f"t{n}", "u1", "CB", 2024) for n in range(5)],
]

EDGE_CASE_ROWS = {
    "work_docs": [
        doc(9001, None, None, None),
        doc(
            9002,
            "",
            [None, authorship(None), authorship("")],
            [None, concept(""), concept("C", None)],
            title="",
        ),
        doc(
            9003,
            "",
            [{"author": None, "institutions": None}],
            publication_date="0000-01-01",
            publication_year=1999,
        ),
        doc(
            9004,
            "d1",
            [
                authorship("a2", "Optics", None, NORTH_INSTITUTION),
                None,
                authorship("a1"),
                authorship("a2", None, ("I2", "", "")),
            ],
            [concept("x/3d_foo-BAR"), concept("x/3d_foo-BAR", 0, ""), concept("x/")],
            title="Odd-laser LENSES, an overview",
            publication_date="20200304",
            publication_year=2021,
            cited_by_count=-3,
        ),
        doc(
            9005,
            "d1",
            [authorship("a1", name="King, ADA")],
            [concept("CA")],
            title="odd lasers",
            cited_by_count=12,
        ),
        doc(
            9006,
            "d1",
            [authorship("a9", "Optics", NORTH_INSTITUTION)],
            [concept("CB")],
            fetched_at=at(-9),
        ),
        doc(
            9007,
            "d2",
            [authorship("a1", NBSP, (None, None, "No ID"))],
            [concept("CA")],
            title="<i>odd</i> laser",
        ),
        doc(
            9008,
            "d3",
            [authorship("a1")],
            [concept("CA")],
            host_venue={"published_date": "2014"},
            title="odd laser",
        ),
    ],
    "result_pages": [
        page(
            9001,
            "a1",
            results=[None, work("p1", [authorship("other")], [concept("CA")])],
            next_cursor="c2",
        ),
        page(9002, "a1", "c2", status=429, body=None),
        page(
            9003,
            "a1",
            "c2",
            [work(None, None, [concept("CB"), None])],
            next_cursor="",
            hour=1,
        ),
        page(
            9004,
            "a2",
            results=[work("p2", [authorship("a2")], [concept("CA")])],
            next_cursor="c2",
        ),
        page(9005, "a9", body='{"results": [{"id": "cut'),
        page(9006, "a9", body="[]"),
        page(9007, "a9", body='{"results": []} trailing'),
        page(9008, "stranger", body="{}", hour=0.999),
    ],
    "work_facts": _FACTS,
    "fact_updates": [
        *[make_fact("w1", "a1", "u2", "CB")] * 2,
        make_fact("w2", "a2", harvested_at=at(-1)),
        make_fact("w3", "a5", None, harvested_at=at(1)),
        make_fact("new", "a1", year=2024, harvested_at=at(2)),
        make_fact("new", "a1", year=2024, concept="CB", harvested_at=at(-0.5)),
        make_fact(None, "a1"),
    ],
    "fact_files": [],
    "roster": [
        {
            "line_no": 9001,
            "author_id": f"\ta1{NBSP}",
            "rg1": " Odd ",
            "rg2": "ODD",
            "h_index": "3.6e+01",
        },
        {
            "line_no": 9002,
            "author_id": "a1",
            "name": "",
            "h_index": "1e999",
            "i10_index": "1d",
            "works_count": ".5",
        },
        {"line_no": 9003, "author_id": "a2", "rg4": "odd"},
        {"line_no": 9004, "author_id": " nan ", "name": "Ada King"},
        {"line_no": 9005, "author_id": "a9"},
        {"line_no": 9006, "author_id": "t1", "appointment": " RETIRED"},
        {"line_no": 9007, "author_id": "t2", "appointment": "Visiting"},
        {"line_no": 9008, "author_id": "t2"},
        {"line_no": 9009, "name": "..."},
    ],
    "author_overrides": [
        (9001, "a9", "unit:x", "X"),
        (9002, " a9", " ", None),
        (9003, " ", "unit:y", "Y"),
    ],
    "unit_aliases": [
        (9001, "(?i)optics", None, "Optics", 7),
        (9002, "^$", "unit:empty", None, 99),
    ],
    "taxonomy_nodes": [
        {
            "id": "CB",
            "label": "",
            "parents": ["loop", None, "unknown"],
            "include_keywords": ["odd las* ", None, "*"],
        },
        {
            "id": "CB",
            "label": None,
            "include_keywords": ["ODD LASER", "odd laser"],
            "exclude_keywords": ["overv*"],
        },
        {
            "id": "loop",
            "parents": ["CB"],
            "synonyms": ["", None, " a|b "],
            "include_keywords": ["o*"],
        },
        {"id": None, "label": "Orphan", "parents": ["CB"], "include_keywords": ["odd"]},
        {},
    ],
    "concept_baseline": [
        *[("CA", year, year - 2000) for year in range(2017, 2025)],
        *[("CA", 2023, 4)] * 2,
        *[("CB", year, 9) for year in (None, *range(2018, 2023))],
        ("CB", 2024, None),
        ("CB", 2025, 0),
    ],
    "peer_units": [(9001, "U2 campus"), (9002, "?!")],
}
