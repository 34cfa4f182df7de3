"""Test unit resolution, roster validation, alias rules and saved result pages against hand-computed results."""

import contextlib
import random
import re

import pytest

from gapfolio import InputError
from gapfolio.jobs import harvest as jobs
from gapfolio.jobs.fact_store import read_facts
from gapfolio.operators import rules, units
from gapfolio.operators.harvest import (
    build_harvest_list,
    work_concept_rows,
    join_roster_works,
)
from gapfolio.operators.roster import roster_ids
from gapfolio.sources import curated, files
from tests.builders import (
    authorship,
    concept,
    doc,
    make_fact,
    make_df,
    with_line_numbers,
    page,
    make_roster,
    work,
)
from tests.comparing import assert_rows

NORTH_INSTITUTION = ("I1", "R1", "North")
ALIASES = with_line_numbers(
    ("(?i)optics", "unit:opt", "Optics", 10),
    ("(?i)laser", "unit:las", "Lasers", 50),
    ("(?i)laser lab", "unit:lab", "Lab", 50),
    ("(", "unit:bad", "Bad", 99),
    ("unnamed", " ", None, None),
)
OVERRIDES = with_line_numbers(
    ("a9", "unit:old", "Old"),
    ("a9 ", "unit:x", "X"),
    ("a8", "unit:y", "Y"),
    ("a8", None, " "),
)

UNIT_RESOLUTION_CASES = [
    (authorship("a9", "Optics", NORTH_INSTITUTION), ("override", "unit:x", "X", None)),
    (
        authorship("a8", "Optics", NORTH_INSTITUTION),
        ("override", "author:a8", "Author a8", None),
    ),
    (
        authorship("a1", "Optics Laser Lab", NORTH_INSTITUTION),
        ("alias", "unit:las", "Lasers", "R1"),
    ),
    (
        authorship("a1", None, ("I2", "R2", "OPTICS Centre")),
        ("alias", "unit:opt", "Optics", "R2"),
    ),
    (authorship("a1", "optics"), ("alias", "unit:opt", "Optics", None)),
    (authorship("a1", "unnamed", NORTH_INSTITUTION), ("alias", "R1", "North", "R1")),
    (
        authorship("a1", "unnamed", (None, "", "No ID")),
        ("alias", "author:a1", "No ID", None),
    ),
    (
        authorship("a1", None, ("I2", "R2", "Optics"), ("I3", "R3", "College")),
        ("institution", "R3", "College", "R3"),
    ),
    (
        authorship("a1", None, NORTH_INSTITUTION, ("I4", "R4", "South")),
        ("institution", "R1", "North", "R1"),
    ),
    (
        authorship("a1", None, None, ("I5", None, None)),
        ("institution", "I5", "I5", "I5"),
    ),
    (
        authorship("a1", None, NORTH_INSTITUTION, (None, None, "Longer, no ID")),
        ("author", "author:a1", "Author a1", None),
    ),
    (authorship("a1"), ("author", "author:a1", "Author a1", None)),
]

PAGES = [
    page(
        1,
        "done",
        results=[work("old", [authorship("done")], [concept("CA")])],
        next_cursor="c2",
    ),
    page(
        2,
        "done",
        results=[
            work("w1", [authorship("done", None, NORTH_INSTITUTION)], [concept("CA")])
        ],
        next_cursor="c2",
    ),
    page(3, "done", "c2", status=503),
    page(
        4,
        "done",
        "c2",
        [
            work(
                "unlisted",
                [authorship("other", None, NORTH_INSTITUTION)],
                [concept("CA")],
            )
        ],
    ),
    page(
        5,
        "stopped",
        results=[work("w2", [authorship("stopped")], [concept("CA")])],
        next_cursor="c2",
    ),
    page(6, "refused", status=403),
    # Intentionally truncated JSON.
    page(7, "garbled", body='{"results": [{"id": "w3"}'),
    page(8, "headless", "c7"),
]
FETCH_ROSTER = make_roster(
    "done", "done", "stopped", "refused", "garbled", "headless", "waiting"
)


def compile_aliases(spark, aliases):
    return rules.compile_alias_rules(make_df(spark, "unit_aliases", aliases))


def test_unit_resolution_precedence(spark):
    docs_df = make_df(
        spark,
        "work_docs",
        [doc(n, "w", [entry]) for n, (entry, _) in enumerate(UNIT_RESOLUTION_CASES)],
    )
    roster_df = make_df(spark, "roster", make_roster("a1", "a8", "a9"))
    authors_df = build_harvest_list(
        roster_df, make_df(spark, "author_overrides", OVERRIDES)
    )
    resolved_df = units.resolve_unit(
        join_roster_works(docs_df, authors_df), compile_aliases(spark, ALIASES)
    )
    assert_rows(
        resolved_df.select(
            "record_id",
            "resolved_by",
            "unit_id_auto",
            "unit_name_auto",
            "institution_ror",
        ),
        [(n, *expected) for n, (_, expected) in enumerate(UNIT_RESOLUTION_CASES)],
    )


def test_alias_patterns_use_python_regex_syntax_and_unicode_rules(spark):
    patterns = [
        r"(?P<x>ab)(?P=x)",
        r"^z{,2}$",
        r"(?i)ÉCOLE\s\w+\b",
        r"\p{L}",
        r"(?<x>a)",
    ]
    matches_col = rules.match_all_aliases(
        "text",
        compile_aliases(
            spark, with_line_numbers(*[(pattern,) for pattern in patterns])
        ),
    )
    texts_df = make_df(
        spark,
        "text STRING",
        [("abab",), ("zz",), ("école\xa0été",), ("zzz",), ("",), (None,)],
    )
    assert [row[0] for row in texts_df.select(matches_col).collect()] == [
        [1],
        [2],
        [3],
        [],
        None,
        None,
    ]


def test_literal_prefilter_does_not_change_matches():
    rng = random.Random(1)
    tokens = [
        *"aiIsSkK é.^$|",
        "İ",
        "\N{KELVIN SIGN}",
        r"\b",
        r"\w",
        r"\S",
        r"\.",
        r"\x61",
        "[as]",
        "(ik)",
    ]
    alias_rules = []
    for line_no in range(2000):
        pattern = "".join(
            rng.choice(tokens) + rng.choice(["", "", "", *"*?+", "*?", "{0}"])
            for _ in range(4)
        )
        with contextlib.suppress(re.error):
            alias_rules.append(
                rules.AliasRule(
                    line_no, re.compile(rng.choice(["", "(?i)"]) + pattern), None, None
                )
            )
    matcher = rules.build_rule_matcher(alias_rules)
    for _ in range(300):
        text = "".join(rng.choices("aAiIsSkK éİıſ\N{KELVIN SIGN}.", k=8))
        assert list(matcher(text)) == [
            rule for rule in alias_rules if rule.pattern.search(text)
        ]
    assert (
        rules.extract_required_literal(r"(?i)\bOptics?\w*.*\bNorth Hill")
        == "north hill"
    )


def test_invalid_patterns_are_logged_and_ranked_but_marked_unusable(spark, caplog):
    ranked_df = rules.rank_alias_rules(make_df(spark, "unit_aliases", ALIASES))
    assert_rows(
        ranked_df.select("line_no", "rule_rank", "usable"),
        [(4, 1, False), (2, 2, True), (3, 3, True), (1, 4, True), (5, 5, True)],
    )
    assert "invalid alias pattern '(' on line 4" in caplog.text


def test_exceeding_alias_rule_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(rules, "MAX_ALIAS_RULES", len(ALIASES) - 1)
    with pytest.raises(InputError, match="alias rules"):
        compile_aliases(spark, ALIASES)


def test_roster_requires_author_id_column_and_at_least_one_valid_id(spark):
    roster_df = make_df(
        spark, "roster", make_roster(" a1 ", "nan", None, "", "a1", "NaN")
    )
    assert_rows(roster_ids(roster_df), [(1, "a1", 2), (5, "a1", 2), (6, "NaN", 1)])
    with pytest.raises(InputError, match="no author_id column"):
        roster_ids(roster_df.drop("author_id"))
    with pytest.raises(InputError, match="no usable author_id"):
        roster_ids(roster_df.filter("line_no BETWEEN 2 AND 4"))


def test_duplicate_roster_lines_records_and_concepts_fan_out_but_authorships_do_not(
    spark,
):
    record = (
        "w",
        [authorship("a1", "first"), authorship("a1", "second")],
        [concept("CA"), concept("CA")],
    )
    docs_df = make_df(
        spark,
        "work_docs",
        [doc(1, *record), doc(2, *record), doc(3, *record, publication_year=2014)],
    )
    authors_df = build_harvest_list(
        make_df(spark, "roster", make_roster("a1", " a1")),
        make_df(spark, "author_overrides", []),
    )
    assert_rows(
        work_concept_rows(docs_df, authors_df, []).select("raw_affiliation"),
        [("first",)] * 8,
    )


def test_resume_plan_queues_unfinished_authors(spark, tmp_path):
    plan_df = jobs.plan_resumed_fetch(
        make_df(spark, "result_pages", PAGES),
        make_df(spark, "roster", FETCH_ROSTER),
        str(tmp_path),
    )
    unfinished = [
        ("stopped", "interrupted", "c2", 1, 1),
        ("refused", "failed", "*", 1, 0),
        ("garbled", "failed", "*", 1, 0),
        ("headless", "interrupted", "*", 1, 1),
        ("waiting", "unstarted", "*", 0, 0),
    ]
    assert_rows(plan_df, [("done", "complete", None, 4, 2), *unfinished])
    queue_df = files.scan_csv_text(spark, str(tmp_path / jobs.FETCH_QUEUE))
    assert_rows(
        queue_df, [(author, cursor, state) for author, state, cursor, *_ in unfinished]
    )


def test_page_harvest_skips_unfinished_authors_and_keeps_unlisted_works(
    spark, tmp_path
):
    curation = curated.Curation(
        make_df(spark, "roster", FETCH_ROSTER),
        make_df(spark, "unit_aliases", []),
        make_df(spark, "author_overrides", []),
    )
    counts = jobs.run_page_harvest(
        make_df(spark, "result_pages", PAGES), curation, str(tmp_path)
    )
    assert counts == {"facts": 4, "baseline": 1, "skipped_authors": 5}
    facts_df = read_facts(spark, str(tmp_path))
    assert_rows(
        facts_df.select("work_id", "unit_id_auto"),
        [("w1", "R1"), ("unlisted", "author:done")] * 2,
    )


def test_unpack_pages_quarantines_malformed_pages(spark, tmp_path):
    docs_df = jobs.unpack_pages(make_df(spark, "result_pages", PAGES), str(tmp_path))
    assert_rows(
        docs_df.select("page_id", "id"), [(2, "w1"), (4, "unlisted"), (5, "w2")]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / jobs.BROKEN_PAGES)).select("page_id"), [(7,)]
    )


def test_unit_reassignment_preserves_rows_and_is_idempotent(spark):
    rows = [
        make_fact("w1", "a9"),
        make_fact("w1", "a1", raw_affiliation=" Laser "),
        make_fact(None, "a2"),
        make_fact("w2", "a8"),
    ]
    rule_dfs = make_df(spark, "unit_aliases", ALIASES), make_df(
        spark, "author_overrides", OVERRIDES
    )
    reassigned_df = units.reassign_units(make_df(spark, "work_facts", rows), *rule_dfs)
    assert_rows(
        reassigned_df.select("unit_id_auto", "unit_name_auto"),
        [
            ("unit:x", "X"),
            ("unit:las", "Lasers"),
            ("u1", "u1"),
            ("author:a8", "Author a8"),
        ],
    )
    assert_rows(units.unit_moves(units.reassign_units(reassigned_df, *rule_dfs)), [])
