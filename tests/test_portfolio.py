"""Tests for the portfolio metrics, using a small hand-calculated example and invariant checks."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from gapfolio import InputError, Settings
from gapfolio.jobs import reports
from gapfolio.operators import dashboard, metrics, panel
from gapfolio.operators.harvest import global_concept_counts
from gapfolio.operators.output import build_output_rollup
from gapfolio.sources.tables import read_tables
from tests.builders import make_fact, make_df
from tests.comparing import assert_rows

SETTINGS = Settings(lookback=2, as_of=date(2024, 6, 30))
CONCEPTS = {"CA": (2, "Alpha"), "CB": (3, "Beta"), "CZ": (1, "Zeta")}
WORKS = [
    ("w1", "2021-03-01", "a1 a2", "u1", "CA CB CZ"),
    ("w2", "2023-01-01", "a1 a2", "u1", "CA"),
    ("w3", "2023-05-01", "a1", "u1", "CA"),
    ("w4", "2023-06-01", "a1", "u1", "CA"),
    ("w4", "2023-06-01", "a1", "u1", "CA"),
    ("w5", "2023-02-01", "a3", "u2", "CA CB"),
    ("w6", "2023-03-01", "a3", "u2", "CB"),
    ("w7", "2023-04-01", "a3", "u2", "CB"),
    ("w8", "2023-07-01", "a4", None, "CA"),
]


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        make_fact(
            work,
            author,
            unit,
            concept,
            int(pub_date[:4]),
            published_date=pub_date,
            concept_level=level,
            concept_name=name,
        )
        for work, pub_date, authors, unit, concepts in WORKS
        for author in authors.split()
        for concept, (level, name) in CONCEPTS.items()
        if concept in concepts
    ]
    return make_df(spark, "work_facts", rows)


def test_cells_keep_null_units_and_count_recent_works(facts):
    assert_rows(
        panel.concept_period_facts(facts, SETTINGS),
        [
            ("u1", "CA", 2021, 1, 0, 2),
            ("u1", "CB", 2021, 1, 0, 2),
            ("u1", "CA", 2023, 3, 3, 2),
            ("u2", "CA", 2023, 1, 1, 1),
            ("u2", "CB", 2023, 3, 3, 1),
            (None, "CA", 2023, 1, 1, 1),
        ],
    )


def test_panel_counts_concept_once_per_active_unit(facts):
    assert_rows(
        panel.build_panel(facts, global_concept_counts(facts), SETTINGS),
        [
            ("u1", "CA", 2021, 1, 2, 1, 1 / 2, 1 / 2, 2),
            ("u1", "CB", 2021, 1, 2, 1, 1 / 2, 1 / 2, 2),
            ("u1", "CA", 2023, 3, 3, 5, 1.0, 5 / 13, 4),
            ("u2", "CA", 2023, 1, 4, 5, 1 / 4, 5 / 13, 1),
            ("u2", "CB", 2023, 3, 4, 3, 3 / 4, 3 / 13, 1),
        ],
    )


def test_reports(spark, facts):
    taxonomy = make_df(spark, "taxonomy_nodes", [("CB", "Curated Beta")])
    report_dfs = reports.build_reports(
        facts, global_concept_counts(facts), taxonomy, SETTINGS
    )
    alpha_growth, beta_growth = 5**0.5 - 1, 3**0.5 - 1
    expected_ranking = [
        ("u2", "CA", "Alpha", 0.65, 1, alpha_growth, alpha_growth * 0.35),
        ("u1", "CA", "Alpha", 2.6, 3, alpha_growth, 0.0),
        ("u1", "CB", "Curated Beta", 1.0, 1, beta_growth, 0.0),
        ("u2", "CB", "Curated Beta", 3.25, 3, beta_growth, 0.0),
    ]
    assert [tuple(row) for row in report_dfs[reports.GAPS].collect()] == [
        pytest.approx(row) for row in expected_ranking
    ]
    assert_rows(
        report_dfs[reports.LATEST].filter("has_critical_mass").select(*panel.PAIR_KEYS),
        [("u1", "CA")],
    )
    extents = dashboard.matrix_extents(report_dfs[reports.MATRIX])
    assert_rows(
        extents, [("u1", 2.6, 4, 1, 1, 0, 0, 0), ("u2", 3.25, 4, 0, 1, 0, 1, 0)]
    )


def test_concepts_denominator_lowers_location_quotients(facts):
    settings = replace(SETTINGS, denominator="concepts")
    scores = metrics.build_scorecard(
        panel.build_panel(facts, global_concept_counts(facts), settings), settings
    )
    assert_rows(
        scores.select(*panel.PAIR_KEYS, "lq", "growth_rate"),
        [
            ("u2", "CA", 0.4, None),
            ("u1", "CA", 1.6, 3**0.5 - 1),
            ("u1", "CB", 1.0, None),
            ("u2", "CB", 2.0, None),
        ],
    )


def test_rolling_author_hits_sum_observed_years_regardless_of_gaps(spark):
    years = [2015, 2017, 2020, 2023, 2024]
    cells = panel.aggregate_unit_cells(
        make_df(
            spark,
            "work_facts",
            [make_fact(f"w{year}", "a1", year=year) for year in years],
        )
    )
    assert_rows(
        panel.with_rolling_author_hits(cells).select("period", "active_author_hits"),
        zip(years, [1, 2, 3, 4, 4]),
    )


def test_growth_requires_full_lookback_window(spark):
    counts = [1, 1, 1, 1, 1, 1, 1, 256]
    rows = [
        (name, 2000 + 2 * n, works)
        for name in ("long", "short")
        for n, works in enumerate(counts)
    ]
    momentum = metrics.concept_momentum(make_df(spark, "concept_baseline", rows[:-1]))
    assert_rows(
        momentum.select("concept_id", "global_growth"), [("long", 1.0), ("short", None)]
    )


def test_panel_shares_sum_to_one_and_ignore_duplicates(spark, odd_dir):
    facts, baseline = read_tables(spark, odd_dir, "work_facts", "concept_baseline")
    panel_df = panel.build_panel(facts, baseline)
    for keys, share_col in (
        (["unit_id", "period"], "share_unit"),
        (["period"], "share_global"),
    ):
        totals = [
            row.total
            for row in panel_df.groupBy(*keys)
            .agg(F.sum(share_col).alias("total"))
            .dropna()
            .collect()
        ]
        assert totals and totals == pytest.approx([1] * len(totals))
    assert_rows(
        panel.build_panel(facts.union(facts).repartition(5), baseline),
        panel_df.collect(),
    )


def test_rollup_of_empty_input_has_total_row(spark):
    assert_rows(
        build_output_rollup(make_df(spark, "work_facts", [])),
        [("total", None, None, None, 0, 0, 0)],
    )


@pytest.mark.parametrize(
    "wrong", [{"lookback": 0}, {"unit_column": "name"}, {"denominator": "units"}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(InputError, match=next(iter(wrong))):
        Settings(**wrong)
