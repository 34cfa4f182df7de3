"""Test operators with parameters other than the defaults hardcoded in the SQL definitions."""

import numpy as np
import pytest

from gapfolio import Settings
from gapfolio.operators import dashboard, metrics, panel, people, taxonomy, trends
from tests.builders import make_fact, make_df
from tests.comparing import assert_rows


def test_trend_over_custom_year_range_matches_least_squares_fit(spark):
    works_by_year = {2019: 2, 2020: 0, 2021: 5, 2022: 1, 2023: 8}
    rows = [
        make_fact(f"w{year}-{n}", "a1", year=year)
        for year, count in {**works_by_year, 2024: 3}.items()
        for n in range(count)
    ]
    points = list(works_by_year), list(works_by_year.values())
    slope = np.polyfit(*points, 1)[0]
    r_squared = np.corrcoef(*points)[0, 1] ** 2
    result = trends.calendar_growth(
        make_df(spark, "work_facts", rows), (2019, 2023)
    ).first()
    assert tuple(result) == pytest.approx(
        ("u1", "CA", 2, 8, 4, 4 ** (1 / 4) - 1, slope, r_squared)
    )


def test_headcounts_respect_window_threshold_levels_and_unit_column(spark):
    settings = Settings(
        rolling_periods=2, threshold=2, levels=(4,), unit_column="unit_id_auto"
    )
    author_years = [("a1", 2019), ("a2", 2021), ("a1", 2022), ("a2", 2022)]
    rows = [
        make_fact("w", author, None, year=year, concept_level=4, unit_id_auto="lab")
        for author, year in author_years
    ]
    facts = make_df(spark, "work_facts", [*rows, make_fact("w", "a3")])
    hits = panel.with_rolling_author_hits(
        panel.aggregate_unit_cells(facts, settings), settings
    )
    assert_rows(metrics.critical_mass(hits, settings), [("lab", "CA", 2022, 3, True)])
    assert_rows(
        people.distinct_headcount(facts, settings).select(
            "period", "headcount", "has_critical_mass"
        ),
        [(2019, 1, False), (2021, 1, False), (2022, 2, True)],
    )


def test_ancestor_closure_handles_deep_chain_ending_in_cycle(spark):
    nodes = [
        {"id": f"n{n}", "parents": [f"n{n + 1 if n < 20 else 19}"]} for n in range(21)
    ]
    result = taxonomy.build_ancestor_closure(
        make_df(spark, "taxonomy_nodes", nodes)
    ).select("concept_id", "node_id")
    assert_rows(
        result,
        [
            (f"n{node}", f"n{ancestor}")
            for node in range(21)
            for ancestor in range(min(node, 19), 21)
        ],
    )


def test_unit_filter_trims_argument_and_matches_exactly(spark):
    report = make_df(
        spark, "unit_id STRING", [("u1",), ("U1",), (" u1",), ("",), (None,)]
    )
    assert_rows(dashboard.filter_by_unit(report, "\xa0u1\n"), [("u1",)])
    assert_rows(dashboard.filter_by_unit(report, " "), [])
