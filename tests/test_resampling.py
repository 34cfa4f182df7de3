"""Tests for the gap score bootstrap, checked against recomputed per-resample reports and exact probabilities."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapfolio import Settings
from gapfolio.operators.panel import CELL_KEYS, global_totals, filter_topic_rows
from gapfolio.operators.resampling import bootstrap_gap_stability, draw_poisson_weights
from gapfolio.sources.tables import read_tables
from tests.builders import make_fact, make_df
from tests.comparing import assert_rows


def test_weights_are_independent_and_poisson_distributed():
    weights = draw_poisson_weights(
        np.random.default_rng(0).integers(-(2**63), 2**63, 2000), 400
    )
    frequencies = np.bincount(weights.ravel())[:5] / weights.size
    assert frequencies == pytest.approx(
        [math.exp(-1) / math.factorial(count) for count in range(5)], abs=0.002
    )
    assert weights.sum(axis=0).var() == pytest.approx(2000, rel=0.2)
    assert weights.sum(axis=1).var() == pytest.approx(400, rel=0.1)


@pytest.mark.parametrize("denominator", ["cells", "concepts"])
def test_resample_scores_match_recomputed_reports(spark, odd_dir, denominator):
    facts, baseline = read_tables(spark, odd_dir, "work_facts", "concept_baseline")
    actual = bootstrap_gap_stability(
        facts, baseline, Settings(denominator=denominator), resamples=12
    ).collect()
    global_counts = {
        (concept, period): works or 0
        for concept, period, works in global_totals(baseline).collect()
    }
    rows = (
        filter_topic_rows(facts, having=CELL_KEYS)
        .select(*CELL_KEYS, "work_id", F.xxhash64(F.lit(0), "work_id"))
        .distinct()
        .collect()
    )

    shortfalls = defaultdict(list)
    for weights in draw_poisson_weights(
        np.array([row[-1] for row in rows]), 12
    ).T.tolist():
        cells, unit_totals, year_totals = Counter(), Counter(), Counter()
        for (unit, concept, period, work, _), weight in zip(rows, weights):
            if weight or work is None:
                cells[unit, concept, period] += weight * (work is not None)
                unit_totals[unit, period] += weight * (work is not None)
        for *_, concept, period in (
            cells if denominator == "cells" else {cell[1:] for cell in cells}
        ):
            year_totals[period] += global_counts.get((concept, period), 0)
        for (unit, concept), period in {
            cell[:2]: cell[2] for cell in sorted(cells)
        }.items():
            divisor = unit_totals[unit, period] * global_counts.get(
                (concept, period), 0
            )
            lq = (
                cells[unit, concept, period] * year_totals[period] / divisor
                if divisor
                else 0
            )
            shortfalls[unit, concept].append(1 - min(1, lq))

    scores_by_pair = {
        row[:2]: [row.global_growth * shortfall for shortfall in shortfalls[row[:2]]]
        for row in actual
    }
    expected = [
        (*pair, sum(round(score, 9) > 0 for score in scores) / 12, sum(scores) / 12)
        for pair, scores in scores_by_pair.items()
    ]
    assert sum(0 < row.gap_chance < 1 for row in actual) > 10
    assert_rows([(*row[:2], *row[-2:]) for row in actual], expected)


def test_gap_chance_matches_exact_probability_regardless_of_row_order(spark):
    # The baseline lacks the cells' year, so a pair's score equals its global growth in every resample that contains it.
    rows = [
        make_fact("w1", "a", "one", year=2000),
        *[make_fact(f"w{n}", "a", "three", year=2000) for n in (1, 2, 3)],
    ]
    rows += [
        make_fact(None, "a", "fixed", year=2000),
        make_fact("w4", "a", "one", "shrinking"),
    ]
    global_counts = [
        ("CA", 2022, 1),
        ("CA", 2023, 4),
        ("shrinking", 2022, 4),
        ("shrinking", 2023, 1),
    ]
    result_df, rerun_df = (
        bootstrap_gap_stability(
            make_df(spark, "work_facts", fact_rows),
            make_df(spark, "concept_baseline", global_counts),
            Settings(lookback=2),
        )
        for fact_rows in (rows, rows[::-1] * 3)
    )
    probabilities = {"one": 1 - math.exp(-1), "three": 1 - math.exp(-3), "fixed": 1}
    assert_rows(
        result_df.drop("gap_chance", "mean_score"),
        [(u, "CA", n, 1.0, 1.0) for u, n in zip(probabilities, (1, 3, 0))],
    )
    for row in result_df.collect():
        probability = probabilities[row.unit_id]
        tolerance = 0.01 + 0.2 * math.sqrt(probability * (1 - probability))
        assert (
            row.mean_score
            == row.gap_chance
            == pytest.approx(probability, abs=tolerance)
        )
    assert_rows(result_df, rerun_df.collect())
