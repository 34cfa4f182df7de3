"""Tests that sketch estimates and samples stay within their documented error bounds."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gapfolio.jobs import review
from gapfolio.operators import sketches
from gapfolio.operators.affiliations import sample_for_review
from gapfolio.plans import analysis, estimates
from gapfolio.sources import files
from tests import brute_force
from tests.builders import authorship, doc, make_fact, make_df
from tests.comparing import assert_rows


def generate_large_facts_df(spark, num_partitions):
    """Generate five years of 40,000 works each, with half of each year's 20,000 authors shared with the prior year."""
    return spark.range(0, 200_000, 1, num_partitions).selectExpr(
        "concat('w', id) AS work_id",
        "concat('a', id div 40000 * 10000 + id % 20000) AS author_id",
        "concat('u', id % 2) AS institution_ror",
        "'CA' AS concept_id",
        "2 AS concept_level",
        "int(2020 + id div 40000) AS year",
    )


def test_reach_estimates_are_within_tolerance_and_ignore_order_and_duplicates(spark):
    reach = sketches.concept_reach(generate_large_facts_df(spark, 1)).collect()
    assert [row[2:] for row in reach] == [
        pytest.approx((40_000, 40_000, 20_000), rel=0.05)
    ] * 5
    duplicated_df = (
        generate_large_facts_df(spark, 7)
        .union(generate_large_facts_df(spark, 3))
        .repartition(4)
    )
    assert_rows(
        sketches.concept_reach(duplicated_df),
        [(*row[:2], 80_000, *row[3:]) for row in reach],
    )


def test_reach_handles_nulls_empty_ids_and_duplicates(spark):
    facts = make_df(
        spark,
        "work_facts",
        [
            make_fact(None, "a1", year=None),
            make_fact("", ""),
            make_fact("w", "a1"),
            make_fact("w", "a1"),
        ],
    )
    assert_rows(
        sketches.concept_reach(facts), [("CA", None, 1, 0, 1), ("CA", 2023, 3, 2, 2)]
    )


def test_rolling_headcount_merges_sketches_across_years_and_units(spark):
    actual = sketches.rolling_headcount(
        sketches.author_sketches(generate_large_facts_df(spark, 4))
    ).collect()
    assert len(actual) == 15
    for row in actual:
        num_years = min(row.period - 2019, 4)
        num_units = 1 if row.unit_id else 2
        assert row.cells == num_years * num_units
        assert row.headcount_estimate == pytest.approx(
            (num_years + 1) * 5_000 * num_units, rel=0.05
        )


def test_small_headcounts_from_stored_sketches_are_exact(spark, odd_dir):
    estimated = (
        estimates.approx_rolling_headcount(spark, odd_dir)
        .filter("unit_id IS NOT NULL")
        .drop("cells")
    )
    exact = analysis.distinct_headcount(spark, odd_dir).select(
        "unit_id", "concept_id", "period", "headcount"
    )
    assert_rows(estimated, exact.collect())


def test_quantile_rank_error_is_within_half_a_percent(spark):
    panel = spark.range(0, 30_001, 1, 5).selectExpr(
        "2020 AS period",
        "double(id * 7919 % 30001) AS share_unit",
        "if(id = 0, 0d, 1d) AS share_global",
    )
    actual = sketches.lq_quantiles(panel).collect()
    assert [(row.percentile, row.cells) for row in actual] == [
        (p, 30_000) for p in sketches.PERCENTILES
    ]
    assert all(abs(row.lq_estimate - 300 * row.percentile) <= 151 for row in actual)


def test_frequent_affiliations_when_cardinality_exceeds_sketch_capacity(spark):
    frequencies = {"north hill": 9_000, "south bay": 130, "rare enough": 55}
    texts = [text for text, count in frequencies.items() for _ in range(count)] + [
        f"lab {n}" for n in range(50_815)
    ]
    texts = [
        text.upper().replace(" ", ", ") if n % 2 else text
        for n, text in enumerate(texts)
    ] + [None, "?!"]
    random.Random(1).shuffle(texts)
    docs = [
        doc(n, "w", [None, *[authorship("a", text) for text in texts[n::50]]])
        for n in range(50)
    ]
    actual = sketches.frequent_affiliations(make_df(spark, "work_docs", docs)).collect()
    assert {row.total for row in actual} == {60_000}
    assert {row[0]: row[1] for row in actual} == pytest.approx(
        {"north hill": 9_000, "south bay": 130}, abs=60
    )


def test_review_sample_is_uniform_deterministic_and_ignores_duplicates(spark, tmp_path):
    rows = [
        make_fact(f"w{n:03}", "a1", f"u{unit}")
        for unit in range(30)
        for n in range(100)
    ]
    rows += [
        make_fact("w", "a1", "small", raw_affiliation=text) for text in (None, "B", "a")
    ] + [make_fact(None, "a2", "small")]
    sample = review.draw_affiliation_sample(
        make_df(spark, "work_facts", rows), str(tmp_path)
    ).collect()

    assert Counter((row.population, row.weight) for row in sample) == {
        (100, 5.0): 600,
        (1, 1.0): 1,
    }
    assert ("small", "w", "a1", "a", 1, 1.0) in sample
    works_by_unit = brute_force.group_by_key(
        (row.unit_id_auto, row.work_id) for row in sample if row.population == 100
    )
    assert len(set(map(frozenset, works_by_unit.values()))) == 30
    assert sum(
        work < "w050" for works in works_by_unit.values() for work in works
    ) == pytest.approx(300, abs=4 * 11)
    assert files.scan_csv_text(spark, str(tmp_path / review.SAMPLE)).count() == len(
        sample
    )
    assert_rows(
        sample_for_review(
            make_df(spark, "work_facts", rows[::-1] + rows[:500] * 3).orderBy(F.rand())
        ),
        sample,
    )
