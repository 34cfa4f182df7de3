"""Tests for gap score restatement: a worked example and reconciliation with the published and current reports."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gapfolio import InputError
from gapfolio.jobs import history
from gapfolio.operators.history import (
    get_snapshot_as_of,
    get_fact_observations,
    build_validity_intervals,
)
from gapfolio.operators.metrics import build_gap_scorecard
from gapfolio.operators.panel import PAIR_KEYS
from gapfolio.operators.restatement import (
    CAUSES,
    restated_gaps,
    compare_work_membership,
)
from gapfolio.settings import DEFAULTS
from gapfolio.sources.storage import materialize
from gapfolio.sources.tables import read_tables
from tests.builders import at, make_fact, make_df
from tests.comparing import assert_rows


def test_restatement_attributes_score_change_to_each_cause(spark, tmp_path):
    later_harvest = {"harvested_at": at(2)}
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "out")
    rows = [
        make_fact("w1", "a"),
        make_fact("w1", "b"),
        *[make_fact(work, "a", concept="CB") for work in ("w2", "w3", "w4")],
        make_fact("w5", "c", "u2", "CB"),
        # Only one of w1's two authors leaves the unit, so w1 still counts.
        make_fact("w1", "b", None, **later_harvest),
        make_fact("w5", "c", "u2", "CA", **later_harvest),
        make_fact("w6", "a", **later_harvest),
        make_fact("w7", "a", concept="CB", **later_harvest),
        make_fact("w8", "a", year=2024, **later_harvest),
    ]
    global_counts = [("CA", 2023, 30), ("CB", 2023, 10), ("CA", 2024, 120)]
    baseline = make_df(
        spark, "concept_id STRING, period INT, global_works BIGINT", global_counts
    )
    history.extend_history(make_df(spark, "work_facts", rows), store_dir)
    restated_df = history.restate_gaps(
        store_dir, baseline, at(1), output_dir, replace(DEFAULTS, lookback=2)
    )

    # CA has a growth rate of 1, so its score is 1 - LQ. In u1 the LQ goes from 5/12 via 2/3, 5/9 and 7/9 to 1.
    assert_rows(
        restated_df,
        [
            (
                "u1",
                "CA",
                2023,
                2024,
                1,
                1,
                0,
                7 / 12,
                0.0,
                -1 / 4,
                1 / 9,
                -2 / 9,
                -2 / 9,
            ),
            ("u1", "CB", 2023, 2023, 3, 1, 0, *[0.0] * 6),
            ("u2", "CA", None, 2023, None, None, None, None, 0.0, *[None] * 4),
            ("u2", "CB", 2023, None, 1, 0, 1, 0.0, *[None] * 5),
        ],
    )
    moved_works_df = spark.read.parquet(f"{output_dir}/{history.MOVED_WORKS}").select(
        "work_id", "concept_id", "change"
    )
    added = [("w5", "CA"), ("w6", "CA"), ("w7", "CB"), ("w8", "CA")]
    assert_rows(
        moved_works_df, [("w5", "CB", "dropped"), *[(*cell, "added") for cell in added]]
    )
    with pytest.raises(InputError, match="does not record unit_id_auto"):
        history.restate_gaps(
            store_dir,
            baseline,
            at(1),
            output_dir,
            replace(DEFAULTS, unit_column="unit_id_auto"),
        )


def test_restatement_matches_both_reports_and_contributions_sum_to_delta(
    spark, medium_dir
):
    facts, updates, baseline = read_tables(
        spark, medium_dir, "work_facts", "fact_updates", "concept_baseline"
    )
    intervals = materialize(
        build_validity_intervals(get_fact_observations(facts.unionByName(updates)))
    )
    settings = replace(DEFAULTS, denominator="concepts")
    restated_df = materialize(
        restated_gaps(compare_work_membership(intervals, at(0)), baseline, settings)
    )
    for suffix, snapshot_df in (
        ("then", get_snapshot_as_of(intervals, at(0))),
        ("now", intervals.filter("valid_to IS NULL")),
    ):
        report = build_gap_scorecard(
            snapshot_df.withColumn("published_date", F.lit("")), baseline, settings
        )
        scores_df = restated_df.select(
            *PAIR_KEYS, f"period_{suffix}", f"gap_{suffix}"
        ).dropna(subset=f"period_{suffix}")
        assert_rows(
            scores_df, report.select(*PAIR_KEYS, "latest_period", "gap_score").collect()
        )
    changes = restated_df.dropna().collect()
    assert any(row.by_own_works for row in changes) and any(
        row.by_other_works for row in changes
    )
    assert all(
        sum(row[cause] for cause in CAUSES) == pytest.approx(row.gap_now - row.gap_then)
        for row in changes
    )
