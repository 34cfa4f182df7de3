"""Test validity intervals with worked examples, late-arriving versions in any order, and point-in-time reads."""

import random
from collections import defaultdict

import pytest

from gapfolio import InputError
from gapfolio.jobs import history
from gapfolio.operators.history import FACT_KEYS, diff_snapshots
from gapfolio.operators.upkeep import preview_merge
from gapfolio.plans.upkeep import fact_history
from gapfolio.sources.tables import read_tables
from tests.builders import at, make_fact, make_df
from tests.comparing import assert_rows


def version(hour, *concepts, work="w"):
    return [
        make_fact(work, "a", None, concept, None, harvested_at=at(hour))
        for concept in concepts
    ]


def test_late_version_splits_interval_and_same_timestamp_version_merges_it(
    spark, tmp_path
):
    history_dir = str(tmp_path)

    def extend_and_read_history(rows):
        history.extend_history(make_df(spark, "work_facts", rows), history_dir)
        return history.read_history(spark, history_dir).select(
            "concept_id", "valid_from", "valid_to"
        )

    with pytest.raises(InputError, match="No history"):
        history.read_history(spark, history_dir)
    initial_rows = [
        *version(1, "CA", "CB", "CB"),
        *version(3, "CA"),
        *version(5, "CA"),
        *version(1, "CA", work=None),
    ]
    assert_rows(
        extend_and_read_history(initial_rows),
        [("CA", at(1), None), ("CB", at(1), at(3))],
    )

    split_intervals = [
        ("CA", at(1), at(4)),
        ("CA", at(5), None),
        ("CB", at(1), at(3)),
        ("CB", at(4), at(5)),
    ]
    assert_rows(extend_and_read_history(version(4, "CB")), split_intervals)
    paths_before_replay = set(tmp_path.rglob("*"))
    assert_rows(extend_and_read_history(version(4, "CB")), split_intervals)
    assert set(tmp_path.rglob("*")) == paths_before_replay

    for hour, concepts in (
        (0, []),
        (1, ["CA", "CB"]),
        (3, ["CA"]),
        (4.5, ["CB"]),
        (5, ["CA"]),
    ):
        assert_rows(
            history.facts_as_of(spark, history_dir, at(hour)).select("concept_id"),
            zip(concepts),
        )
    diff_df = diff_snapshots(history.read_history(spark, history_dir), at(2), at(4))
    assert_rows(diff_df.select("concept_id", "change"), [("CA", "dropped")])

    assert_rows(
        extend_and_read_history(version(4, "CA")),
        [("CA", at(1), None), ("CB", at(1), at(3))],
    )


def test_out_of_order_batches_match_full_interval_rebuild(spark, tmp_path):
    rng = random.Random(2)
    versions_by_work = defaultdict(dict)
    for _ in range(3):
        batch = {
            (f"w{rng.randrange(30)}", rng.randrange(8)): rng.sample("ABC", 2)
            for _ in range(70)
        }
        rows = [
            row
            for (work, hour), concepts in batch.items()
            for row in version(hour, *concepts, work=work)
        ]
        history.extend_history(make_df(spark, "work_facts", rows), str(tmp_path))
        for (work, hour), concepts in batch.items():
            versions_by_work[work][hour] = concepts

    expected = []
    for work, concepts_by_hour in versions_by_work.items():
        open_intervals = {}
        for hour in sorted(concepts_by_hour):
            expected += [
                (work, concept, open_intervals.pop(concept), at(hour))
                for concept in open_intervals.keys() - concepts_by_hour[hour]
            ]
            open_intervals = (
                dict.fromkeys(concepts_by_hour[hour], at(hour)) | open_intervals
            )
        expected += [
            (work, concept, valid_from, None)
            for concept, valid_from in open_intervals.items()
        ]
    history_df = history.read_history(spark, str(tmp_path))
    assert_rows(
        history_df.select("work_id", "concept_id", "valid_from", "valid_to"), expected
    )


def test_open_intervals_match_merged_facts(spark, odd_dir):
    merged_df = (
        preview_merge(*read_tables(spark, odd_dir, "work_facts", "fact_updates"))
        .select(*FACT_KEYS)
        .distinct()
    )
    assert_rows(
        fact_history(spark, odd_dir).filter("valid_to IS NULL").select(*FACT_KEYS),
        merged_df.collect(),
    )
