"""Tests for incrementally merging new harvests into the fact and cell stores."""

import pytest

from gapfolio import InputError
from gapfolio.jobs import upkeep
from gapfolio.jobs.cells import cell_store, refresh_cells
from gapfolio.jobs.fact_store import (
    fact_store,
    read_baseline,
    replace_facts,
    store_facts,
)
from gapfolio.operators.metrics import build_gap_scorecard
from gapfolio.operators.panel import aggregate_unit_cells
from gapfolio.plans.upkeep import fact_upsert, pending_verdict_changes
from gapfolio.sources import files, storage
from gapfolio.sources.keyed_table import KeyedTable
from gapfolio.sources.tables import read_tables
from tests.builders import at, make_fact, make_df, with_line_numbers, make_roster
from tests.comparing import assert_rows

STORED_FACTS = [
    make_fact("kept", "a1"),
    make_fact("kept", "a1"),
    make_fact("revised", "a1"),
    make_fact("revised", "a1", concept="CB"),
    make_fact("tied", "a1"),
    make_fact("fresh", "a1"),
    make_fact(None, "a1"),
]
FACT_UPDATES = [
    make_fact("revised", "a1", concept="CC", harvested_at=at(2)),
    make_fact("revised", "a1", concept="CD", harvested_at=at(1)),
    make_fact("tied", "a1", concept="CC"),
    make_fact("fresh", "a1", concept="CC", harvested_at=at(-1)),
    make_fact("new", "a1"),
    make_fact(None, "a2"),
]
EXPECTED_MERGED_ROWS = [
    ("kept", "CA"),
    ("revised", "CC"),
    ("tied", "CC"),
    ("fresh", "CA"),
    ("new", "CA"),
]


def stop(*_):
    raise ConnectionError("stopped for the test")


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    store_dir = str(tmp_path)
    updates = make_df(spark, "work_facts", FACT_UPDATES)
    table = fact_store(spark, store_dir)
    store_facts(make_df(spark, "work_facts", STORED_FACTS), store_dir)
    rows_before = table.read().filter("work_id IS NOT NULL").distinct().collect()
    original_upsert = KeyedTable.upsert

    def fail_during_upsert(self, version, rows, *args, **kwargs):
        failing_df = rows.filter(
            "assert_true(NOT work_id <=> 'new', 'stopped for the test') IS NULL"
        )
        original_upsert(self, version, failing_df, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(KeyedTable, "upsert", fail_during_upsert)
        upkeep.merge_updates(updates, store_dir)
    assert_rows(table.read(), rows_before)

    assert upkeep.merge_updates(updates, store_dir) == {
        "inserted": 1,
        "replaced": 2,
        "unchanged": 0,
        "stale": 1,
    }
    merged_rows = table.read().collect()
    assert_rows(
        [(row.work_id, row.concept_id) for row in merged_rows], EXPECTED_MERGED_ROWS
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / upkeep.MISSING_WORK_ROWS)).select(
            "author_id"
        ),
        [("a1",), ("a2",)],
    )
    written_paths = set(tmp_path.rglob("*"))
    assert upkeep.merge_updates(updates, store_dir) == {
        "inserted": 0,
        "replaced": 0,
        "unchanged": 3,
        "stale": 1,
    }
    assert_rows(table.read(), merged_rows)
    assert set(tmp_path.rglob("*")) == written_paths


def test_cell_refresh_matches_full_rebuild_and_is_idempotent(spark, odd_dir, tmp_path):
    store_dir = str(tmp_path)
    facts, updates = read_tables(spark, odd_dir, "work_facts", "fact_updates")
    store_facts(facts, store_dir)
    upkeep.merge_updates(updates, store_dir)
    rebuilt_cells = aggregate_unit_cells(fact_store(spark, store_dir).read()).collect()

    change_feed = refresh_cells(facts, updates, store_dir)
    assert {row.change_type for row in change_feed.collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert_rows(cell_store(spark, store_dir).read(), rebuilt_cells)
    assert_rows(refresh_cells(facts, updates, store_dir), [])
    assert_rows(cell_store(spark, store_dir).read(), rebuilt_cells)


def test_refresh_includes_all_previous_merges(spark, tmp_path):
    store_dir = str(tmp_path)
    facts = make_df(
        spark,
        "work_facts",
        [make_fact("w1", "a1"), make_fact("w9", "a1", concept="CB")],
    )

    def run_refresh(*updates):
        return refresh_cells(
            facts, make_df(spark, "work_facts", updates), store_dir
        ).drop("unit_id", "period")

    assert_rows(run_refresh(make_fact("w2", "a2")), [("CA", "update", 1, 2, 1, 2)])
    assert_rows(run_refresh(make_fact("w3", "a2")), [("CA", "update", 2, 3, 2, 2)])
    upkeep.merge_updates(
        make_df(spark, "work_facts", [make_fact("w9", "a1", concept="CC")]), store_dir
    )
    assert_rows(
        run_refresh(), [("CB", "delete", 1, 0, 1, 0), ("CC", "insert", 0, 1, 0, 1)]
    )
    assert_rows(
        cell_store(spark, store_dir).read(),
        [("u1", "CA", 2023, 3, 2), ("u1", "CC", 2023, 1, 1)],
    )


def test_small_refresh_avoids_full_scans_and_resumes_with_different_updates(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_fact(f"w{n // 2}", f"a{n % 7}", concept=f"C{n // 100}") for n in range(400)
    ]
    store_dir = str(tmp_path)
    facts = make_df(spark, "work_facts", rows)
    original_read = KeyedTable.read

    def run_refresh(*updates):
        return refresh_cells(
            facts, make_df(spark, "work_facts", updates), store_dir
        ).drop("unit_id", "period")

    def read_incremental_only(self, before=None, since=0):
        assert since
        return original_read(self, before, since)

    assert_rows(run_refresh(), [])
    monkeypatch.setattr(KeyedTable, "read", read_incremental_only)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "store", stop)
        run_refresh(
            make_fact("w0", "a0", concept="C1"), make_fact("w1", "a2", concept="C9")
        )
    # C0 is unchanged: w0 still counts through its other author, and this update moves w1 back.
    assert_rows(
        run_refresh(make_fact("w1", "a2", concept="C0")),
        [("C1", "update", 50, 51, 7, 7)],
    )


def test_cell_refresh_reflects_roster_sync_and_new_harvest(spark, tmp_path):
    unchanged_rows = [make_fact(f"x{n}", "a1", concept="CB") for n in range(20)]
    store_dir = str(tmp_path)
    facts = make_df(
        spark,
        "work_facts",
        [make_fact("w1", "a1"), make_fact("w2", "a2"), *unchanged_rows],
    )

    def run_refresh():
        return refresh_cells(facts, facts.limit(0), store_dir).drop("unit_id", "period")

    assert_rows(run_refresh(), [])
    upkeep.sync_roster(make_df(spark, "roster", make_roster("a1")), store_dir)
    assert_rows(run_refresh(), [("CA", "update", 2, 1, 2, 1)])
    replace_facts(make_df(spark, "work_facts", unchanged_rows), store_dir)
    assert_rows(run_refresh(), [("CA", "delete", 1, 0, 1, 0)])


def test_unit_reassignment_is_atomic_and_preserves_all_rows(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_fact("w1", "a1", unit_name_auto="North"),
        make_fact("w1", "a1", unit_id_auto="unit:old", raw_affiliation="closed lab"),
        *[make_fact(None, "a2")] * 2,
    ]
    current_rules = make_df(
        spark, "unit_aliases", with_line_numbers(("closed",))
    ), make_df(spark, "author_overrides", with_line_numbers(("a2", "x", "X")))
    store_dir = str(tmp_path)
    facts = make_df(spark, "work_facts", rows)
    table = fact_store(spark, store_dir)
    expected = [("u1", "North"), ("u1", "North"), ("x", "X"), ("x", "X")]

    store_facts(facts, store_dir)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "touch", stop)
        upkeep.reassign_units(*current_rules, store_dir)
    assert_rows(table.read(), facts.collect())
    reassignments = upkeep.reassign_units(*current_rules, store_dir)
    assert_rows(table.read().select("unit_id_auto", "unit_name_auto"), expected)
    assert_rows(upkeep.reassign_units(*current_rules, store_dir), [])
    assert_rows(table.read().select("unit_id_auto", "unit_name_auto"), expected)
    assert_rows(
        reassignments, [("a1", "unit:old", "u1", 1, 1), ("a2", "u1", "x", 2, 0)]
    )


def test_roster_sync_recovers_from_failures_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    retained_rows = [
        make_fact("shared", "a1"),
        make_fact("shared", "a1"),
        make_fact(None, "a1"),
    ]
    removed_rows = [
        make_fact("shared", "gone"),
        make_fact("own", "gone"),
        make_fact("own", "gone", concept="CB"),
        make_fact(None, " a1"),
    ]
    store_dir = str(tmp_path)
    roster = make_df(spark, "roster", make_roster(" a1", "a1", "new", "nan"))
    table = fact_store(spark, store_dir)
    store_facts(make_df(spark, "work_facts", retained_rows + removed_rows), store_dir)
    for invalid_roster in (
        roster.drop("author_id"),
        roster.filter("author_id = 'nan'"),
    ):
        with pytest.raises(InputError, match="author_id"):
            upkeep.sync_roster(invalid_roster, store_dir)

    for module, func_name, expected_count in (
        (storage, "touch", 7),
        (files, "write_dataset", 3),
    ):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(module, func_name, stop)
            upkeep.sync_roster(roster, store_dir)
        assert table.read().count() == expected_count
    assert_rows(read_baseline(spark, store_dir), [("CA", 2023, 1)])

    expected_roster_actions = [("a1", "keep", 3, 3, 0), ("new", "fetch", 0, 0, 0)]
    changes, counts = upkeep.sync_roster(roster, store_dir)
    assert_rows(
        changes,
        [
            *expected_roster_actions,
            ("gone", "remove", 3, 0, 1),
            (" a1", "remove", 1, 0, 0),
        ],
    )
    assert counts == {"facts": 3, "baseline": 1, "authors_to_fetch": 1}
    assert_rows(spark.read.parquet(f"{store_dir}/baseline"), [("CA", 2023, 1)])
    assert_rows(
        files.scan_csv_text(spark, f"{store_dir}/{upkeep.AUTHORS_TO_FETCH}"), [("new",)]
    )
    assert_rows(upkeep.sync_roster(roster, store_dir)[0], expected_roster_actions)
    assert_rows(table.read(), make_df(spark, "work_facts", retained_rows).collect())


def test_merge_rejects_empty_store_or_incompatible_layout_before_writing(
    spark, tmp_path
):
    updates = make_df(spark, "work_facts", FACT_UPDATES)
    with pytest.raises(InputError, match="No facts have been stored"):
        upkeep.merge_updates(updates, str(tmp_path))
    files.write_dataset(updates, str(tmp_path / "facts"), partition_by=["year"])
    paths_before = set(tmp_path.rglob("*"))
    for job in (upkeep.merge_updates, store_facts):
        with pytest.raises(InputError, match="another layout"):
            job(updates, str(tmp_path))
    assert set(tmp_path.rglob("*")) == paths_before


def test_pending_verdict_changes_match_merge_result(spark, odd_dir, tmp_path):
    def collect_verdicts(facts):
        verdicts = set()
        for row in build_gap_scorecard(facts, baseline).collect():
            conditions = {
                "specialised": round(row.lq or 0, 9) >= 1,
                "critical_mass": row.active_hits >= 4,
                "gap": round(row.gap_score, 9) > 0,
            }
            verdicts |= {
                (row.unit_id, row.concept_id, verdict)
                for verdict, is_met in conditions.items()
                if is_met
            }
        return verdicts

    stored_facts, baseline = read_tables(
        spark, odd_dir, "work_facts", "concept_baseline"
    )
    before = collect_verdicts(stored_facts)
    after = collect_verdicts(fact_upsert(spark, odd_dir, str(tmp_path)))
    assert before - after and after - before
    assert_rows(
        pending_verdict_changes(spark, odd_dir).drop("figure_before", "figure_after"),
        [(*verdict, verdict in after) for verdict in before ^ after],
    )
