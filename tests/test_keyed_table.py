"""Keyed table tests: upserts checked against a dict, interrupted writes, version expiry and data skipping."""

import random
from dataclasses import replace

import pytest

from gapfolio import InputError
from gapfolio.sources import files, keyed_table, storage
from gapfolio.sources.keyed_table import KeyedTable
from tests.builders import make_df
from tests.comparing import assert_rows

KEY_VALUE_SCHEMA = "key STRING, value INT"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ("key",))


def make_key_value_df(spark, end, step=1):
    return spark.range(0, end, step).selectExpr(
        "concat('k', id) AS key", "int(id) AS value"
    )


def count_scanned_rows(df) -> int:
    """Execute the query and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(n)
        for n in range(leaves.size())
        if "parquet" in leaves.apply(n).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_upserts_deletes_and_time_travel(spark, table):
    assert_rows(table.read(), [])
    history = [
        (
            [("a", 1), ("a", 2), ("b", 1), (None, 1)],
            [("a", 1), ("a", 2), ("b", 1), (None, 1)],
        ),
        ([("a", 3), (None, 0)], [("a", 3), ("b", 1)]),
        ([("a", 0), (None, 5)], [("b", 1), (None, 5)]),
        ([("b", 0), ("c", 1)], [("c", 1), (None, 5)]),
    ]
    for version, (changes, expected) in enumerate(history):
        table.upsert(
            version, make_df(spark, KEY_VALUE_SCHEMA, changes), delete_where="value = 0"
        )
        assert_rows(table.read(), expected)
    assert_rows(table.read(before=2), history[1][1])
    assert_rows(table.read(since=3), [("c", 1)])
    table.delete(4, table.read())
    assert_rows(table.read(), [])


def test_compacts_small_writes_without_rewriting_large_run(spark, tmp_path, table):
    table = replace(table, rows_per_file=500, keep_versions=2)
    rng = random.Random(0)
    table.replace(make_key_value_df(spark, 2000))
    (large_run,), snapshots = tmp_path.iterdir(), {0: {f"k{n}": n for n in range(2000)}}
    for version, batch_size in zip(range(2, 20, 2), [60, 9, 1, 1, 0, 2, 9, 1, 1]):
        changes = {
            f"k{rng.randrange(1990, 2080)}": rng.randrange(-1, 2)
            for _ in range(batch_size)
        }
        table.upsert(
            version,
            make_df(spark, KEY_VALUE_SCHEMA, list(changes.items())),
            "value < 0",
            notes=[f"v{version}", "x"],
        )
        snapshots[version] = {
            key: value
            for key, value in (snapshots[version - 2] | changes).items()
            if value >= 0
        }
    assert (
        large_run.exists()
        and len(list(tmp_path.iterdir())) <= 5
        and table.notes() == {"v18", "x"}
    )
    for before, expected_version in ((None, 18), (18, 16), (17, 16), (16, 14)):
        assert_rows(table.read(before), snapshots[expected_version].items())
    expected_rows = [
        (key, value) for key, value in snapshots[18].items() if int(key[1:]) % 3 == 0
    ]
    assert_rows(table.rows_for(make_key_value_df(spark, 2100, 3)), expected_rows)
    assert_rows(table.changed_keys(since=18), [(key,) for key in changes])
    assert_rows(table.read(before=0), [])
    assert table.changed_keys(since=6) is None
    with pytest.raises(InputError, match="expired"):
        table.read(before=7)


def test_writer_deletes_only_its_own_expired_runs(spark, tmp_path, table, monkeypatch):
    table = replace(table, keep_versions=0)
    table.replace(make_key_value_df(spark, 1))
    (other_writer_run,) = tmp_path.iterdir()
    monkeypatch.setattr(storage, "_own_folder_names", set())
    for num_rows in (2, 3):
        table.replace(make_key_value_df(spark, num_rows))
    assert len(list(tmp_path.iterdir())) == 2 and table.expired() == [
        str(other_writer_run)
    ]


def test_lookup_prunes_files_and_pages_regardless_of_table_size(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    lookup_df = make_key_value_df(session, 3000, 100)
    for num_rows in (40_000, 640_000):
        table = KeyedTable(
            session,
            str(tmp_path / str(num_rows)),
            KEY_VALUE_SCHEMA,
            ("key",),
            rows_per_file=10_000,
        )
        table.replace(make_key_value_df(spark, num_rows))
        result = table.rows_for(lookup_df)
        assert (
            count_scanned_rows(result) <= 30 * keyed_table.PAGE_ROWS
            and len(result.inputFiles()) <= 30
        )
        assert_rows(result, lookup_df.collect())
    monkeypatch.setattr(keyed_table, "MAX_PROBED_KEYS", 5)
    assert (
        set(table.rows_for(lookup_df).inputFiles())
        == set(result.inputFiles())
        < set(table.read().inputFiles())
    )
    assert_rows(table.rows_for(lookup_df), lookup_df.collect())
    assert_rows(table.rows_for(lookup_df.limit(0)), [])


def test_uncommitted_writes_and_duplicate_versions_are_ignored(
    spark, table, monkeypatch
):
    table.upsert(0, make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(storage, "touch", None)
        table.upsert(1, make_df(spark, KEY_VALUE_SCHEMA, [("half", 2)]))
    assert_rows(table.read(), [("a", 1)])
    table.upsert(table.next_version(), make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    table.upsert(1, make_df(spark, KEY_VALUE_SCHEMA, [("again", 3)]))
    assert_rows(table.read(), [("a", 1), ("b", 2)])
    assert len(storage.list_names(spark, table.path)) == 2


def test_write_fails_when_concurrent_writer_commits_first(spark, table, monkeypatch):
    def own_folder_with_concurrent_write(*args):
        monkeypatch.undo()
        table.upsert(0, make_df(spark, KEY_VALUE_SCHEMA, [("faster", 1)]))
        return storage.own_folder(*args)

    monkeypatch.setattr(storage, "own_folder", own_folder_with_concurrent_write)
    with pytest.raises(InputError, match="Another job"):
        table.upsert(0, make_df(spark, KEY_VALUE_SCHEMA, [("slower", 1)]))
    assert_rows(table.read(), [("faster", 1)])


def test_rejects_reads_and_writes_on_incompatible_layout(spark, tmp_path, table):
    files.write_dataset(make_key_value_df(spark, 3), table.path)
    paths_before = set(tmp_path.rglob("*"))
    for operation in (
        table.read,
        lambda: table.upsert(0, make_key_value_df(spark, 1)),
        lambda: table.replace(make_key_value_df(spark, 1)),
    ):
        with pytest.raises(InputError, match="another layout"):
            operation()
    assert set(tmp_path.rglob("*")) == paths_before
