"""Tests for file I/O, curated lists and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from gapfolio import InputError
from gapfolio.operators.rules import dedupe_overrides, rank_alias_rules
from gapfolio.sources import curated, files, schemas, storage
from tests.comparing import assert_rows


def write_file(path: Path, content: str) -> str:
    path.write_bytes(content.encode())
    return str(path)


def test_read_fails_on_malformed_json_line(spark, tmp_path):
    # The second record is intentionally truncated.
    path = write_file(
        tmp_path / "works.json", '{"id": "w1", "unknown": 1}\n{"id": "w2\n'
    )
    with pytest.raises(Exception, match="works.json"):
        files.scan_works_json(spark, path).collect()


def test_read_rejects_parquet_with_missing_column(spark, tmp_path):
    files.write_dataset(
        spark.range(1).selectExpr("'CA' AS concept_id", "2020 AS period"), str(tmp_path)
    )
    with pytest.raises(InputError, match=r"lacks the columns \['global_works'\]"):
        files.read_dataset(spark, str(tmp_path), schemas.BASELINE)


def test_read_rejects_incomplete_write(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(InputError, match="has not finished"):
        files.read_dataset(spark, str(tmp_path), schemas.FACTS)


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    path = write_file(tmp_path / "thesis.txt", "keep")
    for target in (str(tmp_path), path):
        with pytest.raises(InputError, match="thesis.txt"):
            files.write_dataset(spark.range(1), target)
    assert Path(path).read_text() == "keep"


def test_write_does_not_overwrite_its_input(spark, tmp_path):
    path = str(tmp_path / "odd name é")
    stored_df = files.store(
        spark.range(3).selectExpr("id", "id AS year"), path, partition_by=["year"]
    )
    with pytest.raises(InputError, match="is an input"):
        files.write_dataset(stored_df.filter("id > 0"), f"{path}/")
    assert stored_df.count() == 3


def test_previous_output_is_archived_intact_even_if_overwrite_fails(spark, tmp_path):
    feed_dir = tmp_path / "odd name é" / "feed"
    path = str(feed_dir / "version=1")
    files.write_dataset(spark.range(3), path)
    assert not storage.list_archived_outputs(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        files.write_dataset(
            spark.range(1).selectExpr("if(id = 0, raise_error('stopped'), id) AS id"),
            path,
        )
    (archived_path,) = storage.list_archived_outputs(spark, str(tmp_path))
    assert files.is_write_complete(
        spark, archived_path
    ) and not files.is_write_complete(spark, path)
    assert_rows(spark.read.parquet(archived_path), [(0,), (1,), (2,)])

    for row_id in (7, 8):
        files.write_dataset(spark.range(row_id, row_id + 1), f"{path}/")
    assert_rows(spark.read.parquet(str(feed_dir)), [(8, 1)])


def test_empty_overwrite_leaves_no_stale_partitions(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "id AS year")
    path = str(tmp_path / "works")
    assert files.store(df, path, partition_by=["year"]).count() == 3
    assert files.store(df.filter("id > 5"), path, partition_by=["year"]).count() == 0
    assert spark.read.parquet(path).columns == ["id", "year"]
    assert len(storage.list_archived_outputs(spark, str(tmp_path))) == 1


def test_curated_lists_preserve_file_order_and_allow_missing_priority(spark, tmp_path):
    aliases = curated.load_aliases(
        spark, write_file(tmp_path / "a.csv", 'PATTERN,Unit_ID\n"x{1,2}",u1\n\\by,u2\n')
    )
    assert_rows(
        rank_alias_rules(aliases),
        [(1, 1, "x{1,2}", "u1", None, 0, True), (2, 2, "\\by", "u2", None, 0, True)],
    )
    overrides = curated.load_overrides(
        spark, write_file(tmp_path / "o.csv", "Author_ID,UNIT_ID\na1,early\na1,late\n")
    )
    assert_rows(dedupe_overrides(overrides), [("a1", 2, "late", None)])


def test_missing_and_empty_curated_lists_have_no_rows(spark, tmp_path):
    for path in (
        None,
        str(tmp_path / "absent.csv"),
        write_file(tmp_path / "empty.csv", ""),
    ):
        assert_rows(rank_alias_rules(curated.load_aliases(spark, path)), [])
        assert_rows(dedupe_overrides(curated.load_overrides(spark, path)), [])


def test_roster_must_exist_and_have_its_id_column(spark, tmp_path):
    path = write_file(tmp_path / "roster.csv", "Name,CatalogueID\nAda King,007\n")
    with pytest.raises(InputError, match="no author_id column"):
        curated.load_roster(spark, path)
    with pytest.raises(InputError, match="no file or folder"):
        curated.load_roster(spark, f"{path}.absent")
    renamed_df = curated.load_roster(spark, path, {"CatalogueID": "author_id"})
    assert_rows(
        renamed_df.select("line_no", "name", "author_id"), [(1, "Ada King", "007")]
    )


def test_taxonomy_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    path = write_file(
        tmp_path / "t.yaml",
        "- id: T:1\n  label: Optics\n  level: 1\n  parents: []\n- id: T:2\n",
    )
    nodes = curated.load_taxonomy(spark, path).select("id", "label", "level", "parents")
    assert_rows(nodes, [("T:1", "Optics", 1, []), ("T:2", None, None, None)])


def test_materialize_writes_to_checkpoint_dir(spark):
    table = storage.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in table.inputFiles()
    )


def test_only_scratch_tables_are_released(spark, tmp_path):
    tables = storage.materialize(spark.range(3)), files.store(
        spark.range(3), str(tmp_path)
    )
    paths = [table.inputFiles()[0] for table in tables]
    storage.release_scratch_tables(*tables, *tables)
    assert [storage.exists(spark, path) for path in paths] == [False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        storage.scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "step")
