"""Tests for ZIP directory parsing, third-party WACZ packages and interrupted writes."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from gapfolio import InputError
from gapfolio.llm.archive_reader import read_archives, read_index, read_records
from gapfolio.llm.archive_writer import write_archives
from gapfolio.llm.zip_directory import read_members
from tests.llm.corpus import PAGES, assert_same_rows


def build_zip(members, comment=b"", deflated=()):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, content in members.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def read_member_bytes(data):
    return {
        m.name: data[m.data_offset : m.data_offset + m.stored_size]
        for m in read_members(pa.BufferReader(data))
    }


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10], ids=["zip", "zip64"])
def test_locates_zip_members(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    members = {"a": b"x" * 100, "folder/é": b"PK\x05\x06", "empty": b""}
    data = build_zip(members, comment=b"PK\x05\x06" + bytes(30))
    assert (b"PK\x06\x06" in data) == (limit == 10)
    assert read_member_bytes(data) == members


def test_reads_empty_zip_and_zip64_member_count():
    members = {str(i): b"%d" % i for i in range(66_000)}
    assert read_member_bytes(build_zip(members)) == members
    assert read_member_bytes(build_zip({})) == {}


@pytest.mark.parametrize(
    "damaged",
    [b"", b"text", build_zip({"a": b"x"})[:-3], build_zip({"a": b"x"})[3:]],
    ids=range(4),
)
def test_rejects_corrupt_zip(damaged):
    with pytest.raises(InputError):
        read_member_bytes(damaged)


def make_third_party_members(index_name, compress_index):
    """Build the members of a third-party package: one gzipped and one uncompressed WARC file, with string offsets."""
    members, index_lines = {}, []
    for name, compress in (("one.warc.gz", gzip.compress), ("two.warc", bytes)):
        content = b"not indexed"
        for i in range(3):
            header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-target-uri:\r\n {name}/{i}\r\nContent-Length: 4"
            record = compress(header.encode() + b"\r\n\r\n\xff\r\n%d\r\n\r\n" % i)
            fields = {
                "url": f"{name}/{i}",
                "filename": name,
                "offset": str(len(content)),
                "length": len(record),
            }
            index_lines.append(
                compress_index(f"key 2020 {json.dumps(fields)}\n".encode())
            )
            content += record
        members[f"archive/{name}"] = content
    return members | {
        index_name: b"".join([compress_index(b"!meta 0 {}\n"), *index_lines])
    }


@pytest.mark.parametrize(
    ("index", "pack"),
    [("indexes/index.cdxj", bytes), ("indexes/index.cdx.gz", gzip.compress)],
)
def test_reads_third_party_package(spark, tmp_path, index, pack):
    (tmp_path / "odd name é.wacz").write_bytes(
        build_zip(make_third_party_members(index, pack), deflated=[index])
    )
    expected = [
        (f"{name}/{n}", b"\xff\r\n%d" % n)
        for name in ("one.warc.gz", "two.warc")
        for n in range(3)
    ]
    assert_same_rows(
        read_archives(spark, str(tmp_path)).select("url", "payload"), expected
    )
    filtered_index_df = read_index(spark, str(tmp_path)).filter("url = 'two.warc/1'")
    assert_same_rows(
        read_records(filtered_index_df).select("url", "payload"), [expected[4]]
    )


def test_non_seekable_warc_error_names_package(spark, tmp_path):
    members = make_third_party_members("indexes/index.cdxj", bytes)
    (tmp_path / "packed.wacz").write_bytes(
        build_zip(members, deflated=["archive/two.warc"])
    )
    with pytest.raises(PythonException, match="packed.wacz cannot be read.*two.warc"):
        read_archives(spark, str(tmp_path)).collect()


def namesakes(*indexed_names):
    """Build a package with two WARC files of the same basename and size, indexed under ``indexed_names``."""
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 1\r\n\r\n%b\r\n\r\n"
    entries = [
        {"filename": name, "offset": 0, "length": len(record % b"a")}
        for name in indexed_names
    ]
    index = "".join(f"key 2020 {json.dumps(entry)}\n" for entry in entries)
    return build_zip(
        {
            "archive/a/x.warc": record % b"a",
            "archive/b/x.warc": record % b"b",
            "indexes/index.cdxj": index,
        }
    )


def test_resolves_duplicate_warc_basenames_by_directory(spark, tmp_path):
    (tmp_path / "twins.wacz").write_bytes(namesakes("a/x.warc", "archive/b/x.warc"))
    assert_same_rows(
        read_archives(spark, str(tmp_path)).select("payload"), [(b"a",), (b"b",)]
    )


def test_rejects_ambiguous_member_name(spark, tmp_path):
    (tmp_path / "twins.wacz").write_bytes(namesakes("x.warc"))
    with pytest.raises(
        PythonException, match="twins.wacz cannot be read.*fits 2 members"
    ):
        read_index(spark, str(tmp_path)).collect()


def test_corrupt_index_raises_instead_of_dropping_records(spark, tmp_path):
    # Simulate corruption: changing one byte turns an index entry into a header line.
    (tmp_path / "damaged.wacz").write_bytes(
        namesakes("a/x.warc", "b/x.warc").replace(b"key 2020", b"!ey 2020", 1)
    )
    with pytest.raises(PythonException, match="damaged.wacz cannot be read.*checksum"):
        read_index(spark, str(tmp_path)).collect()


def test_written_packages_are_valid_and_failed_task_output_is_ignored(spark, tmp_path):
    pages_df = spark.createDataFrame(
        PAGES, "page_id BIGINT, url STRING, html STRING"
    ).coalesce(1)
    manifest = write_archives(pages_df, str(tmp_path), records_per_package=4).collect()
    assert sorted(row.n_records for row in manifest) == [3, 4, 4, 4]
    for row in manifest:
        with zipfile.ZipFile(tmp_path / row.file) as package:
            assert package.testzip() is None
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"\r\nWARC-Type: "
                )
                == row.n_records
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )

    (tmp_path / "pages-of-a-lost-executor.wacz").write_bytes(b"PK\x03\x04")
    assert read_archives(spark, str(tmp_path)).count() == len(PAGES)
    with pytest.raises(InputError, match="already holds"):
        write_archives(pages_df, str(tmp_path))
