"""Write web pages as ZIP-packaged web archives (WACZ), deduplicating large payloads.

A package contains a WARC file, a sorted CDXJ index, a page list and a package descriptor. All members are stored
without ZIP compression, so a reader can fetch any record with a single range read.
"""

import base64
import hashlib
import json
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.llm.batches import slice_by_bytes
from gapfolio.llm.columns import text_bytes, to_valid_utf8
from gapfolio.llm.task_files import commit_manifest, create_file, resolve_output_folder
from gapfolio.llm.warc import REVISIT_PROFILE, format_index_line, format_record
from gapfolio.operators.relational import join_skewed
from gapfolio.sources.storage import materialize, release_scratch_tables

MIN_DEDUP_BYTES = 1000
RECORDS_PER_PACKAGE = 100_000
WARC_NAME = "data.warc.gz"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_dedup_bytes: int = MIN_DEDUP_BYTES,
    records_per_package: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the package manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Among identical payloads of at least ``min_dedup_bytes``,
    rows with the highest ``page_id`` become response records and the rest become revisits of one of them; null IDs
    sort lowest. A blank URL becomes ``urn:page:<page_id>``, and whitespace and control characters in a URL
    become ``%20``. ``captured_at`` defaults to now. Pages are shuffled only if the lookup table of duplicate payloads
    is too large to broadcast.
    """
    output_dir = resolve_output_folder(pages.sparkSession, path)
    timestamp = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = F.regexp_replace(
        F.nullif(F.trim(to_valid_utf8("url")), F.lit("")), r"[\x00-\x20\x7F]", "%20"
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(url, F.concat_ws(":", F.lit("urn:page"), "page_id")).alias("url"),
        text_bytes("html").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))

    by_content_hash = captures.filter(F.length("payload") >= min_dedup_bytes).groupBy(
        "content"
    )
    payload_stats = by_content_hash.agg(
        F.count("*").alias("copies"),
        F.max(F.struct("page_id", "url")).alias("original"),
    )
    originals = materialize(payload_stats.filter(F.col("copies") > 1).drop("copies"))

    original = F.col("original")
    is_revisit = original.isNotNull() & ~original.page_id.eqNullSafe(F.col("page_id"))
    records = join_skewed(captures, originals, ["content"], "left").select(
        "page_id",
        "url",
        "payload",
        _record_id(F.col("page_id"), F.col("url")).alias("record_id"),
        F.when(is_revisit, _record_id(original.page_id, original.url)).alias(
            "refers_to"
        ),
        F.when(is_revisit, original.url).alias("original_url"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in slice_by_bytes(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        for first_row in rows:
            filename, sink = create_file(output_dir, "pages", "wacz")
            with sink, zipfile.ZipFile(_UnseekableStream(sink), "w") as package:
                count = _write_package_members(
                    package,
                    chain([first_row], islice(rows, records_per_package - 1)),
                    timestamp,
                )
            yield pa.record_batch({"file": [filename], "n_records": [count]})

    manifest = commit_manifest(
        records.mapInArrow(write_partition, "file STRING, n_records BIGINT"), path
    )
    release_scratch_tables(originals)
    return manifest


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a deterministic name-based UUID, so a revisit can derive its original's ID without reading that record."""
    digest = F.md5(F.concat_ws(" ", url, F.hex("content"), page_id))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


class _UnseekableStream:
    """Stream wrapper that makes ``zipfile`` treat the sink as append-only, as on an object store."""

    def __init__(self, sink: pa.NativeFile):
        self.write, self.flush = sink.write, sink.flush


def _write_package_members(
    package: zipfile.ZipFile, rows: Iterable[dict], timestamp: str
) -> int:
    """Write all members and return the number of records."""
    index_lines = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages", "title": "All pages"}]

    def serialize_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            digest = f"sha1:{base64.b32encode(hashlib.sha1(row['payload']).digest()).decode()}"
            record = _format_capture(row, digest, timestamp)
            metadata = {
                "mime": "warc/revisit" if row["refers_to"] else "text/html",
                "status": 200,
                "digest": digest,
            }
            location = {"filename": WARC_NAME, "offset": offset, "length": len(record)}
            index_lines.append(
                format_index_line(row["url"], timestamp, metadata | location)
            )
            page_entries.append({"url": row["url"], "ts": timestamp})
            offset += len(record)
            yield record

    resources = [
        _add_member(package, f"archive/{WARC_NAME}", serialize_records()),
        _add_member(package, "indexes/index.cdxj", sorted(index_lines)),
        _add_member(
            package,
            "pages/pages.jsonl",
            (f"{json.dumps(page)}\n".encode() for page in page_entries),
        ),
    ]
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": timestamp,
        "resources": resources,
    }
    _add_member(package, "datapackage.json", [json.dumps(descriptor).encode()])
    return len(index_lines)


def _format_capture(row: dict, digest: str, timestamp: str) -> bytes:
    headers = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": timestamp,
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": digest,
        "Page-ID": row["page_id"],
    }
    if row["refers_to"]:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": row["refers_to"],
            "WARC-Refers-To-Target-URI": row["original_url"],
            "WARC-Refers-To-Date": timestamp,
        }
    return format_record(
        headers, b"" if row["refers_to"] else row["payload"], len(row["payload"])
    )


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Stream a member into the package without ZIP compression and return its ``datapackage.json`` resource entry."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }
