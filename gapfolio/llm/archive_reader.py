"""Read ZIP-packaged web archives (WACZ) in place, without extracting them.

``read_index`` parses each package's central directory and CDXJ indexes into a table of byte ranges, and
``read_records`` fetches those ranges. Filter the index between the two steps to read only the records you need.
Reads are partitioned by byte range, so many tasks can read one large package in parallel.
"""

import posixpath
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gapfolio.errors import InputError
from gapfolio.llm.task_files import has_manifest, open_file, read_manifest
from gapfolio.llm.warc import GZIP_FORMAT, parse_index_line, parse_record
from gapfolio.llm.zip_directory import DEFLATED, STORED, Member, read_members
from gapfolio.operators.relational import join_skewed, spread

INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
STRIPE_BYTES = 4 << 20
MAX_GAP_BYTES = 64 << 10
CHUNK_BYTES = 1 << 20
LINES_PER_BATCH = 10_000

INDEX_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "mime": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "payload": pa.binary(),
    }
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all indexed records from the packages at ``path``."""
    return read_records(read_index(spark, path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``url`` and ``mime``, and its byte ``offset`` and ``length`` in the ``archive`` file.

    ``path`` is either the output of ``write_archives`` or a file, directory or glob of ``*.wacz`` files. The job fails
    with the package name if a package is corrupt, has no index or applies ZIP compression to its WARC files.
    """
    if has_manifest(spark, path):
        packages = read_manifest(spark, path).select("uri")
    else:
        files = spark.read.load(path, "binaryFile", pathGlobFilter="*.wacz")
        packages = files.select(F.col("_metadata.file_path").alias("uri"))

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for uri in batch["uri"].to_pylist()
            for row in _iter_index_entries(uri)
        )
        while batch_rows := list(islice(rows, LINES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, INDEX_SCHEMA)

    return spread(packages, "uri").mapInArrow(
        read_entries, from_arrow_schema(INDEX_SCHEMA)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the record referenced by each index row, returning the columns of ``RECORD_SCHEMA``.

    ``headers`` holds the WARC headers with lowercase keys. A revisit has an empty ``payload`` and stores the
    original's ``record_id`` in ``refers_to``; see ``resolve_revisits``.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for uri, entries in groupby(rows, itemgetter("archive")):
            with _open_package(uri) as source:
                for range_group in _coalesce_ranges(
                    (row["offset"], row["offset"] + row["length"]) for row in entries
                ):
                    base_offset = range_group[0][0]
                    data = source.read_at(
                        max(end for _, end in range_group) - base_offset, base_offset
                    )
                    records = [
                        _parse_record_row(data[start - base_offset : end - base_offset])
                        for start, end in range_group
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    stripes = spread(
        index.select("archive", "offset", "length"),
        "archive",
        F.floor(F.col("offset") / STRIPE_BYTES),
    )
    return stripes.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch_records, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the row each revisit refers to; null for non-revisits and unmatched references.

    ``records`` is scanned twice, so select the required columns and materialize it first.
    """
    responses = records.where(F.col("record_type") != "revisit").dropDuplicates(
        ["record_id"]
    )
    originals = responses.select(
        F.col("record_id").alias("target"), F.struct("*").alias("original")
    )
    # Non-revisit records join on their own ID to avoid skew from null join keys.
    joined = join_skewed(
        records.withColumn("target", F.coalesce("refers_to", "record_id")),
        originals,
        ["target"],
        "left",
    )
    return joined.withColumn(
        "original", F.when(F.col("record_type") == "revisit", F.col("original"))
    ).drop("target")


@contextmanager
def _open_package(uri: str) -> Iterator[pa.NativeFile]:
    """Open a package and re-raise content errors as an ``InputError`` that includes its URI."""
    with open_file(uri) as source:
        try:
            yield source
        except (InputError, ValueError, KeyError, zlib.error) as error:
            raise InputError(f"{uri} cannot be read: {error}") from error


def _iter_index_entries(uri: str) -> Iterator[dict]:
    with _open_package(uri) as source:
        members = list(read_members(source))
        resolve_warc = cache(partial(_resolve_member, members))
        indexes = [member for member in members if member.name.endswith(INDEX_SUFFIXES)]
        if not indexes:
            raise InputError("It has no CDXJ index.")
        lines = (
            line
            for member in indexes
            for line in _iter_lines(_read_member_chunks(source, member))
        )
        for entry in filter(None, map(parse_index_line, lines)):
            warc = resolve_warc(entry["filename"])
            offset, length = int(entry["offset"]), int(entry["length"])
            if not 0 <= offset <= offset + length <= warc.size:
                raise InputError(f"Its index points outside {warc.name}.")
            location = {
                "archive": uri,
                "offset": warc.data_offset + offset,
                "length": length,
            }
            yield {"url": entry.get("url"), "mime": entry.get("mime"), **location}


def _resolve_member(members: list[Member], name: str) -> Member:
    """Resolve an index filename to a ZIP member by path, falling back to a unique basename match."""
    path_matches = [
        member for member in members if member.name in (name, f"archive/{name}")
    ]
    matches = path_matches or [
        member
        for member in members
        if posixpath.basename(member.name) == posixpath.basename(name)
    ]
    if len(matches) != 1:
        raise InputError(f"Its index names {name}, which fits {len(matches)} members.")
    if matches[0].method != STORED:
        raise InputError(
            f"{matches[0].name} has ZIP compression, so its records cannot be read by range."
        )
    return matches[0]


def _read_member_chunks(source: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream an index member's decompressed bytes in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise InputError(f"{member.name} uses the compression method {member.method}.")
    end = member.data_offset + member.stored_size
    chunks = (
        source.read_at(min(CHUNK_BYTES, end - offset), offset)
        for offset in range(member.data_offset, end, CHUNK_BYTES)
    )
    chunks = _verify_checksum(
        (
            _decompress_chunks(chunks, -zlib.MAX_WBITS)
            if member.method == DEFLATED
            else chunks
        ),
        member,
    )
    return (
        _decompress_chunks(chunks, GZIP_FORMAT)
        if member.name.endswith(".gz")
        else chunks
    )


def _verify_checksum(chunks: Iterable[bytes], member: Member) -> Iterator[bytes]:
    """Yield the chunks, then raise on a CRC mismatch, since a corrupt index could silently drop records."""
    crc = 0
    for chunk in chunks:
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise InputError(f"{member.name} does not match its checksum.")


def _decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Incrementally decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(wbits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk, CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise InputError("A compressed index was cut short.")


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges that are close enough to fetch in a single read."""
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > MAX_GAP_BYTES or end - group[0][0] > CHUNK_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    yield group


def _parse_record_row(data: bytes) -> dict:
    record = parse_record(data)
    return {
        "record_id": record.headers.get("warc-record-id"),
        "record_type": record.headers.get("warc-type"),
        "url": record.headers.get("warc-target-uri"),
        "refers_to": record.headers.get("warc-refers-to"),
        **record._asdict(),
    }
