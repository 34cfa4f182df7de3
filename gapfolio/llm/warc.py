"""Serialize and parse WARC 1.1 records (one gzip member each) and their CDXJ index lines."""

import json
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from gapfolio.errors import InputError

GZIP_MAGIC = b"\x1f\x8b"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 3
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_PARTS = re.compile(r"[a-z]+://(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)(:[0-9]+)?/?([^#]*)")


class WarcRecord(NamedTuple):
    """A parsed WARC record with lowercase header names.

    ``payload`` is the raw message body for HTTP records and the entire content block otherwise.
    """

    headers: dict[str, str]
    http_status: int | None
    payload: bytes


def format_record(
    headers: Mapping[str, object], payload: bytes, payload_length: int
) -> bytes:
    """Serialize an HTTP response with an HTML body as a gzipped WARC record, omitting headers set to None."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_length}"
    block = http_header.encode() + BLANK_LINE + payload
    fields = {
        **headers,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
    ]
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=GZIP_FORMAT)
    return (
        compressor.compress(
            "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE
        )
        + compressor.flush()
    )


def parse_record(data: bytes) -> WarcRecord:
    """Parse the WARC record at the start of ``data``, decompressing it if needed."""
    if data.startswith(GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_FORMAT)
    raw_header, _, rest = data.partition(BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not content_length.isdigit()
        or len(rest) < int(content_length)
    ):
        raise InputError("The bytes are no whole WARC record.")
    block = rest[: int(content_length)]
    if not headers.get("content-type", "").startswith("application/http"):
        return WarcRecord(headers, None, block)
    status_match = re.match(rb"HTTP/\S+ ([0-9]{3})", block)
    return WarcRecord(
        headers,
        int(status_match[1]) if status_match else None,
        block.partition(BLANK_LINE)[2],
    )


def format_index_line(url: str, date: str, fields: Mapping[str, object]) -> bytes:
    """Format a CDXJ index line that sorts by SURT key (reversed host, then path) and timestamp."""
    parts = URL_PARTS.match(url.lower())
    surt_key = (
        f"{','.join(reversed(parts[1].split('.')))}{parts[2] or ''})/{parts[3]}"
        if parts
        else url
    )
    return f"{surt_key} {re.sub('[^0-9]', '', date)} {json.dumps({'url': url, **fields})}\n".encode()


def parse_index_line(line: bytes) -> dict | None:
    """Parse the JSON fields of a CDXJ index line. Return None for blank lines and header lines."""
    return (
        json.loads(line.split(b" ", 2)[-1])
        if line.strip() and not line.startswith(b"!")
        else None
    )
