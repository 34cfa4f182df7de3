"""Locate the members of a ZIP or ZIP64 file using range reads of its central directory."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from gapfolio.errors import InputError

STORED, DEFLATED = 0, 8
ENCRYPTED_FLAG, UTF8_FLAG = 0x1, 0x800
ZIP64_EXTRA, IN_ZIP64_EXTRA = 0x1, 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF


class RecordLayout(NamedTuple):
    """The signature and struct format of a fixed-size ZIP record. Unused fields are skipped."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def read(self, data: bytes, pos: int = 0) -> tuple:
        if not data.startswith(self.signature, pos) or len(data) < pos + self.size:
            raise InputError("The ZIP file is damaged or was cut short.")
        return struct.unpack_from(self.layout, data, pos)


# Central directory size and offset, comment length.
EOCD = RecordLayout(b"PK\x05\x06", "<12xIIH")
# Offset of ZIP64_EOCD.
ZIP64_LOCATOR = RecordLayout(b"PK\x06\x07", "<8xQ4x")
# Central directory size and offset.
ZIP64_EOCD = RecordLayout(b"PK\x06\x06", "<40xQQ")
# Flags, method, CRC-32, compressed and uncompressed sizes, name/extra field/comment lengths, offset of LOCAL_HEADER.
CENTRAL_DIRECTORY_HEADER = RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
# Name and extra field lengths.
LOCAL_HEADER = RecordLayout(b"PK\x03\x04", "<26xHH")


class Member(NamedTuple):
    """A ZIP member of ``stored_size`` bytes at ``data_offset``; ``size`` and ``crc`` describe the uncompressed data."""

    name: str
    method: int
    data_offset: int
    stored_size: int
    size: int
    crc: int


def read_members(source: pa.NativeFile) -> Iterator[Member]:
    """Yield the archive members in central directory order."""
    directory = source.read_at(*_locate_directory(source))
    pos = 0
    while pos < len(directory):
        flags, method, crc, stored_size, size, *lengths, offset = (
            CENTRAL_DIRECTORY_HEADER.read(directory, pos)
        )
        name_length, extra_length, comment_length = lengths
        extra_pos = pos + CENTRAL_DIRECTORY_HEADER.size + name_length
        name = directory[pos + CENTRAL_DIRECTORY_HEADER.size : extra_pos].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise InputError(f"The ZIP member {name} is encrypted.")
        size, stored_size, offset = _resolve_zip64_values(
            (size, stored_size, offset), directory[extra_pos : extra_pos + extra_length]
        )
        # The local header has its own extra fields, so it must be read to find the data offset.
        local_fields_length = sum(
            LOCAL_HEADER.read(source.read_at(LOCAL_HEADER.size, offset))
        )
        yield Member(
            name,
            method,
            offset + LOCAL_HEADER.size + local_fields_length,
            stored_size,
            size,
            crc,
        )
        pos = extra_pos + extra_length + comment_length


def _locate_directory(source: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_length = min(source.size(), ZIP64_LOCATOR.size + EOCD.size + MAX_COMMENT_BYTES)
    tail = source.read_at(tail_length, source.size() - tail_length)
    pos = max(0, tail_length - EOCD.size + len(EOCD.signature))
    while (pos := tail.rfind(EOCD.signature, 0, pos)) >= 0:
        size, offset, comment_length = EOCD.read(tail, pos)
        # The signature may also occur inside the comment; the real record's comment ends at EOF.
        if pos + EOCD.size + comment_length == tail_length:
            locator_pos = pos - ZIP64_LOCATOR.size
            if locator_pos >= 0 and tail.startswith(
                ZIP64_LOCATOR.signature, locator_pos
            ):
                return ZIP64_EOCD.read(
                    source.read_at(
                        ZIP64_EOCD.size, *ZIP64_LOCATOR.read(tail, locator_pos)
                    )
                )
            return size, offset
    raise InputError("The file is no ZIP file or was cut short.")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace overflowed values, in order, with the 64-bit values from the ZIP64 extra field."""
    zip64_values, pos = [], 0
    while pos + 4 <= len(extra):
        tag, length = struct.unpack_from("<HH", extra, pos)
        if tag == ZIP64_EXTRA:
            zip64_values = list(struct.unpack_from(f"<{length // 8}Q", extra, pos + 4))
        pos += 4 + length
    return [
        zip64_values.pop(0) if value == IN_ZIP64_EXTRA and zip64_values else value
        for value in values
    ]
