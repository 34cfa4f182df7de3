"""A compressed file format for token IDs that supports random access.

Token IDs from all documents are concatenated and split into fixed-size blocks. Each block is transposed
into planes, each holding the same byte or bit of every ID, and each plane is stored as one zstandard frame.
High-order planes are nearly constant and low-order planes nearly random, so they compress better separately.

File layout (all integers are little-endian)::

    frames       in block order, least significant plane first
    chunk index  int64 start offset of each frame, plus the end offset of the last frame
    documents    one zstandard frame: int64 document IDs, int64 lengths, then one byte per ID (1 if null)
    footer       FOOTER
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from gapfolio.errors import InputError

MAGIC = b"IDPLANE1"
# Bits per ID, bits per plane, IDs per block, token count, document count, chunk index offset, MAGIC.
FOOTER = "<BBIQQQ8s"
FOOTER_BYTES = struct.calcsize(FOOTER)
COMPRESSION_LEVEL = 1


@dataclass(frozen=True)
class PlaneLayout:
    """Block layout for token IDs below ``2 ** id_bits``: ``block_ids`` IDs per block, in 1-bit or 8-bit planes."""

    id_bits: int
    plane_bits: int = 8
    block_ids: int = 1 << 16

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bits <= 31
            or self.block_ids < 1
        ):
            raise InputError(f"{self} is no possible layout.")

    @property
    def shifts(self) -> range:
        """Bit offset of each plane within a token ID."""
        return range(0, self.id_bits, self.plane_bits)

    def to_planes(self, ids: np.ndarray) -> list[bytes]:
        """Transpose a block of token IDs into planes."""
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return [
            (np.packbits(plane & 1) if self.plane_bits == 1 else plane).tobytes()
            for plane in planes
        ]

    def from_planes(self, planes: list[bytes], count: int) -> np.ndarray:
        """Reconstruct a block of ``count`` token IDs from its planes."""
        ids = np.zeros(count, "<i4")
        for shift, plane in zip(self.shifts, planes):
            values = np.frombuffer(plane, np.uint8)
            ids |= (
                np.unpackbits(values, count=count) if self.plane_bits == 1 else values
            ).astype("<i4") << shift
        return ids


class PlaneWriter:
    """Appends documents to an output stream, buffering at most one block of token IDs."""

    def __init__(self, sink: BinaryIO, layout: PlaneLayout):
        self.sink, self.layout = sink, layout
        self.compressor = zstandard.ZstdCompressor(
            level=COMPRESSION_LEVEL, write_checksum=True
        )
        self.pending = np.zeros(0, np.int32)
        self.offsets = [0]
        self.doc_ids = [pa.array([], pa.int64())]
        self.lengths = [np.zeros(0, np.int64)]
        self.n_docs = self.n_ids = 0

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents whose token IDs are concatenated in ``ids``."""
        if (ids >> self.layout.id_bits).any():
            raise InputError(
                f"A token ID is negative or needs more than {self.layout.id_bits} bits."
            )
        self.doc_ids.append(pa.concat_arrays([doc_ids]))
        self.lengths.append(lengths)
        self.n_docs, self.n_ids = self.n_docs + len(doc_ids), self.n_ids + len(ids)
        self.pending = np.concatenate([self.pending, ids])
        while len(self.pending) >= self.layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the chunk index, document metadata and footer."""
        if len(self.pending):
            self._write_block()
        doc_ids = pa.concat_arrays(self.doc_ids)
        ids_and_lengths = np.concatenate(
            [doc_ids.fill_null(0).to_numpy(), *self.lengths]
        ).astype("<i8")
        null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self.sink.write(np.array(self.offsets, "<i8").tobytes())
        self.sink.write(
            self.compressor.compress(ids_and_lengths.tobytes() + null_mask.tobytes())
        )
        layout = (self.layout.id_bits, self.layout.plane_bits, self.layout.block_ids)
        self.sink.write(
            struct.pack(
                FOOTER, *layout, self.n_ids, self.n_docs, self.offsets[-1], MAGIC
            )
        )

    def _write_block(self) -> None:
        block, self.pending = np.split(self.pending, [self.layout.block_ids])
        for plane in self.layout.to_planes(block):
            frame = self.compressor.compress(plane)
            self.sink.write(frame)
            self.offsets.append(self.offsets[-1] + len(frame))


class PlaneReader:
    """Random-access reader for a token file; ``doc_ids`` and ``lengths`` describe its documents in order."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        self.decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.size() - FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := source.read_at(FOOTER_BYTES, footer_offset)
        ).endswith(MAGIC):
            raise InputError("The file is no token file or was cut short.")
        *layout, self.n_ids, n_docs, index_offset, _ = struct.unpack(FOOTER, footer)
        self.layout = PlaneLayout(*layout)

        metadata = source.read_at(footer_offset - index_offset, index_offset)
        self.offsets = np.frombuffer(
            metadata,
            "<i8",
            -(-self.n_ids // self.layout.block_ids) * len(self.layout.shifts) + 1,
        )
        doc_metadata = self.decompressor.decompress(metadata[self.offsets.nbytes :])
        doc_ids, self.lengths = np.frombuffer(doc_metadata, "<i8", 2 * n_docs).reshape(
            2, n_docs
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(doc_metadata, bool, offset=16 * n_docs)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions ``[start, stop)``, fetching their blocks in a single range read."""
        block_size = self.layout.block_ids
        n_planes = len(self.layout.shifts)
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"The file has {self.n_ids} IDs, not those from {start} to {stop}."
            )
        blocks = range(start // block_size, -(-stop // block_size))
        offsets = self.offsets[
            blocks.start * n_planes : blocks.stop * n_planes + 1
        ].tolist()
        data = memoryview(self.source.read_at(offsets[-1] - offsets[0], offsets[0]))
        frames = [
            self.decompressor.decompress(data[a - offsets[0] : b - offsets[0]])
            for a, b in zip(offsets, offsets[1:])
        ]
        ids = [
            self.layout.from_planes(
                frames[i * n_planes : (i + 1) * n_planes],
                min(block_size, self.n_ids - block * block_size),
            )
            for i, block in enumerate(blocks)
        ]
        return np.concatenate([np.zeros(0, "<i4"), *ids])[start % block_size :][
            : stop - start
        ]
