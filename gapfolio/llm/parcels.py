"""Serialize NumPy records into parcels: compressed DataFrame rows keyed by suffix index shard.

Storing one row per suffix would cost more in row overhead than in data, and would compress poorly.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from gapfolio.llm.batches import run_starts
from gapfolio.llm.task_files import create_file, open_file

# ``kind`` is the sort key within a shard. Stored levels sort first, and only they set ``first_batch`` and ``batches``.
PARCEL_SCHEMA = (
    "shard INT, kind INT, first_batch BIGINT, batches BIGINT, payload BINARY"
)
LEVEL, SUFFIXES, SPANS = range(3)
COMPRESSION_LEVEL = 3
NUM_BUNDLES = 256
OUTPUT_BUFFER_BYTES = 96 << 20


def pack(
    kind: int, records: np.ndarray, shard: int, first_batch: int = 0, batches: int = 0
) -> pa.RecordBatch:
    """Serialize all records into a single parcel."""
    return _build_parcel_batch(
        [shard],
        kind,
        first_batch,
        batches,
        _compress_payloads(records, [0, len(records)]),
    )


def pack_by_shard(
    kind: int, records: np.ndarray, sorted_shards: np.ndarray
) -> pa.RecordBatch:
    """Serialize records into one parcel per non-empty shard."""
    starts = np.flatnonzero(run_starts(sorted_shards))
    return _build_parcel_batch(
        sorted_shards[starts],
        kind,
        0,
        0,
        _compress_payloads(records, [*starts.tolist(), len(records)]),
    )


def unpack(payload: bytes, record_type: np.dtype) -> np.ndarray:
    """Deserialize a parcel's payload into records."""
    data = np.frombuffer(zstandard.decompress(payload), np.uint8)
    records = np.empty(len(data) // record_type.itemsize, record_type)
    planes, text_bytes = _split_byte_planes(records)
    planes[:], text_bytes[:] = data[: planes.size].reshape(planes.shape), data[
        planes.size :
    ].reshape(text_bytes.shape)
    return records


class LevelFiles(NamedTuple):
    """File storage for index levels that tasks write under the ``folder`` URI; parcels hold only the file name."""

    folder: str

    def save(
        self, records: np.ndarray, shard: int, first_batch: int, batches: int
    ) -> pa.RecordBatch:
        """Write a level to a new file and return a parcel that references it."""
        file_name, stream = create_file(self.folder, f"shard-{shard}", "level")
        with stream:
            stream.write(_compress_payloads(records, [0, len(records)])[0])
        return _build_parcel_batch(
            [shard], LEVEL, first_batch, batches, [file_name.encode()]
        )

    def load(self, file_name: bytes, record_type: np.dtype) -> np.ndarray:
        """Read a level's records from the file named in its parcel's payload."""
        with open_file(f"{self.folder}/{file_name.decode()}") as source:
            return unpack(source.read(), record_type)


class Outbox:
    """Buffers records so that each shard gets a few large parcels instead of many small ones that compress poorly.

    Up to ``budget`` bytes are buffered, compressed in bundles of adjacent shards. If there are no more shards
    than bundles, parcels are already large enough and are emitted immediately.
    """

    def __init__(
        self,
        kind: int,
        record_type: np.dtype,
        shards: int,
        bundles: int = NUM_BUNDLES,
        budget: int = OUTPUT_BUFFER_BYTES,
    ):
        self.kind = kind
        self.record_type = record_type
        self.budget = budget
        self.shards_per_bundle = math.ceil(shards / bundles)
        self.waiting: dict[int, list[tuple[bytes, np.ndarray]]] = defaultdict(list)
        self.waiting_bytes = 0

    def add(
        self, records: np.ndarray, sorted_shards: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Add records, yielding parcels if the buffer is full or no buffering is needed."""
        if self.shards_per_bundle == 1:
            yield pack_by_shard(self.kind, records, sorted_shards)
            return
        bundle_ids = sorted_shards // self.shards_per_bundle
        offsets = [*np.flatnonzero(run_starts(bundle_ids)).tolist(), len(records)]
        for start, stop, payload in zip(
            offsets, offsets[1:], _compress_payloads(records, offsets)
        ):
            shards = sorted_shards[start:stop].astype(np.int32)
            # Copy the payload: the compressor's output holds on to as much memory as the uncompressed input.
            self.waiting[int(bundle_ids[start])].append(
                (bytes(memoryview(payload)), shards)
            )
            self.waiting_bytes += len(payload) + shards.nbytes
        if self.waiting_bytes >= self.budget:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Drain the buffer, yielding one parcel for each shard with buffered records."""
        self.waiting_bytes = 0
        for bundle_id in sorted(self.waiting):
            payloads, shard_arrays = zip(*self.waiting.pop(bundle_id))
            records = np.concatenate(
                [
                    unpack(payload, self.record_type).view(np.uint8)
                    for payload in payloads
                ]
            )
            shards = np.concatenate(shard_arrays)
            order = np.argsort(shards, kind="stable")
            yield pack_by_shard(
                self.kind, records.view(self.record_type).take(order), shards[order]
            )


def _split_byte_planes(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return views of the leading numeric fields as byte planes, which compress far better, and of the other bytes."""
    fields = [records.dtype[name] for name in records.dtype.names]
    scalar_width = sum(field.itemsize for field in fields if not field.shape)
    byte_matrix = records.view(np.uint8).reshape(len(records), records.dtype.itemsize)
    return byte_matrix[:, :scalar_width].T, byte_matrix[:, scalar_width:]


def _compress_payloads(records: np.ndarray, offsets: list[int]) -> list[bytes]:
    compress, (planes, text_bytes) = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL
    ).compress, _split_byte_planes(records)
    # Avoid ``tobytes``, which would copy these strided views byte by byte.
    return [
        compress(np.concatenate([planes[:, a:b], text_bytes[a:b]], axis=None))
        for a, b in zip(offsets, offsets[1:])
    ]


def _build_parcel_batch(
    shards: Sequence[int],
    kind: int,
    first_batch: int,
    batches: int,
    payloads: list[bytes],
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": np.array(shards, np.int32),
            "kind": np.full(len(shards), kind, np.int32),
            "first_batch": np.full(len(shards), first_batch, np.int64),
            "batches": np.full(len(shards), batches, np.int64),
            "payload": pa.array(payloads, pa.binary()),
        }
    )
