"""Helpers for processing Arrow batches in size-bounded slices and broadcasting read-only models."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gapfolio.llm.columns import text_bytes

SLICE_BYTES = 2 << 20


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``slice_bytes`` bytes each, without splitting any text."""
    return slices(pc.binary_length(texts).to_numpy(), slice_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], Any],
    text: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes an array of UTF-8 texts and must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_bytes(texts, slice_bytes):
                yield func(texts[batch_slice])

    # Mark as nondeterministic, or Spark pushes filters on the result below the projection and runs the UDF twice.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        text_bytes(text)
    )


def struct_array(**fields: Any) -> pa.StructArray:
    """Build an Arrow struct array from named NumPy or Arrow arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


class _PickleByValue:
    """Unpickles to the wrapped value. Its class is serialized too, so executors don't need this package installed."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
