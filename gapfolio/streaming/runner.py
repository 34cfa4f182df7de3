"""Streaming job runner and shared helpers."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gapfolio.operators.relational import known
from gapfolio.sources.storage import cached

CHECKPOINT = "_checkpoint"


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``read`` function for the table it maintains."""

    writer: DataStreamWriter
    output_dir: str
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or with ``availableNow`` if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer.option("checkpointLocation", f"{self.output_dir}/{CHECKPOINT}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the table."""
        self.start().awaitTermination()
        return self.read()


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Cache each micro-batch of new or updated rows and pass it to ``process_batch``, which must be idempotent."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Counting evaluates every partition, which commits its state even if a replayed batch writes nothing.
            batch_df.count()
            process_batch(batch_df, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_cached_batch)


def deduplicate_members(
    stream: DataFrame, keys: Sequence[str], member_columns: Mapping[str, str]
) -> DataFrame:
    """Emit each non-null value once per key and ``kind``; ``member_columns`` maps each kind to its source column.

    Streaming does not support exact distinct counts, but counting these rows is equivalent. The state holds one
    small entry per value, so a skewed key is spread across all state stores.
    """
    members_by_kind = F.create_map(
        *[
            arg
            for kind, column in member_columns.items()
            for arg in (F.lit(kind), column)
        ]
    )
    return (
        stream.select(*keys, F.explode(members_by_kind).alias("kind", "member"))
        .filter(known("member"))
        .dropDuplicates()
    )
