"""Align the tokens of two tokenizers over a corpus, to transfer labels or teacher logits between them.

Byte offsets where both an A token and a B token end split a text into *groups*, and the two tokens ending there
form a *link*. Texts are aligned once, without a shuffle. Links are pre-aggregated within each task, so only the
counts are shuffled. In every link, one token is a byte suffix of the other, so the vocabularies alone limit
the counts table to a few hundred thousand rows, regardless of corpus size.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.llm.batches import (
    binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    apply_text_udf,
    share,
    slices,
    struct_array,
)
from gapfolio.llm.columns import with_struct_fields
from gapfolio.llm.task_files import read_model_file
from gapfolio.llm.token_spans import TokenizerPair

DEFAULT_BYTE_BPE = "byte_bpe_50k.json"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"
CODE_DTYPE = np.dtype("<i4")
CODE_BYTES_PER_BATCH = 4 << 20
ALIGNMENT_SCHEMA = "n_a BIGINT, n_b BIGINT, n_groups BIGINT, alignment BINARY"
GROUPS_SCHEMA = (
    "ARRAY<STRUCT<start: BIGINT, end: BIGINT, a_ids: ARRAY<INT>, b_ids: ARRAY<INT>>>"
)
SCORES_SCHEMA = "n_links BIGINT, n_best BIGINT, count_sum BIGINT"


class Alignments(NamedTuple):
    """Alignment codes for a batch of texts (see ``token_spans``). Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array) -> Iterator["Alignments"]:
        """Decode an ``alignment`` column in batches of bounded size. Null values have no tokens."""
        frames = packed.to_pylist()
        decompressor = zstandard.ZstdDecompressor()
        sizes = np.array(
            [zstandard.frame_content_size(frame) if frame else 0 for frame in frames],
            np.int64,
        )
        for chunk in slices(sizes, CODE_BYTES_PER_BATCH):
            planes = [
                np.frombuffer(decompressor.decompress(frame), np.uint8)
                for frame in frames[chunk]
                if frame
            ]
            combined = np.hstack(
                [
                    plane.reshape(CODE_DTYPE.itemsize, -1)
                    for plane in planes or [np.zeros(0, np.uint8)]
                ]
            )
            yield cls(
                np.stack(combined, axis=1).view(CODE_DTYPE).ravel(),
                sizes_to_offsets(sizes[chunk] // CODE_DTYPE.itemsize),
            )

    def pack(self) -> pa.Array:
        """Encode each text's codes as compressed byte planes. An integer array would be several times the text size."""
        planes = np.ascontiguousarray(
            self.codes.astype(CODE_DTYPE)
            .view(np.uint8)
            .reshape(-1, CODE_DTYPE.itemsize)
            .T
        )
        compressor = zstandard.ZstdCompressor(level=1)
        frames = [
            compressor.compress(planes[:, start:stop].tobytes())
            for start, stop in pairwise(self.bounds.tolist())
        ]
        return pa.array(frames, pa.binary())

    def last_tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each group's last A token and last B token."""
        is_b = (self.codes & 1).astype(bool)
        run_ends = np.flatnonzero(is_b != np.append(is_b[1:], False)[: len(is_b)])
        return run_ends[::2], run_ends[1::2]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed links (A ID in the high 32 bits, B ID in the low) and each text's offsets into them."""
        last_a, last_b = self.last_tokens()
        return _pack_id_pairs(
            self.codes[last_a] >> 1, self.codes[last_b] >> 1
        ), np.searchsorted(last_b, self.bounds)

    def notation(self) -> pa.Array:
        """Format each text's groups as a string, such as ``a1,a2|b1;a3|b2,b3``."""
        encoded = pa.array(self.codes).dictionary_encode()
        id_strings = pc.shift_right(encoded.dictionary, 1).cast(pa.string())
        delimited_ids = pa.concat_arrays(
            [
                pc.binary_join_element_wise(id_strings, delimiter, "")
                for delimiter in (",", "|", ";", "")
            ]
        )
        indices, (last_a, last_b) = (
            encoded.indices.to_numpy().copy(),
            self.last_tokens(),
        )
        indices[last_a] += len(id_strings)
        indices[last_b] += 2 * len(id_strings)
        indices[self.bounds[1:][np.diff(self.bounds) > 0] - 1] += len(id_strings)
        data, offsets = flatten_to_bytes(delimited_ids.take(indices))
        return (
            binary_array(data, offsets[self.bounds]).cast(pa.binary()).view(pa.string())
        )


def align_tokens(
    docs: DataFrame,
    byte_bpe: str | None = None,
    piece_model: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``n_a``, ``n_b``, ``n_groups`` and the packed ``alignment`` column used by the rest of this module.

    A, the byte-level BPE file, encodes the space-prefixed text; B, the SentencePiece model, adds that space itself.
    Both default to files in ``$TOKENIZER_DIR``. No special tokens are added, and their strings are ordinary text.
    A text has no tokens if it is null or empty, or if it does not round-trip through both tokenizers. Each individual
    text must fit in a task's memory, at about 300 bytes per token of its longest run without a space.
    """
    tokenizers = share(
        docs.sparkSession, _load_tokenizers(docs.sparkSession, byte_bpe, piece_model)
    )

    def align_batch(texts: pa.Array) -> pa.StructArray:
        codes = tokenizers.value.align(texts)
        alignments = Alignments(
            codes.values.to_numpy(), codes.offsets.to_numpy().astype(np.int64)
        )
        last_a, last_b = alignments.last_tokens()
        group_offsets = np.searchsorted(last_b, alignments.bounds)
        n_b = np.diff(sizes_to_offsets(last_b - last_a)[group_offsets])
        n_a = np.diff(alignments.bounds) - n_b
        return struct_array(
            n_a=n_a,
            n_b=n_b,
            n_groups=np.diff(group_offsets),
            alignment=alignments.pack(),
        )

    return with_struct_fields(docs, apply_text_udf(align_batch, text, ALIGNMENT_SCHEMA))


def with_alignment_groups(
    aligned_df: DataFrame, byte_bpe: str | None = None, piece_model: str | None = None
) -> DataFrame:
    """Add ``groups``, each with ``a_ids``, ``b_ids``, and ``start`` and ``end`` byte offsets in the space-prefixed text."""
    tokenizers = share(
        aligned_df.sparkSession,
        _load_tokenizers(aligned_df.sparkSession, byte_bpe, piece_model),
    )

    def build_groups(alignments: Alignments) -> pa.ListArray:
        last_a, last_b = alignments.last_tokens()
        a_ids, b_ids = (
            alignments.codes[alignments.codes & 1 == side] >> 1 for side in (0, 1)
        )
        b_offsets = sizes_to_offsets(last_b - last_a)
        a_offsets = np.append(0, last_b + 1) - b_offsets
        byte_offsets = sizes_to_offsets(
            pc.binary_length(tokenizers.value.a_bytes).to_numpy()[a_ids]
        )[a_offsets]
        group_offsets = np.searchsorted(last_b, alignments.bounds)
        text_starts = np.repeat(
            byte_offsets[group_offsets[:-1]], np.diff(group_offsets)
        )
        groups = struct_array(
            start=byte_offsets[:-1] - text_starts,
            end=byte_offsets[1:] - text_starts,
            a_ids=pa.ListArray.from_arrays(a_offsets, a_ids),
            b_ids=pa.ListArray.from_arrays(b_offsets, b_ids),
        )
        return pa.ListArray.from_arrays(group_offsets, groups)

    return aligned_df.withColumn(
        "groups", _apply_alignment_udf(build_groups, GROUPS_SCHEMA)
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the ``links`` for each linked (``a_id``, ``b_id``) pair across all rows, including duplicates."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for alignments in (
            chunk
            for batch in batches
            for chunk in Alignments.unpack(batch["alignment"])
        ):
            pairs, counts = pc.value_counts(alignments.links()[0]).flatten()
            a_ids, b_ids = np.divmod(pairs.to_numpy(), 1 << 32)
            yield pa.record_batch(
                {
                    "a_id": a_ids.astype(np.int32),
                    "b_id": b_ids.astype(np.int32),
                    "links": counts,
                }
            )

    partial_counts = aligned_df.select("alignment").mapInArrow(
        count_partition, "a_id INT, b_id INT, links BIGINT"
    )
    return partial_counts.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))


def score_links(
    aligned_df: DataFrame, counts_df: DataFrame, notation: bool = False
) -> DataFrame:
    """Score each text's links by their frequency in ``counts_df``, from this or another corpus. Missing pairs count as 0.

    ``n_links`` is the number of links, ``count_sum`` the sum of their counts, and ``n_best`` the number with the
    highest count for their B ID, including ties. If ``notation`` is set, also add the formatted groups as ``notation``.
    """
    counts_table = counts_df.select("a_id", "b_id", "links").toArrow()
    a_ids, b_ids, link_counts = (column.to_numpy() for column in counts_table.columns)
    max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, b_ids, link_counts)
    # The last entry is the default for pairs missing from the counts.
    lookup = (
        _pack_id_pairs(a_ids, b_ids),
        np.append(link_counts, 0),
        np.append(link_counts == max_counts[b_ids], False),
    )
    shared_lookup = share(aligned_df.sparkSession, lookup)

    def score_batch(alignments: Alignments) -> pa.StructArray:
        (pairs, link_counts, is_best), (links, link_offsets) = (
            shared_lookup.value,
            alignments.links(),
        )
        indices = pc.index_in(links, pa.array(pairs)).fill_null(len(pairs)).to_numpy()
        n_best, count_sum = (
            np.diff(sizes_to_offsets(values[indices])[link_offsets])
            for values in (is_best, link_counts)
        )
        extra_fields = {"notation": alignments.notation()} if notation else {}
        return struct_array(
            n_links=np.diff(link_offsets),
            n_best=n_best,
            count_sum=count_sum,
            **extra_fields,
        )

    return with_struct_fields(
        aligned_df,
        _apply_alignment_udf(
            score_batch,
            f"{SCORES_SCHEMA}, notation STRING" if notation else SCORES_SCHEMA,
        ),
    )


def _load_tokenizers(
    spark: SparkSession, byte_bpe: str | None, piece_model: str | None
) -> TokenizerPair:
    model_bytes = read_model_file(spark, byte_bpe, DEFAULT_BYTE_BPE), read_model_file(
        spark, piece_model, DEFAULT_PIECE_MODEL
    )
    TokenizerPair(*model_bytes).check()
    return TokenizerPair(*model_bytes)


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _apply_alignment_udf(
    func: Callable[[Alignments], pa.Array], return_type: str
) -> Column:
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            yield from map(func, Alignments.unpack(packed))

    return F.arrow_udf(process_batches, return_type).asNondeterministic()("alignment")
