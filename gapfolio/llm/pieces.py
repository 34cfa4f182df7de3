"""Encode text to token IDs and decode it back with a SentencePiece BPE model.

The model file provides the vocabulary, scores and normalization rules. Text is tokenized with a prefix
table, and the IDs match those of the sentencepiece library without BOS/EOS tokens or sampling.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.errors import InputError
from gapfolio.llm.batches import apply_text_udf, share, slices, struct_array
from gapfolio.llm.columns import with_struct_fields
from gapfolio.llm.prefix_table import PrefixTable
from gapfolio.llm.task_files import read_model_file
from gapfolio.llm.words import ID_LISTS, WordCache, split_at_boundaries

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
IDS_PER_BATCH = 1 << 19


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the token IDs of each full text; null and empty texts produce no tokens.

    ``round_trip`` also adds ``decoded``, as ``decode_pieces`` does, without a second Python worker per task.
    The model defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``. Models that are not plain BPE,
    such as unigram models, are rejected. Each individual text must fit in task memory.
    """
    model = read_model_file(docs.sparkSession, model_path, DEFAULT_MODEL)
    PieceCodec(model).check_merge_type()
    codec = share(docs.sparkSession, PieceCodec(model))

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = codec.value.encode(texts)
        return (
            struct_array(ids=ids, decoded=codec.value.decode(ids))
            if round_trip
            else struct_array(ids=ids)
        )

    schema = "ids ARRAY<INT>, decoded STRING" if round_trip else "ids ARRAY<INT>"
    return with_struct_fields(docs, apply_text_udf(encode, text_col, schema))


def decode_pieces(
    encoded: DataFrame, model_path: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Decode token IDs into a ``decoded`` text column; null lists become empty strings and null IDs are skipped."""
    codec = share(
        encoded.sparkSession,
        PieceCodec(read_model_file(encoded.sparkSession, model_path, DEFAULT_MODEL)),
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in slices(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(), IDS_PER_BATCH
            ):
                yield codec.value.decode(id_lists[chunk])

    return encoded.withColumn("decoded", F.arrow_udf(decode, "STRING")(ids_col))


class PieceCodec:
    """Wraps a serialized SentencePiece model; the processor and lookup tables are built lazily on each worker."""

    def __init__(self, model: bytes):
        self.model = model

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def id_of(self) -> dict[str, int]:
        """Mapping from piece to token ID, excluding control, unknown, byte and unused tokens."""
        model = self.processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        return {
            model.id_to_piece(i): i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }

    @cached_property
    def byte_ids(self) -> list[int] | None:
        """Token ID of each byte value, or ``None`` if the model has no byte fallback."""
        ids = [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if all(map(self.processor.is_byte, ids)) else None

    @cached_property
    def table(self) -> PrefixTable:
        return PrefixTable(
            {
                piece: self.processor.get_score(piece_id)
                for piece, piece_id in self.id_of.items()
            }
        )

    @cached_property
    def cache(self) -> WordCache:
        return WordCache(
            lambda words: pa.array(map(self._encode_word, words), ID_LISTS)
        )

    @cached_property
    def merges_across_words(self) -> bool:
        return any(
            map(re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search, self.id_of)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token IDs."""
        normalized = pa.array(
            [self.processor.normalize(text) for text in texts.to_pylist()],
            pa.large_binary(),
        )
        return self.cache.encode(split_at_boundaries(normalized, self._word_starts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        rows = (
            ids.values.drop_null().to_numpy().tolist() if ids.is_valid else []
            for ids in id_lists
        )
        return pa.array(
            [self.processor.decode(ids) if ids else "" for ids in rows], pa.string()
        )

    def check_merge_type(self) -> None:
        """Raise ``InputError`` unless BPE encoding matches sentencepiece on samples built from the vocabulary."""
        pieces = list(self.id_of)
        samples = [
            "".join(pieces[start : start + 4]).replace(SPACE_MARKER, " ")
            for start in range(0, len(pieces), 4)
        ][:500]
        if self.encode(
            pa.array(samples, pa.binary())
        ).to_pylist() != self.processor.encode(samples, num_threads=1):
            raise InputError("The SentencePiece model is not a plain BPE model.")

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Flag the first space marker of each run as a word start, unless any piece spans a word boundary."""
        starts = np.zeros(len(data), bool)
        if not self.merges_across_words:
            first, second, third = SPACE_MARKER.encode()
            starts[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            starts[3:] &= ~starts[:-3]
        return starts

    def _encode_word(self, word: str) -> list[int]:
        pieces = self.table.split(word)
        ids = list(map(self.id_of.get, pieces))
        if None not in ids:
            return ids
        ids_with_fallback = []
        for in_vocabulary, run in groupby(pieces, self.id_of.__contains__):
            if in_vocabulary:
                ids_with_fallback += map(self.id_of.get, run)
            elif self.byte_ids:
                ids_with_fallback += [
                    self.byte_ids[byte] for byte in "".join(run).encode()
                ]
            else:
                ids_with_fallback.append(self.processor.unk_id())
        return ids_with_fallback
