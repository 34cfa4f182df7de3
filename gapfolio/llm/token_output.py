"""Write a corpus to plane files as a single ordered stream of token IDs, and read it back.

Texts are range-partitioned by document ID in a single shuffle. Each task then tokenizes its partition and
writes size-limited files, so the token IDs never pass through the JVM.
"""

import json
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapfolio.llm.batches import (
    binary_array,
    sizes_to_offsets,
    share,
    slices,
    slice_by_bytes,
)
from gapfolio.llm.columns import text_bytes
from gapfolio.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from gapfolio.llm.task_files import (
    commit_manifest,
    create_file,
    open_file,
    resolve_output_folder,
    read_manifest,
    read_model_file,
)
from gapfolio.llm.words import ID_LISTS, WordCache, split_at_boundaries

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
IDS_PER_FILE = 1 << 27
DOCS_PER_FILE = 1 << 20
TEXT_BYTES_PER_BATCH = 4 << 20
IDS_PER_BATCH = 1 << 20
WORDS_PER_CALL = 256
MANIFEST_SCHEMA = "part INT, number INT, file STRING, n_docs BIGINT, n_tokens BIGINT"


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    plane_bits: int = PlaneLayout.plane_bits,
    block_ids: int = PlaneLayout.block_ids,
    ids_per_file: int = IDS_PER_FILE,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the token IDs under ``path`` and return the file manifest.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file and defaults to ``DEFAULT_TOKENIZER`` in
    ``$TOKENIZER_DIR``. The tokenizer adds no special tokens and never truncates or pads. ``plane_bits`` is 8 for
    byte planes or 1 for bit planes. Documents are sorted by ascending integer ID, with nulls last and ties broken
    by a hash of the text. A null or empty text produces only ``end_id``; an empty DataFrame produces no files.

    Documents are never split across files. The writer rolls over to a new file after reaching ``ids_per_file``
    token IDs or ``DOCS_PER_FILE`` documents. This bounds writer and reader memory regardless of partition size,
    but each individual text must fit in task memory.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(read_model_file(spark, tokenizer_path, DEFAULT_TOKENIZER))
    shared_encoder = share(spark, encoder)
    layout = PlaneLayout(
        max(end_id, *encoder.tokenizer.get_vocab().values()).bit_length(),
        plane_bits,
        block_ids,
    )
    output_folder = resolve_output_folder(spark, path)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            for rows in slice_by_bytes(
                batch["text"], min(TEXT_BYTES_PER_BATCH, ids_per_file)
            ):
                encoded = shared_encoder.value.encode(batch["text"][rows])
                offsets = encoded.offsets.to_numpy()
                yield batch["doc_id"][rows], np.diff(offsets) + 1, np.insert(
                    encoded.values.to_numpy(), offsets[1:], end_id
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_batches = tokenize_batches(batches)
        for file_idx, first_batch in enumerate(token_batches):
            file_name, sink = create_file(
                output_folder, f"tokens-{partition_id:06d}-{file_idx:04d}", "planes"
            )
            with sink:
                writer = PlaneWriter(sink, layout)
                for token_batch in chain([first_batch], token_batches):
                    writer.add(*token_batch)
                    if writer.n_ids >= ids_per_file or writer.n_docs >= DOCS_PER_FILE:
                        break
                writer.finish()
            file_key = {
                "part": pa.array([partition_id], pa.int32()),
                "number": pa.array([file_idx], pa.int32()),
            }
            yield pa.record_batch(
                {
                    **file_key,
                    "file": [file_name],
                    "n_docs": [writer.n_docs],
                    "n_tokens": [writer.n_ids],
                }
            )

    # Use the input partition ID as the last sort key so large groups of duplicate rows still split across partitions.
    texts_df = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), text_bytes(text).alias("text")
    )
    keyed_df = texts_df.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "digest", "origin"]
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    return commit_manifest(sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA), path)


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset in the stream), ``n_tokens`` and ``ids``.

    ``ids`` is an integer array. If ``packed`` is set, it is instead a buffer of little-endian 32-bit integers
    that a training data loader can map directly.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(entry["uri"]) as source:
                reader = PlaneReader(source)
                starts = sizes_to_offsets(reader.lengths)
                for rows in slices(reader.lengths, IDS_PER_BATCH):
                    ids, offsets = reader.read(
                        starts[rows.start], starts[rows.stop]
                    ), sizes_to_offsets(reader.lengths[rows])
                    id_lists = (
                        binary_array(ids, 4 * offsets)
                        if packed
                        else pa.ListArray.from_arrays(offsets, ids)
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[rows],
                            "start": entry["start"] + starts[rows],
                            "n_tokens": reader.lengths[rows],
                            "ids": id_lists.cast(pa.binary()) if packed else id_lists,
                        }
                    )

    manifest_df = read_manifest(spark, path)
    # An unpartitioned window is safe here because the manifest has only one row per file.
    file_window = Window.orderBy("part", "number")
    start = F.sum("n_tokens").over(file_window) - F.col("n_tokens")
    assigned_df = manifest_df.select(
        "uri",
        start.alias("start"),
        (F.row_number().over(file_window) - 1).alias("task"),
    )
    files_df = assigned_df.repartitionById(max(1, manifest_df.count()), "task")
    ids_type = "BINARY" if packed else "ARRAY<INT>"
    return files_df.mapInArrow(
        read_partition, f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type}"
    )


class TextEncoder:
    """Tokenizer wrapper that initializes lazily on each worker from a serialized definition."""

    def __init__(self, definition: bytes):
        self.definition = definition.decode()

    @cached_property
    def tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def splits_at_spaces(self) -> bool:
        """Whether this is plain byte-level BPE, which always splits before a space that follows a visible character."""
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and not (
                model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and not any(
                t["lstrip"] or t["rstrip"] or " " in t["content"]
                for t in config["added_tokens"]
            )
            and None
            not in map(
                self.tokenizer.token_to_id,
                tokenizers.pre_tokenizers.ByteLevel.alphabet(),
            )
        )

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by ID. Byte-level BPE represents each byte as one character."""
        sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        sizes |= {
            i: len(token.content.encode())
            for i, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    @cached_property
    def cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each UTF-8 text, tokenizing each distinct word once if that gives the same IDs."""
        return self.cache.encode(split_at_boundaries(texts, self._word_starts))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Tokenize words. Per-call overhead dominates, so concatenate words whose tokens cannot merge."""
        is_batchable = (
            np.array([w[0] == " " and not w[-1].isspace() for w in words], bool)
            & self.splits_at_spaces
        )
        batchable = list(compress(words, is_batchable))
        chunks = (
            "".join(batchable[start : start + WORDS_PER_CALL])
            for start in range(0, len(batchable), WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, chunks)), np.int32)
        word_offsets = sizes_to_offsets(
            np.fromiter(map(len, map(str.encode, batchable)), np.int64)
        )
        batched_ids = pa.ListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), word_offsets), ids
        )
        unbatched_ids = pa.array(
            map(self._ids_of, compress(words, ~is_batchable)), ID_LISTS
        )
        return pa.concat_arrays([unbatched_ids, batched_ids]).take(
            np.argsort(np.argsort(is_batchable, kind="stable"))
        )

    def _ids_of(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of spaces that follow visible ASCII or U+00C0 to U+07FF (neither includes whitespace)."""
        is_start = np.zeros(len(data), bool)
        if self.splits_at_spaces:
            lead, prev = data[:-2], data[1:-1]
            is_start[2:] = (data[2:] == 0x20) & (
                ((prev > 0x20) & (prev < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
            )
        return is_start
