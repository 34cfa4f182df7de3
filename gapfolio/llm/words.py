"""Split batches of texts into words without allocating a Python object per word."""

from collections.abc import Callable
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gapfolio.llm.batches import binary_array, flatten_to_bytes, sizes_to_offsets

ASCII_WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
ID_LISTS = pa.list_(pa.int32())


class Words(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` has the words ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.bounds])


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split each text into maximal runs of non-separator bytes."""
    data, offsets = flatten_to_bytes(texts)
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = in_word[text_starts]
    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    return Words(
        binary_array(word_bytes, word_offsets),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )


def split_at_boundaries(
    texts: pa.Array, mark_starts: Callable[[np.ndarray], np.ndarray]
) -> Words:
    """Split texts without dropping any bytes. ``mark_starts`` returns a mask of the bytes that start a new word."""
    data, offsets = flatten_to_bytes(texts)
    is_start = np.append(mark_starts(data), True)
    is_start[offsets] = True
    word_offsets = np.flatnonzero(is_start)
    return Words(
        binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each word. This makes one Python call per word, so deduplicate the input first."""
    values = words.view(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values, repeat(seed)), np.uint64, len(words)
    )


class WordCache:
    """Encodes texts word by word and caches the token IDs of the first ``capacity`` distinct short words."""

    LONGEST_WORD = 48

    def __init__(
        self, encode_words: Callable[[list[str]], pa.ListArray], capacity: int = 1 << 20
    ):
        self.encode_words = encode_words
        self.capacity = capacity
        # The empty word never occurs in a text, so it serves as a sentinel that keeps every lookup in bounds.
        self.words = pa.array([b""], pa.large_binary())
        self.ids = pa.array([[]], ID_LISTS)
        self.sorted_hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self.places = np.zeros(1, np.int32)

    def encode(self, words: Words) -> pa.ListArray:
        """Return the token IDs of each text."""
        encoded = words.values.dictionary_encode()
        hashes = hash_words(encoded.dictionary)
        hash_order = np.argsort(hashes)
        distinct_words = encoded.dictionary.take(hash_order)
        hashes = hashes[hash_order]
        cache_idx = self.places[np.searchsorted(self.sorted_hashes, hashes)]
        is_cached = pc.equal(self.words.take(cache_idx), distinct_words).to_numpy(
            zero_copy_only=False
        )

        new_words = distinct_words.filter(~is_cached)
        new_ids = self.encode_words(
            new_words.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        lookup_table = pa.concat_arrays([self.ids.take(cache_idx[is_cached]), new_ids])
        self._remember(new_words, new_ids, hashes[~is_cached])

        lookup_idx = np.argsort(
            np.concatenate([hash_order[is_cached], hash_order[~is_cached]])
        )
        ids_per_word = lookup_table.take(lookup_idx[encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.bounds), ids_per_word.values
        )

    def _remember(
        self, words: pa.Array, ids: pa.ListArray, sorted_hashes: np.ndarray
    ) -> None:
        free_slots = self.capacity + 1 - len(self.words)
        if len(
            cacheable_idx := np.flatnonzero(
                pc.binary_length(words).to_numpy() <= self.LONGEST_WORD
            )[:free_slots]
        ):
            insert_idx = np.searchsorted(
                self.sorted_hashes, sorted_hashes[cacheable_idx]
            )
            self.sorted_hashes = np.insert(
                self.sorted_hashes, insert_idx, sorted_hashes[cacheable_idx]
            )
            self.places = np.insert(
                self.places, insert_idx, len(self.words) + np.arange(len(cacheable_idx))
            )
            self.words = pa.concat_arrays([self.words, words.take(cacheable_idx)])
            self.ids = pa.concat_arrays([self.ids, ids.take(cacheable_idx)])
