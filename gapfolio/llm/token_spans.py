"""Compute exact token byte spans for two tokenizers and group the tokens at their shared boundaries.

Tokenizer A is byte-level BPE and B is SentencePiece. Both libraries report spans at character granularity, so
all tokens that make up a multibyte character point to that character. These coarse offsets serve as anchors:
a token that starts mid-character is located using the decoded byte lengths of the tokens since the last anchor.

A text's alignment groups are stored as a flat list of *codes*: the first group's A IDs, then its B IDs, then those
of the second group, and so on. A code is ``2 * id`` for A and ``2 * id + 1`` for B, so a group ends wherever an odd
code is followed by an even one.
"""

import json
import re
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from gapfolio.errors import InputError
from gapfolio.llm.batches import binary_array, flatten_to_bytes, sizes_to_offsets
from gapfolio.llm.words import WordCache, split_at_boundaries

SPACE_MARKER = "▁"
WORDS_PER_CALL = 48
# Prepended to each tokenizer input so that SentencePiece's start-of-text rules never apply to a real word.
PREFIX_WORD = " a"
MISMATCH = -1

CoarseSpans = Callable[[bytes], tuple[list[int], list[tuple[int, int]]]]


class Tokens(NamedTuple):
    """Parallel arrays of token IDs, end byte offsets and the index of the word each token starts in."""

    ids: np.ndarray
    ends: np.ndarray
    words: np.ndarray


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece tokenizer (B), initialized lazily on each worker."""

    def __init__(self, byte_bpe: bytes, piece_model: bytes):
        self.byte_bpe = byte_bpe.decode()
        self.piece_model = piece_model

    @cached_property
    def a(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.byte_bpe)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        # Override the configured post-processor, which may trim spaces from the offsets.
        tokenizer.post_processor = tokenizers.processors.ByteLevel(trim_offsets=False)
        return tokenizer

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def a_bytes(self) -> pa.Array:
        """Decoded bytes of each A token, indexed by ID.

        Byte-level BPE maps visible Latin-1 bytes to themselves and all other bytes to code points from U+0100.
        """
        remapped_bytes = [
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
        ]
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
        added_tokens = self.a.get_added_tokens_decoder()
        vocab = map(self.a.id_to_token, range(max(self.a.get_vocab().values()) + 1))
        decoded = [
            (
                token.encode()
                if token_id in added_tokens
                else (token or "").translate(byte_decoder).encode("latin-1", "replace")
            )
            for token_id, token in enumerate(vocab)
        ]
        return pa.array(decoded, pa.large_binary())

    @cached_property
    def b_bytes(self) -> pa.Array:
        """Decoded bytes of each B token, indexed by ID."""
        decoded = [
            (
                bytes.fromhex(piece[3:5])
                if self.b.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(
                map(self.b.id_to_piece, range(len(self.b)))
            )
        ]
        return pa.array(decoded, pa.large_binary())

    @cached_property
    def cache(self) -> WordCache:
        return WordCache(self._align_words)

    def check(self) -> None:
        """Raise unless A is byte-level BPE and both tokenizers split before a space following a visible character."""
        config = json.loads(self.byte_bpe)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            or config["normalizer"]
        ):
            raise InputError("The first tokenizer must be plain byte-level BPE.")
        if any(map(re.compile(b"[^ ] ").search, self.b_bytes.to_pylist())):
            raise InputError(
                "The SentencePiece model has pieces that reach across words."
            )

    def align(self, texts: pa.Array) -> pa.ListArray:
        """Prepend a space to each UTF-8 text and return its alignment codes.

        A text gets an empty list if it is empty or fails to round-trip through either tokenizer. Words are split
        at boundaries common to both tokenizers, so each distinct word is tokenized only once.
        """
        data, offsets = flatten_to_bytes(texts)
        non_empty = np.diff(offsets) > 0
        prefixed = binary_array(
            np.insert(data, offsets[:-1][non_empty], 0x20),
            offsets + sizes_to_offsets(non_empty),
        )
        codes = self.cache.encode(split_at_boundaries(prefixed, _word_starts))
        values = codes.values.to_numpy()
        bounds = codes.offsets.to_numpy()
        is_valid = np.ones(len(texts), bool)
        is_valid[
            np.searchsorted(bounds, np.flatnonzero(values == MISMATCH), "right") - 1
        ] = False
        if is_valid.all():
            return codes
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.diff(bounds) * is_valid),
            values[np.repeat(is_valid, np.diff(bounds))],
        )

    def _align_words(self, words: list[str]) -> pa.ListArray:
        """Return each word's alignment codes or ``MISMATCH``. Words are concatenated to amortize per-call overhead."""
        parts, prefix_idx = [PREFIX_WORD], [0]
        for word in words:
            if (
                len(parts) - prefix_idx[-1] > WORDS_PER_CALL
                or parts[-1][-1].isspace()
                or parts[-1][-1] == SPACE_MARKER
            ):
                prefix_idx.append(len(parts))
                parts.append(PREFIX_WORD)
            parts.append(word)
        word_array = pa.array(parts, pa.large_string()).view(pa.large_binary())
        data, word_offsets = flatten_to_bytes(word_array)
        chunk_offsets = word_offsets[[*prefix_idx, len(parts)]]
        char_offsets = np.flatnonzero(_is_utf8_char_start(data))

        a_ids, a_starts, a_chunk_idx = _tokenize_with_coarse_offsets(
            self.a_spans, data, chunk_offsets
        )
        a_coarse_starts = char_offsets[
            np.searchsorted(char_offsets, chunk_offsets)[a_chunk_idx] + a_starts
        ]
        b_ids, b_starts, b_chunk_idx = _tokenize_with_coarse_offsets(
            self.b_spans, data, chunk_offsets
        )
        a = _refine_token_offsets(a_ids, a_coarse_starts, self.a_bytes, word_offsets)
        b = _refine_token_offsets(
            b_ids,
            chunk_offsets[b_chunk_idx] + b_starts + (b_starts > 0),
            self.b_bytes,
            word_offsets,
        )
        is_valid = _tokens_match_words(
            a, self.a_bytes, word_array
        ) & _tokens_match_words(b, self.b_bytes, word_array)
        return _interleave_tokens(a, b, is_valid, word_offsets).take(
            np.delete(np.arange(len(parts)), prefix_idx)
        )

    def a_spans(self, text: bytes) -> tuple[list[int], list[tuple[int, int]]]:
        """Return A's token IDs and character spans."""
        encoding = self.a.encode(text.decode(), add_special_tokens=False)
        return encoding.ids, encoding.offsets

    def b_spans(self, text: bytes) -> tuple[list[int], list[tuple[int, int]]]:
        """Return B's token IDs and byte spans. Offsets exclude the leading space, which the model adds itself."""
        pieces = self.b.encode(text[1:], return_type="offset_mapping")
        return pieces["ids"], pieces["offsets"]


def _is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that follow visible ASCII or U+00C0 to U+07FF (neither includes whitespace)."""
    is_start = np.zeros(len(data), bool)
    lead, prev = data[:-2], data[1:-1]
    is_start[2:] = (data[2:] == 0x20) & (
        ((prev > 0x20) & (prev < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    )
    return is_start


def _tokenize_with_coarse_offsets(
    tokenize: CoarseSpans, data: np.ndarray, chunk_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Tokenize each chunk of ``data`` and return every token's ID, library-reported start offset and chunk index."""
    content = data.tobytes()
    ids = []
    starts = []
    counts = []
    for start, stop in pairwise(chunk_offsets.tolist()):
        token_ids, spans = tokenize(content[start:stop])
        ids += token_ids
        starts += map(itemgetter(0), spans)
        counts.append(len(token_ids))
    return (
        np.array(ids, np.int32),
        np.array(starts, np.int64),
        np.repeat(np.arange(len(counts)), counts),
    )


def _refine_token_offsets(
    ids: np.ndarray,
    coarse_starts: np.ndarray,
    token_bytes: pa.Array,
    word_offsets: np.ndarray,
) -> Tokens:
    """Compute exact end offsets from ``coarse_starts``, the byte offset of the character each token starts in."""
    decoded, offsets = flatten_to_bytes(token_bytes.take(ids))
    anchors = np.maximum.accumulate(
        np.arange(len(ids)) * _is_utf8_char_start(decoded[offsets[:-1]])
    )
    ends = coarse_starts[anchors] + offsets[1:] - offsets[anchors]
    return Tokens(
        ids, ends, np.searchsorted(word_offsets[1:-1], coarse_starts, "right")
    )


def _tokens_match_words(
    tokens: Tokens, token_bytes: pa.Array, words: pa.Array
) -> np.ndarray:
    """Return a mask of the words whose tokens decode back to the original bytes."""
    decoded, offsets = flatten_to_bytes(token_bytes.take(tokens.ids))
    decoded_words = binary_array(
        decoded, offsets[np.searchsorted(tokens.words, np.arange(len(words) + 1))]
    )
    return pc.equal(decoded_words, words).to_numpy(zero_copy_only=False)


def _interleave_tokens(
    a: Tokens, b: Tokens, is_valid: np.ndarray, word_offsets: np.ndarray
) -> pa.ListArray:
    a, b = (
        Tokens(*(column[is_valid[tokens.words]] for column in tokens))
        for tokens in (a, b)
    )
    invalid_idx = np.flatnonzero(~is_valid)
    invalid_ends = word_offsets[invalid_idx + 1]
    group_ends = np.union1d(
        np.intersect1d(a.ends, b.ends, assume_unique=True), invalid_ends
    )
    order = np.argsort(
        np.searchsorted(group_ends, np.concatenate([a.ends, b.ends, invalid_ends])),
        kind="stable",
    )
    codes = np.concatenate(
        [2 * a.ids, 2 * b.ids + 1, np.full(len(invalid_idx), MISMATCH, np.int32)]
    )
    sizes = np.bincount(
        np.concatenate([a.words, b.words, invalid_idx]), minlength=len(is_valid)
    )
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), codes[order])
