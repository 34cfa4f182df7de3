"""Brute-force reference corpus queries. Each returns the leading columns of one result row per input row."""

import base64
import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import sentencepiece
import tokenizers
import xxhash

LAST = float("inf")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def piece_model() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model")
    )


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def repeated_positions(words: list[str], length: int) -> set[int]:
    counts = Counter(ngrams(words, length))
    starts = [
        start for start, ngram in enumerate(ngrams(words, length)) if counts[ngram] > 1
    ]
    return {position for start in starts for position in range(start, start + length)}


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def contamination(docs, items, ngram_size=13):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(
                        str(item_id)
                        for item_id in item_ids_by_ngram[ngram]
                        if item_id is not None
                    )
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), len(matched_ids), sha256(
            ",".join(sorted(matched_ids))
        ), contaminated


def expected_archive_records(pages):
    ids_by_html = defaultdict(list)
    for page_id, _, html in pages:
        ids_by_html[html or ""] += [] if page_id is None else [page_id]
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_id = max(ids_by_html[html or ""], default=None)
        record = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record


def stored_tokens(docs):
    def sort_key(doc):
        digest = xxhash.xxh64_digest((doc[1] or "").encode(), 42)
        return LAST if doc[0] is None else doc[0], int.from_bytes(
            digest, "big", signed=True
        )

    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    offset = 0
    for doc_id, text in sorted(docs, key=sort_key):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        offset += len(ids)


def base_secrets(docs):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assign_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    for doc_id, text in docs:
        spans_by_rule = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text or "")
                if len(match[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in rules.items()
        ]
        yield doc_id, *map(len, spans_by_rule), sha256(
            joined(sorted(sum(spans_by_rule, []), key=lambda span: span[1]))
        )


def base_quality(docs):
    for doc_id, text in docs:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        n_repeated = len(repeated_positions(words, 3))
        counts = (
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
        )
        yield doc_id, len(words), *counts, n_repeated, len(
            words
        ) < 50 or 100 * n_repeated > 50 * len(words)


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def base_pii(docs):
    def digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(digits(match)) <= 19
            and is_luhn_valid(digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(digits(match)) <= 15,
        ),
    }
    for doc_id, text in docs:
        spans_by_rule = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in rules.items()
        ]
        yield doc_id, *map(len, spans_by_rule), sha256(joined(sum(spans_by_rule, [])))


def byte_keep_masks(docs, length=50):
    """Yield each document's ID, UTF-8 bytes and a mask of the bytes kept by substring deduplication."""
    encoded_docs = [
        (doc_id, LAST if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(encoded_docs, key=lambda doc: doc[1], reverse=True):
        min_rank_by_window.update(
            (data[start : start + length], rank)
            for start in range(len(data) - length + 1)
        )
    for doc_id, rank, data in encoded_docs:
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                keep_mask[start : start + length] = bytes(length)
        yield doc_id, data, bytes(keep_mask)


def repeated_passages(docs, length=50):
    for doc_id, data, keep_mask in byte_keep_masks(docs, length):
        deduped = bytes(byte for byte, keep in zip(data, keep_mask) if keep)
        yield doc_id, len(data), len(data) - len(deduped), len(
            re.findall(b"\0+", keep_mask)
        ), sha256(deduped)


def piece_round_trip(docs):
    for doc_id, text in docs:
        ids = piece_model().encode(text or "")
        yield doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(
            piece_model().decode(ids) if ids else ""
        )


def simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = ngrams(words, min(3, len(words))) if words else []
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits))
        or "0",
        2,
    )


def simhash_groups(docs):
    fingerprints = [simhash(text) for _, text in docs]
    groups = []
    for fingerprint in set(fingerprints):
        connected = [
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= 2 for other in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            {fingerprint}.union(*connected)
        ]
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        group = next(group for group in groups if fingerprint in group)
        ids = [
            doc[0]
            for doc, other in zip(docs, fingerprints)
            if other in group and doc[0] is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(ids, default=None)


def exact_duplicates(docs):
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: -LAST if doc_id is None else doc_id, reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text)


def one_edit_apart(left: str, right: str) -> bool:
    if len(left) < len(right):
        left, right = right, left
    prefix_length = len(os.path.commonprefix([left, right]))
    return (
        left != right
        and left[prefix_length + 1 :]
        == right[prefix_length + (len(left) == len(right)) :]
    )


def spelling_variants(counts: dict[str, int], min_count_ratio=10):
    neighbors = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= min_count_ratio * counts[word]
    }
    for word, count in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, count, len(
            neighbors[word]
        ), counts.get(corrections.get(word))


@cache
def plain_byte_bpe() -> tuple[tokenizers.Tokenizer, dict[int, bytes]]:
    """Load the byte-level BPE tokenizer and a token ID to bytes mapping from the matching tiktoken rank file."""
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as rank_file:
        return tokenizer, {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, rank_file)
        }


@cache
def piece_bytes(number: int) -> bytes:
    piece = piece_model().id_to_piece(number)
    return (
        bytes([int(piece[3:5], 16)])
        if piece_model().is_byte(number)
        else piece.replace("▁", " ").encode()
    )


def token_groups(text: str | None) -> list[tuple[int, int, list[int], list[int]]]:
    """Return (start, end, A IDs, B IDs) per aligned token group, using only full-text encodings and decoded bytes."""
    tokenizer, token_bytes = plain_byte_bpe()
    ids = tokenizer.encode(
        f" {text or ''}", add_special_tokens=False
    ).ids, piece_model().encode(text or "")
    decoded = [token_bytes[token_id] for token_id in ids[0]], [
        piece_bytes(token_id) for token_id in ids[1]
    ]
    if any(b"".join(side) != f" {text or ''}".encode() for side in decoded):
        return []
    a, b = (
        {end: count for count, end in enumerate(accumulate(map(len, side), initial=0))}
        for side in decoded
    )
    boundaries = sorted(a.keys() & b.keys())
    return [
        (start, end, ids[0][a[start] : a[end]], ids[1][b[start] : b[end]])
        for start, end in pairwise(boundaries)
    ]


def tokenizer_alignment(docs):
    alignments = [[group[2:] for group in token_groups(text)] for _, text in docs]
    counts = Counter((a[-1], b[-1]) for groups in alignments for a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
    for (doc_id, _), groups in zip(docs, alignments):
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        total = sum(map(counts.get, links))
        yield doc_id, *token_counts, len(groups), len(
            links
        ), n_best, total, serialized and sha256(serialized)
