"""Test span-based alignment of two tokenizers against full-text encodings and decoded bytes."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapfolio.errors import InputError
from gapfolio.llm import token_alignment
from gapfolio.llm.queries import read_corpus_table
from gapfolio.llm.token_alignment import (
    align_tokens,
    count_links,
    score_links,
    with_alignment_groups,
)
from gapfolio.llm.token_spans import TokenizerPair
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df, assert_same_rows

TOKENIZER_FILES = [
    brute_force.tokenizer_file(n)
    for n in (token_alignment.DEFAULT_BYTE_BPE, token_alignment.DEFAULT_PIECE_MODEL)
]
FRAGMENTS = [
    *" " * 6,
    *"\n\r\t\0\x1c\x85\xa0　▁�'s.;1é日本𐍈😀",
    "the",
    "ing",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(*(Path(file).read_bytes() for file in TOKENIZER_FILES))


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_refined_spans_match_decoded_bytes(pair, texts):
    expected = [
        [
            code
            for *_, a, b in brute_force.token_groups(text)
            for code in [2 * n for n in a] + [2 * n + 1 for n in b]
        ]
        for text in texts
    ]
    assert (
        pair.align(pa.array([text.encode() for text in texts], pa.binary())).to_pylist()
        == expected
    )


def test_groups_may_end_inside_multibyte_character(spark):
    docs = [
        (1, "a 𐍈 日本語"),
        (2, None),
        (3, "the ▁ sign"),
        (4, " "),
        (5, "unbelievably long"),
    ]
    groups_by_doc = dict(
        with_alignment_groups(align_tokens(make_docs_df(spark, docs).coalesce(1)))
        .select("doc_id", "groups")
        .collect()
    )
    assert groups_by_doc == {
        doc_id: brute_force.token_groups(text) for doc_id, text in docs
    }
    assert [group.end for group in groups_by_doc[1]][:6] == [
        2,
        3,
        4,
        5,
        6,
        7,
    ] and groups_by_doc[2] == groups_by_doc[3] == []


def test_scores_links_using_counts_from_another_corpus(spark):
    counts_df = count_links(
        align_tokens(make_docs_df(spark, [(1, "the cat"), (1, "the cat"), (2, "the")]))
    )
    scored_df = score_links(
        align_tokens(make_docs_df(spark, [(1, "the cat the dog"), (2, "")])),
        counts_df,
        notation=True,
    )
    expected_notation = "262|272;3797|5255;262|272;3290|3914"
    assert_same_rows(
        scored_df.select("n_links", "n_best", "count_sum", "notation"),
        [(4, 3, 8, expected_notation), (0, 0, 0, "")],
    )


def test_extra_columns_pass_through_and_conflicting_columns_are_replaced(
    spark, blank_corpus
):
    docs_df = read_corpus_table(spark, blank_corpus)
    aligned_df = align_tokens(docs_df)
    scored_df = score_links(aligned_df, count_links(aligned_df))
    assert scored_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert_same_rows(scored_df.select("n_groups", "notation"), [(0, "extra")] * 2)


def test_number_of_distinct_links_is_bounded_by_vocabulary_bytes(pair):
    vocabs = [vocab.to_pylist() for vocab in (pair.a_bytes, pair.b_bytes)]
    assert 2 * sum(len(token) for vocab in vocabs for token in vocab) < 1_100_000


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(InputError, match="byte-level"):
        align_tokens(
            make_docs_df(spark, []), brute_force.tokenizer_file("word_bpe_49k.json")
        )


def test_post_processor_does_not_change_token_boundaries(pair):
    post_processor = {
        "type": "ByteLevel",
        "add_prefix_space": True,
        "trim_offsets": True,
        "use_regex": True,
    }
    tokenizer_json = json.dumps(
        {**json.loads(pair.byte_bpe), "post_processor": post_processor}
    ).encode()
    texts = pa.array([b"two  spaces   and more "])
    assert TokenizerPair(tokenizer_json, pair.piece_model).align(texts) == pair.align(
        texts
    )


def test_sentencepiece_spans_match_protobuf_output(pair):
    pytest.importorskip("google.protobuf")
    text = "a  é 𐍈\n日本語"
    pieces = pair.b.encode(text, return_type="proto").pieces
    assert pair.b_spans(f" {text}".encode()) == (
        [p.id for p in pieces],
        [(p.begin, p.end) for p in pieces],
    )
