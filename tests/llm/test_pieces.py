"""Tests comparing prefix-table tokenization with reference BPE merging and the sentencepiece library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapfolio import InputError
from gapfolio.llm.pieces import DEFAULT_MODEL, PieceCodec, decode_pieces, encode_pieces
from gapfolio.llm.prefix_table import PrefixTable
from gapfolio.llm.words import ID_LISTS, WordCache, split_words
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df, assert_same_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    " " * 7,
    "▁",
    "\n",
    "\r",
    "\0",
    "the",
    "ing",
    "é",
    "日",
    "𐍈",
    "<s>",
    "<0x41>",
    "=",
    "-" * 5,
    "12",
]


@pytest.fixture(scope="module")
def codec():
    with open(brute_force.tokenizer_file(DEFAULT_MODEL), "rb") as file:
        return PieceCodec(file.read())


def reference_bpe_merge(text, scores):
    pieces = list(text)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(pieces, pieces[1:]))
        if a + b in scores
    ]:
        i = min(pairs)[1]
        pieces[i : i + 2] = ["".join(pieces[i : i + 2])]
    return pieces


@settings(max_examples=500)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(0, 3), min_size=1
    ),
    st.text("aaabbbc"),
)
def test_prefix_table_matches_reference_bpe_for_any_vocabulary(scores, text):
    assert PrefixTable(scores).split(text) == reference_bpe_merge(text, scores)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_sentencepiece(codec, texts):
    expected = brute_force.piece_model().encode(texts)
    ids = codec.encode(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == brute_force.piece_model().decode(expected)


def test_encode_matches_sentencepiece_for_all_pieces_and_space_runs(codec):
    texts = [
        *codec.id_of,
        *[" " * length + suffix for length in range(80) for suffix in ("", "x", "\r")],
    ]
    assert codec.encode(
        pa.array(texts, pa.binary())
    ).to_pylist() == brute_force.piece_model().encode(texts)


def test_full_word_cache_does_not_change_results():
    cache = WordCache(
        lambda words: pa.array([[len(word)] for word in words], ID_LISTS), capacity=2
    )
    for _ in range(2):
        words = split_words(pa.array([b"x" * 99 + b" a bb", b"", b"ccc a"]), b" ")
        assert cache.encode(words).to_pylist() == [[99, 1, 2], [], [3, 1]]
    assert len(cache.words) == 3 and max(map(len, cache.words.to_pylist())) <= 3


def test_decode_handles_null_arrays_and_null_ids(spark):
    ids = brute_force.piece_model().encode("two words")
    encoded_df = spark.createDataFrame(
        [(None,), ([],), ([1, None, *ids, 2],)], "ids ARRAY<INT>"
    )
    assert_same_rows(
        decode_pieces(encoded_df).select("decoded"), [("",), ("",), ("two words",)]
    )


def test_rejects_unigram_model(spark, codec, tmp_path):
    # Field 3 of the trainer spec is the model type (2 = BPE, 1 = unigram), followed by the vocabulary size.
    unigram_model = codec.model.replace(
        b"\x18\x02\x20\x80\xfa\x01", b"\x18\x01\x20\x80\xfa\x01"
    )
    (tmp_path / "unigram.model").write_bytes(unigram_model)
    with pytest.raises(InputError, match="not a plain BPE model"):
        encode_pieces(make_docs_df(spark, []), str(tmp_path / "unigram.model"))
