"""Tests for the bit/byte-plane token format and document ordering across output files."""

import io

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapfolio import InputError
from gapfolio.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from gapfolio.llm.token_output import TextEncoder, read_token_files, write_token_files
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df, generate_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    "a",
    "'s",
    "é",
    "я",
    "日",
    "7",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    with open(brute_force.tokenizer_file(request.param), "rb") as file:
        return TextEncoder(file.read())


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.binary())).to_pylist() == expected


def serialize_documents(layout, *documents):
    sink = io.BytesIO()
    writer = PlaneWriter(sink, layout)
    for i, token_ids in enumerate(documents):
        writer.add(
            pa.array([i or None], pa.int64()),
            np.array([len(token_ids)]),
            np.array(token_ids, np.int32),
        )
    writer.finish()
    return sink.getvalue()


@given(
    st.data(),
    st.sampled_from([1, 7, 16, 17, 31]),
    st.sampled_from([1, 8]),
    st.integers(1, 20),
)
def test_any_token_range_round_trips(data, id_bits, plane_bits, ids_per_block):
    documents = data.draw(
        st.lists(st.lists(st.integers(0, 2**id_bits - 1), max_size=40), max_size=5)
    )
    reader = PlaneReader(
        pa.BufferReader(
            serialize_documents(
                PlaneLayout(id_bits, plane_bits, ids_per_block), *documents
            )
        )
    )
    token_ids = sum(documents, [])
    start, stop = sorted(data.draw(st.integers(0, len(token_ids))) for _ in range(2))
    assert reader.read(start, stop).tolist() == token_ids[start:stop]
    assert reader.lengths.tolist() == list(map(len, documents))
    assert reader.doc_ids.to_pylist() == [i or None for i in range(len(documents))]


def test_rejects_out_of_range_ids_and_truncated_files():
    with pytest.raises(InputError, match="more than 8 bits"):
        serialize_documents(PlaneLayout(8), [256])
    with pytest.raises(InputError, match="cut short"):
        PlaneReader(pa.BufferReader(serialize_documents(PlaneLayout(8), [255])[:-1]))


def test_bit_plane_output_preserves_order_and_splits_hot_key_across_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = [(n * 37 % 200 if n % 2 else 7, generate_text(n, n % 9)) for n in range(200)]
    manifest_df = write_token_files(
        make_docs_df(session, docs), str(tmp_path), 70_000, plane_bits=1, block_ids=64
    )
    assert manifest_df.count() == 8 and manifest_df.filter("n_docs > 50").isEmpty()

    stored_rows = sorted(
        read_token_files(session, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row[:3] for row in stored_rows] == [
        row[:3] for row in brute_force.stored_tokens(docs)
    ]
    assert all(
        len(row.ids) == row.n_tokens and row.ids[-1] == 70_000 for row in stored_rows
    )
    with pytest.raises(InputError, match="no finished output"):
        read_token_files(session, str(tmp_path / "elsewhere"))


def test_large_partition_is_split_into_bounded_files_read_in_parallel(spark, tmp_path):
    docs = [(n, generate_text(n, 400 if n == 11 else n % 9)) for n in range(30)]
    manifest = write_token_files(
        make_docs_df(spark, docs), str(tmp_path), 2, ids_per_file=100
    ).collect()
    assert len(manifest) > len({row.part for row in manifest}) + 1
    assert len([row for row in manifest if row.n_tokens > 200]) == 1

    tokens_df = read_token_files(spark, str(tmp_path), packed=True)
    stored_rows = tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids)", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:4] for row in stored_rows) == list(
        brute_force.stored_tokens(docs)
    )
    assert len({row.task for row in stored_rows}) == len(manifest)
