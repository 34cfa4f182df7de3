"""Tests for substring deduplication: suffix array levels, skewed anchors and the persisted index."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapfolio.errors import InputError
from gapfolio.llm import substring_dedup
from gapfolio.llm.parcels import SPANS, Outbox, unpack
from gapfolio.llm.substring_dedup import plan_sampling, remove_repeated_passages
from gapfolio.llm.substring_index import SubstringIndex
from gapfolio.llm.suffix_levels import SPAN_DTYPE, ShardIndex
from gapfolio.llm.suffix_sampling import SamplingConfig
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df, generate_text, assert_same_rows

TEXTS = st.lists(
    st.sampled_from(["a", "b", "\0", "é", "abababab", "a long passage "]), max_size=40
).map("".join)
# Covers one window per suffix up to the maximum its bitmask can hold.
LENGTHS = st.integers(8, 30) | st.sampled_from([8, 9, 50, 100])


def sample_documents(sampling, docs):
    ids, texts = zip(*docs)
    batch = pa.record_batch(
        {
            "doc": ids,
            "variant": range(len(ids)),
            "text": [text.encode() for text in texts],
        }
    )
    parts = [
        (np.zeros(0, sampling.suffix_type), np.zeros(0, int)),
        *map(sampling.suffixes, sampling.pieces([batch])),
    ]
    return map(np.concatenate, zip(*parts))


def kept(docs, min_bytes=50):
    for doc_id, data, keep_mask in brute_force.byte_keep_masks(docs, min_bytes):
        yield doc_id, bytes(byte for byte, keep in zip(data, keep_mask) if keep)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 4), TEXTS), min_size=1, max_size=6),
    LENGTHS,
    st.integers(1, 9),
)
def test_repeats_match_brute_force_in_any_batch_order(docs, min_bytes, n_batches):
    sampling = SamplingConfig(min_bytes, slots=4, crowded=np.array([1]))
    suffixes, _ = sample_documents(sampling, docs)
    index = ShardIndex(sampling)
    keep_masks = [np.ones(len(text.encode()), np.uint8) for _, text in docs]
    for batch in np.array_split(
        suffixes[np.random.default_rng(1).permutation(len(suffixes))], n_batches
    ):
        for _, row, start, size in index.add(batch):
            keep_masks[row][start : start + size] = 0
    assert [bytes(mask) for mask in keep_masks] == [
        mask for _, _, mask in brute_force.byte_keep_masks(docs, min_bytes)
    ]
    assert [level.batches for level in index.levels] == [
        size for size in (8, 4, 2, 1) if n_batches & size
    ]
    for level in index.levels:
        texts = [
            bytes(context[sampling.lead :]) for context in level.suffixes["context"]
        ]
        assert texts == sorted(texts)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 19)).map(sorted), max_size=6),
    st.integers(1, 20),
    st.integers(0, 5000),
)
def test_outbox_routes_each_record_to_its_shard_exactly_once(
    shard_batches, n_bundles, max_buffer_bytes
):
    outbox, sent, batches = (
        Outbox(SPANS, SPAN_DTYPE, 20, n_bundles, max_buffer_bytes),
        [],
        [],
    )
    for shards in shard_batches:
        records = np.zeros(len(shards), SPAN_DTYPE)
        records["doc"] = len(sent) + np.arange(len(shards))
        sent += zip(shards, records["doc"])
        batches += outbox.add(records, np.array(shards, np.int64))
        assert outbox.waiting_bytes <= max_buffer_bytes
    rows = [row for batch in [*batches, *outbox.flush()] for row in batch.to_pylist()]
    assert sorted(
        (row["shard"], n)
        for row in rows
        for n in unpack(row["payload"], SPAN_DTYPE)["doc"]
    ) == sorted(sent)


def test_buffered_records_are_flushed_as_one_payload_per_shard():
    outbox = Outbox(SPANS, SPAN_DTYPE, 20, bundles=3)
    assert not [
        batch
        for _ in range(5)
        for batch in outbox.add(np.zeros(20, SPAN_DTYPE), np.arange(20))
    ]
    assert pa.Table.from_batches(outbox.flush())["shard"].to_pylist() == list(range(20))


def test_result_is_unchanged_with_more_shards_than_bundles_or_tasks(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MAX_TASKS", 4)
    monkeypatch.setattr(substring_dedup, "Outbox", partial(Outbox, bundles=3))
    docs = [
        (n, f"{generate_text(n, 60)} {generate_text(1000 + n % 17, 20)}")
        for n in range(300)
    ]
    assert sum(len(text) for _, text in docs) > 6 << 14
    assert_same_rows(
        remove_repeated_passages(make_docs_df(spark, docs), shard_bytes=1 << 14).select(
            "doc_id", "kept"
        ),
        kept(docs),
    )


def test_boilerplate_in_every_document_does_not_skew_shards(spark):
    boilerplate = "All rights reserved by the made-up publisher."
    docs = [
        (n, f"{generate_text(n, 8)} {boilerplate} {generate_text(-n - 5000, 8)}")
        for n in range(2000)
    ]
    texts_df = make_docs_df(spark, docs).selectExpr(
        "doc_id AS doc", "0L AS variant", "binary(text) AS text"
    )
    sampling = plan_sampling(texts_df, 50, shard_bytes=1 << 16)
    shard_sizes = np.bincount(list(sample_documents(sampling, docs))[1])
    assert (
        len(sampling.crowded)
        and len(shard_sizes) > 8
        and shard_sizes.max() < 1.5 * shard_sizes.mean()
    )
    assert_same_rows(
        remove_repeated_passages(make_docs_df(spark, docs), shard_bytes=1 << 16).select(
            "doc_id", "kept"
        ),
        kept(docs),
    )


@pytest.mark.parametrize("length", [50, 200])
def test_removes_repeats_at_minimum_length_and_in_periodic_text(spark, length):
    passage = random.Random(1).randbytes(length).hex()
    docs = [
        (1, passage),
        (2, f"({passage[: length - 1]})"),
        (3, f"<{passage[:length]}>"),
        (4, passage[5 : length + 5]),
    ]
    docs += [
        (5, "=" * length),
        (6, "=" * 200_000 + "x" + "=" * 30 + "xy" * 500),
        (7, "yx" * 300 + generate_text(1) * 2),
    ]
    deduped_df = remove_repeated_passages(
        make_docs_df(spark, docs).repartition(3), min_bytes=length
    )
    assert_same_rows(deduped_df.select("doc_id", "kept"), kept(docs, length))
    assert deduped_df.filter("doc_id = 3").first().removed == [(1, length + 1)]


def test_incremental_batches_deduplicate_against_index_and_merge_levels(
    spark, tmp_path
):
    docs = [
        (n, f"{generate_text(n, 60)} {generate_text(1000 + n % 17, 20)}")
        for n in range(50)
    ]
    expected = list(kept(docs))
    (tmp_path / "step-000000" / "parcels" / "_temporary").mkdir(parents=True)
    for start, level_sizes in (
        (0, {1}),
        (10, {2}),
        (20, {2, 1}),
        (20, {4}),
        (30, {4, 1}),
    ):
        index = SubstringIndex(spark, str(tmp_path))
        assert_same_rows(
            index.add(make_docs_df(spark, docs[start : start + 10])).select(
                "doc_id", "kept"
            ),
            expected[start:][:10],
        )
        assert {row.batches for row in index.levels().collect()} == level_sizes


def test_growing_index_splits_shards_and_rejects_out_of_order_ids(spark, tmp_path):
    boilerplate = "All rights reserved by the made-up publisher."
    docs = [
        (
            n,
            f"{generate_text(n, 8)} {boilerplate} {generate_text(1000 + n % 700, 12)} {'=-' * (n % 90)}",
        )
        for n in range(1500)
    ]
    expected = list(kept(docs))
    index = SubstringIndex(spark, str(tmp_path), shard_bytes=1 << 14, growth=1)
    shard_counts = []
    for batch_slice in (slice(0, 30), slice(30, 900), slice(900, 1500)):
        assert_same_rows(
            index.add(make_docs_df(spark, docs[batch_slice])).select("doc_id", "kept"),
            expected[batch_slice],
        )
        shard_counts.append(index.levels().select("shard").distinct().count())
    assert (
        shard_counts == sorted(shard_counts)
        and shard_counts[-1] << 14
        >= sum(len(text) for _, text in docs)
        > shard_counts[0] << 14
    )
    assert all(row.payload.endswith(b".level") for row in index.levels().collect())
    with pytest.raises(InputError, match="has reached 1499"):
        index.add(make_docs_df(spark, docs[5:6]))


def test_shard_assignment_can_be_recomputed_from_stored_suffixes():
    sampling = SamplingConfig(50, slots=7, shards=1000, crowded=np.array([2, 5]))
    suffixes, shards = sample_documents(
        sampling, [(1, generate_text(1, 20_000)), (2, "ab" * 300)]
    )
    assert (sampling.shards_of(suffixes) == shards).all() and not len(
        sampling.shards_of(suffixes[:0])
    )
