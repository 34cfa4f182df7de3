"""Tests for the cuckoo filter, the exact deduplication built on it, and the persistent index of active texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapfolio.llm import exact_dedup
from gapfolio.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter, FilterOverflow
from gapfolio.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from gapfolio.llm.exact_index import ExactIndex
from gapfolio.llm.queries import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpus import DOCS, make_docs_df, assert_same_rows


def digests(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def colliding(content):
    return F.pmod(F.xxhash64(content), F.lit(3))


def test_filter_has_no_false_negatives_and_few_false_positives():
    cuckoo_filter = CuckooFilter(1 << 14)
    keys = digests(int(0.93 * SLOTS_PER_BUCKET * cuckoo_filter.buckets))
    for batch in np.array_split(keys, 7):
        cuckoo_filter.insert(batch)
    cuckoo_filter = CuckooFilter.from_bytes(cuckoo_filter.to_bytes())
    assert len(cuckoo_filter) == len(keys) and cuckoo_filter.contains(keys).all()
    assert 0 < cuckoo_filter.contains(digests(500_000, 1)).mean() < 2e-4


def test_delete_preserves_other_digests():
    # Use enough keys that some share both a fingerprint and a bucket.
    keys = digests(400_000)
    cuckoo_filter = CuckooFilter.of(keys)
    cuckoo_filter.delete(keys[::2])
    assert (
        len(cuckoo_filter) == len(keys) // 2
        and cuckoo_filter.contains(keys[1::2]).all()
    )
    assert cuckoo_filter.contains(keys[::2]).mean() < 2e-4
    cuckoo_filter.delete(keys[1::2])
    assert len(cuckoo_filter) == 0


@pytest.mark.parametrize("keys", [digests(33), np.arange(5000) << 40])
def test_full_filter_overflows_and_can_be_rebuilt_from_keys(keys):
    with pytest.raises(FilterOverflow):
        CuckooFilter(8).insert(keys)
    assert CuckooFilter.of(keys, 8).contains(keys).all()


def test_resolves_hash_collisions_by_content(spark):
    groups_df = exact_duplicate_groups(
        make_docs_df(spark, DOCS).repartition(5), shard_digests=7, digest=colliding
    )
    assert_same_rows(groups_df, brute_force.exact_duplicates(DOCS))


def test_handles_hot_key_across_batches_and_filter_resizes(spark):
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 60_000).cast("string")
    )
    docs_df = spark.range(90_000, numPartitions=4).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    assert_same_rows(
        exact_duplicate_groups(docs_df, shard_digests=50_000),
        brute_force.exact_duplicates(docs_df.collect()),
    )
    candidates_df = exact_dedup.find_candidate_digests(
        exact_dedup.compute_text_digests(docs_df, "doc_id", "text", F.xxhash64), 2
    )
    assert 20_001 <= candidates_df.count() < 20_020


def test_compares_texts_without_normalization(spark):
    # Simulate corrupt text with two distinct bytes that are invalid UTF-8.
    texts = [
        b"\xff",
        b"\xfe",
        b"\xff",
        b"a",
        b"A",
        b"a ",
        "\u00e9".encode(),
        "e\u0301".encode(),
    ]
    docs_df = spark.createDataFrame(enumerate(texts), "doc_id BIGINT, text BINARY")
    groups_df = exact_duplicate_groups(
        docs_df.withColumn("text", F.col("text").cast("string"))
    )
    assert_same_rows(groups_df.filter("NOT kept"), [(0, 2, 2)])


def test_drop_exact_duplicates_preserves_full_rows(spark, odd_corpus, empty_corpus):
    docs_df = read_corpus_table(spark, odd_corpus)
    deduped_df = drop_exact_duplicates(docs_df, digest=colliding)
    assert (
        deduped_df.columns == docs_df.columns
        and deduped_df.exceptAll(docs_df).isEmpty()
    )
    assert_same_rows(
        deduped_df, [(row[0],) for row in brute_force.exact_duplicates(DOCS) if row[3]]
    )
    assert drop_exact_duplicates(read_corpus_table(spark, empty_corpus)).isEmpty()


@pytest.mark.parametrize("digest", [F.xxhash64, colliding])
def test_index_tracks_inserts_and_deletes(spark, tmp_path, digest):
    index = ExactIndex(spark, str(tmp_path), shard_digests=40, digest=digest)

    def add_batch(docs):
        return index.add(make_docs_df(spark, docs)).select(
            "doc_id", "keep_id", "group_size", "kept", "known"
        )

    expected = [
        (1, 2, 2, False, False),
        (2, 2, 2, True, False),
        (3, 3, 1, True, False),
        (9, 9, 1, True, False),
    ]
    assert_same_rows(add_batch([(1, "a"), (2, "a"), (3, None), (9, "b")]), expected)
    # The first batch overflows the single filter; the second exceeds the capacity of the single shard.
    for doc_ids in (range(100, 130), range(130, 200)):
        assert_same_rows(
            add_batch([(n, f"text {n}") for n in doc_ids]),
            [(n, n, 1, True, False) for n in doc_ids],
        )
    assert (
        index.remove(
            make_docs_df(
                spark,
                [(None, "a"), (None, "a"), (None, "text 101"), (None, "never seen")],
            )
        )
        == 2
    )

    result_df = add_batch([(4, "a"), (5, ""), (6, "b"), (300, "text 100")])
    assert_same_rows(
        result_df,
        [
            (4, 4, 1, True, False),
            (5, 5, 2, True, True),
            (6, 9, 2, False, True),
            (300, 300, 2, True, True),
        ],
    )
    n_shards, n_digests = (
        index.filters.read().agg(F.max("shards"), F.sum("digests")).first()
    )
    assert (
        n_shards > 1
        and n_digests == index.contents.read().select("digest").distinct().count()
    )


@pytest.mark.parametrize("reruns", [0, 2])
def test_batch_that_fails_before_filter_update_is_counted_once(
    spark, tmp_path, monkeypatch, reruns
):
    index = ExactIndex(spark, str(tmp_path))
    assert index.add(make_docs_df(spark, [])).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(ExactIndex, "_revise_filters", None)
        index.add(make_docs_df(spark, [(1, "a")]))
    for _ in range(reruns):
        assert_same_rows(
            index.add(make_docs_df(spark, [(1, "a")])).drop("text_sha256"),
            [(1, 1, 1, True, False)],
        )
    assert_same_rows(index.add(make_docs_df(spark, [(2, "a")])), [(2, 2, 2, True)])
