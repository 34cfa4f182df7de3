"""Tests for Hamming distance search and SimHash near-duplicate removal."""

import random
from itertools import combinations

import pytest

from gapfolio.llm.hamming import find_pairs_within_distance
from gapfolio.llm.simhash import drop_near_duplicates
from tests.llm.corpus import make_docs_df, generate_text, assert_same_rows


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(0, 2048), (2, 2048), (2, 20), (3, 100)]
)
def test_finds_each_pair_within_distance_once_with_skewed_cells(
    spark, max_distance, cell_size
):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(3)]]
    clustered = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for c in centres
        for n in range(150)
    }
    values = (
        clustered
        | set(range(128))
        | {n << 56 for n in range(256)}
        | {rng.getrandbits(64) for _ in range(200)}
    )
    signed = sorted(value - (value >> 63 << 64) for value in values)
    pairs = [(a, b, ((a ^ b) % 2**64).bit_count()) for a, b in combinations(signed, 2)]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint BIGINT"
    )
    assert_same_rows(
        find_pairs_within_distance(fingerprints_df, max_distance, cell_size),
        [pair for pair in pairs if pair[2] <= max_distance],
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    long_text = generate_text(1, 5000)
    expected = [
        (3, long_text + " more"),
        (4, generate_text(2)),
        (4, generate_text(3)),
        (None, generate_text(4)),
        (8, ""),
    ]
    duplicates = [
        (9, long_text),
        (None, long_text.replace("k", "K")),
        (4, generate_text(2)),
        (None, generate_text(4)),
        (8, None),
        (20, " "),
    ]
    exact_copies = [(100 + n, generate_text(3)) for n in range(300)]
    assert_same_rows(
        drop_near_duplicates(
            make_docs_df(spark, duplicates + exact_copies + expected).repartition(4)
        ),
        expected,
    )


def test_text_is_not_shuffled_without_duplicate_rows(spark, capsys):
    deduped_df = drop_near_duplicates(
        make_docs_df(spark, [(n, generate_text(n % 5)) for n in range(8)])
    )
    assert_same_rows(deduped_df, [(n,) for n in range(5)])
    deduped_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
