"""Tests for suffix arrays, maximal repeats and repetition thresholds."""

import os

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gapfolio.llm.quality import drop_low_quality, measure_quality
from gapfolio.llm.repeats import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df, assert_same_rows

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=80)


@given(SYMBOL_LISTS)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    terminated = [*symbols, -1]
    suffix_array = sorted(range(len(terminated)), key=lambda start: terminated[start:])
    lcp = [
        len(os.path.commonprefix([terminated[i:], terminated[j:]]))
        for i, j in zip(suffix_array, suffix_array[1:])
    ]
    assert build_suffix_array(np.array(terminated)).tolist() == suffix_array
    assert build_lcp_array(np.array(terminated), np.array(suffix_array)).tolist() == [
        0,
        *lcp,
    ]


@given(SYMBOL_LISTS, st.integers(1, 6))
def test_maximal_repeats_cover_same_positions_as_repeated_windows(symbols, min_length):
    starts, lengths = find_maximal_repeats(np.array(symbols, int))
    covered = {
        i
        for start, length in zip(starts, lengths)
        if length >= min_length
        for i in range(start, start + length)
    }
    assert covered == brute_force.repeated_positions(symbols, min_length)
    assert (np.diff(starts + lengths) > 0).all()


def test_quality_thresholds_are_inclusive(spark):
    def make_text(n_repeated, n_unique):
        words = [f"{i:05}" for i in range(n_repeated + n_unique)]
        return " ".join(words + words[:n_repeated])

    # (repeated word count, unique word count) -> (base_failed, kept)
    cases = {
        (0, 49): (True, False),
        (0, 50): (False, True),
        (19, 38): (False, True),
        (19, 37): (True, False),
        (30, 140): (False, True),
        (30, 139): (False, False),
        (500, 9000): (False, True),
        (501, 9000): (False, False),
    }
    docs_df = make_docs_df(
        spark, [(doc_id, make_text(*case)) for doc_id, case in enumerate(cases)]
    ).coalesce(1)
    expected = [
        (doc_id, case[0], *flags) for doc_id, (case, flags) in enumerate(cases.items())
    ]
    assert_same_rows(
        measure_quality(docs_df).select(
            "doc_id", "longest_repeat", "base_failed", "kept"
        ),
        expected,
    )
    assert_same_rows(
        drop_low_quality(docs_df), [row[:1] for row in expected if row[-1]]
    )


def test_handles_one_word_repeated_a_million_times(spark):
    metrics_df = measure_quality(make_docs_df(spark, [(1, "word " * 1_000_000)]))
    assert_same_rows(
        metrics_df.select("n_repeat_words", "longest_repeat", "kept"),
        [(1_000_000, 999_999, False)],
    )
