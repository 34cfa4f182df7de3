"""Tests for variable-length grams and their use in grouping spelling variants. All words are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapfolio.llm.queries import read_corpus_table
from gapfolio.llm.spelling_variants import (
    END_OF_WORD,
    count_words,
    group_spelling_variants,
    extract_word_occurrences,
)
from gapfolio.llm.variable_grams import (
    GramConfig,
    StringBatch,
    count_max_affected_grams,
    decompose_into_grams,
    find_near_pairs,
)
from tests.llm import brute_force
from tests.llm.corpus import read_rows, assert_same_rows


def make_single_cell_strings(words: list[str]) -> StringBatch:
    width = len(words[0])
    chars = np.array(
        [[*map(ord, word), END_OF_WORD, END_OF_WORD][: width + 1] for word in words],
        np.int32,
    )
    return StringBatch(
        chars,
        np.array([len(word) < width for word in words]),
        np.zeros(len(words), np.int64),
    )


def vocabulary(spark, rows):
    return spark.createDataFrame(list(rows), "word STRING, n BIGINT")


def test_only_frequent_grams_are_extended():
    words = [
        f"{prefix}tion{suffix}"
        for prefix, suffix in zip(
            ("abcd", "efgh", "jklm", "pqrs"), ("12", "34", "56", "78")
        )
    ]
    _, lengths = decompose_into_grams(
        make_single_cell_strings(words), GramConfig(shortest=2, longest=8, frequent=3)
    )
    assert [
        words[0][pos : pos + size] for pos, size in enumerate(lengths[0]) if size
    ] == ("ab bc cd dt tion1 ion1 on1 n1 12".split())
    assert count_max_affected_grams(lengths).tolist() == [5] * 4


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 14), st.integers(1, 3), st.integers(0, 6), st.randoms())
def test_list_merging_finds_all_pairs_within_one_edit(
    width, min_gram_length, frequency_threshold, rng
):
    words = ["".join(rng.choices("ab", k=width))]
    for _ in range(40):
        word, pos = rng.choice(
            [word for word in words if len(word) == width]
        ), rng.randrange(width)
        words.append(word[:pos] + rng.choice(["a", "b", "😀", ""]) + word[pos + 1 :])
    words = sorted(set(words), key=lambda word: (-len(word), word))
    actual = [
        pair
        for batch in find_near_pairs(
            make_single_cell_strings(words),
            GramConfig(min_gram_length, 8, frequency_threshold),
        )
        for pair in zip(*batch)
    ]
    full_width_words = [(i, word) for i, word in enumerate(words) if len(word) == width]
    expected = [
        (i, j)
        for i, word in full_width_words
        for j in range(i + 1, len(words))
        if brute_force.one_edit_apart(word, words[j])
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("cell_chars", [1, 200, 1 << 14])
def test_groups_match_brute_force_at_any_cell_size(spark, cell_chars):
    rng = random.Random(1)
    words = ("".join(rng.choices("aab𐍈", k=rng.randint(0, 9))) for _ in range(1200))
    counts = {word: 10 ** rng.randint(0, 6) for word in words}
    groups_df = group_spelling_variants(
        vocabulary(spark, counts.items()), cell_chars=cell_chars
    )
    assert_same_rows(groups_df, brute_force.spelling_variants(counts))


def test_handles_chains_ties_duplicates_and_very_long_words(spark):
    chain = {"b" * step + "a" * (12 - step): 10**step for step in range(13)}
    edge_cases = {"tiedx": 50, "tiedé": 50, "tied": 5, "tieds": 6}
    edge_cases |= {"xy" * 40_000: 1, "xy" * 20_000 + "y" + "xy" * 20_000: 10}
    rows = [
        *chain.items(),
        *edge_cases.items(),
        ("tied", 0),
        ("tied", None),
        (None, 9),
        ("twice", 1),
        ("twice", 2),
    ]
    expected = list(brute_force.spelling_variants({**chain, **edge_cases, "twice": 3}))
    assert ("a" * 12, "b" + "a" * 11, "b" * 12, 1, 1, 10) in expected
    assert ("tied", "tiedx", "tiedx", 5, 3, 50) in expected
    assert_same_rows(group_spelling_variants(vocabulary(spark, rows)), expected)


def test_words_with_common_prefix_and_suffix_are_distributed_across_cells(spark):
    words_df = spark.range(100_000).selectExpr(
        "concat('counterintuitive', lpad(id, 5, '0'), 'ly') AS word", "2 AS n"
    )
    assert group_spelling_variants(words_df).groupBy("n_near").count().collect() == [
        (5 * 9, 100_000)
    ]


def test_word_counts_match_brute_force(spark, corpus_dir):
    texts = (
        brute_force.lower_ascii(text)
        for (text,) in read_rows(corpus_dir, "documents", "text")
    )
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", text))
    words_df = count_words(
        extract_word_occurrences(read_corpus_table(spark, corpus_dir))
    )
    assert_same_rows(
        words_df, [(word, n) for word, n in counts.items() if len(word) >= 7 and n >= 2]
    )


def test_empty_vocabulary_has_no_groups(spark):
    groups_df = group_spelling_variants(vocabulary(spark, []))
    assert (
        groups_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and groups_df.isEmpty()
    )
