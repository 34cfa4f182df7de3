"""Tests for Wu-Manber search and benchmark contamination detection."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gapfolio.llm import decontamination
from gapfolio.llm.decontamination import drop_contaminated, find_contamination
from gapfolio.llm.wu_manber import PatternSet
from gapfolio.sources.storage import materialize
from tests.llm import brute_force
from tests.llm.corpus import DOCS, ITEMS, make_docs_df, generate_text, assert_same_rows

WORDS = st.lists(st.integers(0, 2), max_size=300)


@given(source=WORDS, words=WORDS, length=st.integers(1, 8))
def test_search_matches_brute_force(source, words, length):
    windows = brute_force.ngrams(source + [0] * length, length)
    starts = np.arange(len(windows))
    patterns = PatternSet(np.array(source + [0] * length), starts, starts, length)
    matches = {
        (start, item_id)
        for start, pattern in zip(*patterns.find(np.array(words, int)))
        for item_id in patterns.owners_of(np.array([pattern]))
    }
    ngrams = enumerate(brute_force.ngrams(words, length))
    assert matches == {
        (start, item_id)
        for start, ngram in ngrams
        for item_id, window in enumerate(windows)
        if ngram == window
    }


def test_shift_table_skips_most_positions():
    patterns = PatternSet(np.arange(500), np.arange(488), np.arange(488), 13)
    assert patterns.shift.max() == 11 and patterns.shift.mean() > 10


def test_flags_five_percent_overlap_and_ngrams_do_not_span_documents(spark):
    item = generate_text(1, 13).split()
    docs = [
        (1, " ".join([generate_text(2, 247), *item])),
        (2, " ".join([generate_text(2, 248), *item])),
    ]
    docs += [
        (3, " ".join(item[:6])),
        (4, " ".join(item[6:])),
        (5, " ".join(item * 2)),
        (6, " ".join(item)),
    ]
    docs_df = make_docs_df(spark, docs).coalesce(1)
    benchmark_df = make_docs_df(spark, [(7, " ".join(item))]).toDF("item_id", "text")
    actual = {
        row.doc_id: (row.hits, row.contaminated)
        for row in find_contamination(docs_df, benchmark_df).collect()
    }
    assert actual == {
        1: ([(247, 260)], True),
        2: ([(248, 261)], False),
        3: ([], False),
        4: ([], False),
        5: ([(0, 26)], True),
        6: ([(0, 13)], True),
    }
    assert_same_rows(drop_contaminated(docs_df, benchmark_df), docs[1:4])


def test_multi_block_benchmark_matches_brute_force_without_materializing_text(
    spark, monkeypatch
):
    materialized_columns = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    contamination_df = find_contamination(
        make_docs_df(spark, DOCS),
        make_docs_df(spark, ITEMS).toDF("item_id", "text"),
        block_words=700,
    )
    digest_expr = "sha2(array_join(item_ids, ','), 256)"
    result_df = contamination_df.selectExpr(
        "doc_id", "n_words", "n_hit", "size(item_ids)", digest_expr, "contaminated"
    )
    assert_same_rows(result_df, brute_force.contamination(DOCS, ITEMS))
    assert len(materialized_columns) >= 4 and all(
        columns == ["_digest", "_earlier"] for columns in materialized_columns
    )
