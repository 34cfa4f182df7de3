"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from gapfolio.llm.queries import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS,
    ITEMS,
    generate_text,
    assert_same_rows,
    write_data_folder,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    docs = [
        (1, "too short"),
        (2, generate_text(2, 10) * 20),
        (3, generate_text(3, 3000)),
        (4, generate_text(3, 3000) + " almost"),
        (5, f"{generate_text(5)} {ITEMS[0][1]}"),
        (6, f"{generate_text(6)} made.up@mail.example"),
        (7, generate_text(7)),
        (7, generate_text(7)),
        (8, None),
    ]
    expected_docs = [
        (3, generate_text(3, 3000)),
        (6, f"{generate_text(6)} [EMAIL]"),
        (7, generate_text(7)),
    ]
    result_df = corpus_pipeline.run(spark, write_data_folder(tmp_path, docs, pages=[]))
    assert_same_rows(result_df, brute_force.piece_round_trip(expected_docs))
    assert result_df.filter(
        "doc_id = 7"
    ).first().ids == brute_force.piece_model().encode(generate_text(7))


@pytest.mark.parametrize("folder", ["empty_corpus", "blank_corpus"])
def test_empty_or_blank_input_returns_no_rows(spark, request, folder):
    result_df = corpus_pipeline.run(spark, request.getfixturevalue(folder))
    assert result_df.isEmpty() and "ids" in result_df.columns


@pytest.fixture
def after(spark, odd_corpus):
    """Return a function that runs a stage on the edge-case documents and asserts that all columns are preserved."""

    def run_stage(stage):
        docs_df = read_corpus_table(spark, odd_corpus)
        result_df = stage(spark, docs_df, odd_corpus)
        assert result_df.dtypes == docs_df.dtypes
        assert {value for row in result_df.collect() for value in row[5:]} == {"extra"}
        return result_df

    return run_stage


def test_quality_stage_handles_edge_cases(after):
    reference = zip(DOCS, brute_force.base_quality(DOCS))
    assert_same_rows(
        after(corpus_pipeline.keep_quality),
        [doc for doc, metrics in reference if not metrics[-1]],
    )


def test_near_dedup_stage_handles_edge_cases(after):
    input_fingerprints = {row[1] for row in brute_force.simhash_groups(DOCS)}
    output_fingerprints = [
        brute_force.simhash(row.text)
        for row in after(corpus_pipeline.keep_one_per_group).collect()
    ]
    for fingerprint in input_fingerprints:
        assert (
            sum(
                (int(fingerprint, 16) ^ other).bit_count() <= 2
                for other in output_fingerprints
            )
            == 1
        )


def test_decontamination_stage_handles_edge_cases(after):
    reference = zip(DOCS, brute_force.contamination(DOCS, ITEMS))
    assert_same_rows(
        after(corpus_pipeline.decontaminate),
        [doc for doc, metrics in reference if not metrics[-1]],
    )


def test_pii_masking_stage_handles_edge_cases(after):
    rows = after(corpus_pipeline.mask_personal_data).collect()
    assert len(rows) == len(DOCS) and all(
        row.n_chars == (len(row.text or "") or None) for row in rows
    )
    assert not any(
        any(pii[1:5]) for pii in brute_force.base_pii(row[:2] for row in rows)
    )
    docs_without_pii = {
        doc for doc, pii in zip(DOCS, brute_force.base_pii(DOCS)) if not any(pii[1:5])
    }
    assert docs_without_pii <= {row[:2] for row in rows}


def test_tokenization_stage_handles_edge_cases(spark, odd_corpus):
    encoded_df = corpus_pipeline.tokenize(
        spark, read_corpus_table(spark, odd_corpus), odd_corpus
    )
    assert_same_rows(encoded_df, brute_force.piece_round_trip(DOCS))
