"""Test corpus queries against brute-force references on sample, edge-case, large, blank and empty tables."""

import zlib
from pathlib import Path

import duckdb
import pytest

from gapfolio.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import read_rows, assert_same_rows

DOCUMENT_QUERY_REFERENCES = {
    queries.stored_tokens: brute_force.stored_tokens,
    queries.secret_findings: brute_force.base_secrets,
    queries.quality_verdicts: brute_force.base_quality,
    queries.pii_findings: brute_force.base_pii,
    queries.repeated_passages: brute_force.repeated_passages,
    queries.piece_round_trip: brute_force.piece_round_trip,
    queries.simhash_groups: brute_force.simhash_groups,
    queries.tokenizer_alignment: brute_force.tokenizer_alignment,
    queries.exact_duplicates: brute_force.exact_duplicates,
}


@pytest.mark.parametrize("query", DOCUMENT_QUERY_REFERENCES)
def test_document_query_matches_brute_force(spark, corpus_dir, query):
    assert_same_rows(
        query(spark, corpus_dir),
        DOCUMENT_QUERY_REFERENCES[query](
            read_rows(corpus_dir, "documents", "doc_id", "text")
        ),
    )


def test_benchmark_contamination(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    items = read_rows(corpus_dir, "benchmark", "item_id", "text")
    assert_same_rows(
        queries.benchmark_contamination(spark, corpus_dir),
        brute_force.contamination(docs, items),
    )


def test_archived_pages(spark, corpus_dir):
    pages = read_rows(corpus_dir, "pages", "page_id", "url", "html")
    assert_same_rows(
        queries.archived_pages(spark, corpus_dir),
        brute_force.expected_archive_records(pages),
    )


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.archived_pages, queries.exact_duplicates],
)
def test_query_matches_its_sql_definition(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            Path(queries.__file__).with_name(f"{query.__name__}.sql").read_text()
        )
        result_df = query(spark, corpus_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_every_document_gets_a_toxicity_score(spark, corpus_dir):
    scores_df = queries.toxicity_scores(spark, corpus_dir)
    doc_ids = [doc_id for (doc_id,) in read_rows(corpus_dir, "documents", "doc_id")]
    assert_same_rows(
        scores_df,
        [(n, n is not None and zlib.crc32(str(n).encode()) % 3 == 1) for n in doc_ids],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scores_df.collect()
    )
