"""Fixtures for data directories with edge-case, oversized, blank and empty corpus tables."""

import pytest

from tests.llm.corpus import DOCS, PAGES, generate_text, write_data_folder


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty-corpus"), [], [], [], [])


@pytest.fixture(scope="session")
def blank_corpus(tmp_path_factory):
    blank_rows = [(None, None), (1, "")]
    return write_data_folder(
        tmp_path_factory.mktemp("blank-corpus"),
        blank_rows,
        blank_rows,
        [(None, None, None)],
        [(1, 1)],
    )


@pytest.fixture(scope="session")
def sliced_corpus(tmp_path_factory):
    """Return a corpus with rows before and after a text that exceeds every batch slice size."""
    large_text = generate_text(60, 600_000)
    short_docs = [doc for doc in DOCS if len(doc[1] or "") < 10_000]
    docs = [*short_docs[::2], (29, large_text), *short_docs[1::2]]
    pages = [(0, None, large_text), *PAGES[:-1]]
    return write_data_folder(
        tmp_path_factory.mktemp("sliced-corpus"), docs, pages=pages
    )


@pytest.fixture(
    params=["small_dir", "odd_corpus", "sliced_corpus", "blank_corpus", "empty_corpus"]
)
def corpus_dir(request):
    return request.getfixturevalue(request.param)
