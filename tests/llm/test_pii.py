"""Tests for PII validation, context scoring and redaction. All addresses and numbers are fake or published examples."""

import random

import pytest

from gapfolio.llm.pii import find_pii, redact_pii
from gapfolio.llm.queries import pii_findings
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df, assert_same_rows, write_data_folder

MASKING_CASES = {
    "é😀 write to a.b@mail.example, or not": "é😀 write to [EMAIL], or not",
    "4111 1111 1111 1111 but 4111 1111 1111 1112": "[CARD] but 4111 1111 1111 1112",
    "card 4111 1111 1111 1111 12/27": "card [CARD] 12/27",
    "é card 4111111111111111 123": "é card [CARD] 123",
    "4111111111111111 5555555555554444": "[CARD] [CARD]",
    "4111 1111 1111 1111 5555-5555-5555-4444 3782 822463 10005": "[CARD] [CARD] [CARD]",
    "row 4000 4111 1111 1111 1111": "row 4000 [CARD]",
    "4111 1111 1111 1112 12/27 and 941111111111111111 12 and 2019 2020 2021 2022 2023 2024": None,
    "call +1 202 555 0142 (2024-05-01)": "call [PHONE] (2024-05-01)",
    "+1234567890123456": None,
    "IBAN MT84 MALT 0110 0001 2345 MTLC AST0 01S": "IBAN [IBAN]",
    "to de89 3704 0044 0532 0130 00 or BE68 5390 0754 7034 2024": "to [IBAN] or [IBAN] 2024",
    "DE12 NO93 8601 1117 947 1000": "DE12 [IBAN] 1000",
    "Amex 378282246310005": "Amex [CARD]",
    "just 378282246310005": None,
    "paid by card, order no 378282246310005": None,
    "GB82 WEST 1234 5698 7654 32 EUR and DE89370400440532013000.": "[IBAN] EUR and [IBAN].",
    "GB83 WEST 1234 5698 7654 32": None,
    "SSN: 078-05-1120, SSN: 000-05-1120": "SSN: [SSN], SSN: 000-05-1120",
    "shelf 078-05-1120": None,
    "call (202) 555-0142 or 202.555.0143": "call [LOCAL_PHONE] or [LOCAL_PHONE]",
    "sums 202 555 0142": None,
    "call +1 (202) 555-0142": "call [PHONE]",
    "host 2001:db8::8a2e:7334 at 12:30:45 in std::cout": "host [IPV6] at 12:30:45 in std::cout",
    "version 192.0.2.1, 192.0.2.256": "version [IP], 192.0.2.256",
    "+12025550142@192.0.2.1.example!": "[EMAIL]!",
    "": None,
    None: None,
}


@pytest.fixture(scope="module")
def masked(spark):
    rows = redact_pii(make_docs_df(spark, enumerate(MASKING_CASES))).collect()
    return {list(MASKING_CASES)[row.doc_id]: row.text for row in rows}


@pytest.mark.parametrize("text", MASKING_CASES)
def test_masking(masked, text):
    assert masked[text] == (MASKING_CASES[text] or text)


def test_context_words_adjust_score(spark):
    texts = [
        "192.0.2.1",
        "server 192.0.2.1",
        "192.0.2.1 is the host",
        "build 192.0.2.1",
        f"server{' ' * 60}192.0.2.1",
    ]
    scores_df = find_pii(make_docs_df(spark, enumerate(texts))).selectExpr(
        "doc_id", "pii[0].score"
    )
    assert_same_rows(scores_df, enumerate([0.6, 0.9, 0.9, 0.3, 0.6]))


def test_spans_recovered_from_invalid_matches_are_ordered_and_not_base(spark):
    text = "é 4111111111111111 123, 5555555555554444, +1 202 555 0142 (2024-05-01)"
    (row,) = find_pii(make_docs_df(spark, [(1, text)])).collect()
    spans = [(span.kind, span.start, span.end, span.base) for span in row.pii]
    assert spans == [
        ("card", 2, 18, False),
        ("card", 24, 40, True),
        ("phone", 42, 57, False),
    ]


def test_base_spans_match_brute_force_on_random_text(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"01259..@@+-- ()_aé😀",
        "4111111111111111",
        "1.2.",
        "a.b",
        "+1234",
        "256",
    ]
    docs = [(n, "".join(rng.choices(fragments, k=40))) for n in range(2000)]
    assert_same_rows(
        pii_findings(spark, write_data_folder(tmp_path, docs, [], [])),
        brute_force.base_pii(docs),
    )


def test_long_runs_and_many_spans_avoid_quadratic_time_and_stack_overflow(spark):
    texts = [
        "a" * 10**6 + " @",
        "1" * 10**6 + ".",
        "1-" * 500_000,
        "x@" + "a." * 300_000,
        "é a@b.example" * 50_000,
    ]
    docs_df = make_docs_df(spark, enumerate(texts))
    assert_same_rows(
        find_pii(docs_df).selectExpr("doc_id", "size(pii)"),
        enumerate([0, 0, 0, 1, 50_000]),
    )
    assert redact_pii(docs_df.filter("doc_id = 4")).first().text == "é [EMAIL]" * 50_000


def test_plans_have_no_python_udfs_or_shuffles(spark, small_dir, capsys):
    pii_findings(spark, small_dir).explain()
    redact_pii(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    plans = capsys.readouterr().out
    assert "Python" not in plans and "Arrow" not in plans and "Exchange" not in plans
