"""Tests for the toxicity model: held-out accuracy, pairwise interactions and data leakage."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash

from gapfolio.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from gapfolio.llm.queries import read_corpus_table, toxicity_scores
from gapfolio.llm.toxicity import (
    WINDOW_WORDS,
    fit_toxicity,
    build_hashed_features,
    score_toxicity,
)
from tests.conftest import sample_dir
from tests.llm.corpus import (
    DOCS,
    make_docs_df,
    generate_text,
    read_rows,
    assert_same_rows,
    write_data_folder,
)


def test_held_out_accuracy(spark):
    data_dir = sample_dir("sf0.1")
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    labelled_rows = [
        row
        for row in toxicity_scores(spark, data_dir).filter("held_out").collect()
        if row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted for row in labelled_rows if labels[row.doc_id]]) >= 0.9
    )
    assert (
        np.mean([row.predicted for row in labelled_rows if not labels[row.doc_id]])
        <= 0.01
    )


@pytest.fixture(scope="module")
def sample_model(spark):
    """Return a model trained on the sample's even doc IDs, plus the clean and toxic texts with odd IDs."""
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out_rows = (
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    clean, toxic = (
        [row.text for row in held_out_rows if row.toxic == label] for label in (0, 1)
    )
    return fit_toxicity(docs_df, labels_df.filter("doc_id % 2 = 0")), clean, toxic


def test_detects_toxic_text_padded_with_clean_text(spark, sample_model):
    (model, clean, toxic), rng = sample_model, random.Random(0)
    padded = [
        " ".join([*rng.sample(clean, 5), text, *rng.sample(clean, 5)]) for text in toxic
    ]
    assert score_toxicity(make_docs_df(spark, enumerate(padded)), model).filter(
        "score >= 0.7"
    ).count() >= 0.9 * len(toxic)


def compute_reference_score(text, model):
    """Compute the toxicity score naively, hashing each word and summing every pairwise interaction."""
    params = (
        np.reshape(model.parameters, (len(model.features), -1))
        * np.array(model.scales)[:, None]
    )
    params_by_feature = dict(zip(model.features, params))
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    last_start = max(len(words) - WINDOW_WORDS, 0)
    log_odds = []
    for window in (
        words[start : start + WINDOW_WORDS]
        for start in [*range(0, last_start, WINDOW_WORDS // 2), last_start]
    ):
        terms = [
            (word[: prefix_len or None], prefix_len)
            for word in window
            for prefix_len in (0, 4, 6)
            if len(word) >= prefix_len
        ]
        counts = Counter(
            xxhash.xxh3_64_intdigest(term.encode(), seed) % 2**24
            for term, seed in terms
        )
        term_freqs = {
            feature: count / (len(window) + 50)
            for feature, count in counts.items()
            if feature in params_by_feature
        }
        weighted = np.array(
            [
                0 * params[0],
                *[
                    params_by_feature[feature] * math.sqrt(freq)
                    for feature, freq in term_freqs.items()
                ],
            ]
        )
        log_odds.append(
            model.bias
            + weighted[:, 0].sum()
            + np.triu(weighted[:, 1:] @ weighted[:, 1:].T, 1).sum()
        )
    return 1 / (1 + math.exp(-max(log_odds)))


def test_scores_match_reference_implementation(spark, sample_model):
    model, clean, toxic = sample_model
    texts = [
        *clean[:15],
        *toxic[:15],
        *[text for _, text in DOCS if len(text or "") < 10_000],
    ]
    model_row = model.first()
    for row in score_toxicity(make_docs_df(spark, enumerate(texts)), model).collect():
        assert row.score == pytest.approx(
            compute_reference_score(row.text, model_row), abs=1e-4
        )


def test_pairwise_terms_learn_interactions_that_linear_model_cannot():
    # XOR pattern of invented words: each is harmless next to one group's name and toxic next to the other's.
    cases = {
        "grub zorks": 1,
        "snag quils": 1,
        "grub quils": 0,
        "snag zorks": 0,
        "": 0,
        "fine day": 0,
    }
    phrases = random.Random(1).choices(list(cases), k=3000)
    rows, _ = build_hashed_features(
        pa.array(
            [
                f"{generate_text(n, 15)} {phrase}".encode()
                for n, phrase in enumerate(phrases)
            ]
        )
    )
    labels = np.array([cases[phrase] for phrase in phrases])

    def evaluate_accuracy(config):
        model = FactorizationMachine.fit(
            rows.take(np.arange(2000)), labels[:2000], config
        )
        return np.mean(
            (model.probabilities(rows.take(np.arange(2000, 3000))) >= 0.7)
            == labels[2000:]
        )

    assert evaluate_accuracy(TrainingConfig()) >= 0.97
    assert evaluate_accuracy(TrainingConfig(factors=0)) <= 0.85


def test_linear_time_score_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        np.array([2, 5, 7, 9]), np.ones(4), rng.normal(size=(4, 4)), -0.5
    )
    values, (weights, *_) = np.array([0.5, 0.0, 0.3, 0.9]), model.parameters.T
    factors = model.parameters[:, 1:]
    log_odds = (
        -0.5
        + weights @ values
        + np.triu(factors @ factors.T * np.outer(values, values), 1).sum()
    )
    rows = SparseRows(
        np.array([0, 0, 4, 4]), np.array([2, 7, 8, 9]), np.array([0.5, 0.3, 1.0, 0.9])
    )
    assert model.probabilities(rows) == pytest.approx(
        1 / (1 + np.exp([0.5, -log_odds, 0.5]))
    )


def test_held_out_labels_and_doc_ids_do_not_leak_into_scores(spark, tmp_path_factory):
    docs = [(n, generate_text(n % 60) + " grub" * (n % 2)) for n in range(120)]

    def collect_scores(labels):
        return toxicity_scores(
            spark,
            write_data_folder(
                tmp_path_factory.mktemp("labelled"), docs, [], [], labels
            ),
        ).collect()

    baseline = sorted(collect_scores([(n, n % 2) for n in range(120)]))
    assert (
        sorted(
            collect_scores(
                [(row.doc_id, (row.doc_id + row.held_out) % 2) for row in baseline]
            )
        )
        == baseline
    )
    assert [row.score for row in baseline[:60]] == [row.score for row in baseline[60:]]


@pytest.mark.parametrize(
    ("bounds", "share"),
    [({}, 1 / 12), ({"examples_per_class": 2}, 1 / 4), ({"max_terms": 0}, 1 / 2)],
)
def test_training_sample_is_capped_and_single_class_predicts_smoothed_prior(
    spark, bounds, share
):
    docs_df = make_docs_df(spark, [(n, generate_text(n)) for n in range(10)])
    model = fit_toxicity(docs_df, docs_df.selectExpr("doc_id", "0 AS toxic"), **bounds)
    assert_same_rows(
        score_toxicity(docs_df, model).selectExpr("round(score, 9)"),
        [(round(share, 9),)] * 10,
    )
