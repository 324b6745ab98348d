"""Test the quality rules against brute-force labelling, reference metrics and labelled documents."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from nestcensus.llm import queries
from nestcensus.llm.crf import (
    UNKNOWN_LABEL,
    ChainCrf,
    compute_expected_counts,
    fit_crf,
    compute_log_likelihood,
)
from nestcensus.llm.line_measures import LineMetrics, build_char_class_table
from nestcensus.llm.quality_rules import (
    drop_low_quality,
    evaluate_document_quality,
    train_line_model,
)
from nestcensus.llm.slabs import TokenizedTexts
from nestcensus.llm.stock_lines import find_boilerplate_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_low_quality_text,
    make_edge_case_rows,
    make_prose,
    words,
)

MENU = "\n".join(f"Home{n} | Shop{n} | Help{n}" for n in range(30))
BANNERS = [
    "We use cookies to improve your experience on our website.",
    "By continuing to browse you agree to our privacy policy.",
    "Copyright 2020 by the Example Company, with all rights reserved.",
    "Subscribe to our newsletter and never miss another story.",
    "Please enable JavaScript in your browser to view the comments.",
    "Follow us on social media for the latest news and offers.",
    "No part of this page may be reproduced without written permission.",
]
ROWS = [
    *((n, make_prose(n)) for n in range(20)),
    *((n, make_low_quality_text(n)) for n in range(20, 28)),
    (30, f"{MENU}\n{make_prose(30, 300)}"),
    (31, f"{MENU}\n{make_prose(31, 30)}"),
    (32, make_prose(32, 49)),
    (33, make_prose(33, 50)),
    (34, "a b\n\n \n \na b\na b \na b\r\n<é> & é"),
    (35, "la la la la"),
    *make_edge_case_rows(),
]


def expected_metrics(text):
    tokens, text = words(text), text or ""
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    lines = [line for line in text.split("\n") if words(line)]
    repeated_words = len(
        {i + j for i, t in enumerate(trigrams) if counts[t] > 1 for j in range(3)}
    )
    symbols, duplicate_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    failed = len(tokens) < 50 or 2 * repeated_words > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        duplicate_lines,
        repeated_words,
        failed,
    )


def enumerate_label_sequences(features):
    """Return every label sequence for a chain, with its feature sums and transition counts."""
    labels = np.array(list(product((0, 1), repeat=len(features))))
    transition_counts = [
        np.bincount(2 * row[:-1] + row[1:], minlength=4) for row in labels
    ]
    return labels, np.hstack([labels @ features, transition_counts])


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_expected_counts_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([6, 1, 4])
    model = ChainCrf(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    features = rng.normal(size=(3, 6, 3))
    mask = np.arange(6) < lengths[:, None]
    best_labels, expected = [], 0
    for chain, length in zip(features, lengths):
        labels, counts = enumerate_label_sequences(chain[:length])
        potentials = np.exp(counts @ np.append(*model))
        best_labels += labels[potentials.argmax()].tolist()
        expected += potentials @ counts / potentials.sum()
    assert (
        model.decode(features[mask], np.repeat(range(3), lengths)).tolist()
        == best_labels
    )
    assert compute_expected_counts(model, features, mask, True) == pytest.approx(
        expected
    )


def test_fit_crf_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.integers(0, 2, (100, 2)), 6, axis=1)
    features = (2 * labels - 1 + rng.normal(0, 1.2, labels.shape))[..., None]
    held_out = rng.random(labels.shape) < 0.5
    initial_model = ChainCrf(np.zeros(1), np.zeros((2, 2)))
    model = fit_crf(
        features, np.where(held_out, UNKNOWN_LABEL, labels), labels >= 0, initial_model
    )
    decoded = model.decode(features.reshape(-1, 1), np.repeat(range(100), 12)).reshape(
        100, 12
    )
    assert (decoded == labels)[held_out].mean() > (
        (features[..., 0] > 0) == labels
    ).mean() + 0.08


@pytest.fixture(scope="module")
def model(spark):
    return train_line_model(documents(spark, ROWS))


def test_computes_quality_metrics_and_kept_flag(spark, model):
    rows = evaluate_document_quality(documents(spark, ROWS), model).collect()
    assert Counter(row[:7] for row in rows) == Counter(
        (r[0], *expected_metrics(r[1])) for r in ROWS
    )
    assert {row.doc_id for row in rows if row.kept} == {
        *range(20),
        30,
        33,
        904,
        905,
        None,
    }


def test_detects_recurring_banners_as_boilerplate_in_unseen_documents(spark):
    def make_page(seed, word_count, banner_count, year=2020):
        banners = random.Random(seed).sample(BANNERS, banner_count)
        return "\n".join([make_prose(seed, word_count), *banners]).replace(
            "2020", str(year)
        )

    # Many near-duplicates of an article, each with one word changed, must not count as boilerplate.
    article = make_prose(7, 300).split(" ")
    near_duplicates = [
        " ".join([*article[:n], "changed", *article[n + 1 :]]) for n in range(100)
    ]
    corpus = [*(make_page(n, 120, n % 3) for n in range(200)), *near_duplicates]
    model = train_line_model(documents(spark, list(enumerate(corpus))))

    good = [
        make_prose(7, 300),
        *(make_page(n, 150, n % 8, n) for n in range(1000, 1100)),
    ]
    bad = [make_page(n, n % 30, 7, n) for n in range(2100, 2200)]
    rows = sorted(
        evaluate_document_quality(
            documents(spark, list(enumerate(good + bad))), model
        ).collect()
    )
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * len(good) + [False] * len(bad)


def test_drop_low_quality_preserves_all_columns(spark, model):
    filtered_rows = drop_low_quality(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert Counter(row[:4] for row in filtered_rows) == Counter(
        make_edge_case_rows()[3:9]
    )
    assert all(list(row[5:]) == CONFLICTING_COLUMNS for row in filtered_rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no lines"])
def test_handles_empty_training_data(spark, rows):
    docs_df = documents(spark, rows)
    results = evaluate_document_quality(docs_df, train_line_model(docs_df)).collect()
    assert results == [(1, 0, 0, 0, 0, 0, True, False, 0)] * len(rows)


def test_keeps_high_quality_and_drops_low_quality_documents(spark, sample):
    labels_pdf = pq.read_table(f"{sample('0.1')}/labels.parquet").to_pandas()
    results_pdf = (
        queries.quality_verdicts(spark, sample("0.1")).toPandas().merge(labels_pdf)
    )
    retention_rate = (
        results_pdf[~results_pdf.base_failed].groupby("quality").kept.mean()
    )
    assert retention_rate[0] < 0.05
    assert retention_rate[1] > 0.995


def test_gradient_and_hessian_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3, 6, 3))
    labels = rng.integers(UNKNOWN_LABEL, 2, (3, 6))
    theta = rng.normal(size=7)
    mask = np.arange(6) < np.array([[6], [1], [4]])

    def evaluate(params):
        return compute_log_likelihood(
            ChainCrf(params[:3], params[3:].reshape(2, 2)), features, labels, mask
        )

    derivatives = (
        np.array([evaluate(theta + h) - evaluate(theta - h) for h in np.eye(7) * 1e-5])
        / 2e-5
    )
    assert evaluate(theta)[1:] == pytest.approx(
        np.append(derivatives[:, 0], derivatives[:, 1:8]), abs=1e-6
    )


def test_training_uses_every_document_in_large_corpus(spark):
    # Each synthetic footer appears in just enough unrelated documents to count as boilerplate.
    footers = [f"Printed by press{n} in town{n}" for n in range(1000)]
    rows = [(n, f"{n} {make_prose(n, 12)}\n{footers[n // 5]}") for n in range(5000)]
    model = train_line_model(documents(spark, rows))
    assert model.wording.covers(
        TokenizedTexts([footer.encode() for footer in footers])
    ).all()

    renumbered_df = documents(
        spark, [(n + 5000, text) for n, text in rows]
    ).repartition(3)
    assert np.append(*train_line_model(renumbered_df).crf) == pytest.approx(
        np.append(*model.crf)
    )
    boilerplate, wording = find_boilerplate_lines(renumbered_df)
    lines = LineMetrics(
        [f"{footers[0]}\nother\n{footers[1]}".encode()],
        build_char_class_table(),
        wording,
    )
    assert lines.are_among(boilerplate).tolist() == [True, False, True]
