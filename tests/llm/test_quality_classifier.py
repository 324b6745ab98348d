"""Tests for the quality classifier against known optima and held-out labels."""

from collections import Counter
from math import log
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from nestcensus.llm import corpus, quality_classifier, queries
from nestcensus.llm.quality_classifier import (
    extract_hashed_features,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    documents,
    make_low_quality_text,
    make_edge_case_rows,
    make_prose,
    write_corpus,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.mark.parametrize(("penalty", "optimum"), [(10, [1, -2]), (0.1, [0.25, -0.1])])
def test_coordinate_descent_reaches_hinge_loss_optimum(penalty, optimum):
    rows = [(np.arange(2), np.array(point)) for point in ([1.0, 0], [1.0, 1], [4.0, 0])]
    weights = quality_classifier.dual_coordinate_descent(
        rows, [1, -1, 1], 2, penalty, 1e-9
    )
    assert weights == pytest.approx(optimum, abs=1e-6)


def test_coordinate_descent_converges_on_nearly_collinear_rows():
    rows = [(np.arange(2), np.array(point)) for point in ([1.0, 0.02], [1.0, -0.02])]
    weights = quality_classifier.dual_coordinate_descent(rows, [1, -1], 2, 1e6, 1e-6)
    assert weights == pytest.approx([0, 50], abs=1e-3)


def test_log_count_ratios_and_scores_match_reference_implementation(spark, monkeypatch):
    texts = [
        make_low_quality_text(n // 2, 40) if n % 2 else make_prose(n, 40)
        for n in range(40)
    ]
    signs = {n: (-1) ** (n + (n % 7 == 0)) for n in range(30)}
    labels = [(n, int(sign > 0)) for n, sign in signs.items()] + [
        (1, 0),
        (1, 1),
        (30, 0),
        (30, 1),
    ]
    doc_features = extract_hashed_features(
        [text.encode() for text in texts]
    ).to_pylist()
    vocab = sorted({feature for n in signs for feature in doc_features[n]})
    pos_counts, neg_counts = (
        Counter(
            [*vocab, *(f for n in signs if signs[n] == sign for f in doc_features[n])]
        )
        for sign in (1, -1)
    )
    log_normalizer = log(neg_counts.total() / pos_counts.total())
    ratios = np.array(
        [
            log(pos_counts[feature] / neg_counts[feature]) + log_normalizer
            for feature in vocab
        ]
    )
    scaled = np.array([np.isin(vocab, features) * ratios for features in doc_features])
    feature_matrix = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1)[:, None], np.ones(40)]
    )
    signed_features = feature_matrix[:30] * np.array([*signs.values()])[:, None]
    duals = np.zeros(30)
    gram_matrix = signed_features @ signed_features.T
    for _ in range(20_000):
        duals = np.clip(duals - (gram_matrix @ duals - 1) / 60, 0, 1)

    monkeypatch.setattr(corpus, "BROADCAST_KEYS", 0)
    docs_df = documents(spark, list(enumerate(texts)))
    model = train_quality_model(docs_df, make_labels_df(spark, labels), tolerance=1e-7)
    assert (
        model.ratios[vocab] == pytest.approx(ratios)
        and not np.delete(model.ratios, vocab).any()
    )
    scores = [row.score for row in sorted(score_quality(docs_df, model).collect())]
    assert scores == pytest.approx(
        (1 + np.tanh(feature_matrix @ signed_features.T @ duals)) / 2, abs=1e-5
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows = [
        (n, make_low_quality_text(n // 2) if n % 2 else make_prose(n))
        for n in range(60)
    ]
    results = []
    for flip in (0, 1):
        labels = [
            (n, (n + 1 + flip * (crc32(b"%d" % n) % 3 == 1)) % 2) for n in range(60)
        ]
        corpus_dir = write_corpus(tmp_path / str(flip), rows, labels)
        results.append(sorted(queries.quality_scores(spark, corpus_dir).collect()))
    assert results[0] == results[1]
    assert [row.predicted for row in results[0]] == [1, 0] * 30


def test_features_are_binary_and_independent_of_other_texts_in_batch():
    few_repeats, empty, many_repeats = extract_hashed_features(
        [b"a b " * 3, b"", b"a  b\n" * 50]
    ).to_pylist()
    assert (
        few_repeats
        == many_repeats
        == extract_hashed_features([b"c", b"a b a b a b"])[1].as_py()
    )
    assert empty == []


def test_capped_training_sample_with_edge_case_rows(spark):
    rows = [
        (n, make_low_quality_text(n // 2) if n % 2 else make_prose(n))
        for n in range(400)
    ] + make_edge_case_rows()
    labels = [(n, 1 - n % 2) for n in range(300)]
    labels += [
        (0, 1),
        (2, 0),
        (None, 0),
        (902, None),
        (903, 7),
        (904, 1),
        (905, 1),
        (777, 0),
    ]
    docs_df = documents(spark, rows)
    model = train_quality_model(
        docs_df, make_labels_df(spark, labels), max_examples=150
    )
    scores = score_quality(docs_df, model).collect()
    assert len(scores) == len(rows)
    assert all(0 <= row.score <= 1 for row in scores)
    score_by_id = dict(scores)
    assert (
        score_by_id[901]
        == score_by_id[902]
        == score_by_id[903]
        == pytest.approx((1 + np.tanh(model.bias)) / 2)
    )
    assert [n for n in range(300, 400) if (score_by_id[n] >= 0.5) == n % 2] == []


def test_empty_input(spark):
    model = train_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert score_quality(documents(spark, []), model).collect() == []
    assert score_quality(documents(spark, [(1, "word")]), model).first() == (1, 0.5)


def test_per_class_recall_on_held_out_documents(spark, sample):
    ground_truth = pq.read_table(f"{sample('0.01')}/labels.parquet").to_pandas()
    predictions = queries.quality_scores(spark, sample("0.01")).toPandas()
    assert predictions.held_out.tolist() == [
        crc32(b"%d" % n) % 3 == 1 for n in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].merge(ground_truth)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
