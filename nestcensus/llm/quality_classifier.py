"""NBSVM quality classifier: a linear SVM over naive Bayes features (Wang and Manning, 2012)."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.llm.corpus import DOC_ID, TEXT, prefiltered_join, store
from nestcensus.llm.slabs import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    hash_ngrams,
    map_chunks,
    find_run_bounds,
    to_utf8_bytes,
)
from nestcensus.sources.workspace import release_materialized

_FEATURE_BITS = 19
NUM_FEATURES = 1 << _FEATURE_BITS


class QualityModel(NamedTuple):
    """The log-count ratio of each hashed n-gram, the weight of its scaled indicator, and a bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    penalty: float = 1.0,
    max_examples: int = 20_000,
    max_indicators: int = 10_000_000,
    tolerance: float = 0.1,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Log-count ratios are computed over all labelled documents. The weights are fitted in a single
    task on a hash-based sample, sized to about ``max_examples`` documents or ``max_indicators``
    n-grams, whichever is smaller. Training runs until every projected gradient is below
    ``tolerance``, with no iteration limit.

    Multiple labels for an id are resolved by majority vote, and ties are dropped. Null ids and
    other label values are ignored. With no training examples, the model scores everything 0.5.
    """
    if tolerance < 1e-9:
        raise ValueError(
            "tolerance must be at least 1e-9, or rounding could keep the fit going"
        )
    votes = (
        labels.filter("quality IN (0, 1)")
        .groupBy(*exprs(DOC_ID))
        .agg(*exprs("int(sign(sum(2 * quality - 1))) AS sign"))
    )
    labelled = prefiltered_join(
        docs.selectExpr(DOC_ID, TEXT), store(votes.filter("sign != 0")), "doc_id"
    )
    examples = store(
        map_chunks(
            labelled.selectExpr("xxhash64(doc_id, text) AS draw", "sign", "text"),
            lambda chunk: [
                chunk["draw"],
                chunk["sign"],
                extract_hashed_features(to_utf8_bytes(chunk["text"])),
            ],
            "draw long, sign int, features array<int>",
        )
    )
    num_examples, num_indicators = examples.selectExpr(
        "count(*)", "sum(size(features))"
    ).first()
    ratios, coefficients = np.zeros(NUM_FEATURES), np.zeros(NUM_FEATURES + 1)
    if num_examples:
        ratios = _compute_log_count_ratios(examples)
        sample_rate = min(
            max_examples / num_examples, max_indicators / max(num_indicators, 1)
        )
        sample = examples.filter(f"(draw & {2**40 - 1}) < {sample_rate * 2**40}D")
        fitted = sample.groupBy().applyInArrow(
            lambda table: _fit_svm(table, ratios, penalty, tolerance), "weight double"
        )
        weights = fitted.toArrow()["weight"].to_numpy()
        coefficients[: len(weights)] = weights
    release_materialized(examples)
    return QualityModel(ratios, coefficients[:-1], coefficients[-1])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, where 0.5 is the decision boundary.

    The score ranks documents but is not a calibrated probability. A null or blank text is scored
    using only the bias.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_chunk(chunk: pa.RecordBatch) -> list:
        ratios, weights, bias = broadcast_model.value
        features = extract_hashed_features(to_utf8_bytes(chunk["text"]))
        row = features.value_parent_indices().to_numpy()
        feature = features.values.to_numpy()
        scaled = ratios[feature]
        norm = np.sqrt(np.bincount(row, scaled**2, len(chunk)))
        margin = np.bincount(row, scaled * weights[feature], len(chunk)) / np.where(
            norm, norm, 1
        )
        return [chunk["doc_id"], (1 + np.tanh(margin + bias)) / 2]

    return map_chunks(
        docs.selectExpr(DOC_ID, TEXT), score_chunk, "doc_id long, score double"
    )


def extract_hashed_features(texts: list[bytes]) -> pa.ListArray:
    """Return the distinct hashes of each text's word 1- and 2-grams and word-shape 1- to 3-grams.

    A word's shape encodes the character class of its first byte and last two bytes, and whether it
    repeats the previous word. Shapes let learned layout patterns generalize to unseen words.
    """
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    char_classes = np.arange(256, dtype=np.uint64)
    for low, high in ("az", "AZ", "09"):
        char_classes[ord(low) : ord(high) + 1] = ord(low)
    char_classes[128:] = ord("a")
    shapes = np.ones(len(words), np.uint64)
    shapes[find_run_bounds(hashes, words.owner)[:-1]] = 0
    for position in (
        words.starts,
        np.maximum(words.stops - 2, words.starts),
        words.stops - 1,
    ):
        shapes = shapes << np.uint64(8) | char_classes[words.data[position]]

    keys = []
    for tokens, n in ((hashes, 1), (hashes, 2), (shapes, 1), (shapes, 2), (shapes, 3)):
        starts = words.windows(n)
        feature = hash_ngrams(tokens, n)[starts] * GOLDEN_RATIO_64 >> np.uint64(
            64 - _FEATURE_BITS
        )
        keys.append(words.owner[starts] << _FEATURE_BITS | feature.view(np.int64))
    keys = np.sort(np.concatenate(keys))
    keys = keys[find_run_bounds(keys)[:-1]]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return pa.ListArray.from_arrays(bounds, (keys & NUM_FEATURES - 1).astype(np.int32))


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    num_features: int,
    penalty: float,
    tolerance: float,
) -> np.ndarray:
    """Return the weights that minimise half their squared norm plus ``penalty`` times hinge loss.

    Each row is a sparse vector of distinct feature indices and their values. Dual variables are
    optimised one example at a time until all projected gradients in a full pass are below
    ``tolerance``. Convergence is guaranteed (Hsieh et al., 2008).
    """
    weights = np.zeros(num_features)
    duals = [0.0] * len(rows)
    squared_norms = [float(values @ values) for _, values in rows]
    rng = np.random.default_rng(0)
    max_gradient = tolerance
    while max_gradient >= tolerance:
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, values = rows[i]
            gradient = labels[i] * float(weights[indices] @ values) - 1
            dual = min(max(duals[i] - gradient / squared_norms[i], 0.0), penalty)
            if dual != duals[i]:
                weights[indices] += (dual - duals[i]) * labels[i] * values
                duals[i], max_gradient = dual, max(max_gradient, abs(gradient))
    return weights


def _fit_svm(
    sample: pa.Table, ratios: np.ndarray, penalty: float, tolerance: float
) -> pa.Table:
    """Fit an SVM on ratio-scaled, L2-normalized indicators. Return the weights, then the bias."""
    sample = sample.sort_by("draw")
    features = sample["features"].combine_chunks()
    indices, rows = features.values.to_numpy(), []
    for start, stop in pairwise(features.offsets.to_numpy()):
        scaled = ratios[indices[start:stop]]
        values = np.append(scaled / (np.linalg.norm(scaled) or 1), 1).astype(np.float32)
        rows.append((np.append(indices[start:stop], np.int32(NUM_FEATURES)), values))
    labels = sample["sign"].to_pylist()
    weights = dual_coordinate_descent(
        rows, labels, NUM_FEATURES + 1, penalty, tolerance
    )
    return pa.table({"weight": weights})


def _compute_log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of good to bad documents, or 0 if unseen."""
    totals = (
        examples.drop("draw")
        .mapInArrow(_count_features, "feature long, good long, bad long")
        .groupBy("feature")
        .agg(*exprs("sum(good) AS good", "sum(bad) AS bad"))
        .toArrow()
    )
    good, bad = (totals[name].to_numpy() + 1 for name in ("good", "bad"))
    ratios = np.zeros(NUM_FEATURES)
    ratios[totals["feature"].to_numpy()] = np.log(good / good.sum()) - np.log(
        bad / bad.sum()
    )
    return ratios


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, NUM_FEATURES), np.int64)
    for batch in batches:
        for class_counts, label in zip(counts, (1, -1)):
            features = (
                batch["features"].filter(batch["sign"].to_numpy() == label).flatten()
            )
            class_counts += np.bincount(features.to_numpy(), minlength=NUM_FEATURES)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "good": counts[0, seen], "bad": counts[1, seen]}
    )
