"""Quality rules that keep a document if enough of its lines are content, not boilerplate."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nestcensus.llm.corpus import DOC_ID, TEXT, alias_passthrough_columns, store
from nestcensus.llm.crf import (
    UNKNOWN_LABEL,
    ChainCrf,
    compute_log_likelihood,
    maximise_likelihood,
)
from nestcensus.llm.line_measures import (
    LineMetrics,
    StockWording,
    build_char_class_table,
)
from nestcensus.llm.slabs import (
    map_chunks,
    offsets,
    find_run_bounds,
    expand_segments,
    to_utf8_bytes,
)
from nestcensus.llm.stock_lines import find_boilerplate_lines
from nestcensus.sources.workspace import release_materialized

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Line features as (initial weight, extractor). Positive weights favour the content label.
_FEATURES: dict[str, tuple[float, Callable[[LineMetrics], np.ndarray]]] = {
    "constant": (1.0, lambda lines: np.ones(len(lines.words))),
    "length": (1.0, lambda lines: np.minimum(lines.words, 10) / 10),
    "fragment": (-2.0, lambda lines: (lines.words < 5) & ~lines.ends_sentence),
    "sentence end": (1.0, lambda lines: lines.ends_sentence),
    "duplicate": (-3.0, lambda lines: lines.is_duplicate),
    "echoes": (-3.0, lambda lines: lines.echo_words / lines.words),
    "symbols": (-6.0, lambda lines: np.minimum(2 * lines.symbols / lines.words, 1)),
    "capitals": (-4.0, lambda lines: lines.capitals / np.maximum(lines.letters, 10)),
    "digits": (-1.0, lambda lines: lines.digits / lines.characters),
    "non-letters": (-3.0, lambda lines: 1 - lines.letters / lines.characters),
    "stock wording": (-3.0, lambda lines: lines.stock_words / lines.words),
}
# Feature thresholds above which a line is clearly not prose.
_NOISE_LIMITS = {"echoes": 0.7, "symbols": 0.7, "capitals": 0.7, "non-letters": 0.6}
_MAX_CHAIN_LINES = 16
_LINES_PER_BATCH = 20_000
_CHUNK_BYTES = 256 << 10
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " content_chars long"
)


class LineModel(NamedTuple):
    crf: ChainCrf
    wording: StockWording


def train_line_model(docs: DataFrame) -> LineModel:
    """Train the line-labelling CRF on every line of an unlabelled corpus.

    ``assign_seed_labels`` labels the high-confidence lines, from which the model learns feature
    and transition weights over chains of up to 16 lines. Boilerplate that reads like prose is
    detected by counting the unrelated documents that contain it. Features are materialized once,
    and tasks sum the log-likelihood over them at each optimisation step. With no training lines,
    the model keeps its initial weights.
    """
    char_classes, (boilerplate_lines, wording) = (
        build_char_class_table(),
        find_boilerplate_lines(docs),
    )

    def featurize(chunk: pa.RecordBatch) -> list:
        lines = LineMetrics(to_utf8_bytes(chunk["text"]), char_classes, wording)
        positions = (
            expand_segments(np.diff(find_run_bounds(lines.text)))[1] % _MAX_CHAIN_LINES
        )
        return [
            [positions.astype(np.int8).tobytes()],
            [assign_seed_labels(lines, boilerplate_lines).astype(np.int8).tobytes()],
            [extract_line_features(lines).astype("<f4").tobytes()],
        ]

    schema = "positions binary, labels binary, features binary"
    features_df = store(
        map_chunks(docs.selectExpr(TEXT), featurize, schema, _CHUNK_BYTES)
    )
    initial_crf = ChainCrf(
        np.array([weight for weight, _ in _FEATURES.values()]), np.eye(2) / 2
    )
    crf = (
        initial_crf
        if features_df.isEmpty()
        else maximise_likelihood(
            partial(_aggregate_log_likelihood, features_df), initial_crf
        )
    )
    release_materialized(features_df)
    return LineModel(crf, wording)


def evaluate_document_quality(
    docs: DataFrame, model: LineModel, min_content: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, text quality metrics and ``kept`` flag.

    ``base_failed`` is true if a text has fewer than 50 words, or if over half of its words belong
    to repeated trigrams. Other texts are kept if their ``content_share``, the fraction of word
    characters in lines that the model labels as content, is at least ``min_content``. A null or
    blank text gets 0 for every metric and fails. Each row is evaluated independently.
    """
    return _apply_quality_rules(docs.selectExpr(DOC_ID, TEXT), model, min_content)


def drop_low_quality(
    docs: DataFrame, model: LineModel, min_content: float = 0.5
) -> DataFrame:
    """Return the rows that ``evaluate_document_quality`` keeps, without a shuffle."""
    aliased, restore = alias_passthrough_columns(docs, "text")
    texts = aliased.selectExpr("* EXCEPT (text)", TEXT)
    return restore(
        _apply_quality_rules(texts, model, min_content, with_text=True).filter("kept")
    )


def extract_line_features(lines: LineMetrics) -> np.ndarray:
    return np.column_stack([extract(lines) for _, extract in _FEATURES.values()])


def assign_seed_labels(lines: LineMetrics, boilerplate_lines: np.ndarray) -> np.ndarray:
    """Heuristically label each line as 0 (boilerplate), 1 (prose) or ``UNKNOWN_LABEL``.

    Boilerplate covers the known ``boilerplate_lines``, menus, markup, all-caps text and repetition.
    """
    features = dict(zip(_FEATURES, extract_line_features(lines).T))
    noise = np.max(
        [features[name] / limit for name, limit in _NOISE_LIMITS.items()], axis=0
    )
    is_boilerplate = (
        (noise > 1) | lines.is_duplicate | (lines.words < 3) & ~lines.ends_sentence
    )
    is_content = (noise < 0.3) & (lines.words >= 8) & lines.ends_sentence
    is_content &= features["stock wording"] < 0.3
    return np.select(
        [is_boilerplate | lines.are_among(boilerplate_lines), is_content],
        [0, 1],
        UNKNOWN_LABEL,
    )


def _aggregate_log_likelihood(described: DataFrame, crf: ChainCrf) -> np.ndarray:
    """Sum ``compute_log_likelihood`` over all lines, collecting one partial sum per task."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            compute_log_likelihood(crf, *chains)
            for batch in batches
            for chains in _iter_chain_batches(batch)
        )
        if np.ndim(total):
            yield pa.record_batch({"total": [total]})

    return np.sum(
        [
            t
            for (t,) in described.mapInArrow(
                sum_partition, "total array<double>"
            ).collect()
        ],
        0,
    )


def _iter_chain_batches(
    described: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (features, labels, mask) indexed by chain and position, a few chunks at a time."""
    line_offsets = offsets(pc.binary_length(described["labels"]).to_numpy())[:-1]
    for start, stop in pairwise(find_run_bounds(line_offsets // _LINES_PER_BATCH)):
        position_bytes, label_bytes, feature_bytes = (
            b"".join(c.to_pylist()) for c in described[start:stop].columns
        )
        position = np.frombuffer(position_bytes, np.int8)
        index = (np.cumsum(position == 0) - 1, position)
        shape = (position_bytes.count(0), _MAX_CHAIN_LINES)
        features = np.zeros((*shape, len(_FEATURES)), np.float32)
        labels = np.zeros(shape, np.int8)
        mask = np.zeros(shape, bool)
        features[index] = np.frombuffer(feature_bytes, "<f4").reshape(
            -1, len(_FEATURES)
        )
        labels[index], mask[index] = np.frombuffer(label_bytes, np.int8), True
        yield features, labels, mask


def _apply_quality_rules(
    df: DataFrame, model: LineModel, min_content: float, with_text: bool = False
) -> DataFrame:
    char_classes = build_char_class_table()
    passthrough_schema = (df if with_text else df.drop("text")).schema

    def compute_metrics(chunk: pa.RecordBatch) -> list:
        lines = LineMetrics(to_utf8_bytes(chunk["text"]), char_classes, model.wording)
        is_content = model.crf.decode(extract_line_features(lines), lines.text)
        counts = [lines.words, lines.characters, lines.symbols, lines.is_duplicate]
        counts += [lines.repeat_words, lines.characters * is_content]
        totals = (
            np.bincount(lines.text, count, len(chunk)).astype(np.int64)
            for count in counts
        )
        return [*chunk.select(passthrough_schema.names).columns, *totals]

    return map_chunks(
        df,
        compute_metrics,
        f"{passthrough_schema.toDDL()}, {_METRICS_SCHEMA}",
        _CHUNK_BYTES,
    ).selectExpr(
        "* EXCEPT (content_chars)",
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        " AS base_failed",
        f"NOT base_failed AND content_chars >= {min_content} * word_chars AS kept",
        "content_chars / greatest(word_chars, 1) AS content_share",
    )
