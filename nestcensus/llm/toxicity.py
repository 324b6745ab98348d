"""Score toxicity by compression distance: the bytes a toxic-text dictionary saves on a window.

Each word in a window is compressed as a separate zstandard frame, so words cannot match each
other. The baseline size uses only the ordinary (non-toxic) dictionary. The alternative size lets
any word use the toxic dictionary for a penalty in bytes (``price``). The difference is the window's
``saving``, and a text is scored by the window with the highest saving.
"""

from collections.abc import Iterable
from functools import partial
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from nestcensus.functions import exprs
from nestcensus.llm.corpus import DOC_ID, TEXT, store
from nestcensus.llm.slabs import (
    TokenizedTexts,
    map_chunks,
    offsets,
    broadcast_with_worker_cache,
    to_utf8_bytes,
)
from nestcensus.sources.workspace import release_materialized

PENALTIES = range(8)

_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_MAX_ENTRY_BYTES = 64
_CHUNK_BYTES = 2 << 20

# A word indicates toxicity if its toxic to non-toxic frequency ratio and its G-test statistic exceed
# these thresholds. About one word in a million reaches this G statistic by chance.
_MIN_RATIO = 3
_MIN_EVIDENCE = 22

# zstandard skips match search in the last bytes of its input, and stores a block uncompressed if the
# gain is small. Compressible padding ensures that a match on one short word affects the output size.
_PADDING = bytes(20)


class CompressionDictionaries(NamedTuple):
    """Raw zstandard dictionary contents for toxic and non-toxic text."""

    toxic: bytes
    ordinary: bytes


class Calibration(NamedTuple):
    """Fitted penalty (``price``), decision ``threshold`` on the saving, and logistic ``slope``."""

    price: int
    threshold: float
    slope: float


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    window_words: int = 256,
    max_examples: int = 5000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, and best window's ``saving`` and ``window_start``.

    Trains on documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``. Multiple
    labels for an id are resolved by majority vote, and ties are dropped; null ids and other label
    values are ignored. Texts are compressed once, and calibration uses all labelled documents.
    """
    dictionaries = train_dictionaries(docs, labels, max_examples)
    savings_df = store(measure_savings(docs, dictionaries, window_words))
    return score_savings(savings_df, calibrate(savings_df, labels))


def train_dictionaries(
    docs: DataFrame, labels: DataFrame, max_examples: int = 5000, max_words: int = 4000
) -> CompressionDictionaries:
    """Train dictionaries of up to ``max_words`` on up to ``max_examples`` hash-sampled ids per class.

    Toxic texts consist mostly of ordinary words, so the most frequent words of each class are not
    discriminative. The toxic dictionary holds words that indicate toxicity. The ordinary dictionary
    holds the non-toxic words that the toxic one would otherwise compress most, e.g. ``closer``,
    which matches ``loser``. A word's frequency is the smaller of its distinct left and right
    neighbour counts, so words in duplicated passages or templates count only once.
    """
    shuffled_labels = _majority_vote_labels(labels).orderBy(
        *exprs("xxhash64(doc_id)"), "doc_id"
    )
    positives, negatives = (
        shuffled_labels.filter(f"toxic = {label}").limit(max_examples)
        for label in (1, 0)
    )
    examples = docs.selectExpr(DOC_ID, TEXT).join(
        broadcast(positives.union(negatives)), "doc_id"
    )
    counts = store(
        map_chunks(
            examples,
            _extract_word_contexts,
            "word binary, toxic int, before int, after int",
        )
        .groupBy("word", "toxic")
        .agg(*exprs("least(count(DISTINCT before), count(DISTINCT after)) AS n"))
        .groupBy("word")
        .agg(*exprs("sum(n * toxic) AS toxic", "sum(n * (1 - toxic)) AS ordinary"))
    )
    toxic_rate = (
        counts.selectExpr("(sum(toxic) + 1) / (sum(toxic + ordinary) + 2)").first()[0]
        or 0.5
    )
    g_statistic = " + ".join(
        f"IF({count_col} = 0, 0, 2 * {count_col} * ln({count_col} / (toxic + ordinary) / {expected}D))"
        for count_col, expected in (("toxic", toxic_rate), ("ordinary", 1 - toxic_rate))
    )
    min_odds = _MIN_RATIO * toxic_rate / (1 - toxic_rate)
    is_toxic_word = (
        f"toxic > {min_odds}D * ordinary AND {g_statistic} > {_MIN_EVIDENCE}"
    )
    toxic_dict = _build_dictionary(counts.filter(is_toxic_word), g_statistic, max_words)

    get_compressors = broadcast_with_worker_cache(
        docs.sparkSession, (toxic_dict, _serialize_dictionary([])), _build_compressors
    )
    ordinary_gains = map_chunks(
        counts.filter(f"ordinary > 0 AND NOT ({is_toxic_word})").selectExpr(
            "word AS text", "ordinary"
        ),
        lambda slab: [
            slab["text"],
            slab["ordinary"],
            _compute_compression_gains(slab["text"], *get_compressors()),
        ],
        "word binary, ordinary long, gain long",
    )
    ordinary_dict = _build_dictionary(
        ordinary_gains.filter("gain > 0"), "gain * gain * ordinary", max_words
    )
    release_materialized(counts)
    return CompressionDictionaries(toxic_dict, ordinary_dict)


def measure_savings(
    docs: DataFrame, dictionaries: CompressionDictionaries, window_words: int = 256
) -> DataFrame:
    """Return each row's ``doc_id`` and best-window ``savings`` and ``starts`` for all ``PENALTIES``.

    The window slides one word at a time and is truncated at the end of the text. Case and ASCII
    punctuation are ignored. Null texts and texts without words have zero savings.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    get_compressors = broadcast_with_worker_cache(
        docs.sparkSession, tuple(dictionaries), _build_compressors
    )

    def measure_batch(slab: pa.RecordBatch) -> list:
        words = _normalize_and_tokenize(slab["text"])
        encoded = words.encoded()
        gains = _compute_compression_gains(encoded.dictionary, *get_compressors())[
            encoded.indices.to_numpy()
        ]
        best_windows = [
            _find_best_windows(words, gains - penalty, window_words)
            for penalty in PENALTIES
        ]
        list_offsets = np.arange(len(slab) + 1) * len(PENALTIES)
        list_columns = (
            pa.ListArray.from_arrays(list_offsets, np.column_stack(c).ravel())
            for c in zip(*best_windows)
        )
        return [slab["doc_id"], *list_columns]

    schema = "doc_id long, savings array<long>, starts array<long>"
    return map_chunks(
        docs.selectExpr(DOC_ID, TEXT), measure_batch, schema, _CHUNK_BYTES
    )


def calibrate(savings_df: DataFrame, labels: DataFrame) -> Calibration:
    """Fit the penalty, threshold and slope on all labelled rows from ``measure_savings``.

    For each penalty, the threshold minimizes misclassifications and the slope minimizes log loss.
    The penalty with the lowest loss is selected, with ties going to the smallest penalty. A text
    with zero saving is never classified as toxic, so without toxic examples no text is.
    """
    counts = (
        savings_df.join(_majority_vote_labels(labels), "doc_id")
        .selectExpr("toxic", "posexplode(savings) AS (price, saving)")
        .groupBy("price", "saving")
        .agg(*exprs("count_if(toxic = 1) AS toxic", "count_if(toxic = 0) AS ordinary"))
        .toArrow()
        .sort_by("saving")
    )
    fits = []
    for penalty in PENALTIES:
        penalty_counts = counts.filter(pc.field("price") == penalty)
        loss, threshold, slope = _fit_curve(
            *(column.to_numpy() for column in penalty_counts.columns[1:])
        )
        fits.append((loss, Calibration(penalty, threshold, slope)))
    return min(fits)[1]


def score_savings(savings_df: DataFrame, calibration: Calibration) -> DataFrame:
    """Convert the output of ``measure_savings`` to scores from 0 to 1, with 0.5 at the threshold."""
    penalty, threshold, slope = calibration
    return savings_df.selectExpr(
        "doc_id",
        f"savings[{penalty}] AS saving",
        f"IF(savings[{penalty}] > 0, starts[{penalty}], NULL) AS window_start",
        f"1 / (1 + pow({1 + threshold}D / (1 + savings[{penalty}]), {slope}D)) AS score",
    )


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor for single words, with a minimum match length of six bytes."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=max(len(content).bit_length() + 1, zstandard.WINDOWLOG_MIN),
        hash_log=16,
        chain_log=16,
        search_log=6,
        min_match=6,
        strategy=zstandard.STRATEGY_GREEDY,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _build_compressors(contents: Iterable[bytes]) -> list[zstandard.ZstdCompressor]:
    return list(map(compressor, contents))


def _majority_vote_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy(*exprs(DOC_ID))
        .agg(*exprs("sum(2 * toxic - 1) AS lead"))
        .filter("lead != 0")
        .selectExpr("doc_id", "int(lead > 0) AS toxic")
    )


def _normalize_and_tokenize(texts: pa.Array) -> TokenizedTexts:
    lowercased = (
        text.decode(errors="replace").lower().encode() for text in to_utf8_bytes(texts)
    )
    return TokenizedTexts(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in lowercased]
    )


def _extract_word_contexts(slab: pa.RecordBatch) -> list:
    """Return each word within the entry size limit, with its label and its neighbours' hashes."""
    words = _normalize_and_tokenize(slab["text"])
    hashes = np.zeros(len(words) + len(slab) + 1, np.int32)
    positions = np.arange(len(words)) + words.owner + 1
    hashes[positions] = words.hashes().astype(np.int32)
    eligible_idx = np.flatnonzero(words.stops - words.starts <= _MAX_ENTRY_BYTES)
    entries = words.encoded().take(eligible_idx).dictionary_decode()
    positions = positions[eligible_idx]
    return [
        entries,
        slab["toxic"].take(words.owner[eligible_idx]),
        hashes[positions - 1],
        hashes[positions + 1],
    ]


def _build_dictionary(candidates: DataFrame, score_expr: str, max_words: int) -> bytes:
    top_words = candidates.orderBy(expr(score_expr).desc(), "word").limit(max_words)
    return _serialize_dictionary(row.word for row in reversed(top_words.collect()))


def _serialize_dictionary(words: Iterable[bytes]) -> bytes:
    """Join space-terminated words into a raw dictionary. Later words are cheaper to reference."""
    padding = b"\n" * 8
    return b"".join([padding, b" ", *words, padding])


def _compute_compression_gains(
    words: pa.Array,
    toxic_compressor: zstandard.ZstdCompressor,
    ordinary_compressor: zstandard.ZstdCompressor,
) -> np.ndarray:
    """Return the bytes saved on each space-delimited word by using the toxic dictionary."""
    if not len(words):
        return np.zeros(0, np.int64)
    binary_scalar = partial(pa.scalar, type=pa.large_binary())
    parts = binary_scalar(b" "), words.cast(pa.large_binary()), binary_scalar(_PADDING)
    _, byte_offsets, data = pc.binary_join_element_wise(
        *parts, binary_scalar(b"")
    ).buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64, len(words) + 1)
    segments = np.column_stack([byte_offsets[:-1], np.diff(byte_offsets)])
    inputs = zstandard.BufferWithSegments(data, segments.tobytes())
    ordinary_sizes, toxic_sizes = (
        np.fromiter(
            map(len, codec.multi_compress_to_buffer(inputs)), np.int64, len(words)
        )
        for codec in (ordinary_compressor, toxic_compressor)
    )
    return ordinary_sizes - toxic_sizes


def _find_best_windows(
    words: TokenizedTexts, gains: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's maximum window sum of positive gains and the first such window's start.

    There is always an optimal window starting at a word with positive gain, so only those starts
    are evaluated.
    """
    positive_idx = np.flatnonzero(gains > 0)
    text_idx = words.owner[positive_idx]
    prefix_sums = offsets(gains[positive_idx])
    stops = np.searchsorted(
        positive_idx,
        np.minimum(positive_idx + window_words, words.bounds[text_idx + 1]),
    )
    window_sums = prefix_sums[stops] - prefix_sums[:-1]
    savings = np.zeros_like(words.counts)
    starts = words.counts.copy()
    np.maximum.at(savings, text_idx, window_sums)
    is_best = window_sums == savings[text_idx]
    np.minimum.at(
        starts, text_idx[is_best], (positive_idx - words.bounds[text_idx])[is_best]
    )
    return savings, starts


def _fit_curve(
    savings: np.ndarray, toxic_counts: np.ndarray, ordinary_counts: np.ndarray
) -> tuple[float, float, float]:
    """Return the fitted log loss, threshold and slope, given class counts by ascending saving."""
    unique_savings = np.union1d(savings, [0])
    thresholds = (
        unique_savings + np.append(unique_savings[1:], unique_savings[-1] + 1)
    ) / 2
    split_idx = np.searchsorted(savings, thresholds)
    threshold = thresholds[
        np.argmin(
            offsets(toxic_counts)[split_idx] - offsets(ordinary_counts)[split_idx]
        )
    ]
    slopes = np.geomspace(0.25, 16, 49)
    logits = np.outer(slopes, np.log1p(savings) - np.log1p(threshold))
    losses = (
        np.logaddexp(0, -logits) @ toxic_counts
        + np.logaddexp(0, logits) @ ordinary_counts
    )
    return float(losses.min()), float(threshold), float(slopes[losses.argmin()])
