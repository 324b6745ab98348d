"""Candidate generation for repeated word windows and their first occurrences.

Positions are zero-based word offsets. A window is identified by the position of its first word.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.llm.corpus import DOC_KEY, DOC_KEY_TYPE, TEXT, store
from nestcensus.llm.locators import LocatedDocuments
from nestcensus.llm.slabs import (
    TokenizedTexts,
    intervals_to_mask,
    hash_ngrams,
    map_chunks,
    mask_to_intervals,
    find_run_bounds,
    expand_segments,
    to_utf8_bytes,
)
from nestcensus.operators.joins import null_safe_join
from nestcensus.sources.workspace import release_materialized

HASH_BITS = 64
"""Bit width of the hashes used to route windows. Fewer bits are slower but give the same result."""

_REGION_WINDOWS = 512
_CHUNK_BYTES = 4 << 20


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(f"{DOC_KEY} AS doc", TEXT)


def join_texts_with_spans(docs: LocatedDocuments, spans: DataFrame) -> DataFrame:
    """Look up the texts for the ids in a materialized ``spans`` table and left join it on ``doc``."""
    return select_keyed_texts(docs.by_id(spans.select("doc.doc_id"))).join(
        spans, "doc", "left"
    )


def find_candidate_regions(docs: LocatedDocuments, window: int) -> DataFrame:
    """Materialize regions (``region``, ``doc``, ``start``, ``text``) covering all repeated windows.

    Uses winnowing (Schleimer, Wilkerson and Aiken, 2003): a window's anchor is the minimum hash of
    its short n-grams. Identical windows have the same anchor, so a window whose anchor occurs
    nowhere else is unique. Adjacent windows usually share an anchor, and only anchors are shuffled.
    """
    schema = f"anchor long, doc {DOC_KEY_TYPE}, start int, stop int, shared boolean"
    extract_anchors = partial(_extract_anchors, window=window)
    anchors = store(
        map_chunks(
            select_keyed_texts(docs.files), extract_anchors, schema, _CHUNK_BYTES
        )
    )
    repeated_anchors = store(
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidate_spans = store(
        anchors.filter("shared")
        .union(anchors.join(repeated_anchors, "anchor", "semi"))
        .groupBy("doc")
        .agg(*exprs("collect_set(struct(start, stop)) AS spans"))
    )
    release_materialized(anchors, repeated_anchors)
    regions = map_chunks(
        join_texts_with_spans(docs, candidate_spans).filter("spans IS NOT NULL"),
        partial(_extract_regions, window=window),
        f"doc {DOC_KEY_TYPE}, start int, text binary",
    )
    regions = store(regions.selectExpr("monotonically_increasing_id() AS region", "*"))
    release_materialized(candidate_spans)
    return regions


def find_sources_by_hash(regions: DataFrame, window: int) -> DataFrame:
    """For each ``region``, find every ``source`` region with likely earlier copies of its windows.

    ``n`` counts the matching windows, which lie between positions ``first`` and ``last``. Windows
    are compared by hash only, so false positives are possible.
    """
    schema = "hash long, region long, source long, first short, last short, n short"
    emit_windows = partial(_emit_deduplicated_windows, window=window, bits=HASH_BITS)
    windows = store(
        map_chunks(regions.select("region", "text"), emit_windows, schema, _CHUNK_BYTES)
    )
    first_in_chunk = windows.filter("source IS NULL").drop("source")
    earliest = store(
        first_in_chunk.groupBy("hash")
        .agg(*exprs("min(region) AS source", "count(*) AS slabs"))
        .filter("slabs > 1")
        .drop("slabs")
    )
    # Hashes are never null, and Spark sorts a plain integer key much faster than a null-safe one.
    sources = store(
        first_in_chunk.join(earliest, "hash")
        .filter("source < region")
        .unionByName(windows.filter("source IS NOT NULL"))
        .groupBy("region", "source")
        .agg(*exprs("min(first) AS first", "max(last) AS last", "sum(n) AS n"))
    )
    release_materialized(windows, earliest)
    return sources


def find_sources_by_exact_match(
    regions: DataFrame, unverified: DataFrame, window: int
) -> DataFrame:
    """Find source regions like ``find_sources_by_hash``, but compare windows by their exact text.

    Only windows that share a hash with a window in an ``unverified`` region are compared.
    """
    emit_windows = partial(_emit_all_windows, window=window, bits=HASH_BITS)
    windows, unverified_windows = (
        map_chunks(
            df.select("region", "text"),
            emit_windows,
            "hash long, region long, first short",
        )
        for df in (regions, regions.join(unverified, "region", "semi"))
    )
    window_texts = store(
        null_safe_join(
            windows, unverified_windows.select("hash").distinct(), ["hash"], "semi"
        )
        .join(regions, "region")
        .selectExpr(
            "region",
            "first",
            f"{slice_words_sql('first', f'first + {window}')} AS words",
        )
    )
    earliest = window_texts.groupBy("words").agg(
        *exprs("min(region) AS source", "count(*) AS copies")
    )
    sources = store(
        null_safe_join(window_texts, earliest.filter("copies > 1"), ["words"], "inner")
        .groupBy("region", "source")
        .agg(*exprs("min(first) AS first", "max(first) AS last"))
    )
    release_materialized(window_texts)
    return sources


def slice_words_sql(start: str, stop: str) -> str:
    """Return a SQL expression for a region's words in the range ``[start, stop)``, as binary."""
    prefix_sql = f"substring_index(string(text), ' ', {stop})"
    return f"binary(substring_index({prefix_sql}, ' ', {start} - ({stop})))"


def mask_words_in_spans(words: TokenizedTexts, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words inside any of their text's ``[start, stop)`` spans."""
    span_counts = spans.value_lengths().fill_null(0).to_numpy()
    text_offset = np.repeat(words.bounds[:-1], span_counts)
    flat = spans.flatten()
    return intervals_to_mask(
        len(words),
        *(text_offset + flat.field(name).to_numpy() for name in ("start", "stop")),
    )


def _extract_anchors(slab: pa.RecordBatch, window: int) -> list:
    """Emit a row per distinct anchor and per run of windows whose anchors repeat in this chunk."""
    words = TokenizedTexts(to_utf8_bytes(slab["text"]))
    ngram_size = max(window // 4, 1)
    hashes = hash_ngrams(words.hashes(), ngram_size)
    starts = words.windows(window)
    anchor_positions = _sliding_argmin(hashes, window - ngram_size + 1)[starts]
    bounds = find_run_bounds(anchor_positions)
    anchors = hashes[anchor_positions[bounds[:-1]]].view(np.int64)
    start = starts[bounds[:-1]]
    stop = starts[bounds[1:] - 1] + 1

    _, first_idx, inverse, counts = np.unique_all(anchors)
    is_repeated = counts[inverse] > 1
    run_start, run_stop = mask_to_intervals(is_repeated, words.owner[start])
    # Run rows need no join match, so their keys are salted just to spread them across tasks.
    keys = np.append(anchors[first_idx], anchors[run_start] ^ (run_start + 1))
    start = start[np.append(first_idx, run_start)]
    stop = stop[np.append(first_idx, run_stop - 1)]
    row = words.owner[start]
    text_offset = words.bounds[row]
    is_run = np.arange(len(keys)) >= len(first_idx)
    return [
        keys,
        slab["doc"].take(row),
        start - text_offset,
        stop - text_offset,
        is_run,
    ]


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` values."""
    positions = np.arange(len(values), dtype=np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        positions = np.where(
            values[step:] < values[:-step], positions[step:], positions[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return positions


def _extract_regions(slab: pa.RecordBatch, window: int) -> list:
    words = TokenizedTexts(to_utf8_bytes(slab["text"]))
    run_start, run_stop = mask_to_intervals(
        mask_words_in_spans(words, slab["spans"]), words.owner
    )
    run_idx, part_idx = expand_segments(-((run_start - run_stop) // _REGION_WINDOWS))
    start = run_start[run_idx] + part_idx * _REGION_WINDOWS
    stop = np.minimum(start + _REGION_WINDOWS, run_stop[run_idx]) + window - 1
    data, bounds = words.spaced()
    texts = [data[a:b].tobytes() for a, b in zip(bounds[start], bounds[stop] - 1)]
    row = words.owner[start]
    return [slab["doc"].take(row), start - words.bounds[row], texts]


def _hash_windows(
    slab: pa.RecordBatch, window: int, bits: int
) -> tuple[np.ndarray, ...]:
    """Return each window's hash, row index and word position within that row."""
    words = TokenizedTexts(to_utf8_bytes(slab["text"]))
    starts = words.windows(window)
    hashes = hash_ngrams(words.hashes(), window)[starts].view(np.int64) >> 64 - bits
    row = words.owner[starts]
    return hashes, row, starts - words.bounds[row]


def _emit_all_windows(slab: pa.RecordBatch, window: int, bits: int) -> list:
    hashes, row, position = _hash_windows(slab, window, bits)
    return [hashes, slab["region"].take(row), position]


def _emit_deduplicated_windows(slab: pa.RecordBatch, window: int, bits: int) -> list:
    """Emit the first window for each hash, and aggregate the duplicates by region and source."""
    slab = slab.sort_by("region")
    regions = slab["region"].to_numpy()
    hashes, row, position = _hash_windows(slab, window, bits)

    order = np.argsort(hashes)
    earliest = np.empty(len(hashes), np.int64)
    hash_bounds = find_run_bounds(hashes[order])
    earliest[order] = np.repeat(
        np.minimum.reduceat(order, hash_bounds[:-1]), np.diff(hash_bounds)
    )
    is_first = earliest == np.arange(len(hashes))
    source = row[earliest]
    first_idx = np.flatnonzero(is_first)
    dup_idx = np.flatnonzero(~is_first)
    dup_idx = dup_idx[
        np.argsort(row[dup_idx] * len(regions) + source[dup_idx], kind="stable")
    ]
    group_bounds = find_run_bounds(row[dup_idx], source[dup_idx])
    group_first = dup_idx[group_bounds[:-1]]
    group_last = dup_idx[group_bounds[1:] - 1]

    output_idx = np.append(first_idx, group_first)
    return [
        np.append(hashes[first_idx], hashes[group_first] ^ (group_first + 1)),
        regions[row[output_idx]],
        pa.array(regions[source[output_idx]], mask=is_first[output_idx]),
        position[output_idx],
        position[np.append(first_idx, group_last)],
        np.append(np.ones_like(first_idx), np.diff(group_bounds)),
    ]
