"""Exact substring deduplication: remove long repeated passages using suffix automata."""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from nestcensus.functions import exprs
from nestcensus.llm.corpus import store
from nestcensus.llm.locators import LocatedDocuments
from nestcensus.llm.repeat_candidates import (
    find_candidate_regions,
    find_sources_by_exact_match,
    select_keyed_texts,
    find_sources_by_hash,
    mask_words_in_spans,
    join_texts_with_spans,
    slice_words_sql,
)
from nestcensus.llm.slabs import (
    TokenizedTexts,
    map_chunks,
    mask_to_intervals,
    to_utf8_bytes,
)
from nestcensus.llm.suffix_automaton import SuffixAutomaton, compile_automaton
from nestcensus.operators.joins import null_safe_join, repartition_by_key
from nestcensus.sources.workspace import release_materialized

# Words are never empty, so no match can cross this separator.
_REGION_SEPARATOR = b""


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 35,
    shard_words: int = 16_000,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Remove every window of ``min_words`` consecutive words that occurs more than once.

    Returns, for each row, ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as
    ``[start, stop)`` word positions, and the remaining ``text`` with its original whitespace. All
    occurrences are removed, including those within one document and in duplicate rows. Texts
    shorter than ``min_words`` are unchanged, and null text is treated as empty.

    Streaming every document through every shard would be quadratic, so both sides are first
    pruned by hash. The reference set consists of the regions likely to contain a first occurrence.
    It is split into shards of about ``shard_words`` words, each compiled into a suffix automaton,
    and a region is streamed only through the shards it may match. A word is removed only when an
    automaton confirms an exact match at another position. The automata are broadcast if their
    total size is within ``broadcast_bytes``. Otherwise a sort-merge join sends each one only to
    the tasks that need it.

    A hash collision shows up as an automaton rejecting a window whose hash indicated an earlier
    occurrence. All windows with such hashes are then rerouted by their exact text, so no duplicate
    is missed.

    Regardless of corpus size, a text is shuffled only if it contains a candidate. To allow this,
    ``docs`` is materialized first unless it is a plain Parquet table.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    located = LocatedDocuments(docs)
    regions = find_candidate_regions(located, min_words)
    find_matches = partial(
        _find_verified_matches, regions, min_words, shard_words, broadcast_bytes
    )
    sources = [find_sources_by_hash(regions, min_words)]
    matches = [find_matches(sources[0])]
    unverified = store(_find_unverified_regions(sources[0], matches[0], min_words))
    if not unverified.isEmpty():
        sources.append(find_sources_by_exact_match(regions, unverified, min_words))
        matches.append(find_matches(sources[1]))
    spans = store(
        reduce(DataFrame.union, matches)
        .join(regions.drop("text"), "region")
        .groupBy("doc")
        .agg(
            *exprs(
                "collect_set(struct(start + first AS start, start + stop AS stop)) AS spans"
            )
        )
    )
    release_materialized(regions, unverified, *sources, *matches)
    unmatched_texts = select_keyed_texts(
        located.by_id(spans.select("doc.doc_id"), "anti")
    )
    texts = join_texts_with_spans(located, spans).unionByName(
        unmatched_texts, allowMissingColumns=True
    )
    return map_chunks(
        texts.select("doc.doc_id", "text", "spans"),
        _remove_spans,
        "doc_id long, n_words long, n_removed long, spans array<struct<start: long, stop: long>>,"
        " text string",
    )


def _find_verified_matches(
    regions: DataFrame,
    min_words: int,
    shard_words: int,
    broadcast_bytes: int,
    sources: DataFrame,
) -> DataFrame:
    """Materialize the duplicate and original spans confirmed by automata built from ``sources``."""
    reference = regions.select("region", "text").join(
        sources.selectExpr("source AS region").distinct(), "region", "semi"
    )
    automata = store(
        repartition_by_key(reference, "region")
        .sortWithinPartitions("region")
        .mapInArrow(
            partial(_compile_shards, window=min_words, shard_words=shard_words),
            "shard long, members array<long>, origins array<long>, automaton binary",
        )
    )
    bundles = _build_passage_bundles(
        regions, sources, automata, min_words, bundle_words=16 * shard_words
    )
    total_bytes = (
        automata.selectExpr("sum(length(automaton) + 16L * size(members))").first()[0]
        or 0
    )
    hinted_automata = (
        broadcast(automata)
        if total_bytes <= broadcast_bytes
        else automata.hint("merge")
    )
    matches = store(
        null_safe_join(bundles, hinted_automata, ["shard"], "inner").mapInArrow(
            partial(_match_bundles, window=min_words),
            "region long, is_copy long, first long, stop long",
        )
    )
    release_materialized(automata)
    return matches


def _find_unverified_regions(
    sources: DataFrame, matches: DataFrame, window: int
) -> DataFrame:
    """Return each ``region`` with fewer confirmed duplicate windows than hash matches."""
    confirmed_count_sql = f"""aggregate(
        sort_array(collect_list(struct(first, stop - {window - 1} AS stop))),
        named_struct('n', 0L, 'reached', 0L),
        (seen, run) -> named_struct(
            'n', seen.n + greatest(run.stop - greatest(run.first, seen.reached), 0),
            'reached', greatest(run.stop, seen.reached))).n AS confirmed"""
    confirmed_counts = (
        matches.filter("is_copy = 1").groupBy("region").agg(*exprs(confirmed_count_sql))
    )
    return (
        sources.groupBy("region")
        .agg(*exprs("sum(n) AS promised"))
        .join(confirmed_counts, "region", "left")
        .filter("promised > coalesce(confirmed, 0)")
        .select("region")
    )


def _build_passage_bundles(
    regions: DataFrame,
    sources: DataFrame,
    automata: DataFrame,
    window: int,
    bundle_words: int,
) -> DataFrame:
    """Group the ``passages`` for each ``shard`` into bundles of about ``bundle_words`` words."""
    shards = automata.selectExpr("shard", "explode(members) AS source")
    passage_ranges = store(
        sources.join(shards.hint("merge"), "source")
        .groupBy("region", "shard")
        .agg(*exprs("min(first) AS first", f"max(last) + {window} AS stop"))
    )
    bundle_counts = passage_ranges.groupBy("shard").agg(
        *exprs(f"ceil(sum(stop - first) / {bundle_words}) AS n")
    )
    text_sql = slice_words_sql("first", "stop")
    return (
        null_safe_join(passage_ranges, bundle_counts, ["shard"], "inner")
        .join(regions.select("region", "text"), "region")
        .groupBy("shard", *exprs("pmod(xxhash64(region), n) AS bundle"))
        .agg(
            *exprs(
                f"collect_list(struct(region, first, {text_sql} AS text)) AS passages"
            )
        )
    )


def _compile_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_words: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate regions in order into shards and compile a suffix automaton for each shard."""
    regions = (
        row
        for b in batches
        for row in zip(b["region"].to_pylist(), to_utf8_bytes(b["text"]))
    )
    while True:
        region_ids, region_offsets, words = [], [], []
        for region, text in regions:
            region_ids.append(region)
            region_offsets.append(len(words))
            words += [*text.split(), _REGION_SEPARATOR]
            if len(words) >= shard_words:
                break
        if not region_ids:
            return
        shard = {
            "shard": region_ids[0],
            "members": region_ids,
            "origins": [*region_offsets, len(words)],
        }
        yield pa.RecordBatch.from_pylist(
            [shard | {"automaton": compile_automaton(words, window)}]
        )


def _match_bundles(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            spans = list(
                _iter_repeated_spans(batch[row : row + 1].to_pylist()[0], window)
            )
            columns = np.array(spans, np.int64).reshape(-1, 4).T.copy()
            yield pa.record_batch(list(columns), ["region", "is_copy", "first", "stop"])


def _iter_repeated_spans(
    bundle: dict, window: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield a bundle's maximal duplicate spans and their earlier occurrences in its shard."""
    automaton = SuffixAutomaton(bundle["automaton"])
    region_ids = bundle["members"]
    region_offsets = bundle["origins"]
    is_source_end = np.zeros(region_offsets[-1], bool)
    for passage in bundle["passages"]:
        region, first = passage["region"], passage["first"]
        lengths, ends = automaton.matching_statistics(passage["text"].split())
        end_limit = region_offsets[region_idx := bisect_left(region_ids, region)]
        if region_ids[region_idx : region_idx + 1] == [region]:
            end_limit += first + np.arange(len(ends))
        is_repeated = (lengths >= window) & (ends < end_limit)
        is_source_end[ends[is_repeated]] = True
        yield from (
            (region, 1, *span)
            for span in _window_ends_to_spans(is_repeated, window) + first
        )
    for region, (start, stop) in zip(region_ids, pairwise(region_offsets)):
        yield from (
            (region, 0, *span)
            for span in _window_ends_to_spans(is_source_end[start:stop], window)
        )


def _window_ends_to_spans(is_window_end: np.ndarray, window: int) -> np.ndarray:
    """Convert each run of window end positions to the ``[start, stop)`` span of words it covers."""
    runs = np.flatnonzero(np.diff(is_window_end, prepend=False, append=False)).reshape(
        -1, 2
    )
    return runs - (window - 1, 0)


def _remove_spans(slab: pa.RecordBatch) -> list:
    texts = to_utf8_bytes(slab["text"])
    words = TokenizedTexts(texts)
    start, stop = mask_to_intervals(
        mask_words_in_spans(words, slab["spans"]), words.owner
    )
    row = words.owner[start]
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    span_fields = [start - words.bounds[row], stop - words.bounds[row]]
    spans = pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(span_fields, ["start", "stop"])
    )

    byte_ranges = np.column_stack([words.starts[start], words.stops[stop - 1]])
    byte_ranges -= words.text_bounds[row, None]
    cleaned_texts = []
    for text, (a, b) in zip(texts, pairwise(bounds)):
        edges = [0, *byte_ranges[a:b].flat, len(text)]
        parts = map(text.__getitem__, map(slice, edges[::2], edges[1::2]))
        cleaned_texts.append(b"".join(parts).decode(errors="replace"))
    removed_counts = np.bincount(row, stop - start, len(texts)).astype(np.int64)
    return [slab["doc_id"], words.counts, removed_counts, spans, cleaned_texts]
