"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku et al., 2007)."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.llm.corpus import DOC_KEY, TEXT, store
from nestcensus.llm.locators import LOCATOR, LocatedDocuments
from nestcensus.llm.slabs import (
    TokenizedTexts,
    map_chunks,
    expand_segments,
    to_utf8_bytes,
)
from nestcensus.operators.components import connected_components
from nestcensus.operators.joins import null_safe_join, repartition_by_key
from nestcensus.sources.workspace import release_materialized

_SEED = 42
_MAX_TABLES = 256
_CHUNK_BYTES = 256 << 10
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 2000,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked. Each connected component is
    labelled with its smallest id, or null if it has no id. A text with fewer than ``shingle_words``
    words is a single shingle. Null and blank texts have fingerprint zero, which is linked like any
    other. No link is missed; ``tile_size`` only controls how skewed buckets are split.
    """
    texts = docs.selectExpr(f"{DOC_KEY} AS doc", TEXT)
    grouped = _with_canonical_docs(texts, shingle_words, max_distance, tile_size)
    return grouped.selectExpr(
        "doc.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 2000,
) -> DataFrame:
    """Keep one row with the smallest id from each ``find_near_duplicate_groups`` component.

    No text is shuffled. ``docs`` is materialized first unless it is a plain Parquet table.
    """
    located = LocatedDocuments(docs)
    texts = located.files.selectExpr(
        f"struct({DOC_KEY} AS key, {LOCATOR}) AS doc", TEXT
    )
    grouped = _with_canonical_docs(texts, shingle_words, max_distance, tile_size)
    deduplicated = located.at(grouped.select("keeper.locator"))
    release_materialized(grouped)
    return deduplicated


def compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bitwise majority of its lowercased shingles' XXH64 hashes."""
    words = TokenizedTexts([text.lower() for text in texts])
    data, bounds = words.spaced()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx, position = expand_segments(shingle_counts)
    start = words.bounds[text_idx] + position
    stop = np.minimum(start + shingle_words, words.bounds[text_idx + 1])
    spans = map(slice, bounds[start].tolist(), (bounds[stop] - 1).tolist())
    shingles = map(data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(start)
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` match under some mask.

    The differing bits fall in at most ``max_distance`` blocks, so there is one mask per combination
    of the remaining blocks. More blocks give more but wider masks. The block count is chosen to
    limit each bucket to about sixteen of ``num_fingerprints`` unrelated fingerprints.
    """
    if not 0 <= max_distance <= 62:
        raise ValueError("max_distance must be between 0 and 62")
    num_blocks = max_distance + 2
    while (
        64 * (num_blocks - max_distance) / num_blocks < log2(num_fingerprints + 1) - 4
        and comb(num_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        num_blocks += 1
    bounds = [1 << (64 * block // num_blocks) for block in range(num_blocks + 1)]
    block_bits = [high - low for low, high in zip(bounds, bounds[1:])]
    return [
        sum(combination)
        for combination in combinations(block_bits, num_blocks - max_distance)
    ]


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all near-duplicate pairs.

    The distinct ``fingerprints`` are bucketed with ``build_block_masks``. Distances are verified
    within each bucket, and only a spanning forest is emitted. To limit skew, a bucket larger than
    ``tile_size`` is split into tiles and each pair of tiles is compared in its own cell, so no task
    receives the whole bucket.
    """
    masks = np.array(
        build_block_masks(max_distance, fingerprints.count()), np.uint64
    ).view(np.int64)
    bucket_keys_sql = ", ".join(
        f"xxhash64({i}, fingerprint & {mask}L)" for i, mask in enumerate(masks)
    )
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"explode(array({bucket_keys_sql})) AS bucket"
    )
    tile_counts = bucketed.groupBy("bucket").agg(
        *exprs(f"ceil(count(*) / {tile_size}) AS tiles")
    )
    cells = (
        bucketed.join(store(tile_counts.filter("tiles > 1")), "bucket", "left")
        .fillna({"tiles": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), tiles) AS own",
            "explode(sequence(0L, tiles - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS cell",
            "fingerprint",
        )
    )
    link_cells = partial(_link_cells, max_distance=max_distance)
    return (
        repartition_by_key(cells, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(link_cells, "a long, b long")
    )


def _with_canonical_docs(
    texts: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Materialize each ``doc`` with its ``fingerprint`` and the smallest doc in its component."""
    fingerprinted = store(
        map_chunks(
            texts,
            lambda chunk: [
                chunk["doc"],
                compute_fingerprints(to_utf8_bytes(chunk["text"]), shingle_words),
            ],
            f"doc {texts.schema['doc'].dataType.simpleString()}, fingerprint long",
            _CHUNK_BYTES,
        )
    )
    fingerprints = store(
        fingerprinted.groupBy("fingerprint").agg(*exprs("min(doc) AS first"))
    )
    links = find_spanning_links(fingerprints, max_distance, tile_size)
    components = connected_components(
        links.selectExpr("0 AS graph", "string(a) AS a", "string(b) AS b"), "graph"
    ).selectExpr("bigint(node) AS fingerprint", "bigint(component) AS linked_to")
    members = store(
        fingerprints.join(components, "fingerprint", "left").selectExpr(
            "fingerprint", "first", "coalesce(linked_to, fingerprint) AS component"
        )
    )
    canonical_docs = members.groupBy("component").agg(*exprs("min(first) AS keeper"))
    grouped = null_safe_join(
        fingerprinted,
        null_safe_join(members, canonical_docs, ["component"], "inner"),
        ["fingerprint"],
    )
    grouped = store(grouped.select("doc", "fingerprint", "keeper"))
    release_materialized(fingerprinted, fingerprints, members)
    return grouped


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _build_spanning_forest(*complete, max_distance)
    yield _build_spanning_forest(*pending, max_distance)


def _build_spanning_forest(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each fingerprint to the smallest in its component, using union-find.

    Only pairs within the same cell are compared. ``cells`` must be sorted.
    """
    distinct, node = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(distinct))
    bits = fingerprints.view(np.uint64)
    cell_stop = np.searchsorted(cells, cells, "right")
    rows, offset = np.arange(len(cells)), 1
    while (rows := rows[rows + offset < cell_stop[rows]]).size:
        matched = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        a, b = node[matched], node[matched + offset]
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        offset += 1
    has_parent = root != np.arange(len(root))
    return pa.record_batch({"a": distinct[has_parent], "b": distinct[root[has_parent]]})
