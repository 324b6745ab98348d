"""Pack documents into fixed-length training sequences of roughly equal compute cost."""

import heapq
from collections.abc import Callable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.llm.byte_bpe import FragmentEncoder, read_tokenizer_definition
from nestcensus.llm.corpus import DOC_ID, DOC_KEY, TEXT
from nestcensus.llm.slabs import (
    map_chunks,
    broadcast_with_worker_cache,
    find_run_bounds,
    slice_bytes,
    expand_segments,
    to_utf8_bytes,
)

_CHUNK_BYTES = 512 << 10
_MAX_LOCAL_DUPLICATES = 4
_PIECES_SCHEMA = "doc_id long, serial long, doc_hash long, copy long, doc_tokens long, start long, ids binary"
_PLACED_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " cost double, ids binary, serial long"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    attention_weight: float = 1 / 4096,
    min_cut: int = 16,
    pool_bytes: int = 2 << 20,
) -> DataFrame:
    """Tokenize the documents and pack all tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the piece's ``start`` in its document, its ``length``,
    ``doc_tokens``, ``sequence_id``, its ``offset`` in the sequence, its ``cost``, and its ``ids``
    as little-endian unsigned 32-bit integers. ``end_id`` is appended to every document, so a null
    or empty text produces one token. Duplicate rows are each packed in full, and pieces from the
    same row share a ``serial`` number.

    With attention restricted to each piece, ``n`` tokens cost ``n + attention_weight * n ** 2``.
    Long documents are split at ``capacity``, the pieces are hash-partitioned into pools of about
    ``pool_bytes`` of text, and ``assign_pieces_to_sequences`` packs each pool. Each pool is a
    random sample of the corpus, so large sources and long documents do not cause skew.

    Duplicate rows are distinguished by position. If they come from a shuffle, materialize them
    first so that a retried task reads them in the same order.
    """
    texts = docs.selectExpr(DOC_ID, f"xxhash64({DOC_KEY}) AS doc_hash", TEXT)
    total_bytes = texts.selectExpr("sum(octet_length(text) + 64L)").first()[0] or 1
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, read_tokenizer_definition(tokenizer_path), FragmentEncoder
    )

    def tokenize_and_split(chunk: pa.RecordBatch) -> list:
        ids, bounds = get_encoder().encode(to_utf8_bytes(chunk["text"]))
        ids = np.insert(ids, bounds[1:], end_id)
        token_counts = np.diff(bounds) + 1
        row, piece_idx = expand_segments(-(-token_counts // capacity))
        start = piece_idx * capacity
        pieces = slice_bytes(ids, 4 * np.append(bounds[row] + row + start, len(ids)))
        doc_hash = chunk["doc_hash"].to_numpy()
        copy_idx = _number_duplicates(doc_hash, chunk["serial"].to_numpy())
        id_columns = chunk.select(["doc_id", "serial"]).take(row).columns
        return [
            *id_columns,
            doc_hash[row],
            copy_idx[row],
            token_counts[row],
            start,
            pieces,
        ]

    def compute_cost(length: int) -> float:
        return length + attention_weight * length**2

    def pack_pool(pool_key: tuple[pa.Scalar], pieces: pa.Table) -> pa.Table:
        sort_keys = ("doc_hash", "copy", "start", "serial")
        pieces = pieces.sort_by([(key, "ascending") for key in sort_keys])
        ids = pieces["ids"].to_pylist()
        assignments = list(
            assign_pieces_to_sequences(
                [len(piece) // 4 for piece in ids], capacity, compute_cost, min_cut
            )
        )
        piece_idx, piece_offset, length, seq_idx, seq_offset = np.array(assignments).T
        return pa.table(
            {
                "doc_id": pieces["doc_id"].take(piece_idx),
                "start": pieces["start"].to_numpy()[piece_idx] + piece_offset,
                "length": length,
                "doc_tokens": pieces["doc_tokens"].take(piece_idx),
                "sequence_id": (pool_key[0].as_py() << 28) + seq_idx,
                "offset": seq_offset,
                "cost": compute_cost(length.astype(float)),
                "ids": [
                    ids[i][4 * start : 4 * (start + n)]
                    for i, start, n, _, _ in assignments
                ],
                "serial": pieces["serial"].take(piece_idx),
            }
        )

    pool_sql = f"pmod(xxhash64(doc_hash, copy, start), {ceil(total_bytes / pool_bytes)}) AS pool"
    numbered = texts.selectExpr("*", "monotonically_increasing_id() AS serial")
    pieces = map_chunks(numbered, tokenize_and_split, _PIECES_SCHEMA, _CHUNK_BYTES)
    return (
        pieces.selectExpr("*", pool_sql)
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACED_PIECES_SCHEMA)
    )


def assign_pieces_to_sequences(
    lengths: Sequence[int], capacity: int, cost_fn: Callable[[int], float], min_cut: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily assign each piece, longest first, to the lowest-cost sequence with room for it.

    Starts with the minimum number of sequences that can hold all tokens. A piece that fits nowhere
    is split to fill the largest gap, and its remainder is requeued. A new sequence is opened only
    if that gap is smaller than ``min_cut``. Ties are broken by lowest piece and sequence index.

    Yields (piece index, offset in the piece, length assigned, sequence index, offset in the
    sequence).
    """
    pending = sorted(
        (-length, piece_idx, 0) for piece_idx, length in enumerate(lengths)
    )
    num_sequences = ceil(sum(lengths) / capacity)
    # Piece lengths never increase, so a sequence that is too full is set aside until one fits.
    available = [(0.0, seq_idx, 0) for seq_idx in range(num_sequences)]
    too_full = []
    while pending:
        neg_length, piece_idx, piece_offset = heapq.heappop(pending)
        length = -neg_length
        while too_full and too_full[0][0] + length <= capacity:
            seq_length, seq_idx, seq_cost = heapq.heappop(too_full)
            heapq.heappush(available, (seq_cost, seq_idx, seq_length))
        if available:
            seq_cost, seq_idx, seq_length = heapq.heappop(available)
        elif (gap := capacity - too_full[0][0]) >= max(min_cut, 1):
            seq_length, seq_idx, seq_cost = heapq.heappop(too_full)
            heapq.heappush(pending, (gap - length, piece_idx, piece_offset + gap))
            length = gap
        else:
            seq_cost, seq_idx, seq_length = 0.0, num_sequences, 0
            num_sequences += 1
        yield piece_idx, piece_offset, length, seq_idx, seq_length
        heapq.heappush(
            too_full, (seq_length + length, seq_idx, seq_cost + cost_fn(length))
        )


def build_training_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``ids`` padded to ``capacity`` and its piece ``lengths`` in order."""
    pad_hex = pad_id.to_bytes(4, "little").hex()
    parts = pieces.selectExpr("sequence_id", "struct(offset, length, ids) AS part")
    return (
        parts.groupBy("sequence_id")
        .agg(*exprs("sort_array(collect_list(part)) AS parts"))
        .selectExpr(
            "sequence_id",
            "parts.length AS lengths",
            "rpad(aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)),"
            f" {4 * capacity}, X'{pad_hex}') AS ids",
        )
    )


def _number_duplicates(keys: np.ndarray, serials: np.ndarray) -> np.ndarray:
    """Number the rows that share a key, as a salt that spreads duplicates across pools.

    Heavily duplicated keys use their globally unique ``serials`` instead. Otherwise every chunk
    would send its duplicates to the same few pools.
    """
    order = np.argsort(keys, kind="stable")
    salts = np.empty(len(keys), np.int64)
    counts = np.diff(find_run_bounds(keys[order]))
    key_idx, rank = expand_segments(counts)
    salts[order] = np.where(
        counts[key_idx] > _MAX_LOCAL_DUPLICATES, serials[order], rank
    )
    return salts
