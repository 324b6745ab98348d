"""Tests that sequence packing preserves all tokens, limits padding and balances cost."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from nestcensus.llm.corpus import store
from nestcensus.llm.packing import (
    assign_pieces_to_sequences,
    pack_documents,
    build_training_sequences,
)
from tests.llm.corpora import documents, make_edge_case_rows, make_prose

ROWS = [
    *make_edge_case_rows(),
    *((n, make_prose(n, 5 + 3 * n)) for n in range(100)),
    (100, "a <|endoftext|> b"),
]


def cost(length):
    return length + length**2 / 10


@pytest.fixture(scope="module")
def pieces(spark):
    return store(pack_documents(documents(spark, ROWS), 256, pool_bytes=100_000))


def test_assigns_pieces_by_lowest_cost_not_free_space():
    assignments = list(assign_pieces_to_sequences([12, 7, 6, 5], 20, cost, min_cut=1))
    assert assignments == [
        (0, 0, 12, 0, 0),
        (1, 0, 7, 1, 0),
        (2, 0, 6, 1, 7),
        (3, 0, 5, 1, 13),
    ]


def test_splits_oversized_piece_unless_gaps_are_below_min_cut():
    assert list(assign_pieces_to_sequences([7, 7, 6], 10, cost, min_cut=3))[2:] == [
        (2, 0, 3, 0, 7),
        (2, 3, 3, 1, 7),
    ]
    assert list(assign_pieces_to_sequences([7, 7, 6], 10, cost, min_cut=4))[2:] == [
        (2, 0, 6, 2, 0)
    ]


def test_assignments_match_brute_force_search():
    lengths = random.Random(0).choices(range(1, 65), k=400)
    token_counts = Counter()
    costs = Counter(dict.fromkeys(range(-(-sum(lengths) // 64)), 0))
    for piece, start, length, sequence_id, offset in assign_pieces_to_sequences(
        lengths, 64, cost, min_cut=4
    ):
        if candidates := [
            s for s in costs if token_counts[s] + lengths[piece] - start <= 64
        ]:
            assert (sequence_id, length) == (
                min(candidates, key=costs.get),
                lengths[piece] - start,
            )
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
        costs[sequence_id] += cost(length)
    assert token_counts.total() == sum(lengths)
    assert max(token_counts.values()) == 64


def test_each_token_appears_in_exactly_one_piece(pieces, encode):
    expected = Counter()
    for doc_id, text, *_ in ROWS:
        token_ids = [*encode(text), 0]
        expected.update(
            (doc_id, len(token_ids), *token) for token in enumerate(token_ids)
        )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces.collect()
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )


def test_sequences_are_contiguous_padded_and_nearly_full(pieces):
    unpadded = defaultdict(bytes)
    for piece in pieces.orderBy("offset").collect():
        assert 4 * piece.offset == len(unpadded[piece.sequence_id])
        assert 4 * piece.length == len(piece.ids)
        unpadded[piece.sequence_id] += piece.ids
    sequences = {
        row.sequence_id: row.ids
        for row in build_training_sequences(pieces, 256).collect()
    }
    assert sequences == {
        sequence_id: ids.ljust(1024, b"\0") for sequence_id, ids in unpadded.items()
    }
    assert sum(map(len, unpadded.values())) > 0.98 * 1024 * len(unpadded)


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_duplicate_rows_across_partitions_do_not_skew_pools(spark):
    docs_df = spark.range(0, 400, 1, 20).selectExpr(
        "7L AS doc_id", "'the same row' AS text"
    )
    pieces_df = pack_documents(docs_df, pool_bytes=300)
    pools_df = pieces_df.selectExpr(
        "shiftright(sequence_id, 28) AS pool", "length", "doc_tokens"
    )
    pool_totals = pools_df.groupBy("pool", "doc_tokens").sum("length").collect()
    docs_per_pool = [tokens / doc_tokens for _, doc_tokens, tokens in pool_totals]
    assert sum(docs_per_pool) == 400
    assert max(docs_per_pool) < 20
