"""Test the columns that jobs derive from operator output against pure Python references."""

import struct
import zlib
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from nestcensus.llm import queries
from tests.llm import test_mixing, test_simhash
from tests.llm.corpora import make_edge_case_rows, make_prose, words, write_corpus

ROWS = list(
    enumerate(
        [
            *(row[1] for row in make_edge_case_rows()),
            *(" the" * n for n in (1023, 1024, 1025)),
        ]
    )
)
ROWS += [(n, make_prose(n, 7 * n)) for n in range(20, 80)]


def test_packed_pieces(spark, tmp_path, encode):
    tokens_by_doc = {doc_id: [*encode(text), 0] for doc_id, text in ROWS}
    pieces = queries.packed_pieces(spark, write_corpus(tmp_path, ROWS)).collect()
    doc_offsets, seq_lengths = Counter(), Counter()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *token_ids)
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert (
        max(seq_lengths.values()) == 1024
        and len(seq_lengths) <= seq_lengths.total() // 1024 + 2
    )


def test_token_counts(spark, tmp_path, encode):
    counts_df = queries.token_counts(spark, write_corpus(tmp_path, ROWS))
    actual = counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in ROWS
    ]
    assert sorted(actual) == [(*row, row[2] > 1024) for row in expected]
    assert {1024, 1025} <= {row.n_tokens for row in actual}


def test_near_duplicates(spark, tmp_path):
    actual = queries.near_duplicates(
        spark, write_corpus(tmp_path, test_simhash.ROWS)
    ).collect()
    expected = test_simhash.expected_rows()
    assert Counter(actual) == Counter(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )


def sampling_hash(doc_id, text):
    """Return the signed hash of seed 0 and the document key, chaining XXH64 as Spark does."""
    fields = [struct.pack("<i", 0), struct.pack("<i", doc_id is None)]
    fields += [] if doc_id is None else [struct.pack("<q", doc_id)]
    digest = 42
    for field in (
        *fields,
        struct.pack("<Q", xxh64_intdigest((text or "").encode(), 42)),
    ):
        digest = xxh64_intdigest(field, digest)
    return digest - (digest >> 63 << 64)


def test_source_mix(spark, tmp_path):
    docs_by_source = defaultdict(list)
    targets = test_mixing.expected_source_targets(test_mixing.ROWS)
    for doc_id, text, _, source in sorted(
        test_mixing.ROWS, key=lambda row: sampling_hash(*row[:2])
    ):
        docs_by_source[source].append((doc_id, len(words(text))))
    expected = Counter()
    for source, docs in docs_by_source.items():
        remaining, sampled_counts = int(targets[source] + 0.5), [0] * len(docs)
        for i in 3 * list(range(len(docs))):
            allocated = min(docs[i][1], remaining)
            sampled_counts[i], remaining = (
                sampled_counts[i] + allocated,
                remaining - allocated,
            )
        total = sum(size for _, size in docs)
        expected.update(
            (*doc, total, count) for doc, count in zip(docs, sampled_counts)
        )

    actual = queries.source_mix(
        spark, write_corpus(tmp_path, test_mixing.ROWS)
    ).collect()
    assert Counter((*row[:3], row.taken) for row in actual) == expected
    assert [row.target for row in actual] == pytest.approx(
        [targets[row.source] for row in actual]
    )
