"""Test SimHash grouping against a reference implementation and all-pairs fingerprint comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from nestcensus.llm import simhash
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    make_prose,
    words,
)

BASE_WORDS = words(make_prose(1, 300))
ROWS = [
    *make_edge_case_rows(),
    *(
        (n, " ".join([*BASE_WORDS[: 7 * n], "changed", *BASE_WORDS[7 * n :]]))
        for n in range(40)
    ),
    *enumerate(["Two WORDS", "two\nwords", "É", "é", "a b c d e"], 40),
]


def reference_simhash(text):
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def expected_rows():
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in ROWS]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = connected_components(fingerprints, near_duplicate_pairs(fingerprints))
    for doc_id, fp in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**12])
def test_near_duplicate_fingerprints_share_a_bucket_at_any_corpus_size(count):
    masks = simhash.build_block_masks(4, count)
    rng = random.Random(count)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


@pytest.mark.parametrize("tile", [2000, 20], ids=["whole", "tiled"])
def test_spanning_links_give_same_components_as_all_pairs_comparison(spark, tile):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    edges = simhash.find_spanning_links(fingerprints_df, 4, tile).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, near_duplicate_pairs(fingerprints)
    )


def test_fingerprints_and_components_match_reference(spark):
    actual = simhash.find_near_duplicate_groups(documents(spark, ROWS)).collect()
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == Counter(expected_rows())


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    deduplicated = simhash.drop_near_duplicates(documents(spark, ROWS)).collect()
    component_ids = {fp: component_id for _, fp, component_id in expected_rows()}
    components = connected_components(
        component_ids, near_duplicate_pairs(component_ids)
    )
    expected = {(component_ids[fp], min(components[fp])) for fp in component_ids}
    assert Counter(
        (r.doc_id, min(components[reference_simhash(r.text)])) for r in deduplicated
    ) == Counter(expected)
    assert all(list(row[5:]) == CONFLICTING_COLUMNS for row in deduplicated)


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
