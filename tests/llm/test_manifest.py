"""Tests for the manifest and its versions against Merkle trees fully rebuilt in pure Python."""

import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from nestcensus.llm import queries
from nestcensus.llm.manifest import LEAF_FIELDS, Manifest, hash_leaves
from nestcensus.llm.manifest_files import (
    InvalidManifestError,
    verify_corpus,
    write_manifest,
)
from tests.faults import crash_at_marker
from tests.llm.corpora import (
    make_documents_table,
    documents,
    make_edge_case_rows,
    make_prose,
    write_corpus,
)


def sha256_hex(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(record):
    values = (record[field] for field in LEAF_FIELDS)
    return sha256_hex(
        "-" if v is None else f"{len(str(v).encode())}:{v}" for v in values
    )


def merkle_root_and_proof(nodes, position=0, arity=3):
    """Return the Merkle root and the inclusion proof (sibling hashes, bottom-up) for `position`."""
    proof = []
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        position, child_index = divmod(position, arity)
        proof += (
            sibling_groups[position][:child_index]
            + sibling_groups[position][child_index + 1 :]
        )
        nodes = [sha256_hex(siblings) for siblings in sibling_groups]
    return nodes[0], proof


def group_by_source(rows):
    records = make_documents_table(rows).to_pylist()
    records.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, leaf_hash(r)))
    sources = sorted(
        {r["source"] for r in records}, key=lambda s: (s is not None, s or "")
    )
    return [[r for r in records if r["source"] == source] for source in sources]


def expected_proofs(rows):
    groups = group_by_source(rows)
    subroots = [
        merkle_root_and_proof([leaf_hash(record) for record in group])[0]
        for group in groups
    ]
    for group_index, group in enumerate(groups):
        leaves, (root, subroot_proof) = [
            leaf_hash(record) for record in group
        ], merkle_root_and_proof(subroots, group_index)
        for position, record in enumerate(group):
            doc_id, text = record["doc_id"], record["text"]
            if (
                text
                and doc_id is not None
                and zlib.crc32(str(doc_id).encode()) % 2 == 0
            ):
                record = record | {"text": text.replace("\n", "")}
            subroot = merkle_root_and_proof(
                [*leaves[:position], leaf_hash(record), *leaves[position + 1 :]]
            )[0]
            recomputed_root = merkle_root_and_proof(
                [*subroots[:group_index], subroot, *subroots[group_index + 1 :]]
            )[0]
            proof_hash = sha256_hex(
                merkle_root_and_proof(leaves, position)[1] + subroot_proof
            )
            yield doc_id, leaves[position], subroots[
                group_index
            ], root, proof_hash, recomputed_root, recomputed_root == root


def make_corpus_rows():
    sizes = {
        "one": 1,
        "two": 2,
        "three": 3,
        "four": 4,
        "ten": 10,
        "Z": 27,
        "～": 28,
        "🐣": 82,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 7 % 157, make_prose(n, 20 + n % 20), "aa", source)
        for n, source in enumerate(sources)
    ]
    return make_edge_case_rows() + rows


@pytest.mark.parametrize(
    "rows",
    [
        make_corpus_rows(),
        [(4, "a lone\nleaf", None, None)],
        [(n, f"line\n{n}", "aa", "hot" if n < 730 else f"s{n}") for n in range(1460)],
    ],
    ids=["odd rows", "one row", "more than a block"],
)
def test_proofs_and_versions_match_full_tree_rebuild(spark, tmp_path, rows):
    actual = queries.manifest_proofs(spark, write_corpus(tmp_path, rows)).collect()
    assert Counter(actual) == Counter(expected_proofs(rows))
    assert not all(row.verified for row in actual)


@pytest.mark.parametrize(("arity", "block_height"), [(3, 1), (2, 3)])
def test_version_copies_one_path_and_shares_other_nodes(spark, arity, block_height):
    update_exprs = {"lang": "IF(doc_id % 3 = 0, 'zz', lang)"}
    leaves_df = hash_leaves(documents(spark, make_corpus_rows()), update_exprs)
    manifest = Manifest(leaves_df, arity, block_height)
    shared_nodes = dict(manifest.nodes().collect())

    def get_leaves(node, nodes):
        children = nodes.get(node)
        return (
            [leaf for child in children for leaf in get_leaves(child, nodes)]
            if children
            else [node]
        )

    groups = [
        [leaf_hash(record) for record in group]
        for group in group_by_source(make_corpus_rows())
    ]
    subroots = [merkle_root_and_proof(group, arity=arity)[0] for group in groups]
    assert sorted(row.subroot for row in manifest.subroots().collect()) == sorted(
        subroots
    )
    assert manifest.root() == merkle_root_and_proof(subroots, arity=arity)[0]
    original_leaves = get_leaves(manifest.root(), shared_nodes)
    assert original_leaves == sum(groups, [])

    rows = manifest.versions(leaves_df).collect()
    assert len(rows) == len(original_leaves)
    for row in rows:
        if row.doc_id is None or row.doc_id % 3:
            assert (row.new_leaf, row.copied, row.version_root) == (None, None, None)
            continue
        copied_nodes = dict(row.copied)
        assert (
            len(copied_nodes) == len(row.ancestors)
            and not copied_nodes.keys() & shared_nodes.keys()
        )
        updated_leaves = [
            row.new_leaf if leaf == row.leaf else leaf for leaf in original_leaves
        ]
        assert (
            get_leaves(row.version_root, shared_nodes | copied_nodes) == updated_leaves
        )


def test_verify_corpus_reports_changed_missing_and_unlisted_rows(spark, tmp_path):
    rows = make_edge_case_rows()
    manifest_dir = tmp_path / "release [1]"
    root = write_manifest(documents(spark, rows), str(manifest_dir))
    subroots = [
        merkle_root_and_proof([leaf_hash(record) for record in group])[0]
        for group in group_by_source(rows)
    ]
    assert root == merkle_root_and_proof(subroots)[0]
    assert root in pq.read_table(manifest_dir / "nodes")["digest"].to_pylist()
    assert (
        verify_corpus(documents(spark, rows[::-1]), str(manifest_dir), root).collect()
        == []
    )

    # Simulate tampering: replace a null text with "", drop a duplicate and a null-ID row, and duplicate another row.
    tampered_rows = [(901, "", None, None), *rows[1:5], rows[6], *rows[8:], rows[2]]
    assert set(
        verify_corpus(documents(spark, tampered_rows), str(manifest_dir)).collect()
    ) == {
        (901, None, 1, 1, "changed"),
        (905, "books", 1, 0, "missing"),
        (None, None, 1, 0, "missing"),
        (903, "web", 0, 1, "unlisted"),
    }


def test_verify_corpus_requires_complete_manifest_with_trusted_root(spark, tmp_path):
    empty_df = documents(spark, [])
    manifest_dir = str(tmp_path)
    with crash_at_marker(f"{manifest_dir}/.manifest.json", written=True):
        write_manifest(empty_df, manifest_dir)
    with pytest.raises(InvalidManifestError, match="no finished manifest"):
        verify_corpus(empty_df, manifest_dir)
    assert write_manifest(empty_df, manifest_dir) is None
    with pytest.raises(FileExistsError):
        write_manifest(empty_df, manifest_dir)
    with pytest.raises(InvalidManifestError, match="lead to None"):
        verify_corpus(empty_df, manifest_dir, trusted_root=sha256_hex("another corpus"))


def test_empty_input(spark, tmp_path):
    assert queries.manifest_proofs(spark, write_corpus(tmp_path, [])).collect() == []
    assert Manifest(hash_leaves(documents(spark, []))).root() is None
