"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from nestcensus.llm import corpus, queries
from nestcensus.llm.close_lines import filter_by_edit_distance
from nestcensus.llm.line_dedup import deduplicate_lines
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_prose,
    words,
    write_corpus,
)


def is_within_edit_distance(a, b, max_edits):
    """Check the edit distance bound by recursively trying each edit at the first mismatch."""
    if max_edits < abs(len(a) - len(b)):
        return False
    mismatch = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    return mismatch is None or any(
        is_within_edit_distance(a[mismatch + i :], b[mismatch + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def add_typos(rng, text, num_edits, alphabet="abé🐣 "):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice([*alphabet, "", ""])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("edits", [0, 1, 2, 4])
def test_banded_edit_distance_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    texts = [
        "".join(rng.choices("ab🐣", k=rng.choice([0, 1, 3, 8, 90])))
        for _ in range(1000)
    ]
    pairs = [(text, add_typos(rng, text, rng.randint(0, edits + 3))) for text in texts]
    matches_df = filter_by_edit_distance(
        spark.createDataFrame(pairs, "x string, y string"), "x", "y", edits
    )
    assert Counter(matches_df.collect()) == Counter(
        (a, b, next(d for d in range(edits + 1) if is_within_edit_distance(a, b, d)))
        for a, b in pairs
        if is_within_edit_distance(a, b, edits)
    )


def assert_matches_brute_force(
    actual_df, texts, max_edits=2, chars_per_edit=6, transitive=False
):
    positions = {}
    for doc_id, lines in enumerate(texts):
        for line_no, line in enumerate(lines):
            if words(line):
                positions.setdefault(line, []).append((doc_id, line_no))
    clusters = {line: {line} for line in positions}
    neighbors = defaultdict(list)
    for a, b in combinations(positions, 2):
        if is_within_edit_distance(
            a, b, min(max_edits, min(len(a), len(b)) // chars_per_edit)
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
            if clusters[a] is not clusters[b]:
                clusters.update(
                    dict.fromkeys(merged := clusters[a] | clusters[b], merged)
                )
    earliest = {
        line: min([line, *neighbors[line]], key=positions.get) for line in positions
    }
    retained_lines = {
        line
        for line, first in earliest.items()
        if first == line or earliest[first] != first
    }
    if transitive:
        retained_lines = {
            min(members, key=positions.get) for members in clusters.values()
        }
    retained_positions = {positions[line][0] for line in retained_lines}

    for (doc_id, lines), row in zip(
        enumerate(texts), sorted(actual_df.collect()), strict=True
    ):
        cluster_positions = [
            sorted(p for x in clusters.get(line, ()) for p in positions[x])
            for line in lines
        ]
        assert row.repeated_lines == [
            (
                line_no,
                *members[0],
                len(neighbors[lines[line_no]]),
                (doc_id, line_no) not in retained_positions,
            )
            for line_no, members in enumerate(cluster_positions)
            if len(members) > 1
        ]
        removed_line_nos = {line.line_no for line in row.repeated_lines if line.removed}
        assert row.text == "\n".join(
            line for n, line in enumerate(lines) if n not in removed_line_nos
        )
        assert row[1:4] == (
            sum(map(bool, cluster_positions)),
            len(removed_line_nos),
            sum(len(neighbors[x]) for x in lines),
        )


def to_document_rows(texts):
    return [(n, "\n".join(lines)) for n, lines in enumerate(texts)]


def make_texts_with_typos():
    rng = random.Random(1)
    base_lines = [
        "Yes.",
        "",
        "aaaaaa",
        "aaaaaaaaaaaaa",
        *(make_prose(n, 1 + n) for n in range(8)),
    ]
    texts = [
        [add_typos(rng, rng.choice(base_lines), rng.randint(0, 4)) for _ in range(6)]
        for _ in range(60)
    ]
    return [*texts, ["z" * length for length in range(80, 0, -2)]]


@pytest.mark.parametrize(
    "options", [(2, 6, False), (3, 2, True), (0, 6, False)], ids=str
)
def test_clusters_links_and_texts_match_brute_force_across_line_lengths(
    spark, monkeypatch, options
):
    monkeypatch.setattr(corpus, "BROADCAST_KEYS", 0)
    docs_df = documents(spark, to_document_rows(make_texts_with_typos()))
    deduped_df = deduplicate_lines(docs_df, *options, tile=3 if options[0] == 2 else 20)
    assert_matches_brute_force(deduped_df, make_texts_with_typos(), *options)


def test_query_keeps_lines_that_only_match_transitively(spark, tmp_path):
    weights = random.Random(2).sample(range(100_000), 300)
    texts = [[f"The shipment weighed {weight} kilograms."] for weight in weights]
    deduped_df = queries.deduplicated_lines(
        spark, write_corpus(tmp_path, to_document_rows(texts))
    )
    assert_matches_brute_force(deduped_df, texts)
    retained_lines = [row.text for row in deduped_df.collect() if row.text]
    assert len(retained_lines) > 100 and all(
        any(is_within_edit_distance(t, line, 2) for line in retained_lines)
        for (t,) in texts
    )


def test_links_between_templated_lines_are_counted_but_not_materialized(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = corpus.materialize

    def materialize_spy(df):
        row_counts.append((materialized_df := original_materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(corpus, "materialize", materialize_spy)
    rows = [
        (n, f"All alike but for {chr(0x4E00 + n)} in the middle") for n in range(600)
    ]
    actual = deduplicate_lines(documents(spark, rows)).collect()
    assert {row.n_links for row in actual} == {599}
    assert [row.doc_id for row in actual if row.text] == [0]
    assert max(row_counts) <= 3 * len(rows)


def test_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1, "y" + "x" * 49_998 + "y")]
    actual = (
        deduplicate_lines(documents(spark, rows)).select("doc_id", "text").collect()
    )
    duplicate_docs = [(None, make_prose(905)), (2**63 - 1, "x" * 50_000)]
    assert Counter(actual) == Counter(
        (r[0], "" if r[:2] in duplicate_docs else r[1] or "") for r in rows
    )


def test_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
