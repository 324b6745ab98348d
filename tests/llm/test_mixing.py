"""Tests for source mixing against a reference that iteratively redistributes excess word budget."""

from collections import Counter

import pytest

from nestcensus.llm.mixing import (
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
    with_prefix_sums,
)
from nestcensus.session import settings
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    make_prose,
    words,
)

ROWS = [
    *make_edge_case_rows(),
    *((n, make_prose(n, 20 + n), "aa", f"s{min(n % 9, 3)}") for n in range(150)),
    *[(7, make_prose(7, 3000), "aa", "same")] * 3,
]


def expected_source_targets(rows):
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += len(words(text))
    sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        words_per_weight = (word_counts.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * word_counts[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * word_counts[source]
            del weights[source]


@pytest.fixture(scope="module")
def weights(spark):
    return assign_cyclic_weights(documents(spark, ROWS), (1, 2, 3))


@pytest.fixture(scope="module")
def plan(spark, weights):
    return plan_mix(documents(spark, ROWS), weights).collect()


def test_each_source_meets_target_word_count(plan):
    assert Counter(row[:2] for row in plan) == Counter(
        (r[0], len(words(r[1]))) for r in ROWS
    )
    for source, target in expected_source_targets(ROWS).items():
        source_rows = [row for row in plan if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert all(0 <= n <= min(3, int(min(epochs)) + 1) for n in epochs)
        assert sum(n % 1 > 0 for n in epochs) <= 1


def test_mixed_documents_match_plan_regardless_of_row_order(spark, weights, plan):
    docs_df = documents(spark, ROWS[::-1])
    mixed_df = mix_documents(docs_df, weights, length_column="n_chars")
    assert mixed_df.dtypes == docs_df.dtypes
    word_count_diffs = Counter()
    for row in mixed_df.collect():
        assert any(r[0] == row.doc_id and r[1].startswith(row.text) for r in ROWS)
        assert row[4:] == (len(row.text), *CONFLICTING_COLUMNS)
        word_count_diffs[row.doc_id, row.source] += len(words(row.text))
    for row in plan:
        word_count_diffs[row.doc_id, row.source] -= row.taken
    assert not any(word_count_diffs.values())


def test_prefix_sums_span_range_partitions_of_large_group(spark):
    df = spark.range(300).selectExpr("id", "if(id % 10 = 0, 'small', NULL) AS kind")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = with_prefix_sums(df, ["id"], {"before": "id"}, ["kind"]).collect()
    assert len(actual) == 300
    for row in actual:
        assert row.before == sum(
            other.id for other in actual if other.kind == row.kind and other.id < row.id
        )


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3))).collect() == []
