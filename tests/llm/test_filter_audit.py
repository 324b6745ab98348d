"""Tests that the filter audit matches applying the filters sequentially in every order."""

import re
from collections import Counter
from itertools import permutations

import pytest

from nestcensus.llm import filter_audit, queries
from nestcensus.llm.filter_audit import audit_filters, flag_filter_failures
from nestcensus.session import settings
from tests.comparing import assert_tables_equal
from tests.llm.corpora import (
    documents,
    make_low_quality_text,
    make_labels_table,
    make_edge_case_rows,
    make_prose,
    run_sql,
    words,
    write_corpus,
)


def get_failed_filters(rows):
    """Yield the set of filter IDs (A-E) that each row fails."""
    sort_keys = [(row[0] is None, row[0] or 0) for row in rows]
    texts = [row[1] or "" for row in rows]
    for sort_key, text in zip(sort_keys, texts):
        doc_words = words(text)
        failure_flags = {
            "A": len(doc_words) < 50,
            "B": 100 * len(set(doc_words)) < 65 * len(doc_words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": any(symbol in text for symbol in "#$%&*|"),
            "E": any(k < sort_key and t == text for k, t in zip(sort_keys, texts)),
        }
        yield {filter_id for filter_id, failed in failure_flags.items() if failed}


def apply_filters_sequentially(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    flagged_docs = [
        (row[3] or "", row[0], failed)
        for row, failed in zip(rows, get_failed_filters(rows))
    ]
    steps, shapley = [], Counter()
    for source in {doc[0] for doc in flagged_docs}:
        source_docs = [doc[1:] for doc in flagged_docs if doc[0] == source]
        for order in map("".join, permutations("ABCDE")):
            remaining = source_docs
            for step, filter_id in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                shapley[source, filter_id] += len(removed_ids)
                redundant = sum(filter_id in failed for _, failed in source_docs) - len(
                    removed_ids
                )
                unique = sum(failed == {filter_id} for _, failed in source_docs)
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        source,
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
    return [
        (*row, shapley[row[0], row[1][row[2] - 1]], row[1][row[2] - 1]) for row in steps
    ]


def corpus():
    distinct_words = [f"w{n}" for n in range(65)]
    texts = [
        *(make_prose(n, 30 + n) for n in range(40)),
        *(make_low_quality_text(n, 20 + 5 * n) for n in range(16)),
        *(" ".join(distinct_words[:size]) for size in (49, 50)),
        *(" ".join((distinct_words[:size] * 2)[:100]) for size in (64, 65)),
        *("A" + "🐣" * size for size in (18, 19)),
        "É" * 9,
        "one\N{NO-BREAK SPACE}word " * 30,
        make_prose(3, 33) + " ",
    ]
    texts += texts[::3]
    sources = ["web", "books", None, ""]
    return [
        *make_edge_case_rows(),
        *((500 - n, text, "aa", sources[n % 4]) for n, text in enumerate(texts)),
    ]


def test_audit_steps_match_sequential_filtering(spark, tmp_path):
    labels = [(500 - n, n % 2, int(n % 5 == 0)) for n in range(70)]
    labels += [
        (905, 1, None),
        (905, 0, 1),
        (905, 1, 1),
        (None, 1, 1),
        (901, None, 2),
        (7, 1, 1),
    ]
    corpus_dir = write_corpus(tmp_path, corpus(), labels)
    actual = queries.filter_interactions(spark, corpus_dir).toArrow()
    rows = zip(*(column.to_pylist() for column in actual.columns))
    assert sorted(rows) == sorted(apply_filters_sequentially(corpus(), labels))
    assert_tables_equal(actual, run_sql(queries.FILTER_INTERACTIONS_SQL, corpus_dir))


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(queries.FILTER_INTERACTIONS_SQL, sample("0.01"))
    assert_tables_equal(queries.filter_interactions(spark, sample("0.01")), expected)


@pytest.mark.parametrize("text_hash", ["xxhash64(text)", "bigint(length(text) % 3)"])
def test_salts_hot_keys_and_does_not_flag_hash_collisions(
    spark, monkeypatch, text_hash
):
    rows = corpus() + [(1000 + n, "the same again", "aa", "web") for n in range(300)]
    salt_counts = Counter()
    original_store = filter_audit.store

    def store_spy(df):
        stored_df = original_store(df)
        if "salt" in stored_df.columns:
            salt_counts.update(
                stored_df.filter("text = 'the same again'").select("salt").collect()
            )
        return stored_df

    monkeypatch.setattr(filter_audit, "store", store_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        flagged_rows = flag_filter_failures(
            documents(spark, rows), text_hash=text_hash
        ).collect()
    assert Counter((row.doc_id, row.failed) for row in flagged_rows) == Counter(
        (row[0], sum(1 << "ABCDE".index(filter_id) for filter_id in failed))
        for row, failed in zip(rows, get_failed_filters(rows))
    )
    assert salt_counts.total() == 300 and max(salt_counts.values()) < 50


def test_supports_custom_rules_and_filter_orders(spark):
    docs_df = documents(spark, [(1, "x"), (2, "x"), (3, "x y"), (4, "x y"), (5, None)])
    rules = {"s": "size(words) < 2", "n": "get(words, 0) = 'x'"}
    labels_df = spark.createDataFrame(make_labels_table([]))
    audit_df = audit_filters(docs_df, labels_df, rules, "c", ["cs"]).orderBy("step")
    assert audit_df.select(
        "filter", "kept", "removed", "redundant", "shapley"
    ).collect() == [
        ("c", 3, 2, 0, 2 + 3),
        ("s", 1, 2, 1, 3 + 2 + 6),
    ]
    with pytest.raises(ValueError, match="of its own"):
        audit_filters(docs_df, labels_df, rules, "s")


def test_empty_input(spark, tmp_path):
    assert (
        queries.filter_interactions(spark, write_corpus(tmp_path, [])).collect() == []
    )
