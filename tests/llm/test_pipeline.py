"""End-to-end tests for the corpus pipeline, from raw documents to packed pieces."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from nestcensus.llm import corpus, locators
from nestcensus.session import settings
from tests.llm.corpora import (
    make_documents_table,
    make_low_quality_text,
    make_edge_case_rows,
    make_prose,
    write_corpus,
)


def run(spark, corpus_dir, rows):
    return corpus_pipeline.run_pipeline(spark, write_corpus(corpus_dir, rows)).collect()


@pytest.mark.parametrize(
    "bound", [1_000_000, 0], ids=["small", "beyond every broadcast"]
)
def test_pipeline_applies_all_stages(spark, tmp_path, encode, monkeypatch, bound):
    monkeypatch.setattr(corpus, "BROADCAST_KEYS", bound)
    monkeypatch.setattr(locators, "BROADCAST_WORDS", bound)
    original = make_prose(1, 3000)
    texts = [
        original,
        original.replace(" ", "  "),
        original.lower(),
        make_low_quality_text(0),
        "Short.",
        make_prose(2),
    ]
    rows = [
        (n, text, "aa", "news") for n, text in enumerate(texts)
    ] + make_edge_case_rows()
    pieces = run(spark, tmp_path, rows)
    assert {piece.doc_id for piece in pieces} == {0, 5, 904, 905, None}
    # The small source is upsampled to three epochs and the large source is downsampled.
    token_counts = {
        n: sum(piece.length for piece in pieces if piece.doc_id == n) for n in (0, 904)
    }
    assert token_counts[0] == 3 * (len(encode(original)) + 1)
    tokens_per_epoch = Counter(
        p.serial for p in pieces if p.doc_id == 0 for _ in range(p.length)
    )
    assert list(tokens_per_epoch.values()) == [token_counts[0] // 3] * 3
    assert 0 < token_counts[904] < len(encode(make_prose(904, 30_000)))


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies]
)
def test_retained_texts_are_not_shuffled_when_many_rows_are_dropped(
    spark, tmp_path, monkeypatch, stage
):
    for file_index in range(10):
        rows = [
            (n, make_prose(n - n % 3, 30))
            for n in range(100 * file_index, 100 * file_index + 100)
        ]
        pq.write_table(make_documents_table(rows), tmp_path / f"{file_index}.parquet")
    scan_dfs, original_scan = [], locators._scan
    monkeypatch.setattr(
        locators,
        "_scan",
        lambda *args: scan_dfs.append(original_scan(*args)) or scan_dfs[-1],
    )
    monkeypatch.setattr(locators, "BROADCAST_WORDS", 4)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = stage(spark, spark.read.parquet(str(tmp_path)), "")
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in scan_dfs]
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(0, 1000, 3))
    assert len(plans) >= 5 and not any(re.search(r"\bExchange", plan) for plan in plans)


def test_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
