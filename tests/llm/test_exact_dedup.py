"""Tests that streaming deduplication groups equal texts regardless of batching or hash collisions."""

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from nestcensus.llm import locators, queries
from nestcensus.llm.exact_dedup import (
    DedupStream,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from nestcensus.session import settings
from nestcensus.sources.csv_files import escape_glob_path
from tests.comparing import assert_tables_equal
from tests.faults import crash_at_marker
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_table,
    documents,
    make_edge_case_rows,
    run_sql,
)


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from ((doc_id, ids[0], len(ids), n == 0) for n, doc_id in enumerate(ids))


def test_handles_late_duplicates_and_hash_collisions_after_crash(spark, tmp_path):
    source_dir = tmp_path / "arrivals"
    state_dir = str(tmp_path / "state")
    source_dir.mkdir()
    early_rows = [
        (50, "a b"),
        (51, "a\t\nb"),
        (52, "x y"),
        (53, " a b"),
        *make_edge_case_rows(),
    ]
    late_rows = [
        (3, "a  b"),
        (4, "x\vy"),
        (5, "A b"),
        (6, "a b"),
        (7, "new one"),
        (999, ""),
    ]

    def make_stream():
        return DedupStream(
            spark, str(source_dir), state_dir, digest="binary(string(length(text)))"
        )

    pq.write_table(
        make_documents_table(early_rows), source_dir / "first [1] 100%.parquet"
    )
    make_stream().catch_up()
    pq.write_table(make_documents_table(late_rows), source_dir / "second.parquet")
    os.utime(source_dir / "second.parquet", (1e9, 1e9))
    with crash_at_marker("finished/batch-1"):
        make_stream().catch_up()
    with crash_at_marker("verified/batch-1"):
        make_stream().catch_up()
    groups = make_stream().catch_up().groups().collect()
    assert Counter(row[:4] for row in groups) == Counter(
        expected_duplicate_groups(early_rows + late_rows)
    )
    verdicts = {row.doc_id: row[3:] for row in make_stream().verdicts().collect()}
    assert verdicts[3] == (50, True, None)
    assert verdicts[4] == (50, True, "x y")
    assert verdicts[7] == (7, False, None)


@pytest.fixture
def reads(monkeypatch):
    """Count how many times each source file is scanned to fetch texts by locator."""
    read_counts = Counter()
    original_scan = locators._scan

    def scan_spy(bitmaps, files, *args):
        read_counts.update(
            file.rpartition("/")[2] for file in files if "/crawl/" in file
        )
        return original_scan(bitmaps, files, *args)

    monkeypatch.setattr(locators, "_scan", scan_spy)
    return read_counts


def test_does_not_rescan_files_on_every_batch_or_call(spark, tmp_path, reads):
    (source_dir := tmp_path / "crawl").mkdir()
    rows_by_file = [
        [(100 * n + k, f"text {k}") for k in range(n + 1)] for n in range(11)
    ]
    for file_index, rows in enumerate(rows_by_file):
        pq.write_table(make_documents_table(rows), source_dir / f"{file_index}.parquet")
        os.utime(
            source_dir / f"{file_index}.parquet", (1e9 + file_index, 1e9 + file_index)
        )
    stream = DedupStream(spark, str(source_dir), str(tmp_path / "state"))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        stream.catch_up(files_per_batch=1)
    assert len(list(tmp_path.glob("state/finished/batch-*"))) == 11
    assert len(reads) == 11 and max(reads.values()) == 2

    reads.clear()
    rows_by_file.append([(-k, f"text  {k}") for k in range(10)])
    pq.write_table(make_documents_table(rows_by_file[-1]), source_dir / "late.parquet")
    groups = stream.catch_up().catch_up().groups().collect()
    assert reads == {"late.parquet": 1}
    assert Counter(row[:4] for row in groups) == Counter(
        expected_duplicate_groups(sum(rows_by_file, []))
    )


@pytest.mark.parametrize("name", ["crawl,2024", "a {b} [1] 50%*"])
def test_directory_name_is_not_treated_as_glob(spark, tmp_path, name):
    (source_dir := tmp_path / name / name).mkdir(parents=True)
    pq.write_table(
        make_documents_table([(1, "a"), (2, "a"), (3, "a")]),
        source_dir / "part.parquet",
    )
    assert [
        row.keep_id
        for row in find_exact_duplicate_groups(spark, str(source_dir)).collect()
    ] == [1] * 3
    assert (
        drop_exact_duplicates(
            spark.read.parquet(escape_glob_path(str(source_dir)))
        ).count()
        == 1
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    deduped = drop_exact_duplicates(documents(spark, make_edge_case_rows())).collect()
    assert Counter(row.doc_id for row in deduped) == Counter(
        g[0] for g in expected_duplicate_groups(make_edge_case_rows()) if g[3]
    )
    assert all(
        row[:4] in make_edge_case_rows() and list(row[5:]) == CONFLICTING_COLUMNS
        for row in deduped
    )


def test_streams_parquet_directory_in_place_unless_filtered(spark, tmp_path):
    pq.write_table(
        make_documents_table([(1, "a"), (2, "a"), (3, "a")]), tmp_path / "part.parquet"
    )
    docs_df = spark.read.parquet(str(tmp_path))
    deduped_df = drop_exact_duplicates(docs_df)
    assert set(docs_df.inputFiles()) <= set(deduped_df.inputFiles())
    assert [row.doc_id for row in deduped_df.collect()] == [1]
    assert [
        row.doc_id
        for row in drop_exact_duplicates(docs_df.filter("doc_id > 1")).collect()
    ] == [2]


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(queries.EXACT_DUPLICATES_SQL, sample("0.01"))
    assert_tables_equal(queries.exact_duplicates(spark, sample("0.01")), expected)


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
