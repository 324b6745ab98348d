"""Tests that streaming results match batch results regardless of file order or crashes."""

import random
import re

import pytest
from nestcensus.sources.keyed_table import KeyedTable
from nestcensus.streaming.batches import merge_partial_aggregates, deduplicate_stream

STREAMED_TABLES = {
    "stream_breeding_pairs": "broods",
    "stream_event_upsert": "broods",
    "stream_laying_weeks": "broods",
    "stream_entry_sessions": "broods",
    "stream_corrected_pairs": "brood_updates",
    "stream_file_intake": "csv_deliveries",
    "stream_site_radius": "nest_locations",
}


def test_deduplication_uses_only_row_digests(spark, capsys):
    input_df = spark.range(30_000, numPartitions=2).selectExpr(
        "nullif(id % 5, 0) AS n", "'x' AS note"
    )
    deduplicated_df = deduplicate_stream(input_df, ["n", "note"])
    assert sorted(row.n or 0 for row in deduplicated_df.collect()) == [0, 1, 2, 3, 4]
    assert deduplicated_df.columns == input_df.columns
    deduplicated_df.explain()
    assert set(
        re.findall(r"_first_of_equals\((\w+)#\d+\)", capsys.readouterr().out)
    ) == {"digest"}


def test_batch_reads_and_compacts_only_affected_partition(spark, tmp_path):
    def open_table():
        columns = {"season": "int", "n": "bigint"}
        return KeyedTable(
            spark, str(tmp_path), columns, ["season"], "season", compact_after=2
        )

    open_table().initialise(
        spark.sql("VALUES (2019, 5), (2020, 7), (NULL, 1) AS t (season, n)")
    )
    (unaffected_file,) = tmp_path.glob("data/*/part=2019/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    # Corrupt the 2019 partition so that any job that reads it fails.
    unaffected_file.write_bytes(b"unreadable")
    for batch_label in ("batch-0", "batch-1"):
        merge_partial_aggregates(
            open_table(),
            spark.sql("SELECT 2020 AS season, 1L AS n"),
            batch_label,
            "sum(n) AS n",
        )
    unaffected_file.write_bytes(original_bytes)
    assert [
        partition.name for partition in tmp_path.glob("data/*.compaction.*/part=*")
    ] == ["part=2020"]
    assert dict(open_table().read().collect()) == {2019: 5, 2020: 9, None: 1}
