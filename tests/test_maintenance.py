"""Tests for table maintenance with replayed, stale and interrupted updates."""

from datetime import timedelta

import pytest
from nestcensus.plans import maintenance, quality
from nestcensus.sources.keyed_table import KeyedTable
from nestcensus.statements import load_statement
from tests.comparing import assert_tables_equal, run_sql
from tests.faults import crash_at_marker
from tests.networks import (
    BASE_TIMESTAMP,
    append_table_file,
    make_brood,
    update,
    write_tables,
)


def read_latest_changes(spark, table_path):
    return spark.read.parquet(str(max((table_path / "data").iterdir())))


def test_keyed_table_upserts_are_idempotent_per_label_across_compaction(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), {"k": "string", "v": "int"}, ["k"], compact_after=3
        )

    def make_df(values):
        return spark.sql(f"VALUES {values} AS t (k, v)")

    assert open_table().read().collect() == []
    open_table().initialise(
        make_df("('a', 1), ('a', 1), ('b', 2), ('b', 3), (NULL, 4)")
    )
    open_table().upsert(make_df("('b', 5), (NULL, 6), ('c', 7)"), "one")
    with crash_at_marker(".two."):
        open_table().upsert(make_df("('a', 99)"), "two")
    open_table().upsert(make_df("('c', 0), (NULL, 8)"), "two", delete_if="v = 0")
    assert_tables_equal(
        open_table().read(), make_df("('a', 1), ('a', 1), ('b', 5), (NULL, 8)")
    )

    open_table().upsert(make_df("('d', 9)"), "three")
    open_table().upsert(make_df("('b', 99)"), "one")
    open_table().initialise(make_df("('z', 99)"))
    assert all("compaction" in file for file in open_table().read().inputFiles())
    assert_tables_equal(
        open_table().read(),
        make_df("('a', 1), ('a', 1), ('b', 5), (NULL, 8), ('d', 9)"),
    )


def test_stale_update_in_later_feed_does_not_overwrite_newer_update(spark, tmp_path):
    feeds = [
        [update(1, 5, make_brood(1), "delete"), update(2, 5, make_brood(2), "delete")],
        [
            update(3, 4, make_brood(1, remarks="outdated")),
            update(4, 5, make_brood(2, remarks="restored")),
        ],
    ]
    for feed_index, feed in enumerate(feeds):
        broods = [make_brood(1), make_brood(2), make_brood(3)]
        data_dir = write_tables(
            tmp_path / str(feed_index), broods=broods, brood_updates=feed
        )
        merged_df = maintenance.merge_brood_updates(
            spark, data_dir, str(tmp_path / "store")
        )
    assert dict(merged_df.select("broodid", "remarks").collect()) == {
        2: "restored",
        3: None,
    }


def test_refresh_writes_only_changed_events(spark, tmp_path):
    broods = [make_brood(1), make_brood(2, popid="OLD"), make_brood(3, popid="STILL")]
    updates = [
        update(1, 1, make_brood(2, popid="VIA")),
        update(2, 1, make_brood(1, remarks="no effect")),
    ]
    data_dir = write_tables(tmp_path / "in", broods=broods, brood_updates=updates)

    def refresh_and_get_changes():
        stored_df = maintenance.refresh_events(spark, data_dir, str(tmp_path))
        assert_tables_equal(
            stored_df, run_sql(load_statement("corrected_events"), data_dir)
        )
        changes_df = read_latest_changes(spark, tmp_path / "event_measures")
        return dict(changes_df.select("popid", "deleted").collect())

    assert refresh_and_get_changes() == {"OLD": True, "VIA": False}
    assert refresh_and_get_changes() == {}
    append_table_file(data_dir, "brood_updates", [update(3, 2, make_brood(2))])
    assert refresh_and_get_changes() == {"VIA": True, "AAA": False}


@pytest.mark.parametrize("marker", ["2024/STAGED", "2024/FINISHED"])
def test_resumed_backfill_does_not_double_count_or_rewrite_other_partitions(
    spark, tmp_path, marker
):
    arrivals = [
        (2019, -400),
        (2020, -1),
        (None, -1),
        (2020, 400),
        (None, 400),
        (2024, 400),
    ]
    broods = [
        make_brood(
            brood_id,
            breedingseason=season,
            received_at=BASE_TIMESTAMP + timedelta(days),
        )
        for brood_id, (season, days) in enumerate(arrivals)
    ]
    other_site_brood = make_brood(
        9, popid="BBB", received_at=BASE_TIMESTAMP - timedelta(1)
    )
    data_dir = write_tables(tmp_path / "in", broods=[*broods, other_site_brood])
    with crash_at_marker("2022/FINISHED", written=True):
        maintenance.backfill_late_seasons(spark, data_dir, str(tmp_path))
    files_before = sorted(tmp_path.glob("pairs_by_season/breedingseason=2019/*"))
    with crash_at_marker(marker):
        maintenance.backfill_late_seasons(spark, data_dir, str(tmp_path))
    stored_df = maintenance.backfill_late_seasons(spark, data_dir, str(tmp_path))
    assert_tables_equal(
        stored_df, run_sql(load_statement("backfill_late_seasons"), data_dir)
    )
    assert (
        sorted(tmp_path.glob("pairs_by_season/breedingseason=2019/*"))
        == files_before
        != []
    )


def test_backfill_loads_records_appended_to_completed_year(spark, tmp_path):
    def make_broods_by_arrival(*arrivals):
        return [
            make_brood(
                1, breedingseason=season, received_at=BASE_TIMESTAMP + timedelta(days)
            )
            for season, days in arrivals
        ]

    data_dir = write_tables(
        tmp_path / "in",
        broods=make_broods_by_arrival((2019, -1), (2019, 800), (2020, 800)),
    )
    maintenance.backfill_late_seasons(spark, data_dir, str(tmp_path))
    files_before = sorted(tmp_path.glob("pairs_by_season/breedingseason=2019/*"))
    append_table_file(
        data_dir,
        "broods",
        make_broods_by_arrival((2020, 980), (2020, 1100), (2021, -5), (None, 980)),
    )
    stored_df = maintenance.backfill_late_seasons(spark, data_dir, str(tmp_path))
    assert_tables_equal(
        stored_df, run_sql(load_statement("backfill_late_seasons"), data_dir)
    )
    assert stored_df.filter("breedingseason = 2020").first()[3:] == (3, 2025, 2026, 1)
    assert (
        sorted(tmp_path.glob("pairs_by_season/breedingseason=2019/*"))
        == files_before
        != []
    )
