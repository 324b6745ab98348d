"""Tests for the scalability properties that jobs need to run on a large cluster."""

import re
from itertools import combinations
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from nestcensus.catalog import JOBS
from nestcensus.operators.abundance import event_measures
from nestcensus.operators.joins import null_safe_join, generate_pairs_within_groups
from nestcensus.operators.ranking import compute_exact_medians, rank_rows
from nestcensus.sources.tables import Tables
from nestcensus.sources.workspace import materialize, get_shared_folder
from tests.comparing import assert_tables_equal


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast and partition coalescing disabled to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_skewed_key_is_split_when_joined_to_own_aggregate(cluster):
    cluster.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = cluster.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, id, NULL) AS site", "md5(string(id))"
    )
    joined_df = null_safe_join(skewed_df, skewed_df.groupBy("site").count(), ["site"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_medians_are_exact_for_groups_much_larger_than_sketch(cluster):
    input_df = cluster.range(400_001).selectExpr(
        "CASE WHEN id < 4 THEN id WHEN id < 10 THEN 4 WHEN id % 3 = 0 THEN 5 END AS site",
        "IF(id % 7 = 0, NULL, hash(id) / 7) AS value",
    )
    expected_df = (
        input_df.groupBy("site").agg({"value": "median"}).toDF("site", "middle")
    )
    medians_df = compute_exact_medians(input_df, ["site"], {"middle": "value"})
    assert set(medians_df.collect()) == set(expected_df.collect())


def test_rows_are_ranked_across_partitions(cluster):
    ranked_df = rank_rows(
        cluster.range(5000).selectExpr("id * 7 % 5000 AS v"), ["v"], "place_no"
    )
    assert_tables_equal(
        ranked_df, cluster.range(5000).selectExpr("id AS v", "id + 1 AS place_no")
    )


def test_tiled_group_generates_each_pair_once(cluster):
    members_df = cluster.range(43).selectExpr("id DIV 40 AS team", "id")
    pairs = (
        generate_pairs_within_groups(members_df, "team", "id", tile=6)
        .select("id_a", "id_b")
        .collect()
    )
    assert sorted(pairs) == [
        *combinations(range(40), 2),
        *combinations(range(40, 43), 2),
    ]


def test_materialize_writes_to_configured_shared_folder(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_cluster_without_checkpoint_dir_raises():
    session = Mock(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    )
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_pair_count_inflation_partitions_scale_with_input_size(cluster, monkeypatch):
    num_tasks = cluster.sparkContext.defaultParallelism + 20
    monkeypatch.setattr("nestcensus.operators.joins.TASK_ROWS", 10, raising=False)
    broods_df = cluster.range(10 * num_tasks).selectExpr(
        "id AS broodid",
        "string(id DIV 2) AS femaleid",
        "string(id DIV 10) AS popid",
        "2020 AS breedingseason",
        "'ALBALB' AS species",
        "'first' AS clutchtype_calculated",
    )
    monkeypatch.setattr(Tables, "read", lambda *_: materialize(broods_df))
    inflated_df = JOBS["pair_count_inflation"](cluster, "")
    assert re.findall(
        r"Exchange hashpartitioning.*, (\d+)\),", get_executed_plan(inflated_df)
    ) == [str(num_tasks)]
    assert [row[3:] for row in inflated_df.collect()] == [(10, 10, 5)] * num_tasks
