"""A keyed table that supports upserts and deletes, stored as plain Parquet folders."""

import json
from collections.abc import Collection, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from nestcensus.operators.joins import null_safe_join
from nestcensus.schemas import ColumnTypes, to_ddl
from nestcensus.sources.files import Storage
from nestcensus.sources.tables import create_empty_table

PartitionFilter = Collection[str] | None
"""Names of the partitions to read, or None for all partitions."""


class KeyedTable:
    """A merge-on-read table: a snapshot plus deltas, where a key's latest delta replaces its rows.

    An upsert writes only the changed rows, to a new folder that becomes visible once its commit
    marker exists, so readers never see a partial write. Each write has a label that serves as an
    idempotency key: replaying a step after a restart is a no-op. Only one job may write at a time.

    ``partition_expr`` is a SQL expression mapping each key to an integer of moderate cardinality.
    Partitions are read and compacted independently, so the cost of a change depends only on the
    size of the partitions it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes,
        key: Iterable[str],
        partition_expr: str | None = None,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.key = tuple(key)
        self._compact_after = compact_after
        self._storage = Storage(spark, path)
        self._partition = (
            partition_expr and f"coalesce(string({partition_expr}), 'none')"
        )
        self._commits = self._storage.names(f"{path}/commits")
        # Each commit's manifest lists the snapshot and subsequent deltas of every partition.
        self._current: dict[str, list[str]] = {}
        if self._commits:
            manifest_json = self._storage.read(
                f"{path}/data/{self._commits[-1]}/_current.json"
            )
            self._current = json.loads(manifest_json)

    def applied(self, label: str) -> bool:
        return any(commit.split(".")[2] == label for commit in self._commits)

    def parts_of(self, df: DataFrame) -> PartitionFilter:
        """Return the partitions for the keys in ``df``, or None if the table is unpartitioned."""
        if self._partition:
            return [
                partition
                for (partition,) in df.selectExpr(self._partition).distinct().collect()
            ]
        return None

    def initialise(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table already exists. Keys may be duplicated."""
        if not self._commits:
            self._commit(df, "snapshot", "initial", "false")

    def upsert(
        self, df: DataFrame, label: str | None = None, delete_if: str = "false"
    ) -> None:
        """Upsert one row per key. A row matching ``delete_if`` deletes its key instead."""
        label = label or uuid4().hex
        if not label.replace("-", "").isalnum():
            raise ValueError(f"A label has only letters, digits and hyphens: {label!r}")
        if self.applied(label):
            return
        self._commit(df, "changes", label, delete_if)
        delta_counts = {
            partition: len(self._folders("changes", [partition]))
            for partition in self._current
        }
        if to_compact := [
            partition
            for partition, count in delta_counts.items()
            if count >= self._compact_after
        ]:
            self._commit(
                self.read_with_deleted(to_compact), "snapshot", "compaction", "deleted"
            )

    def read(self, partitions: PartitionFilter = None) -> DataFrame:
        return self.read_with_deleted(partitions).filter("NOT deleted").drop("deleted")

    def read_with_deleted(self, partitions: PartitionFilter = None) -> DataFrame:
        """Return the current rows plus a tombstone per deleted key, flagged by ``deleted``."""
        snapshot_folders = self._folders("snapshot", partitions)
        delta_folders = self._folders("changes", partitions)
        if not delta_folders:
            return self._scan(snapshot_folders).drop("commit_no")
        latest = deltas = self._scan(delta_folders)
        if len({folder.partition("/")[0] for folder in delta_folders}) > 1:
            rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY commit_no DESC)"
            latest = (
                deltas.selectExpr("*", f"{rank_expr} AS age")
                .filter("age = 1")
                .drop("age")
            )
        if snapshot_folders:
            latest = null_safe_join(
                self._scan(snapshot_folders), deltas, self.key, "anti"
            ).unionByName(latest)
        return latest.drop("commit_no")

    def _folders(self, commit_type: str, partitions: PartitionFilter) -> list[str]:
        return [
            f"{commit}/part={partition}" if partition else commit
            for partition in (self._current if partitions is None else partitions)
            for commit in self._current.get(partition, ())
            if commit.split(".")[1] == commit_type
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        columns = {**self.columns, "deleted": "boolean", "commit_no": "bigint"}
        if not folders:
            return create_empty_table(self.spark, columns)
        paths = (f"{self.path}/data/{folder}" for folder in folders)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _commit(
        self, df: DataFrame, commit_type: str, label: str, delete_if: str
    ) -> None:
        commit_no = len(self._commits)
        commit = f"{commit_no:010d}.{commit_type}.{label}.{uuid4().hex}"
        folder, partitions = f"{self.path}/data/{commit}", [""]
        df = df.selectExpr(
            *(
                f"cast(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            ),
            f"({delete_if}) IS TRUE AS deleted",
            f"{commit_no}L AS commit_no",
        )
        if self._partition:
            partitioned = df.selectExpr("*", f"{self._partition} AS part").hint(
                "rebalance", "part"
            )
            partitioned.write.parquet(folder, partitionBy="part")
            partitions = [
                name.removeprefix("part=") for name in self._storage.names(folder)
            ]
        else:
            df.write.parquet(folder)
        base_manifest = self._current if commit_type == "changes" else {}
        manifest = self._current | {
            partition: [*base_manifest.get(partition, ()), commit]
            for partition in partitions
        }
        self._storage.write(f"{folder}/_current.json", json.dumps(manifest))
        self._storage.write(f"{self.path}/commits/{commit}")
        self._commits.append(commit)
        self._current = manifest
