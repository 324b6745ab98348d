"""Join and partitioning helpers shared by the operators."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

TASK_ROWS = 500_000
"""Approximate number of rows that a task can sort or group in a few hundred megabytes."""

MAX_BROADCAST_KEYS = 500_000
"""Maximum number of short keys to broadcast in order to avoid shuffling wide rows."""


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Iterable[str],
    how: str = "left",
    where: str | None = None,
) -> DataFrame:
    """Join on same-named keys with null-safe equality, returning each key column once.

    ``where`` is an additional join condition, in which the sides are aliased ``l`` and ``r``.

    No broadcast hint is applied: Spark broadcasts a side whose size is under its threshold and
    shuffles otherwise. Null-safe keys then give each side its own shuffle, even directly after an
    aggregation, which adaptive query execution (AQE) needs to split a skewed key across tasks.
    """
    keys = [f"`{key}`" for key in keys]
    conditions = [f"l.{key} <=> r.{key}" for key in keys] + (
        [f"({where})"] if where else []
    )
    joined = left.alias("l").join(right.alias("r"), expr(" AND ".join(conditions)), how)
    if how in ("semi", "anti"):
        return joined
    non_key_columns = f"* EXCEPT ({', '.join(keys)})"
    if how == "full":
        coalesced_keys = (f"coalesce(l.{key}, r.{key}) AS {key}" for key in keys)
        return joined.selectExpr(
            *coalesced_keys, f"l.{non_key_columns}", f"r.{non_key_columns}"
        )
    return joined.selectExpr("l.*", f"r.{non_key_columns}")


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Use for exploded rows, whose size Spark underestimates."""
    return rows.hint("merge")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count the keys and add a broadcast hint unless they exceed ``MAX_BROADCAST_KEYS``."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def estimate_num_partitions(rows: DataFrame) -> int:
    """Return a partition count that uses every core and averages at most ``TASK_ROWS`` rows."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions ahead of a compute-heavy step.

    AQE coalesces partitions by byte size, and would otherwise run such a step in a single task.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def generate_pairs_within_groups(
    df: DataFrame, group_col: str, member_col: str, tile: int = 500
) -> DataFrame:
    """Return each pair in a group as ``<member_col>_a`` < ``<member_col>_b``, with the group key.

    Use only for reports that output these pairs. A large group is split into tiles of about
    ``tile`` members and the self-join is partitioned by tile pair, so no single task generates all
    of the group's pairs.
    """
    tile_counts = df.groupBy(group_col).agg(
        expr(f"int(ceil(count(*) / {tile})) AS tiles")
    )
    tiled = null_safe_join(
        df.select(group_col, member_col), tile_counts, [group_col], "inner"
    ).selectExpr(
        "*",
        f"pmod(hash({member_col}), tiles) AS own_tile",
        "explode(sequence(0, tiles - 1)) AS other_tile",
    )
    join_keys = [group_col, "tile_a", "tile_b"]
    sides = (
        tiled.selectExpr(
            group_col,
            f"{member_col} AS {member_col}_{suffix}",
            f"own_tile AS tile_{suffix}",
            f"other_tile AS tile_{other_suffix}",
        )
        for suffix, other_suffix in ("ab", "ba")
    )
    left, right = (repartition_by_key(side, *join_keys) for side in sides)
    pairs = left.join(never_broadcast(right), join_keys)
    return pairs.filter(f"{member_col}_a < {member_col}_b").drop("tile_a", "tile_b")
