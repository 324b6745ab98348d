"""Exact row numbers and medians, computed without sorting a whole table or group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.operators.joins import null_safe_join
from nestcensus.sources.workspace import materialize

_SKETCH_ACCURACY = 10_000


def add_row_numbers(
    df: DataFrame, block_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers, ordered by ``block_col`` and then by existing row order.

    A block, such as a file or a sorted partition, is a contiguous range of rows within one task.
    Each row is indexed within its block, so only the block sizes go through the running-sum window.
    """
    indexed = materialize(df.selectExpr("*", "monotonically_increasing_id() AS place"))
    running_total = (
        f"sum(size) OVER (PARTITION BY {', '.join(by) or 'true'} ORDER BY {block_col})"
    )
    block_offsets = (
        indexed.groupBy(*by, block_col)
        .agg(*exprs("count(*) AS size", "max(place) AS last_place"))
        .selectExpr(*by, block_col, f"{running_total} - last_place AS shift")
    )
    return null_safe_join(indexed, block_offsets, [*by, block_col], "inner").selectExpr(
        f"* EXCEPT (place, shift, {block_col})", f"place + shift AS {output_col}"
    )


def rank_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add global 1-based row numbers, sorted ascending by ``order_by``."""
    sorted_df = df.orderBy(*order_by).selectExpr(
        "*", "spark_partition_id() AS sorted_range"
    )
    return add_row_numbers(sorted_df, "sorted_range", output_col)


def compute_exact_medians(
    df: DataFrame, by: Sequence[str], median_cols: Mapping[str, str]
) -> DataFrame:
    """Compute exact medians per group; ``median_cols`` maps output names to input columns.

    Spark's exact median holds every distinct value of a group in memory. To avoid that, a quantile
    sketch first finds two bounds guaranteed to enclose the median, and values are clamped to them.
    This leaves the median unchanged and keeps at most one value in a thousand in memory. ``df`` is
    read twice.
    """
    quantile_margin = 3 / _SKETCH_ACCURACY
    bounds = df.groupBy(*by).agg(
        *exprs(
            *(
                f"percentile_approx({column}, array({0.5 - quantile_margin}D, {0.5 + quantile_margin}D),"
                f" {_SKETCH_ACCURACY}) AS around_{name}"
                for name, column in median_cols.items()
            )
        )
    )
    median_aggs = (
        f"median(least(greatest({column}, around_{name}[0]), around_{name}[1]))"
        f" FILTER (WHERE {column} IS NOT NULL) AS {name}"
        for name, column in median_cols.items()
    )
    return (
        null_safe_join(df, bounds, by, "inner").groupBy(*by).agg(*exprs(*median_aggs))
    )
