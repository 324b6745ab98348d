"""Exact radius searches over points that have a valid ``latitude`` and ``longitude``.

Points are bucketed into a 3D grid of cubes, which needs no special handling of the poles or the
antimeridian, and matched to targets by an equi-join on the cube. Where targets are *dense*,
enumerating the pairs would take quadratic work, so only those regions are compared block by block.
"""

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from nestcensus.functions import exprs
from nestcensus.functions.geo import EARTH_RADIUS_M, haversine
from nestcensus.operators.joins import (
    null_safe_join,
    never_broadcast,
    repartition_by_key,
)
from nestcensus.sources.workspace import materialize

CUBE_COLUMNS = ("cube_x", "cube_y", "cube_z")
DENSITY_THRESHOLD = 256
"""Maximum number of targets in one cube that are joined to points pairwise."""

_BLOCK_POINTS = 256
_CURVE_BITS = 16
_AXES = "xyz"
_CUBE_EDGE_IN_RADII = 4
_TOLERANCE_M = 1e-6
_DISTANCE_EXPR = haversine("latitude", "longitude", "other.latitude", "other.longitude")


def assign_fine_cubes(points: DataFrame, radius: float) -> DataFrame:
    """Add ``CUBE_COLUMNS``, sized so that any two points in a cube are within ``radius``."""
    edge = max((_get_chord_length(radius) - _TOLERANCE_M) / math.sqrt(3), 1e-10)
    return _assign_cube(points, edge).drop(*_AXES)


def split_by_density(
    targets: DataFrame,
    radius: float,
    by: Sequence[str] = (),
    crowd: int = DENSITY_THRESHOLD,
) -> tuple[DataFrame, DataFrame | None]:
    """Split targets into ``(sparse, dense)``, where a dense cube has more than ``crowd`` targets.

    ``dense`` is None if no cube exceeds the threshold.
    """
    keys = [*CUBE_COLUMNS, *by]
    bucketed = _assign_cube(targets, _get_cube_edge(radius))
    dense_cubes = bucketed.groupBy(*keys).count().filter(f"count > {crowd}")
    if dense_cubes.isEmpty():
        return targets, None
    dense_cubes = materialize(dense_cubes)
    sparse, dense = (
        null_safe_join(bucketed, dense_cubes, keys, how) for how in ("anti", "semi")
    )
    return sparse.select(*targets.columns), dense.select(*targets.columns)


def radius_join_sparse(
    points: DataFrame,
    targets: DataFrame,
    radius: float,
    by: Sequence[str] = (),
    where: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Join each point to every target within ``radius``, adding ``other`` and ``distance_m``."""
    keys = [*CUBE_COLUMNS, *by]
    exploded_targets = _explode_to_nearby_cubes(
        _with_cartesian_coordinates(targets), radius
    ).selectExpr(
        *keys,
        *(f"{axis} AS other_{axis}" for axis in _AXES),
        f"struct({', '.join(targets.columns)}) AS other",
    )
    # Prefilter on Euclidean distance to skip the haversine calculation for most candidates.
    euclidean_distance = _length(f"{axis} - other_{axis}" for axis in _AXES)
    is_within_radius = f"IF({euclidean_distance} <= {radius + _TOLERANCE_M}D, {_DISTANCE_EXPR} <= {radius}D, false)"
    bucketed = _assign_cube(points, _get_cube_edge(radius))
    pairs = null_safe_join(
        bucketed,
        never_broadcast(exploded_targets),
        keys,
        how,
        f"({where}) AND {is_within_radius}",
    )
    return pairs.selectExpr(*points.columns, "other", f"{_DISTANCE_EXPR} AS distance_m")


def radius_aggregate_dense(
    points: DataFrame,
    targets: DataFrame,
    radius: float,
    by: Sequence[str] = (),
    target_group_cols: Sequence[str] = (),
    skip_self: bool = False,
) -> DataFrame:
    """Return a few partial aggregates per distinct point of the weighted targets within ``radius``.

    A point's ``weight`` values sum to the total weight of those targets, separately for each value
    of ``target_group_cols``, and the row with the smallest ``distance_m`` has the nearest target as
    ``other``. With ``skip_self``, a single unit of weight at the point's own position does not
    count as its nearest target.

    A block pair is resolved from its bounding boxes if they lie entirely within or beyond the
    radius. Pairwise distances are computed only if the pair straddles the radius or may contain a
    nearest target. Targets on the boundary or nearly tied for nearest get their own rows, so that
    they are evaluated with the same distance formula as in :func:`radius_join_sparse`.
    """
    keys = [*CUBE_COLUMNS, *by]
    chord = _get_chord_length(radius)
    target_blocks = _blocks(targets, radius, [*by, *target_group_cols], "weight")
    exploded_blocks = _explode_to_nearby_cubes(
        target_blocks.drop(*CUBE_COLUMNS), radius, "box.min_", "box.max_"
    ).selectExpr(
        *keys, *target_group_cols, "block AS other_block", "box AS other_box", "weight"
    )
    bucketed = _assign_cube(points, _get_cube_edge(radius))
    candidate_points = null_safe_join(
        bucketed, exploded_blocks.select(*keys).distinct(), keys, "semi"
    )
    point_blocks = _blocks(
        candidate_points.select(*points.columns).distinct(), radius, by, "1"
    )

    axis_gaps = [
        (f"box.min_{a} - other_box.max_{a}", f"other_box.min_{a} - box.max_{a}")
        for a in _AXES
    ]
    nearest_upper_bound = f"min(IF(weight > 1, farthest, NULL)) OVER (PARTITION BY block) + {_TOLERANCE_M}D"
    block_pairs = materialize(
        null_safe_join(
            point_blocks.select(*keys, "block", "box"),
            never_broadcast(exploded_blocks),
            keys,
            "inner",
        )
        .selectExpr(
            "block",
            "other_block",
            "weight",
            *target_group_cols,
            f"{_length(f'greatest({gap_a}, {gap_b}, 0)' for gap_a, gap_b in axis_gaps)} AS closest",
            f"{_length(f'least({gap_a}, {gap_b})' for gap_a, gap_b in axis_gaps)} AS farthest",
        )
        .filter(f"closest <= {chord + _TOLERANCE_M}D")
        .selectExpr(
            "* EXCEPT (closest, farthest)",
            f"(farthest < {chord - _TOLERANCE_M}D AND closest > {nearest_upper_bound}) IS TRUE AS settled",
        )
    )
    block_members = point_blocks.select("block", "members", "numbers")
    block_weights = (
        block_pairs.filter("settled")
        .groupBy("block", *target_group_cols)
        .agg(*exprs("sum(weight) AS weight"))
    )
    bbox_results = block_weights.join(block_members, "block").selectExpr(
        "inline(members)", *target_group_cols, "weight"
    )
    pairwise_results = _aggregate_block_pairs(
        block_pairs.filter("NOT settled"),
        block_members,
        target_blocks,
        radius,
        skip_self,
    )
    return pairwise_results.unionByName(bbox_results, allowMissingColumns=True)


def _get_cube_edge(radius: float) -> float:
    return _CUBE_EDGE_IN_RADII * (radius + _TOLERANCE_M)


def _get_chord_length(radius: float) -> float:
    """Convert the great-circle distance ``radius`` to a straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_M * math.sin(min(radius / EARTH_RADIUS_M, math.pi) / 2)


def _length(components: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    xy_radius = f"{EARTH_RADIUS_M}D * cos(radians(latitude))"
    return points.selectExpr(
        "*",
        f"{xy_radius} * cos(radians(longitude)) AS x",
        f"{xy_radius} * sin(radians(longitude)) AS y",
        f"{EARTH_RADIUS_M}D * sin(radians(latitude)) AS z",
    )


def _assign_cube(points: DataFrame, edge: float) -> DataFrame:
    cube_exprs = (f"floor({axis} / {edge}D) AS cube_{axis}" for axis in _AXES)
    return _with_cartesian_coordinates(points).selectExpr("*", *cube_exprs)


def _explode_to_nearby_cubes(
    df: DataFrame, radius: float, min_prefix: str = "", max_prefix: str = ""
) -> DataFrame:
    """Replicate each row to every cube within ``radius``.

    For bounding boxes, the prefixes select the minimum and maximum coordinate columns.
    """
    padded_radius = radius + _TOLERANCE_M
    edge = _get_cube_edge(radius)
    for axis in _AXES:
        first_cube = f"floor(({min_prefix}{axis} - {padded_radius}D) / {edge}D)"
        last_cube = f"floor(({max_prefix}{axis} + {padded_radius}D) / {edge}D)"
        df = df.selectExpr(
            "*", f"explode(sequence({first_cube}, {last_cube})) AS cube_{axis}"
        )
    return df


def _blocks(
    points: DataFrame, radius: float, by: Sequence[str], weight_expr: str
) -> DataFrame:
    """Split each cube's points along a Z-order curve into compact blocks of bounded size.

    Each block has its ``members``, their coordinates and weights flattened into ``numbers``, their
    total ``weight`` and their bounding ``box``.
    """
    edge = _get_cube_edge(radius)
    z_order = " + ".join(
        f"shiftleft(floor({axis} / {edge}D * {2**level}) & 1, {3 * (_CURVE_BITS - level) + axis_index})"
        for level in range(1, _CURVE_BITS + 1)
        for axis_index, axis in enumerate(_AXES)
    )
    entry_fields = f"struct({', '.join(points.columns)}) AS member, array(x, y, z, {weight_expr}) AS numbers"
    bbox_aggs = ", ".join(
        f"{bound}({axis}) AS {bound}_{axis}"
        for axis in _AXES
        for bound in ("min", "max")
    )
    # The sort is a total order, so a retried task produces the same blocks.
    return materialize(
        _assign_cube(points, edge)
        .selectExpr("*", f"{z_order} AS curve")
        .orderBy(*CUBE_COLUMNS, *by, "curve", *points.columns)
        .selectExpr("*", f"monotonically_increasing_id() DIV {_BLOCK_POINTS} AS run")
        .groupBy("run", *CUBE_COLUMNS, *by)
        .agg(
            *exprs(
                f"sort_array(collect_list(struct({entry_fields}))) AS entries",
                f"sum({weight_expr}) AS weight",
                f"struct({bbox_aggs}) AS box",
            )
        )
        .selectExpr(
            "* EXCEPT (run, entries)",
            f"struct(run, {', '.join([*CUBE_COLUMNS, *by])}) AS block",
            "entries.member AS members",
            "flatten(entries.numbers) AS numbers",
        )
    )


def _aggregate_block_pairs(
    block_pairs: DataFrame,
    point_blocks: DataFrame,
    target_blocks: DataFrame,
    radius: float,
    skip_self: bool,
) -> DataFrame:
    """Compute each point's in-radius weight and nearest target within every block pair."""
    chord = _get_chord_length(radius)

    @arrow_udf("array<struct<point: bigint, target: bigint, weight: bigint>>")
    def find_neighbours(point_batch: pa.Array, target_batch: pa.Array) -> pa.Array:
        results = [
            _compute_block_neighbours(
                *(b.values.to_numpy().reshape(-1, 4) for b in blocks), chord, skip_self
            )
            for blocks in zip(point_batch, target_batch)
        ]
        entries = pa.StructArray.from_arrays(
            list(np.hstack(results)), ["point", "target", "weight"]
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *(r.shape[1] for r in results)]), entries
        )

    target_members = target_blocks.selectExpr(
        "block AS other_block", "members AS others", "numbers AS theirs"
    )
    block_pairs = repartition_by_key(
        block_pairs.drop("weight", "settled"), "block", "other_block"
    )
    target_group_cols = block_pairs.drop("block", "other_block").columns
    return (
        block_pairs.join(point_blocks, "block")
        .join(target_members, "other_block")
        .withColumn("found", find_neighbours("numbers", "theirs"))
        .selectExpr(*target_group_cols, "members", "others", "inline(found)")
        .selectExpr(
            *target_group_cols,
            "weight",
            "members[point] AS member",
            "get(others, int(target)) AS other",
        )
        .selectExpr("member.*", *target_group_cols, "weight", "other")
        .selectExpr("*", f"{_DISTANCE_EXPR} AS distance_m")
        .filter(f"other IS NULL OR distance_m <= {radius}D")
    )


def _compute_block_neighbours(
    points: np.ndarray, targets: np.ndarray, chord: float, skip_self: bool
) -> np.ndarray:
    """Return the point indices, target indices and weights of the matches between two blocks.

    Targets on the radius boundary or within tolerance of the nearest are listed individually. The
    remaining in-radius weight is summed per point under target index -1.
    """
    sq_distances, axis_diff = np.zeros((2, len(points), len(targets)))
    for axis in range(3):
        np.subtract.outer(points[:, axis], targets[:, axis].copy(), out=axis_diff)
        sq_distances += np.square(axis_diff, out=axis_diff)
    weights = targets[:, 3].astype(np.int64)
    is_inside = sq_distances <= max(chord - _TOLERANCE_M, 0) ** 2
    if skip_self:
        point_idx, target_idx = np.nonzero(sq_distances == 0)
        is_self = np.bincount(point_idx, weights[target_idx])[point_idx] == 1
        sq_distances[point_idx[is_self], target_idx[is_self]] = np.inf
    is_nearest = (
        sq_distances <= (np.sqrt(sq_distances.min(axis=1))[:, None] + _TOLERANCE_M) ** 2
    )
    needs_exact_check = (is_nearest | ~is_inside) & (
        sq_distances <= (chord + _TOLERANCE_M) ** 2
    )
    point_idx, target_idx = np.nonzero(needs_exact_check)
    remaining_weights = (is_inside & ~needs_exact_check) @ weights
    remaining_idx = np.flatnonzero(remaining_weights)
    aggregates = [
        remaining_idx,
        np.full_like(remaining_idx, -1),
        remaining_weights[remaining_idx],
    ]
    return np.hstack([[point_idx, target_idx, weights[target_idx]], aggregates])
