"""Compute the smallest enclosing circle and the geometric median of each site's nest boxes.

Both use a local planar projection. Regardless of its size, each site is aggregated in parallel into
a bounded summary around the current estimate. The problem is solved on that summary, and the next
pass over the points either confirms convergence or refines the estimate.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, concat

from nestcensus.functions import exprs
from nestcensus.functions.geo import EARTH_RADIUS_M, valid_position
from nestcensus.operators.joins import null_safe_join
from nestcensus.sources.workspace import materialize

_METRES_PER_DEGREE = math.radians(1) * EARTH_RADIUS_M
_CIRCLE_SCHEMA = "x double, y double, radius double, rim array<array<double>>"
_CIRCLE_SECTORS = 1024
_CIRCLE_TOLERANCE = 1e-10
_MEDIAN_CELL_WIDTH = 0.05
_MEDIAN_TOLERANCE = 1e-3

_CENTRE_DISTANCE_EXPR = "hypot(x - centre_x, y - centre_y)"
_BEARING_EXPR = "atan2(y - centre_y, x - centre_x)"


def compute_smallest_enclosing_circle(points: DataFrame) -> DataFrame:
    """Return the centre and ``radius_m`` of the smallest circle around each site's valid points."""
    return _fit_until_converged(points, _refine_circles, "radius_m")


def compute_geometric_median(points: DataFrame) -> DataFrame:
    """Return a centre for each site whose ``mean_distance_m`` is within 0.1% of the minimum."""
    return _fit_until_converged(points, _refine_medians, "mean_distance_m")


def _fit_until_converged(
    points: DataFrame,
    refine: Callable[[DataFrame, DataFrame, int], DataFrame],
    measure_col: str,
) -> DataFrame:
    """Refine each site's ``centre_x``, ``centre_y`` and ``measure`` until ``proven`` is true."""
    positions = materialize(
        points.filter(f"popid IS NOT NULL AND {valid_position()}")
        .select("popid", "latitude", "longitude")
        .distinct()
    )
    midpoint = {c: f"(min({c}) + max({c})) / 2" for c in ("latitude", "longitude")}
    projection_expr = (
        f"struct(count(*) AS points, {midpoint['latitude']} AS lat, {midpoint['longitude']} AS lon,"
        f" {_METRES_PER_DEGREE}D * cos(radians({midpoint['latitude']})) AS x_scale)"
    )
    sites = (
        positions.groupBy("popid")
        .agg(*exprs(f"{projection_expr} AS plane"))
        .selectExpr(
            "*",
            "0D AS centre_x",
            "0D AS centre_y",
            "0D AS measure",
            "cast(array() AS array<array<double>>) AS rim",
        )
    )
    converged = []
    for pass_no in count(1):
        in_plane = null_safe_join(
            positions, sites.drop("rim"), ["popid"], "inner"
        ).selectExpr(
            "popid",
            "(longitude - plane.lon) * plane.x_scale AS x",
            f"(latitude - plane.lat) * {_METRES_PER_DEGREE}D AS y",
            "centre_x",
            "centre_y",
        )
        sites = materialize(refine(in_plane, sites, pass_no))
        converged.append(sites.filter("proven"))
        sites = sites.filter("NOT proven").drop("proven")
        if sites.isEmpty():
            break
    return reduce(DataFrame.unionByName, converged).selectExpr(
        "popid",
        "plane.points",
        f"plane.lat + centre_y / {_METRES_PER_DEGREE}D AS centre_latitude",
        "plane.lon + centre_x / plane.x_scale AS centre_longitude",
        f"measure AS {measure_col}",
    )


def _group_by_polar_cell(
    in_plane: DataFrame, sector_expr: str, ring_expr: str
) -> GroupedData:
    return in_plane.groupBy(
        "popid", *exprs(f"{sector_expr} AS sector", f"{ring_expr} AS ring")
    )


def _refine_circles(in_plane: DataFrame, sites: DataFrame, _pass_no: int) -> DataFrame:
    """Refit each circle to earlier support points (``rim``) and the farthest point per sector.

    Each pass adds the overall farthest point to the support set, which guarantees termination.
    """
    farthest_points = (
        _group_by_polar_cell(
            in_plane, f"floor({_BEARING_EXPR} * {_CIRCLE_SECTORS / math.tau}D)", "0"
        )
        .agg(*exprs(f"max(struct({_CENTRE_DISTANCE_EXPR} AS reach, x, y)) AS far"))
        .groupBy("popid")
        .agg(
            *exprs("collect_list(array(far.x, far.y)) AS outermost", "max(far) AS far")
        )
    )
    circle_udf = arrow_udf(_solve_enclosing_circle_batch, _CIRCLE_SCHEMA)
    return (
        sites.join(farthest_points, "popid")
        .withColumn("circle", circle_udf(concat("rim", "outermost")))
        .selectExpr(
            "popid",
            "plane",
            "circle.x AS centre_x",
            "circle.y AS centre_y",
            "circle.radius AS measure",
            "array_union(rim, array_append(circle.rim, array(far.x, far.y))) AS rim",
            f"far.reach <= measure * {1 + 10 * _CIRCLE_TOLERANCE}D AS proven",
        )
    )


def _solve_enclosing_circle_batch(sites: pa.Array) -> pa.Array:
    return pa.array(
        [
            _solve_enclosing_circle(np.array(points) @ [1, 1j])
            for points in sites.to_pylist()
        ]
    )


def _solve_enclosing_circle(points: np.ndarray) -> dict:
    """Find the smallest circle enclosing points in the complex plane (Elzinga and Hearn, 1972).

    The farthest point outside the current circle must lie on the next one, with one or two others.
    """
    points = np.sort(points)
    support = [complex(points[0])]
    centre, radius = support[0], 0.0
    while True:
        farthest = complex(points[np.abs(points - centre).argmax()])
        if abs(farthest - centre) <= radius * (1 + _CIRCLE_TOLERANCE):
            coordinates = [[point.real, point.imag] for point in support]
            return {
                "x": centre.real,
                "y": centre.imag,
                "radius": radius,
                "rim": coordinates,
            }
        offsets = [point - farthest for point in support]
        centres = [farthest + a / 2 for a in offsets] + [
            farthest + (abs(a) ** 2 * b - abs(b) ** 2 * a) / (2j * cross_product)
            for a, b in combinations(offsets, 2)
            if (cross_product := (a.conjugate() * b).imag)
        ]
        support.append(farthest)
        radii = [
            max(abs(point - candidate) for point in support) for candidate in centres
        ]
        radius = min(radii)
        centre = centres[radii.index(radius)]


def _refine_medians(in_plane: DataFrame, sites: DataFrame, pass_no: int) -> DataFrame:
    """Refit each median to the centroids of a log-polar grid around the previous centre.

    Replacing points with their centroid never increases the mean distance to any location, so a
    lower bound for the cells also holds for the points. The previous centre has converged if its
    mean distance is within tolerance of that bound.
    """
    width = f"{_MEDIAN_CELL_WIDTH / pass_no}D"
    cells = (
        _group_by_polar_cell(
            in_plane,
            f"floor({_BEARING_EXPR} / {width})",
            f"floor(ln({_CENTRE_DISTANCE_EXPR}) / {width})",
        )
        .agg(
            *exprs(
                "array(avg(x), avg(y), count(*)) AS cell",
                f"sum({_CENTRE_DISTANCE_EXPR}) AS reach",
            )
        )
        .groupBy("popid")
        .agg(
            *exprs(
                "sort_array(collect_list(cell)) AS cells",
                "sum(reach) / sum(cell[2]) AS mean",
            )
        )
    )
    median_udf = arrow_udf(
        _solve_weiszfeld, "x double, y double, mean double, bound double"
    )
    return (
        sites.join(cells, "popid")
        .withColumn("solved", median_udf("cells"))
        .selectExpr(
            "*", f"mean <= solved.bound * {1 + 0.9 * _MEDIAN_TOLERANCE}D AS stands"
        )
        .selectExpr(
            "popid",
            "plane",
            "IF(stands, centre_x, solved.x) AS centre_x",
            "IF(stands, centre_y, solved.y) AS centre_y",
            "IF(stands, mean, solved.mean) AS measure",
            "stands AS proven",
        )
    )


def _solve_weiszfeld(sites: pa.Array) -> pa.Array:
    """Compute weighted geometric medians, vectorized over a batch of sites.

    Each result includes a lower ``bound`` on the mean distance. The unit vectors from the centre to
    the points, shifted to zero mean and rescaled to at most unit length, are a feasible solution of
    the dual problem, whose objective value is the bound.
    """
    x, y, weight = sites.flatten().flatten().to_numpy().reshape(-1, 3).T
    site_idx = np.repeat(np.arange(len(sites)), sites.value_lengths().to_numpy())
    points, weight = x + 1j * y, weight / np.bincount(site_idx, weight)[site_idx]

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(sites), values.dtype)
        np.add.at(totals, site_idx, weight * values)
        return totals

    centre = weighted_mean(points)
    mean_distance = np.zeros(len(sites))
    lower_bound = np.zeros(len(sites))
    active = np.ones(len(sites), bool)
    while site_idx.size:
        offset = points - centre[site_idx]
        mean_distance[active] = weighted_mean(np.abs(offset))[active]
        # Smooth the distance to avoid division by zero when a point coincides with the centre.
        distance = np.hypot(
            np.abs(offset), mean_distance[site_idx] * _MEDIAN_TOLERANCE / 20 + 1e-100
        )
        direction = offset / distance
        mean_direction = weighted_mean(direction)
        dual = weighted_mean(
            ((direction - mean_direction[site_idx]).conjugate() * offset).real
        ) / (1 + np.abs(mean_direction))
        lower_bound[active] = dual[active]
        active &= mean_distance > lower_bound * (1 + _MEDIAN_TOLERANCE / 4) + 1e-12
        centre[active] += mean_direction[active] / weighted_mean(1 / distance)[active]
        points, weight, site_idx = (
            values[active[site_idx]] for values in (points, weight, site_idx)
        )
    columns = [centre.real.copy(), centre.imag.copy(), mean_distance, lower_bound]
    return pa.StructArray.from_arrays(columns, ["x", "y", "mean", "bound"])
