"""Tests that enclosing circles and geometric medians satisfy their optimality conditions."""

import numpy as np
import pytest

from nestcensus.functions.geo import EARTH_RADIUS_M
from nestcensus.operators.site_shapes import (
    compute_geometric_median,
    compute_smallest_enclosing_circle,
)
from nestcensus.plans import geography
from nestcensus.statements import load_statement
from tests.comparing import run_sql
from tests.networks import NAN, records, make_input_df


def _make_shapes():
    rng = np.random.default_rng(10)
    angles = np.linspace(0, 2 * np.pi, 1500, endpoint=False)
    clustered_points = rng.normal([52, 5], 0.003, (1500, 2))
    return {
        "one": np.array([[52.1, 5.1]]),
        "two": np.array([[52.1, 5.1], [52.2, 5.3]]),
        "line": np.column_stack([np.linspace(10, 11, 8) ** 2 / 3, np.full(8, 7.0)]),
        "cross": np.array([[1.0, 1.0], [1.0, 1.5], [1.0, 0.5], [1.5, 1.0], [0.5, 1.0]]),
        "ring": np.column_stack([np.sin(angles), 9 + np.cos(angles)]),
        "wood": clustered_points,
        "strays": np.vstack([clustered_points[:200], [[-52, 5], [5, 52], [52, -170]]]),
        "twin plots": np.vstack(
            [clustered_points[:300], clustered_points[300:601] + 1]
        ),
        "pole": np.array([[90.0, 0.0], [90.0, 100.0]]),
    }


SHAPES = _make_shapes()


@pytest.fixture(scope="module")
def points(spark):
    rows = [
        (site, *point) for site, shape in SHAPES.items() for point in shape.tolist()
    ]
    invalid_rows = [
        ("one", 0.0, 0.0),
        ("one", NAN, 1.0),
        ("none", 91.0, 1.0),
        (None, 1.0, 1.0),
    ]
    all_rows = records("popid latitude longitude", *rows, *rows[:9], *invalid_rows)
    return make_input_df(spark, "nest_locations", all_rows)


def offsets(coords, row):
    """Project points onto the site's plane as complex offsets in metres from the row's centre."""
    lat, lon = np.radians(coords - [row.centre_latitude, row.centre_longitude]).T
    lon_scale = np.cos(np.radians((coords[:, 0].min() + coords[:, 0].max()) / 2))
    return EARTH_RADIUS_M * (lon * lon_scale + 1j * lat)


def check_circles(rows, shapes):
    """Assert that each circle is the smallest one enclosing its site's points.

    An enclosing circle is minimal if no angular gap between its boundary points exceeds 180 degrees.
    """
    assert {row.popid: row.points for row in rows} == {
        k: len(v) for k, v in shapes.items()
    }
    for row in rows:
        point_offsets = offsets(shapes[row.popid], row)
        assert np.abs(point_offsets).max() == pytest.approx(
            row.radius_m, rel=1e-8, abs=1e-7
        )
        if row.points > 1:
            angles = np.sort(
                np.angle(
                    point_offsets[np.abs(point_offsets) > row.radius_m * (1 - 1e-8)]
                )
            )
            assert (
                np.diff(angles, append=angles[0] + 2 * np.pi).max() < np.pi + 1e-6
            ), row.popid


def grid_search_min_mean_distance(point_offsets):
    """Find the minimum mean distance by iteratively refining a grid around the best centre."""
    steps = np.linspace(-1, 1, 9)
    grid = np.add.outer(steps, 1j * steps).ravel()
    centre = point_offsets.mean()
    radius = np.abs(point_offsets).max()
    for _ in range(60):
        mean_distances = np.abs(
            np.subtract.outer(centre + radius * grid, point_offsets)
        ).mean(axis=1)
        centre = centre + radius * grid[mean_distances.argmin()]
        radius = radius * 0.7
    return mean_distances.min()


def check_medians(rows, shapes):
    assert {row.popid: row.points for row in rows} == {
        k: len(v) for k, v in shapes.items()
    }
    for row in rows:
        point_offsets = offsets(shapes[row.popid], row)
        assert row.mean_distance_m == pytest.approx(
            np.abs(point_offsets).mean(), rel=1e-8, abs=1e-7
        )
        assert (
            row.mean_distance_m
            <= 1.001 * grid_search_min_mean_distance(point_offsets) + 1e-9
        ), row.popid


def test_enclosing_circles_are_minimal(points):
    rows = compute_smallest_enclosing_circle(points).collect()
    check_circles(rows, SHAPES)
    assert ("one", 1, 52.1, 5.1, 0.0) in rows


def test_geometric_medians_minimise_mean_distance(points):
    rows = compute_geometric_median(points).collect()
    check_medians(rows, SHAPES)
    assert ("one", 1, 52.1, 5.1, 0.0) in rows


@pytest.mark.parametrize(
    "job, check",
    [
        (geography.smallest_enclosing_circle, check_circles),
        (geography.robust_site_centre, check_medians),
    ],
)
def test_results_are_optimal_for_sample_sites(spark, sample, job, check):
    valid_points = run_sql(load_statement("valid_points"), sample("0.01")).to_pandas()
    shapes = {
        site: rows[["latitude", "longitude"]].drop_duplicates().to_numpy()
        for site, rows in valid_points.groupby("popid")
    }
    check(job(spark, sample("0.01")).collect(), shapes)
