"""Data quality checks for nest-box records that distort a site's published radius."""

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.functions.geo import haversine, valid_position
from nestcensus.operators.joins import null_safe_join
from nestcensus.operators.ranking import compute_exact_medians
from nestcensus.operators.sites import (
    POINT_BBOX_AGGS,
    BBOX_COLUMNS,
    apply_extent_overrides,
    compute_site_extent,
    with_uncertainty_radius,
)
from nestcensus.sources.workspace import materialize


def classify_points(
    points: DataFrame, spread_factor: float = 10.0, min_threshold_m: float = 2000.0
) -> DataFrame:
    """Add ``problem`` (null if none) and ``distance_m`` to the output of ``get_site_points``.

    Distance is measured from the site's median position, and the spread is the median distance;
    medians are robust to outliers. A point is an outlier if its distance exceeds both
    ``spread_factor`` times the spread and ``min_threshold_m``.
    """
    points = materialize(points)
    median_cols = {"middle_lat": "latitude", "middle_lon": "longitude"}
    median_positions = compute_exact_medians(
        points.filter(valid_position()), ["popid"], median_cols
    )
    distance = f"IF({valid_position()}, {haversine(*median_cols, 'latitude', 'longitude')}, NULL)"
    with_distance = materialize(
        null_safe_join(points, median_positions, ["popid"]).selectExpr(
            "*", f"{distance} AS distance_m"
        )
    )
    spreads = compute_exact_medians(with_distance, ["popid"], {"spread": "distance_m"})
    threshold = f"greatest({spread_factor}D * spread, {min_threshold_m}D)"
    is_valid_if_swapped = (
        f"{valid_position('longitude', 'latitude')}"
        f" AND {haversine(*median_cols, 'longitude', 'latitude')} <= {threshold}"
    )
    return null_safe_join(with_distance, spreads, ["popid"]).selectExpr(
        *points.columns,
        f"""CASE
            WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero'
            WHEN distance_m IS NULL THEN 'out_of_range'
            WHEN distance_m > {threshold} THEN IF({is_valid_if_swapped}, 'swapped', 'far')
        END AS problem""",
        "distance_m",
    )


def to_geojson_features(classified_points: DataFrame) -> DataFrame:
    """Convert distinct classified points with in-range coordinates to GeoJSON features."""
    return (
        classified_points.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .distinct()
        .selectExpr(
            "'Feature' AS type",
            "struct('Point' AS type, array(longitude, latitude) AS coordinates) AS geometry",
            "struct(popid, locationid, problem) AS properties",
        )
    )


def propose_overrides(classified_points: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return the bounding box of the valid points for each site that also has invalid points."""
    valid_coords = (
        f"IF(problem IS NULL, {c}, NULL) AS {c}" for c in ("latitude", "longitude")
    )
    return (
        classified_points.filter("popid IS NOT NULL")
        .selectExpr("popid", "problem", *valid_coords)
        .groupBy("popid")
        .agg(
            *exprs(
                *POINT_BBOX_AGGS,
                "count_if(problem IS NULL) AS good_points",
                "count_if(problem != 'missing') AS wrong_points",
            )
        )
        .filter("good_points > 0 AND wrong_points > 0")
        .join(overrides.selectExpr("popid", "true AS has_override"), "popid", "left")
        .fillna(False, ["has_override"])
    )


def override_impact(
    points: DataFrame, pop_codes: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Count the site points each override excludes, and compare the radius with and without it."""
    override_radii = with_uncertainty_radius(
        overrides, pop_codes, "radius_with"
    ).selectExpr("popid", "radius_with", f"struct({', '.join(BBOX_COLUMNS)}) AS box")
    has_position = "latitude IS NOT NULL AND longitude IS NOT NULL"
    is_inside = "latitude BETWEEN box.minlat AND box.maxlat AND longitude BETWEEN box.minlon AND box.maxlon"
    extent = (
        null_safe_join(points, override_radii, ["popid"], "inner")
        .groupBy("popid")
        .agg(
            *exprs(
                *POINT_BBOX_AGGS,
                f"count_if({has_position}) AS placed",
                f"count_if({has_position} AND NOT ({is_inside})) AS outside",
            )
        )
    )
    original_radii = with_uncertainty_radius(extent, pop_codes, "radius_without")
    return override_radii.join(original_radii, "popid", "left").selectExpr(
        "popid",
        "coalesce(placed, 0) AS points",
        "coalesce(outside, 0) AS points_outside",
        "IF(placed IS NULL, NULL, radius_with) AS radius_with",
        "radius_without",
        "CASE WHEN placed IS NULL THEN 'unused' WHEN radius_with <=> radius_without"
        " THEN 'redundant' ELSE 'needed' END AS verdict",
    )


def points_outside_radius(
    points: DataFrame, pop_codes: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return the distinct valid site points that lie outside their site's published radius."""
    radii = with_uncertainty_radius(
        apply_extent_overrides(compute_site_extent(points), overrides),
        pop_codes,
        "radius_m",
    )
    site_circles = radii.select("popid", "radius_m").join(
        pop_codes.selectExpr(
            "popid", "latitude AS centre_lat", "longitude AS centre_lon"
        ),
        "popid",
    )
    distance = haversine("centre_lat", "centre_lon", "latitude", "longitude")
    return (
        null_safe_join(
            points.filter(valid_position()), site_circles, ["popid"], "inner"
        )
        .selectExpr(*points.columns, f"{distance} AS distance_m", "radius_m")
        .filter("distance_m > radius_m")
        .distinct()
    )


def location_id_collisions(broods: DataFrame, locations: DataFrame) -> DataFrame:
    """Find location ids listed under multiple sites, with own and foreign brood counts per site."""
    location_key = ["locationid", "popid"]
    location_counts = (
        locations.filter("locationid IS NOT NULL")
        .groupBy(*location_key)
        .agg(*exprs("count(*) AS location_rows"))
    )
    shared_ids = (
        location_counts.groupBy("locationid")
        .agg(*exprs("count(*) AS sites"))
        .filter("sites > 1")
    )
    collisions = materialize(
        null_safe_join(location_counts, shared_ids, ["locationid"], "inner")
    )
    brood_counts = broods.groupBy(*location_key).agg(*exprs("count(*) AS own_broods"))
    brood_counts = null_safe_join(brood_counts, collisions, ["locationid"], "semi")
    brood_totals = brood_counts.groupBy("locationid").agg(
        *exprs("sum(own_broods) AS all_broods")
    )
    return (
        null_safe_join(
            null_safe_join(collisions, brood_counts, location_key),
            brood_totals,
            ["locationid"],
        )
        .fillna(0, ["own_broods", "all_broods"])
        .selectExpr(
            *location_key,
            "sites",
            "location_rows",
            "own_broods",
            "all_broods - own_broods AS foreign_broods",
            "own_broods = 0 AND all_broods > 0 AS borrowed",
        )
    )
