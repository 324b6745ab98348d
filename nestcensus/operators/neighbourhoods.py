"""Spatial queries on nest boxes: nearest site, neighbour counts and clustering into plots."""

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.functions.geo import valid_position
from nestcensus.operators import proximity
from nestcensus.operators.abundance import filter_first_clutches
from nestcensus.operators.components import connected_components
from nestcensus.operators.georeference import (
    BOX_KEY,
    get_box_position_history,
    filter_valid_box_locations,
)
from nestcensus.operators.joins import null_safe_join
from nestcensus.operators.proximity import DENSITY_THRESHOLD, CUBE_COLUMNS
from nestcensus.sources.workspace import materialize

POSITION_COLUMNS = ("latitude", "longitude")


def find_nearest_site(
    locations: DataFrame,
    pop_codes: DataFrame,
    radius_m: float = 10_000.0,
    density_threshold: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Find the nearest site centre within ``radius_m``, if any, of each distinct location."""
    site_centres = (
        pop_codes.filter(valid_position())
        .groupBy(*POSITION_COLUMNS)
        .agg(*exprs("min(popid) AS popid"))
        .selectExpr("popid", *POSITION_COLUMNS, "1 AS weight")
    )
    points = (
        locations.filter(valid_position())
        .select(*BOX_KEY, *POSITION_COLUMNS)
        .distinct()
    )
    sparse, dense = proximity.split_by_density(
        site_centres, radius_m, crowd=density_threshold
    )
    matches = proximity.radius_join_sparse(points, sparse, radius_m, how="left")
    if dense is not None:
        dense_matches = proximity.radius_aggregate_dense(points, dense, radius_m)
        matches = matches.unionByName(dense_matches, allowMissingColumns=True)
    nearest = matches.groupBy(*BOX_KEY, *POSITION_COLUMNS).agg(
        *exprs("min(IF(other IS NULL, NULL, struct(distance_m, other.popid))) AS other")
    )
    return nearest.selectExpr(
        *BOX_KEY,
        *POSITION_COLUMNS,
        "other.popid AS nearest_popid",
        "other.distance_m",
        "other.popid IS NOT NULL AND other.popid IS DISTINCT FROM popid AS other_site",
    )


def _get_occupied_boxes(broods: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each box position with the ``seasons`` (up to 64 per row) of its first clutches.

    Seasons are collected into a bitmask, which Spark aggregates much faster than a set.
    """
    bit_index = "pmod(breedingseason, 64)"
    season_masks = (
        filter_first_clutches(broods)
        .groupBy(*BOX_KEY, *exprs(f"breedingseason - {bit_index} AS era"))
        .agg(*exprs(f"bit_or(shiftleft(1L, {bit_index})) AS used"))
    )
    is_occupied = "bit_get(used, s - era) = 1 AND since <= s AND s <= until"
    boxes = season_masks.join(
        get_box_position_history(locations), list(BOX_KEY)
    ).selectExpr(
        *BOX_KEY,
        *POSITION_COLUMNS,
        f"filter(sequence(era, era + 63), s -> {is_occupied}) AS seasons",
    )
    return materialize(boxes).filter("size(seasons) > 0")


def count_nest_neighbours(
    broods: DataFrame,
    locations: DataFrame,
    radius_m: float = 100.0,
    density_threshold: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Return the neighbour count and nearest distance per box and season with a first clutch.

    Boxes stay in place for many years, so each pair's distance is computed once and their seasons
    are then intersected. Dense targets are counted per season instead. Boxes with the same position
    and seasons are merged into one weighted target.
    """
    boxes = _get_occupied_boxes(broods, locations)
    targets = boxes.groupBy(*POSITION_COLUMNS, "seasons").agg(
        *exprs("count(*) AS weight")
    )

    sparse, dense = proximity.split_by_density(
        targets, radius_m, crowd=density_threshold
    )
    is_self = (
        "other.weight = 1 AND other.latitude = latitude AND other.longitude = longitude"
    )
    matches = proximity.radius_join_sparse(boxes, sparse, radius_m).selectExpr(
        *BOX_KEY,
        "other.weight",
        f"IF({is_self} AND other.seasons = seasons, NULL, distance_m) AS distance_m",
        "explode(array_intersect(seasons, other.seasons)) AS breedingseason",
    )
    if dense is not None:
        season_key = ["breedingseason"]
        explode_seasons = "explode(seasons) AS breedingseason"
        nests = boxes.selectExpr(*BOX_KEY, *POSITION_COLUMNS, explode_seasons)
        season_targets = dense.selectExpr("*", explode_seasons).groupBy(
            *POSITION_COLUMNS, *season_key
        )
        season_targets = season_targets.agg(*exprs("sum(weight) AS weight"))
        dense_matches = proximity.radius_aggregate_dense(
            nests, season_targets, radius_m, season_key, skip_self=True
        )
        matches = matches.unionByName(dense_matches, allowMissingColumns=True)
    return matches.groupBy(*BOX_KEY, "breedingseason").agg(
        *exprs("sum(weight) - 1 AS neighbours", "min(distance_m) AS nearest_m")
    )


def cluster_nest_boxes(
    locations: DataFrame,
    link_distance_m: float = 150.0,
    density_threshold: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Group each site's boxes into plots by single-linkage clustering at ``link_distance_m``.

    All boxes in a fine cube are within linking distance, so each is linked only to the cube's
    representative (its lowest ID), and two cubes need just one edge. This keeps the graph linear in
    the number of boxes, regardless of their density.
    """
    site_key = ["popid"]
    points = proximity.assign_fine_cubes(
        filter_valid_box_locations(locations).select(*BOX_KEY, *POSITION_COLUMNS),
        link_distance_m,
    )
    representatives = points.groupBy(*CUBE_COLUMNS, *site_key).agg(
        *exprs("min(locationid) AS a")
    )
    with_representative = materialize(
        null_safe_join(
            points.distinct(), representatives, [*CUBE_COLUMNS, *site_key], "inner"
        ).drop(*CUBE_COLUMNS)
    )

    sources = with_representative.select("popid", *POSITION_COLUMNS, "a")
    targets = sources.selectExpr("popid", *POSITION_COLUMNS, "a AS b", "1 AS weight")
    sparse, dense = proximity.split_by_density(
        targets, link_distance_m, site_key, density_threshold
    )
    edges = (
        proximity.radius_join_sparse(
            sources, sparse, link_distance_m, site_key, "a < other.b"
        )
        .select("popid", "a", "other.b")
        .union(with_representative.select("popid", "a", "locationid"))
    )
    if dense is not None:
        dense_matches = proximity.radius_aggregate_dense(
            sources, dense.distinct(), link_distance_m, site_key, ["b"]
        )
        edges = edges.union(dense_matches.select("popid", "a", "b"))

    components = connected_components(edges, "popid")
    boxes = materialize(
        with_representative.select(*BOX_KEY)
        .distinct()
        .join(components.withColumnRenamed("node", "locationid"), list(BOX_KEY), "left")
        .selectExpr(*BOX_KEY, "coalesce(component, locationid) AS component")
    )
    clusters = boxes.groupBy("popid", "component").agg(
        *exprs("min(locationid) AS cluster_id", "count(*) AS cluster_size")
    )
    return null_safe_join(boxes, clusters, ["popid", "component"], "inner").drop(
        "component"
    )
