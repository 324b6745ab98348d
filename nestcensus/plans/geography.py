"""Georeference sites, nest boxes and broods, and validate the source coordinates."""

from pyspark.sql import DataFrame, SparkSession

from nestcensus.operators import (
    coordinate_checks,
    georeference,
    neighbourhoods,
    site_shapes,
    sites,
)
from nestcensus.schemas import EXTENT_OVERRIDES
from nestcensus.sources.tables import Tables, dimension_store
from nestcensus.sources.workspace import (
    materialize,
    resolve_output_folder,
    claim_output_path,
)


def site_points(
    spark: SparkSession, data_dir: str, site: str | None = None
) -> DataFrame:
    """Return the coordinates of nest boxes used by broods, optionally filtered to one site.

    These are the inputs to the site radius calculation, so invalid and duplicate points are kept.
    """
    tables = Tables(spark, data_dir)
    return sites.get_site_points(tables.broods, tables.nest_locations, site)


def site_point_bounds(
    spark: SparkSession, data_dir: str, site: str | None = None
) -> DataFrame:
    """Compute the map bounds of each site's used nest boxes, including erroneous points.

    Overrides are not applied. ``points_missing`` counts the records that cannot be plotted.
    """
    return sites.site_point_bounds(site_points(spark, data_dir, site))


def margin_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's bounding box and the distance in metres from the site centre to each edge.

    ``overridden`` flags manually corrected bounding boxes. The largest distance becomes the radius.
    """
    tables = Tables(spark, data_dir)
    extent = sites.compute_site_extent(site_points(spark, data_dir)).select(
        "popid", *sites.BBOX_COLUMNS
    )
    corrected_extent = sites.apply_extent_overrides(extent, tables.extent_overrides)
    centres = sites.get_site_centres(tables.pop_codes)
    return sites.compute_margin_distances(
        sites.join_site_centres(corrected_extent, centres)
    )


def coordinate_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published uncertainty radius around each site centre, in 100 m increments.

    Returns one row per site with a used nest box. The radius is null if the centre or a bounding
    box edge is unknown, or if all nest boxes are at the centre.
    """
    tables = Tables(spark, data_dir)
    return sites.compute_coordinate_uncertainty(
        tables.broods, tables.nest_locations, tables.pop_codes, tables.extent_overrides
    )


def seasonal_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's uncertainty radius per season from the nest boxes used in that season.

    Unlike the published radius, this uses only the site's own boxes with valid coordinates and
    ignores overrides.
    """
    tables = Tables(spark, data_dir)
    return georeference.seasonal_uncertainty(
        tables.broods, tables.nest_locations, tables.pop_codes
    )


def coordinate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of used nest boxes that fail coordinate validation, with the reason.

    ``problem`` is ``missing``, ``zero``, ``out_of_range``, ``far`` (from the site's other boxes) or
    ``swapped`` (exchanging latitude and longitude places the box among the others).
    """
    classified = coordinate_checks.classify_points(site_points(spark, data_dir))
    return classified.filter("problem IS NOT NULL")


def site_map_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: str | None = None,
) -> DataFrame:
    """Export used nest boxes as newline-delimited GeoJSON, flagging suspect coordinates."""
    classified = coordinate_checks.classify_points(site_points(spark, data_dir, site))
    path = claim_output_path(
        spark, resolve_output_folder(spark, output_dir, "map"), "nest_boxes.geojsonl"
    )
    features = coordinate_checks.to_geojson_features(classified)
    features.write.json(path, mode="overwrite")
    return spark.read.json(path, features.schema).selectExpr(
        "properties.popid",
        "properties.locationid",
        "geometry.coordinates[1] AS latitude",
        "geometry.coordinates[0] AS longitude",
        "properties.problem",
    )


def proposed_overrides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose a bounding box from the valid points of each site with coordinate errors.

    Proposals for sites without an existing override are written with the overrides table's schema,
    so they can be reviewed and appended to it.
    """
    classified = coordinate_checks.classify_points(site_points(spark, data_dir))
    proposals = materialize(
        coordinate_checks.propose_overrides(
            classified, Tables(spark, data_dir).extent_overrides
        )
    )
    new_overrides = proposals.filter("NOT has_override").select(*EXTENT_OVERRIDES)
    dimension_store(
        new_overrides,
        resolve_output_folder(spark, output_dir, "overrides"),
        "proposed_overrides",
    )
    return proposals


def override_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bounding box override as ``needed``, ``redundant`` or ``unused``.

    Also returns the radius with and without the override and the number of used points it excludes.
    """
    tables = Tables(spark, data_dir)
    return coordinate_checks.override_impact(
        site_points(spark, data_dir), tables.pop_codes, tables.extent_overrides
    )


def points_outside_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find used nest boxes outside their site's published uncertainty radius.

    The radius reaches the edges of the bounding box but not its corners, and an override may
    exclude nest boxes.
    """
    tables = Tables(spark, data_dir)
    return coordinate_checks.points_outside_radius(
        site_points(spark, data_dir), tables.pop_codes, tables.extent_overrides
    )


def location_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nest box IDs shared by multiple sites, with the broods that use them at each site.

    A box is ``borrowed`` if its ID is referenced only by other sites' broods. It inflates its own
    site's radius even though it was never used.
    """
    tables = Tables(spark, data_dir)
    return coordinate_checks.location_id_collisions(
        tables.broods, tables.nest_locations
    )


def nearest_site(
    spark: SparkSession, data_dir: str, within_m: float = 10_000.0
) -> DataFrame:
    """Find the nearest site centre within ``within_m`` of each nest box with valid coordinates.

    ``other_site`` flags boxes that are assigned to a different site or to no site.
    """
    tables = Tables(spark, data_dir)
    return neighbourhoods.find_nearest_site(
        tables.nest_locations, tables.pop_codes, within_m
    )


def brood_georeference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brood's best available coordinates and their source, ``box`` or ``site``.

    For a replaced or relocated box, the location record covering the brood's season is used.
    """
    tables = Tables(spark, data_dir)
    return georeference.brood_georeference(
        tables.broods, tables.nest_locations, tables.pop_codes
    )


def grid_atlas(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 4
) -> DataFrame:
    """Build a breeding atlas of pair, site and season counts per grid cell, species and decade.

    Pairs are located as in :func:`brood_georeference`; ``pairs_at_centre`` counts those that fall
    back to the site centre.
    """
    tables = Tables(spark, data_dir)
    return georeference.grid_atlas(
        tables.broods, tables.nest_locations, tables.pop_codes, cells_per_degree
    )


def nest_neighbours(
    spark: SparkSession, data_dir: str, within_m: float = 100.0
) -> DataFrame:
    """Measure breeding density by counting neighbours among nest boxes with a first clutch.

    Returns one row per box and season, for boxes with known coordinates. Neighbours may belong to
    any site or species.
    """
    tables = Tables(spark, data_dir)
    return neighbourhoods.count_nest_neighbours(
        tables.broods, tables.nest_locations, within_m
    )


def nest_box_clusters(
    spark: SparkSession, data_dir: str, link_m: float = 150.0
) -> DataFrame:
    """Group each site's nest boxes into plots using single-linkage clustering.

    Each plot is identified by its minimum box ID. Single-box plots, or a large number of plots,
    indicate that one circle is a poor fit for the site.
    """
    return neighbourhoods.cluster_nest_boxes(
        Tables(spark, data_dir).nest_locations, link_m
    )


def smallest_enclosing_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact smallest enclosing circle of each site's used nest boxes.

    The circle covers all valid coordinates, including outliers, and its centre may differ from the
    listed site centre.
    """
    return site_shapes.compute_smallest_enclosing_circle(site_points(spark, data_dir))


def robust_site_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-resistant centre for each site: the geometric median of its used boxes.

    The geometric median minimises the mean distance to the boxes. It is intended for sites whose
    listed centre is missing or unreliable.
    """
    return site_shapes.compute_geometric_median(site_points(spark, data_dir))
