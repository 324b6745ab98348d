"""Georeference study sites and derive their coordinate uncertainty from nest box locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from nestcensus.functions import exprs
from nestcensus.functions.geo import (
    finite,
    haversine,
    published_coordinate,
    uncertainty_radius,
)
from nestcensus.operators.joins import null_safe_join

BBOX_COLUMNS = ("minlat", "maxlat", "minlon", "maxlon")
RADIUS_COLUMN = "coordinateUncertaintyInMeters"

FINITE_POSITION_EXPRS = (
    f"{finite('latitude')} AS latitude",
    f"{finite('longitude')} AS longitude",
)
POINT_BBOX_AGGS = (
    "min(latitude) AS minlat",
    "max(latitude) AS maxlat",
    "min(longitude) AS minlon",
    "max(longitude) AS maxlon",
)
MERGE_BBOX_AGGS = (
    "min(minlat) AS minlat",
    "max(maxlat) AS maxlat",
    "min(minlon) AS minlon",
    "max(maxlon) AS maxlon",
)


def filter_used_locations(
    locations: DataFrame, broods: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the locations referenced by at least one brood of any clutch type.

    The join is on location ID, not site, so an ID shared by two sites counts as used at both.
    """
    join_keys = [*by, "locationid"]
    return null_safe_join(
        locations, broods.select(*join_keys).distinct(), join_keys, "semi"
    )


def get_site_points(
    broods: DataFrame, locations: DataFrame, site_id: str | None = None
) -> DataFrame:
    """Return the used nest boxes of one or all sites, with non-finite coordinates set to null."""
    if site_id is not None:
        locations = locations.filter(col("popid") == site_id)
    return filter_used_locations(locations, broods).selectExpr(
        "popid", "locationid", *FINITE_POSITION_EXPRS
    )


def compute_site_extent(locations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each site's bounding box, point count and count of points missing a coordinate."""
    return (
        locations.selectExpr(*by, "popid", *FINITE_POSITION_EXPRS)
        .groupBy(*by, "popid")
        .agg(
            *exprs(
                *POINT_BBOX_AGGS,
                "count(*) AS points",
                "count_if(latitude IS NULL OR longitude IS NULL) AS points_missing",
            )
        )
    )


def site_point_bounds(points: DataFrame) -> DataFrame:
    """Compute each site's bounding box without overrides, using map viewport column names."""
    return compute_site_extent(points).selectExpr(
        "popid",
        "minlon AS lng1",
        "maxlon AS lng2",
        "minlat AS lat1",
        "maxlat AS lat2",
        "points",
        "points_missing",
    )


def apply_extent_overrides(extent: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply manual bounding box overrides to existing sites only, flagging them ``overridden``."""
    corrected_bounds = overrides.selectExpr(
        "popid", f"struct({', '.join(BBOX_COLUMNS)}) AS corrected"
    )
    return null_safe_join(extent, corrected_bounds, ["popid"]).selectExpr(
        *(
            f"coalesce(corrected.{c}, {c}) AS {c}" if c in BBOX_COLUMNS else c
            for c in extent.columns
        ),
        "corrected IS NOT NULL AS overridden",
    )


def get_site_centres(
    pop_codes: DataFrame, extent: DataFrame | None = None
) -> DataFrame:
    """Return the centres from ``pop_codes``, optionally filtered to the sites in ``extent``."""
    centres = pop_codes.selectExpr("popid", *FINITE_POSITION_EXPRS)
    return (
        centres
        if extent is None
        else null_safe_join(centres, extent, ["popid"], "semi")
    )


def join_site_centres(extent: DataFrame, centres: DataFrame) -> DataFrame:
    """Join each site's centre to its bounding box; unmatched sites get nulls."""
    return null_safe_join(extent, centres, ["popid"])


def compute_margin_distances(extent_with_centres: DataFrame) -> DataFrame:
    """Replace the centre with its distances to the four edges of the bounding box."""
    centre_cols = ("latitude", "longitude")
    return extent_with_centres.selectExpr(
        "* EXCEPT (latitude, longitude)",
        f"{haversine(*centre_cols, 'latitude', 'minlon')} AS west",
        f"{haversine(*centre_cols, 'latitude', 'maxlon')} AS east",
        f"{haversine(*centre_cols, 'maxlat', 'longitude')} AS north",
        f"{haversine(*centre_cols, 'minlat', 'longitude')} AS south",
    )


def with_uncertainty_radius(
    extent: DataFrame, pop_codes: DataFrame, output_col: str = RADIUS_COLUMN
) -> DataFrame:
    """Add an uncertainty radius to each bounding box, measured from its ``pop_codes`` centre."""
    return compute_margin_distances(
        join_site_centres(extent, get_site_centres(pop_codes))
    ).selectExpr(
        "* EXCEPT (west, east, north, south)",
        f"{uncertainty_radius('west', 'east', 'north', 'south')} AS {output_col}",
    )


def compute_coordinate_uncertainty(
    broods: DataFrame,
    locations: DataFrame,
    pop_codes: DataFrame,
    overrides: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the uncertainty radius of each site that has a used nest box.

    The radius extends to the farthest bounding box edge, so a nest box in a corner can lie outside.
    """
    extent = compute_site_extent(filter_used_locations(locations, broods, by), by)
    if overrides is not None:
        extent = apply_extent_overrides(extent, overrides)
    return with_uncertainty_radius(extent, pop_codes).select(
        *by, "popid", RADIUS_COLUMN
    )


def distinct_sites(broods: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct sites with a brood of any clutch type."""
    return broods.select(*by, "popid").distinct()


def join_site_attributes(sites: DataFrame, pop_codes: DataFrame) -> DataFrame:
    """Join each site's name, country and centre from ``pop_codes``; unmatched sites get nulls."""
    attributes = pop_codes.select(
        "popid", "popname", "country", "countrycode", "latitude", "longitude"
    )
    return null_safe_join(sites, attributes, ["popid"])


def with_country_code(df: DataFrame, pop_codes: DataFrame) -> DataFrame:
    """Add the ``countrycode`` of each row's site; null for sites missing from ``pop_codes``."""
    return null_safe_join(df, pop_codes.select("popid", "countrycode"), ["popid"])


def round_coordinates(sites: DataFrame) -> DataFrame:
    """Replace the centre with ``decimalLatitude`` and ``decimalLongitude``, rounded to publish."""
    return sites.selectExpr(
        "* EXCEPT (latitude, longitude)",
        f"{published_coordinate('latitude')} AS decimalLatitude",
        f"{published_coordinate('longitude')} AS decimalLongitude",
    )


def map_location_terms(sites: DataFrame, continent: str = "Europe") -> DataFrame:
    """Rename site columns to match the archive schema and add the continent and geodetic datum."""
    renamed = sites.withColumnsRenamed(
        {"popname": "verbatimLocality", "countrycode": "countryCode"}
    )
    return renamed.withColumns(
        {"continent": lit(continent), "geodeticDatum": lit("EPSG:4326")}
    )


def join_site_uncertainty(
    sites: DataFrame, uncertainty: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each site's uncertainty radius; null for sites without a used nest box."""
    return null_safe_join(sites, uncertainty, [*by, "popid"])


def build_location_information(
    broods: DataFrame,
    locations: DataFrame,
    pop_codes: DataFrame,
    overrides: DataFrame | None = None,
    continent: str = "Europe",
    by: Sequence[str] = (),
) -> DataFrame:
    """Build one georeferenced row for each site that has a brood."""
    sites = round_coordinates(
        join_site_attributes(distinct_sites(broods, by), pop_codes)
    )
    uncertainty = compute_coordinate_uncertainty(
        broods, locations, pop_codes, overrides, by
    )
    return join_site_uncertainty(
        map_location_terms(sites, continent), uncertainty, by
    ).select(
        *by,
        "popid",
        "verbatimLocality",
        "country",
        "countryCode",
        "continent",
        "decimalLatitude",
        "decimalLongitude",
        "geodeticDatum",
        RADIUS_COLUMN,
    )
