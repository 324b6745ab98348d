"""Brood georeferencing, and the grid atlas and uncertainty radii derived from it."""

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.functions.dates import decade, first_season, last_season
from nestcensus.functions.geo import valid_position
from nestcensus.operators.abundance import HAS_SITE_AND_SEASON, filter_first_clutches
from nestcensus.operators.joins import null_safe_join
from nestcensus.operators.sites import (
    MERGE_BBOX_AGGS,
    POINT_BBOX_AGGS,
    with_uncertainty_radius,
)

BOX_KEY = ("popid", "locationid")


def filter_valid_box_locations(locations: DataFrame) -> DataFrame:
    """Return the location records with a non-null site ID and box ID and valid coordinates."""
    return locations.filter(
        f"popid IS NOT NULL AND locationid IS NOT NULL AND {valid_position()}"
    )


def get_box_position_history(locations: DataFrame) -> DataFrame:
    """Return each box's positions as non-overlapping ``since``..``until`` validity intervals.

    Where records overlap, the one with the latest start takes precedence. A box's history has one
    entry per distinct pair of years, regardless of its record count, and a brood matches at most
    one interval.
    """
    history_entry = "struct(-since AS age, position, since, until)"
    change_years = "concat(history.since, transform(history, h -> h.until + 1))"
    interval = """named_struct(
        'since', year,
        'until', get(changes, i + 1) - 1,
        'position', get(filter(history, h -> h.since <= year AND year <= h.until), 0).position)"""
    return (
        filter_valid_box_locations(locations)
        .groupBy(
            *BOX_KEY, *exprs(f"{first_season()} AS since", f"{last_season()} AS until")
        )
        .agg(*exprs("min(struct(latitude, longitude)) AS position"))
        .groupBy(*BOX_KEY)
        .agg(*exprs(f"sort_array(collect_list({history_entry})) AS history"))
        .selectExpr("*", f"sort_array(array_distinct({change_years})) AS changes")
        .selectExpr(*BOX_KEY, f"inline(transform(changes, (year, i) -> {interval}))")
        .filter("position IS NOT NULL")
        .selectExpr(*BOX_KEY, "since", "until", "position.*")
    )


def with_position(
    df: DataFrame, locations: DataFrame, pop_codes: DataFrame
) -> DataFrame:
    """Add the coordinates of each row's box in its season, falling back to the site centre.

    The ``origin`` column records which source was used.
    """
    site_centres = pop_codes.filter(valid_position()).selectExpr(
        "popid", "latitude AS centre_lat", "longitude AS centre_lon"
    )
    with_box_position = null_safe_join(
        df,
        get_box_position_history(locations),
        BOX_KEY,
        where="breedingseason BETWEEN since AND until",
    )
    return null_safe_join(with_box_position, site_centres, ["popid"]).selectExpr(
        *df.columns,
        "coalesce(latitude, centre_lat) AS latitude",
        "coalesce(longitude, centre_lon) AS longitude",
        "CASE WHEN since IS NOT NULL THEN 'box' WHEN centre_lat IS NOT NULL THEN 'site'"
        " ELSE 'none' END AS origin",
    )


def brood_georeference(
    broods: DataFrame, locations: DataFrame, pop_codes: DataFrame
) -> DataFrame:
    """Return the coordinates of each distinct brood."""
    distinct_broods = broods.select(
        "broodid", "popid", "breedingseason", "locationid"
    ).distinct()
    return with_position(distinct_broods, locations, pop_codes)


def grid_atlas(
    broods: DataFrame,
    locations: DataFrame,
    pop_codes: DataFrame,
    cells_per_degree: int = 4,
) -> DataFrame:
    """Count breeding pairs per grid cell, species and decade."""
    clutches = (
        filter_first_clutches(broods)
        .filter("species IS NOT NULL AND breedingseason IS NOT NULL")
        .select(*BOX_KEY, "breedingseason", "species")
    )
    return (
        with_position(clutches, locations, pop_codes)
        .groupBy(
            *exprs(
                f"int(floor(latitude * {cells_per_degree})) AS cell_row",
                f"int(floor(longitude * {cells_per_degree})) AS cell_col",
                "species",
                "breedingseason",
                "popid",
            )
        )
        .agg(*exprs("count(latitude) AS n", "count_if(origin = 'site') AS at_centre"))
        .filter("n > 0")
        .groupBy("cell_row", "cell_col", "species", *exprs(f"{decade()} AS decade"))
        .agg(
            *exprs(
                "sum(n) AS pairs",
                "sum(at_centre) AS pairs_at_centre",
                "count(DISTINCT popid) AS sites",
                "bigint(bit_count(bit_or(shiftleft(1, pmod(breedingseason, 10))))) AS seasons",
            )
        )
    )


def seasonal_uncertainty(
    broods: DataFrame, locations: DataFrame, pop_codes: DataFrame
) -> DataFrame:
    """Compute the uncertainty radius per site and season from the site's boxes used that year."""
    box_bounds = (
        filter_valid_box_locations(locations)
        .groupBy(*BOX_KEY)
        .agg(*exprs(*POINT_BBOX_AGGS))
    )
    used_boxes = (
        broods.filter(HAS_SITE_AND_SEASON).select(*BOX_KEY, "breedingseason").distinct()
    )
    site_bounds = (
        null_safe_join(used_boxes, box_bounds, BOX_KEY)
        .groupBy("popid", "breedingseason")
        .agg(*exprs("count(minlat) AS boxes", *MERGE_BBOX_AGGS))
    )
    with_radius = with_uncertainty_radius(
        site_bounds, pop_codes.filter(valid_position()), "radius_m"
    )
    return with_radius.select("popid", "breedingseason", "boxes", "radius_m")
