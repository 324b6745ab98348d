"""Sampling effort: monitored seasons and nest-box availability per site."""

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.functions.dates import first_season, last_season
from nestcensus.operators.abundance import HAS_SITE_AND_SEASON, IS_FIRST_CLUTCH
from nestcensus.operators.joins import null_safe_join


def monitoring_runs(broods: DataFrame) -> DataFrame:
    """Return each site's runs of consecutive seasons with records, and the gap before each run."""
    row_number = "row_number() OVER (PARTITION BY popid ORDER BY breedingseason)"
    previous_end = "lag(last_season) OVER (PARTITION BY popid ORDER BY first_season)"
    return (
        broods.filter(HAS_SITE_AND_SEASON)
        .groupBy("popid", "breedingseason")
        .agg(*exprs(f"count_if({IS_FIRST_CLUTCH}) AS n"))
        .selectExpr("*", f"bigint(breedingseason) - {row_number} AS run")
        .groupBy("popid", "run")
        .agg(
            *exprs(
                "min(breedingseason) AS first_season",
                "max(breedingseason) AS last_season",
                "int(count(*)) AS seasons",
                "sum(n) AS pairs",
            )
        )
        .selectExpr(
            "* EXCEPT (run, pairs)",
            f"try_subtract(first_season, {previous_end} + 1) AS gap_before",
            "pairs",
        )
    )


def get_box_active_periods(locations: DataFrame) -> DataFrame:
    """Return each box's active seasons as non-overlapping ``since``..``until`` intervals.

    Records with the same start are merged, then each interval is trimmed to exclude the seasons
    that earlier intervals already cover.
    """
    max_previous_end = (
        "max(until) OVER (PARTITION BY popid, locationid ORDER BY start"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        locations.filter(
            "locationtype = 'box' AND popid IS NOT NULL AND locationid IS NOT NULL"
        )
        .groupBy("popid", "locationid", *exprs(f"{first_season()} AS start"))
        .agg(*exprs(f"max({last_season()}) AS until"))
        .selectExpr(
            "popid",
            "locationid",
            f"greatest(start, {max_previous_end} + 1) AS since",
            "until",
        )
        .filter("since <= until")
    )


def box_occupancy(broods: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the available boxes and the fraction with a first clutch, per site and season.

    Availability is a running total of box installations and removals, which avoids exploding each
    box into one row per season.
    """
    active_periods = get_box_active_periods(locations)
    clutch_counts = (
        broods.filter(HAS_SITE_AND_SEASON)
        .selectExpr(
            "popid",
            "breedingseason",
            f"IF({IS_FIRST_CLUTCH}, locationid, NULL) AS locationid",
            f"{IS_FIRST_CLUTCH} AS is_first",
        )
        .groupBy("popid", "breedingseason", "locationid")
        .agg(*exprs("count_if(is_first) AS n"))
    )
    box_usage = null_safe_join(
        clutch_counts,
        active_periods,
        ["popid", "locationid"],
        where="breedingseason BETWEEN since AND until",
    ).selectExpr(
        "popid",
        "bigint(breedingseason) AS season",
        "n",
        "since IS NOT NULL AS is_occupied",
        "since IS NULL AND locationid IS NOT NULL AS is_unlisted",
    )
    availability_deltas = active_periods.selectExpr(
        "popid", "stack(2, since, 1, until + 1, -1) AS (season, change)"
    )
    return (
        box_usage.unionByName(availability_deltas, allowMissingColumns=True)
        .groupBy("popid", "season")
        .agg(
            *exprs(
                "sum(n) AS pairs",
                "coalesce(sum(change), 0) AS change",
                "count_if(is_occupied) AS occupied",
                "count_if(is_unlisted) AS unlisted_boxes",
            )
        )
        .selectExpr(
            "*", "sum(change) OVER (PARTITION BY popid ORDER BY season) AS available"
        )
        .filter("pairs IS NOT NULL")
        .selectExpr(
            "popid",
            "try_cast(season AS int) AS breedingseason",
            "pairs",
            "available",
            "occupied",
            "unlisted_boxes",
            "try_divide(occupied, available) AS occupancy",
        )
    )
