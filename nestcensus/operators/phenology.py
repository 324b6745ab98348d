"""Lay date distributions and trends.

A year has at most 366 days, so a group's lay days are pre-aggregated into a small histogram, which
makes exact quantiles as cheap as an approximate sketch.
"""

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.functions.dates import decade
from nestcensus.operators.abundance import (
    HAS_EVENT_KEY,
    filter_first_clutches,
    with_lay_day,
)
from nestcensus.operators.populations import snap_to_zero
from nestcensus.operators.sites import with_country_code
from nestcensus.schemas import EVENT_KEY


def _build_lay_day_histogram(broods: DataFrame, *group_keys: str) -> DataFrame:
    return (
        with_lay_day(filter_first_clutches(broods))
        .groupBy(*exprs(*group_keys, "lay_day"))
        .agg(*exprs("count(lay_day) AS n"))
        .filter("n > 0")
    )


def lay_date_distribution(broods: DataFrame, pop_codes: DataFrame) -> DataFrame:
    """Compute the lay day's mean and interpolated quantiles per country, species and season."""
    return (
        with_country_code(_build_lay_day_histogram(broods, *EVENT_KEY), pop_codes)
        .groupBy("countrycode", "species", "breedingseason")
        .agg(
            *exprs(
                "sum(n) AS clutches",
                "sum(n * lay_day) / sum(n) AS mean_day",
                "percentile(lay_day, array(0.1D, 0.5D, 0.9D), n) AS days",
            )
        )
        .selectExpr(
            "* EXCEPT (days)",
            "days[0] AS p10",
            "days[1] AS median_day",
            "days[2] AS p90",
        )
    )


def laying_windows(broods: DataFrame) -> DataFrame:
    """Find the days by which 5%, 50% and 95% of first clutches began, per species and decade."""
    partition_clause = "PARTITION BY species, decade"
    percentile_aggs = (
        f"min(IF(100 * so_far >= {percent} * total, lay_day, NULL)) AS p{percent:02d}"
        for percent in (5, 50, 95)
    )
    return (
        _build_lay_day_histogram(
            broods.filter("species IS NOT NULL"), "species", f"{decade()} AS decade"
        )
        .selectExpr(
            "*",
            f"sum(n) OVER ({partition_clause} ORDER BY lay_day) AS so_far",
            f"sum(n) OVER ({partition_clause}) AS total",
        )
        .groupBy("species", "decade")
        .agg(*exprs("sum(n) AS clutches", *percentile_aggs))
    )


def phenology_trends(broods: DataFrame, min_seasons: int = 5) -> DataFrame:
    """Compute the linear trend of each population's yearly mean lay day, in days per decade."""
    return (
        with_lay_day(filter_first_clutches(broods).filter(HAS_EVENT_KEY))
        .groupBy(*EVENT_KEY)
        .agg(*exprs("count(lay_day) AS n", "avg(lay_day) AS day"))
        .filter("n > 0")
        .groupBy("popid", "species")
        .agg(
            *exprs(
                "count(*) AS seasons",
                "sum(n) AS clutches",
                "avg(day) AS mean_day",
                f"{snap_to_zero('10 * regr_slope(day, breedingseason)')} AS days_per_decade",
            )
        )
        .filter(f"seasons >= {min_seasons}")
    )
