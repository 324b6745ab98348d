"""Sampling event measures: breeding pairs, sample size and laying dates.

A female lays one first clutch per season, so the first clutch count is the breeding pair count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.functions.dates import day_in_season, iso_date, lay_end, lay_start
from nestcensus.operators.joins import null_safe_join
from nestcensus.schemas import EVENT_KEY

IS_FIRST_CLUTCH = "clutchtype_calculated = 'first'"
HAS_CLUTCH_TYPE = "clutchtype_calculated IN ('first', 'second', 'replacement')"
HAS_SITE_AND_SEASON = "popid IS NOT NULL AND breedingseason IS NOT NULL"
HAS_EVENT_KEY = f"{HAS_SITE_AND_SEASON} AND species IS NOT NULL"
LAY_DATE_RANGE_AGGS = ("min(start_date) AS start_date", "max(end_date) AS end_date")


def filter_first_clutches(broods: DataFrame) -> DataFrame:
    """Keep clutches of type exactly ``first``, without trimming, case folding or deduplication."""
    return broods.filter(IS_FIRST_CLUTCH)


def breeding_pairs(
    broods: DataFrame, key_cols: Sequence[str] = tuple(EVENT_KEY)
) -> DataFrame:
    """Count first clutches as ``n``, by default per site, season and species. Keeps null keys."""
    return filter_first_clutches(broods).groupBy(*key_cols).agg(*exprs("count(*) AS n"))


def count_pairs_by_population(broods: DataFrame) -> DataFrame:
    """Return pair count time series, excluding rows with a null site, season or species."""
    return breeding_pairs(broods.filter(HAS_EVENT_KEY))


def count_monitored_records(broods: DataFrame) -> DataFrame:
    """Count pairs as in :func:`count_pairs_by_population`, and other records under a null species.

    This gives both the pair counts and each site's monitored seasons in a single scan.
    """
    return (
        broods.filter(HAS_SITE_AND_SEASON)
        .selectExpr(
            "popid",
            "breedingseason",
            f"IF({IS_FIRST_CLUTCH}, species, NULL) AS species",
        )
        .groupBy(*EVENT_KEY)
        .agg(*exprs("count(*) AS n"))
    )


def select_lay_date_ranges(broods: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the laying ``start_date`` and ``end_date`` of each first clutch."""
    return filter_first_clutches(broods).selectExpr(
        *columns, f"{lay_start()} AS start_date", f"{lay_end()} AS end_date"
    )


def event_measures(broods: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``sample_size``, ``start_date`` and ``end_date`` per event in a single scan.

    The sample size is the number of nest boxes with a first clutch; all null box ids count as one.
    A box rarely has two first clutches in an event, so pre-aggregating by box would shuffle nearly
    all rows twice.
    """
    return (
        select_lay_date_ranges(broods, *by, *EVENT_KEY, "locationid")
        .repartition(*by, *EVENT_KEY)
        .groupBy(*by, *EVENT_KEY)
        .agg(
            *exprs(
                "count(*) AS n",
                "count(DISTINCT locationid) + max(int(locationid IS NULL)) AS sample_size",
                *LAY_DATE_RANGE_AGGS,
            )
        )
    )


def sample_size(broods: DataFrame) -> DataFrame:
    """Return the ``sample_size`` of each event."""
    return event_measures(broods).select(*EVENT_KEY, "sample_size")


def aggregate_lay_date_range(
    broods: DataFrame, key_cols: Sequence[str] = tuple(EVENT_KEY)
) -> DataFrame:
    """Return the earliest and latest laying date per event, ignoring unparseable dates."""
    return (
        select_lay_date_ranges(broods, *key_cols)
        .groupBy(*key_cols)
        .agg(*exprs(*LAY_DATE_RANGE_AGGS))
    )


def join_sample_sizes(date_ranges: DataFrame, sample_sizes: DataFrame) -> DataFrame:
    """Join laying date ranges to separately computed sample sizes on the event key."""
    return null_safe_join(date_ranges, sample_sizes, EVENT_KEY)


def with_lay_day(broods: DataFrame) -> DataFrame:
    """Add ``lay_day``, the observed laying day of year; null if unparseable or out of season."""
    with_lay_date = broods.selectExpr(
        "*", f"{iso_date('laydate_observed')} AS lay_date"
    )
    return with_lay_date.selectExpr(
        "* EXCEPT (lay_date)", f"{day_in_season('lay_date')} AS lay_day"
    )
