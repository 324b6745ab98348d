"""Estimate population indices, confidence intervals, missing values and next-season counts."""

from pyspark.sql import DataFrame, SparkSession

from nestcensus.models import (
    bootstrap,
    clutch_type,
    communities,
    forecast,
    lay_date,
    presence,
    survival,
)
from nestcensus.models.population_index import (
    compute_population_index as fit_population_index,
)
from nestcensus.operators.abundance import count_monitored_records
from nestcensus.operators.populations import zero_filled_counts
from nestcensus.sources.tables import Tables
from nestcensus.sources.workspace import materialize


def _load_watched_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(count_monitored_records(Tables(spark, data_dir).broods))


def population_index(
    spark: SparkSession, data_dir: str, iterations: int = 25
) -> DataFrame:
    """Compute an abundance index per species and season, normalised to a species average of 1.

    Raw pair totals depend on which sites were monitored. The index separates season effects from
    site effects.
    """
    return fit_population_index(_load_watched_counts(spark, data_dir), iterations)


def abundance_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each species' mean pairs per site and season, with a 95% bootstrap interval.

    Includes all monitored sites where the species has ever bred, even those with a zero count. At
    least five sites are required.
    """
    return bootstrap.bootstrap_mean_pairs(
        zero_filled_counts(_load_watched_counts(spark, data_dir))
    )


def abundance_forecast(
    spark: SparkSession, data_dir: str, from_season: int = 2020
) -> DataFrame:
    """Backtest one-season-ahead forecasts of each population's recent counts.

    Each ``forecast`` is returned with the actual count ``n`` and the previous count ``previous_n``
    for evaluation.
    """
    return forecast.forecast_counts(
        zero_filled_counts(_load_watched_counts(spark, data_dir)), from_season
    )


def adult_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the apparent annual survival of ringed adults by population and sex.

    ``survival`` accounts for undetected birds (probability 1 - ``detection``) and for seasons in
    which the site has no records. Emigration is treated as mortality. Both values are maximum
    likelihood estimates, and are null if no bird was seen in a second season.
    """
    return survival.estimate_adult_survival(Tables(spark, data_dir).broods)


def clutch_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the first-clutch probability of every brood, including those without a valid type.

    Every fifth labelled brood ID is held out as ``test``; the rest are used for training.
    """
    return clutch_type.predict_first_clutch_probability(Tables(spark, data_dir).broods)


def expected_breeding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pair counts adjusted for records without a valid clutch type.

    The archive's ``n`` excludes ``untyped`` records, and therefore entire sites that do not record
    clutch types. ``expected_pairs`` adds these records, weighted by their first-clutch probability.
    """
    return clutch_type.expected_pairs(clutch_type_model(spark, data_dir))


def lay_date_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the lay day of every first clutch, including those without a date.

    Every fifth dated brood ID is held out as ``test``; the rest are used for training.
    """
    tables = Tables(spark, data_dir)
    return lay_date.predict_lay_days(tables.broods, tables.pop_codes)


def species_presence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each species is a regular breeder at each site.

    Predictions use only site coordinates, so they also cover ``test`` sites, whose broods are held
    out.
    """
    tables = Tables(spark, data_dir)
    return presence.predict_regular_breeder_probability(
        tables.broods, tables.pop_codes, tables.species_codes
    )


def site_community_types(
    spark: SparkSession, data_dir: str, groups: int = 8
) -> DataFrame:
    """Cluster sites by species composition, measured as each species' share of breeding pairs.

    ``distance`` measures how atypical a site is of its ``community``.
    """
    tables = Tables(spark, data_dir)
    return communities.cluster_communities(tables.broods, tables.species_codes, groups)
