"""Data quality checks to run on brood records before publication."""

from pyspark.sql import DataFrame, SparkSession

from nestcensus.operators import quality
from nestcensus.operators.abundance import count_pairs_by_population
from nestcensus.schemas import EVENT_KEY
from nestcensus.session import run_concurrently
from nestcensus.sources.tables import Tables, dimension_store
from nestcensus.sources.workspace import resolve_output_folder


def brood_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid broods to a clean table and quarantine invalid ones with their errors.

    Returns the key and ``problems`` of each invalid record: a missing key, an unknown clutch type,
    or dates that are unparseable, missing, out of order or outside the season.
    """
    folder = resolve_output_folder(spark, output_dir, "validation")
    validated = quality.flag_brood_problems(Tables(spark, data_dir).broods)
    clean = validated.filter("problems = ''").drop("problems")
    _, quarantined = run_concurrently(
        spark,
        lambda: dimension_store(clean, folder, "clean_broods"),
        lambda: dimension_store(
            validated.filter("problems != ''"), folder, "quarantined_broods"
        ),
    )
    return quarantined.select("broodid", *EVENT_KEY, "problems")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that are missing from the referenced table.

    The mapping does not fail on these: it publishes nulls or omits the rows. Returns one row per
    relationship and orphan value, with the number of rows containing that value.
    """
    tables = Tables(spark, data_dir)
    return quality.find_orphan_values(
        {
            "brood_site": (tables.broods, "popid", tables.pop_codes),
            "brood_species": (tables.broods, "species", tables.species_codes),
            "brood_location": (tables.broods, "locationid", tables.nest_locations),
            "brood_dataset": (tables.broods, "popid", tables.dataset_sites),
            "location_site": (tables.nest_locations, "popid", tables.pop_codes),
            "override_site": (tables.extent_overrides, "popid", tables.nest_locations),
            "link_site": (tables.dataset_sites, "popid", tables.broods),
            "link_dataset": (tables.dataset_sites, "packageid", tables.datasets),
        }
    )


def site_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness metrics per site and season.

    Reports how many records have a clutch type, a known species, a date and a location, and how
    many arrived late. A record is late if it was received in a later year (UTC) than its season.
    """
    tables = Tables(spark, data_dir)
    return quality.site_completeness(
        tables.broods, tables.nest_locations, tables.species_codes
    )


def pair_count_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose published count exceeds their number of distinct pairs.

    ``n`` is the published count, ``distinct_broods`` deduplicates by brood id, and
    ``distinct_pairs`` also deduplicates by ringed female.
    """
    return quality.pair_count_inflation(Tables(spark, data_dir).broods)


def clutch_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clutches whose type is inconsistent with the female's laying order.

    A clutch is flagged if it is labelled first although the female laid earlier that season at any
    site, or if it is her earliest clutch but has another type.
    """
    return quality.clutch_type_audit(Tables(spark, data_dir).broods)


def box_double_occupancy(
    spark: SparkSession, data_dir: str, max_days: int = 14
) -> DataFrame:
    """Find pairs of broods in the same nest box with implausibly close start dates.

    One of the two is usually a duplicate or was recorded under the wrong box. For a brood with
    multiple records, the earliest date is used.
    """
    return quality.find_box_double_occupancy(Tables(spark, data_dir).broods, max_days)


def count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pair counts that are at least double or at most half the previous five years' median.

    The median requires at least three earlier counts, and an anomaly must differ from it by at
    least five pairs.
    """
    return quality.count_anomalies(
        count_pairs_by_population(Tables(spark, data_dir).broods)
    )
