"""Geographic, temporal and taxonomic coverage of datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.functions.dates import lay_end, lay_start
from nestcensus.functions.geo import coordinate_text
from nestcensus.operators.abundance import IS_FIRST_CLUTCH, LAY_DATE_RANGE_AGGS
from nestcensus.operators.joins import null_safe_join
from nestcensus.operators.sites import (
    distinct_sites,
    round_coordinates,
    join_site_attributes,
)
from nestcensus.operators.taxonomy import build_taxon_information

DATASET_KEY = ("packageid",)


def get_dataset_site_links(datasets: DataFrame, dataset_sites: DataFrame) -> DataFrame:
    """Return the distinct dataset-site links, filtered to the given datasets."""
    return null_safe_join(
        dataset_sites.select(*DATASET_KEY, "popid").distinct(),
        datasets,
        DATASET_KEY,
        "semi",
    )


def join_to_datasets(df: DataFrame, dataset_sites: DataFrame) -> DataFrame:
    """Join each row to every dataset that lists its site. The join fans out, so aggregate first."""
    return null_safe_join(df, dataset_sites, ["popid"], "inner")


def summarize_sites(broods: DataFrame) -> DataFrame:
    """Aggregate the broods in a single scan for use by all three coverage types.

    Returns laying date ranges per site and species, split by ``is_pair`` (first clutch or not).
    """
    date_ranges = broods.selectExpr(
        "popid",
        "species",
        f"{IS_FIRST_CLUTCH} AS is_pair",
        f"{lay_start()} AS start_date",
        f"{lay_end()} AS end_date",
    )
    return date_ranges.groupBy("popid", "species", "is_pair").agg(
        *exprs(*LAY_DATE_RANGE_AGGS)
    )


def get_dataset_centres(
    site_summary: DataFrame, pop_codes: DataFrame, dataset_sites: DataFrame
) -> DataFrame:
    """Return each dataset's sites that have broods, with their published centres."""
    sites = join_to_datasets(distinct_sites(site_summary), dataset_sites)
    return round_coordinates(join_site_attributes(sites, pop_codes))


def get_dataset_date_ranges(
    site_summary: DataFrame, dataset_sites: DataFrame
) -> DataFrame:
    """Return the first-clutch laying date range per dataset, site and species."""
    return join_to_datasets(site_summary.filter("is_pair"), dataset_sites)


def with_published_date_range(events: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``end_date``, parsed from the ``eventDate`` of published events."""
    return events.selectExpr(
        "*",
        "date(split_part(eventDate, '/', 1)) AS start_date",
        "date(split_part(eventDate, '/', 2)) AS end_date",
    )


def get_dataset_taxa(
    site_summary: DataFrame,
    species_codes: DataFrame,
    taxon_candidates: DataFrame,
    dataset_sites: DataFrame,
) -> DataFrame:
    """Return the accepted taxa of the species that breed at each dataset's sites."""
    return build_taxon_information(
        get_dataset_date_ranges(site_summary, dataset_sites),
        species_codes,
        taxon_candidates,
        DATASET_KEY,
    )


def geographic_coverage(sites: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the bounding box of the published site centres as strings, ignoring nulls."""
    return sites.groupBy(*by).agg(
        *exprs(
            f"{coordinate_text('min(decimalLongitude)')} AS west",
            f"{coordinate_text('max(decimalLongitude)')} AS east",
            f"{coordinate_text('max(decimalLatitude)')} AS north",
            f"{coordinate_text('min(decimalLatitude)')} AS south",
            "count(*) AS sites",
            "count_if(decimalLatitude IS NULL OR decimalLongitude IS NULL) AS sites_missing_centre",
        )
    )


def temporal_coverage(date_ranges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the earliest and latest date across all laying date ranges."""
    return date_ranges.groupBy(*by).agg(
        *exprs("min(start_date) AS beginDate", "max(end_date) AS endDate")
    )


def build_taxon_entries(taxa: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Map each taxon row to its metadata entry."""
    return taxa.selectExpr(
        *by,
        "'Species' AS taxonRankName",
        "species AS taxonRankValue",
        "vernacularName AS commonName",
        "specieskey AS taxonId",
    )


def taxonomic_coverage(taxa: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect taxon entries into a sorted array, bounded by checklist size, not record count."""
    entry_struct = "struct(taxonRankName, taxonRankValue, commonName, taxonId)"
    return (
        build_taxon_entries(taxa, by)
        .groupBy(*by)
        .agg(
            *exprs(
                f"sort_array(collect_list({entry_struct})) AS taxonomicClassification"
            )
        )
    )


def with_coverage(
    datasets: DataFrame, sites: DataFrame, date_ranges: DataFrame, taxa: DataFrame
) -> DataFrame:
    """Add geographic, temporal and taxonomic coverage to each dataset; null if no rows match."""
    join_key = list(DATASET_KEY)
    return (
        datasets.join(geographic_coverage(sites, join_key), join_key, "left")
        .join(temporal_coverage(date_ranges, join_key), join_key, "left")
        .join(taxonomic_coverage(taxa, join_key), join_key, "left")
    )
