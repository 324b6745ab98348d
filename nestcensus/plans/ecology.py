"""Summarise breeding pairs: totals, trends, communities, monitoring effort and phenology."""

from pyspark.sql import DataFrame, SparkSession

from nestcensus.operators import abundance, effort, phenology, populations, totals
from nestcensus.operators.coverage import get_dataset_site_links
from nestcensus.operators.taxonomy import build_taxon_information
from nestcensus.sources.tables import Tables, dimension_store
from nestcensus.sources.workspace import materialize, resolve_output_folder


def _load_population_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return abundance.count_pairs_by_population(Tables(spark, data_dir).broods)


def zero_filled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pair counts, zero-filled where a site was monitored but one of its species was absent.

    The archive is presence-only. Seasons in which a site has no records are not filled.
    """
    monitored_counts = materialize(
        abundance.count_monitored_records(Tables(spark, data_dir).broods)
    )
    return populations.zero_filled_counts(monitored_counts).selectExpr(
        "*", "IF(n > 0, 'present', 'absent') AS occurrenceStatus"
    )


def abundance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs, sites and events for every grouping set of country, species and season.

    ``grouped_by`` identifies the grouping set, distinguishing subtotal nulls from missing values.
    """
    tables = Tables(spark, data_dir)
    return totals.abundance_rollup(
        abundance.breeding_pairs(tables.broods), tables.pop_codes
    )


def taxon_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each season's pair counts and shares by order, family and genus.

    Summing occurrences would count a homonym's pairs once per taxon. Here each pair is counted
    once, with null ranks if its species code has no taxon or conflicting taxa.
    """
    tables = Tables(spark, data_dir)
    pair_counts = materialize(
        abundance.breeding_pairs(tables.broods, ["breedingseason", "species"])
    )
    taxa = build_taxon_information(
        pair_counts, tables.species_codes, tables.taxon_candidates
    )
    return totals.taxon_rollup(pair_counts, taxa)


def top_sites_per_species(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top sites by pair count for each species and decade.

    ``share`` is relative to the total across all sites. Ties are broken by ascending site code.
    """
    pop_codes = Tables(spark, data_dir).pop_codes
    return totals.top_sites_per_species(
        _load_population_counts(spark, data_dir), pop_codes, places
    )


def dataset_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of datasets with shared events, which a data portal would double-count.

    ``share_a`` and ``share_b`` are the fractions of each dataset's events that overlap.
    """
    tables = Tables(spark, data_dir)
    links = get_dataset_site_links(tables.datasets, tables.dataset_sites)
    return totals.dataset_overlap(abundance.breeding_pairs(tables.broods), links)


def approx_distinct_boxes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct nest box and female counts for each species, per decade and overall.

    Writes a small sketch per species and season, then computes the estimates solely by merging the
    stored sketches.
    """
    sketches = totals.build_season_sketches(Tables(spark, data_dir).broods)
    folder = resolve_output_folder(spark, output_dir, "sketches")
    return totals.merge_sketches(dimension_store(sketches, folder, "season_sketches"))


def population_trends(
    spark: SparkSession, data_dir: str, min_seasons: int = 5
) -> DataFrame:
    """Estimate the annual growth factor per species and site, where 1 means stable.

    Fits a log-linear regression to the counts. Seasons without a count are excluded rather than
    treated as zero.
    """
    return populations.population_trends(
        _load_population_counts(spark, data_dir), min_seasons
    )


def community_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute species richness, Shannon diversity and the dominant species per site and season.

    ``gained`` and ``lost`` give the species turnover since the previous year, if it has a count.
    """
    return populations.community_diversity(_load_population_counts(spark, data_dir))


def population_synchrony(
    spark: SparkSession, data_dir: str, min_seasons: int = 8
) -> DataFrame:
    """Compute the correlation of yearly counts and the distance between sites within a dataset.

    Returns one row per site pair and species with enough seasons in common. The correlation is null
    if either series is constant.
    """
    tables = Tables(spark, data_dir)
    return populations.population_synchrony(
        _load_population_counts(spark, data_dir),
        tables.dataset_sites,
        tables.pop_codes,
        min_seasons,
    )


def monitoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of consecutive seasons in which each site has records.

    Each run includes its pair count and preceding gap, to help select series for long-term studies.
    """
    return effort.monitoring_runs(Tables(spark, data_dir).broods)


def box_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of nest boxes with a first clutch per site and season.

    Raw counts can rise simply because more boxes were installed. ``unlisted_boxes`` counts used box
    IDs that are not recorded as available in that season.
    """
    tables = Tables(spark, data_dir)
    return effort.box_occupancy(tables.broods, tables.nest_locations)


def lay_date_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, and 10th and 90th percentile lay day by country, species and season.

    Values are days of the year. Only first clutches with a parseable observed date within their
    season are included.
    """
    tables = Tables(spark, data_dir)
    return phenology.lay_date_distribution(tables.broods, tables.pop_codes)


def laying_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5th, 50th and 95th percentile lay day of the year per species and decade.

    Percentiles are exact and cover first clutches across the whole network.
    """
    return phenology.laying_windows(Tables(spark, data_dir).broods)


def phenology_trends(
    spark: SparkSession, data_dir: str, min_seasons: int = 5
) -> DataFrame:
    """Estimate each population's lay date trend in days per decade; negative means earlier.

    Seasonal means are weighted equally, regardless of the number of clutches.
    """
    return phenology.phenology_trends(Tables(spark, data_dir).broods, min_seasons)
