"""Every intermediate table of the mapping, for tracing a published value back to its source."""

from pyspark.sql import DataFrame, SparkSession

from nestcensus.functions import dates, geo, text
from nestcensus.operators import abundance, archive, sites, taxonomy
from nestcensus.operators.joins import null_safe_join
from nestcensus.operators.ranking import add_row_numbers
from nestcensus.plans import geography
from nestcensus.plans.archive import (
    EXAMPLE_PUBLISHER,
    DEFAULT_PREFIX,
    load_archive_inputs,
    breeding_pairs,
    event_core,
    location_information,
    read_archive,
    taxon_information,
    write_archive,
)
from nestcensus.plans.taxonomy import union_candidates
from nestcensus.schemas import EVENT, EVENT_KEY
from nestcensus.session import run_concurrently
from nestcensus.sources import csv_files
from nestcensus.sources.tables import Tables
from nestcensus.sources.workspace import resolve_output_folder


def first_clutches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brood records that count as breeding pairs."""
    return abundance.filter_first_clutches(Tables(spark, data_dir).broods)


def sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nest boxes with a first clutch in each event."""
    return abundance.sample_size(Tables(spark, data_dir).broods)


def lay_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest laying date of each event."""
    return abundance.aggregate_lay_date_range(Tables(spark, data_dir).broods)


def event_with_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event's laying date range to its sample size."""
    date_ranges = lay_date_range(spark, data_dir)
    sample_sizes = sample_size(spark, data_dir)
    return abundance.join_sample_sizes(date_ranges, sample_sizes)


def event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event id of each first clutch."""
    return first_clutches(spark, data_dir).selectExpr(
        "broodid", f"{text.event_id()} AS eventID"
    )


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each event's laying date range as an ISO interval."""
    interval_expr = dates.event_date("start_date", "end_date")
    return lay_date_range(spark, data_dir).selectExpr(
        *EVENT_KEY, f"{interval_expr} AS eventDate"
    )


def day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end day of year of each event."""
    return lay_date_range(spark, data_dir).selectExpr(
        *EVENT_KEY,
        f"{dates.day_of_year('start_date')} AS startDayOfYear",
        f"{dates.day_of_year('end_date')} AS endDayOfYear",
    )


def used_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location records whose id is referenced by at least one brood."""
    tables = Tables(spark, data_dir)
    return sites.filter_used_locations(tables.nest_locations, tables.broods)


def site_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box of each site's used locations."""
    return sites.compute_site_extent(used_locations(spark, data_dir)).select(
        "popid", *sites.BBOX_COLUMNS
    )


def override_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the manual overrides to each site's bounding box."""
    overrides = Tables(spark, data_dir).extent_overrides
    return sites.apply_extent_overrides(site_extent(spark, data_dir), overrides)


def site_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres of the sites in ``pop_codes`` that have a bounding box."""
    return sites.get_site_centres(
        Tables(spark, data_dir).pop_codes, site_extent(spark, data_dir)
    )


def extent_with_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each site's corrected bounding box to its centre."""
    centres = sites.get_site_centres(Tables(spark, data_dir).pop_codes)
    return sites.join_site_centres(override_extent(spark, data_dir), centres)


def uncertainty_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's four margin distances and the uncertainty radius derived from them."""
    margin_columns = ("west", "east", "north", "south")
    return geography.margin_distances(spark, data_dir).selectExpr(
        "popid",
        *margin_columns,
        f"{geo.uncertainty_radius(*margin_columns)} AS {sites.RADIUS_COLUMN}",
    )


def distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sites that have at least one brood."""
    return sites.distinct_sites(Tables(spark, data_dir).broods)


def site_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name, country and centre of each site with broods."""
    return sites.join_site_attributes(
        distinct_sites(spark, data_dir), Tables(spark, data_dir).pop_codes
    )


def round_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the centre of each site with broods to the published precision."""
    return sites.round_coordinates(site_attributes(spark, data_dir))


def coordinate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each site's published centre as it appears in the output files."""
    format_exprs = (
        f"{geo.coordinate_text(c)} AS {c}"
        for c in ("decimalLatitude", "decimalLongitude")
    )
    return round_coordinates(spark, data_dir).selectExpr("popid", *format_exprs)


def location_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each site with broods to its location terms, excluding the uncertainty radius."""
    return sites.map_location_terms(round_coordinates(spark, data_dir))


def site_with_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each site with broods to its uncertainty radius (null if it has no used nest box)."""
    radii = geography.coordinate_uncertainty(spark, data_dir)
    return sites.join_site_uncertainty(distinct_sites(spark, data_dir), radii)


def distinct_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct species codes that have a first clutch."""
    return taxonomy.get_distinct_species(first_clutches(spark, data_dir))


def species_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the names of the species codes in use."""
    species_codes = Tables(spark, data_dir).species_codes
    return taxonomy.join_species_names(distinct_species(spark, data_dir), species_codes)


def taxon_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all taxon candidates for the names in use."""
    candidates = Tables(spark, data_dir).taxon_candidates
    return taxonomy.lookup_taxon_candidates(species_names(spark, data_dir), candidates)


def accepted_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted exact matches for the names in use."""
    return taxonomy.filter_accepted_taxa(taxon_lookup(spark, data_dir))


def taxon_species_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each accepted match to its species code and common name."""
    names = species_names(spark, data_dir)
    return taxonomy.join_species_codes(accepted_taxa(spark, data_dir), names)


def taxon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each accepted match to its taxon terms, without storing the result."""
    return taxonomy.map_taxon_terms(taxon_species_codes(spark, data_dir))


def specific_epithet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ``specificEpithet`` for each candidate, whether stored or parsed from a response."""
    epithet_expr = f"{text.specific_epithet('canonicalname')} AS specificEpithet"
    return union_candidates(spark, data_dir).selectExpr(
        "response_id", "canonicalname", epithet_expr
    )


def taxonomic_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ``taxonomicStatus`` for each candidate, whether stored or parsed from a response."""
    status_expr = f"{text.normalize_taxonomic_status('status')} AS taxonomicStatus"
    return union_candidates(spark, data_dir).selectExpr(
        "response_id", "usagekey", status_expr
    )


def event_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date, sampling and publisher terms to each event's measures."""
    measures = abundance.event_measures(Tables(spark, data_dir).broods)
    return archive.with_event_terms(measures, EXAMPLE_PUBLISHER)


def event_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with all its terms, keeping the source key and measure columns."""
    locations = load_archive_inputs(Tables(spark, data_dir)).sites()
    return archive.with_location_terms(event_terms(spark, data_dir), locations)


def select_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the published event columns, in archive order."""
    return archive.select_terms(event_with_location(spark, data_dir), EVENT)


def output_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's row number in a sorted export."""
    sorted_events = archive.sort_for_output(
        event_terms(spark, data_dir), archive.EVENT_ORDER
    )
    event_partitions = sorted_events.selectExpr(
        "eventID", "spark_partition_id() AS sorted_range"
    )
    return add_row_numbers(event_partitions, "sorted_range", "record_no")


def pairs_with_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the event id to each pair count."""
    return archive.with_event_id(breeding_pairs(spark, data_dir))


def occurrence_with_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pair count to its taxa, producing one row per matching taxon."""
    taxa = load_archive_inputs(Tables(spark, data_dir)).taxa()
    return archive.with_taxon_terms(pairs_with_event_id(spark, data_dir), taxa)


def occurrence_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each pair count to the quantity of an observed occurrence."""
    return archive.with_occurrence_terms(pairs_with_event_id(spark, data_dir))


def occurrence_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occurrence id with its event key and taxon key."""
    occurrences = archive.with_occurrence_terms(occurrence_with_taxon(spark, data_dir))
    return archive.with_occurrence_id(occurrences).select(
        "occurrenceID", *EVENT_KEY, "usagekey"
    )


def site_checklists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and reload the site and taxon tables, then list the species breeding at each site."""
    folder = resolve_output_folder(spark, output_dir, "archive")
    locations, taxa = run_concurrently(
        spark,
        lambda: location_information(spark, data_dir, folder),
        lambda: taxon_information(spark, data_dir, folder),
    )
    site_species = taxonomy.get_distinct_species(
        first_clutches(spark, data_dir), ["popid"]
    )
    checklists = null_safe_join(
        null_safe_join(site_species, taxa, ["SpeciesID"], "inner"), locations, ["popid"]
    )
    return checklists.select("popid", "verbatimLocality", "SpeciesID", "scientificName")


def exported_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the event table as CSV and read it back."""
    folder = resolve_output_folder(spark, output_dir, "archive")
    path = csv_files.csv_sink(
        event_core(spark, data_dir), folder, DEFAULT_PREFIX, EVENT.name
    )
    return csv_files.read_csv(spark, path, EVENT.columns)


def exported_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive, read it back using its descriptor and join events to occurrences."""
    folder = resolve_output_folder(spark, output_dir, "archive")
    write_archive(
        load_archive_inputs(Tables(spark, data_dir)), EXAMPLE_PUBLISHER, folder
    )
    events, occurrences = read_archive(spark, folder)
    return events.join(occurrences, "eventID")
