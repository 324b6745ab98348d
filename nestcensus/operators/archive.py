"""Build the biodiversity archive tables: event core, occurrence and measurement extensions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, lit

from nestcensus.functions import exprs
from nestcensus.functions.dates import day_of_year, event_date
from nestcensus.functions.text import event_id
from nestcensus.operators.abundance import event_measures, filter_first_clutches
from nestcensus.operators.joins import null_safe_join, get_shuffle_partitions
from nestcensus.operators.sites import build_location_information
from nestcensus.operators.taxonomy import build_taxon_information
from nestcensus.schemas import EVENT, OCCURRENCE, TAXON_TERMS, RowType
from nestcensus.session import run_concurrently
from nestcensus.sources.workspace import materialize

BREEDING_PAIRS = "breeding pairs"
EVENT_ORDER = ("popid", "species", "year")
OCCURRENCE_ORDER = ("popid", "breedingseason", "species", "occurrence_no")

# Spark pads part file numbers to five digits, so any more files would not sort correctly by name.
_MAX_ORDERED_FILES = 100_000


@dataclass(frozen=True)
class Publisher:
    """Institution and sampling metadata. Each value is a string, or a Column if it varies by event."""

    protocol: str | Column
    institution: str | Column
    institution_id: str | Column
    language: str | Column = "en"


class ArchiveInputs(NamedTuple):
    """Input tables for building an archive."""

    broods: DataFrame
    nest_locations: DataFrame
    pop_codes: DataFrame
    species_codes: DataFrame
    taxon_candidates: DataFrame
    extent_overrides: DataFrame | None = None

    def taxa(self, pair_counts: DataFrame | None = None) -> DataFrame:
        """Return the breeding taxa. Pass precomputed ``pair_counts`` to avoid scanning the broods."""
        breeding_records = (
            filter_first_clutches(self.broods) if pair_counts is None else pair_counts
        )
        return build_taxon_information(
            breeding_records, self.species_codes, self.taxon_candidates
        )

    def sites(self, continent: str = "Europe") -> DataFrame:
        """Return the sites with broods. One eager scan finds both the sites and their used boxes."""
        used_boxes = materialize(self.broods.select("popid", "locationid").distinct())
        return build_location_information(
            used_boxes,
            self.nest_locations,
            self.pop_codes,
            self.extent_overrides,
            continent,
        )


class Archive(NamedTuple):
    """The published event and occurrence tables, plus the taxa and sites used for metadata."""

    event: DataFrame
    occurrence: DataFrame
    taxa: DataFrame
    sites: DataFrame


def select_terms(df: DataFrame, row_type: RowType, by: Sequence[str] = ()) -> DataFrame:
    """Select the row type's columns in the order that the archive descriptor indexes them."""
    return df.selectExpr(*by, *(f"`{column}`" for column in row_type.columns))


def sort_for_output(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort ascending, nulls last, capping partitions so that file name order matches row order."""
    sort_cols = [asc_nulls_last(key) for key in sort_keys]
    if get_shuffle_partitions(df) > _MAX_ORDERED_FILES:
        return df.repartitionByRange(
            _MAX_ORDERED_FILES, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    return df.orderBy(*sort_cols)


def with_event_id(pair_counts: DataFrame) -> DataFrame:
    """Add ``eventID``. It is derived from the event key, so no join to the events is needed."""
    return pair_counts.selectExpr("*", f"{event_id()} AS eventID")


def with_event_terms(measures: DataFrame, publisher: Publisher) -> DataFrame:
    """Add the date, sampling and institution terms of each event."""
    return measures.selectExpr(
        "*",
        f"{event_id()} AS eventID",
        "sample_size AS sampleSizeValue",
        "'nest boxes' AS sampleSizeUnit",
        f"{event_date('start_date', 'end_date')} AS eventDate",
        f"{day_of_year('start_date')} AS startDayOfYear",
        f"{day_of_year('end_date')} AS endDayOfYear",
        "breedingseason AS year",
        "'Event' AS type",
    ).withColumns(
        {
            "samplingProtocol": lit(publisher.protocol),
            "language": lit(publisher.language),
            "institutionID": lit(publisher.institution_id),
            "institutionCode": lit(publisher.institution),
        }
    )


def with_location_terms(
    events: DataFrame, sites: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the location terms of each event's site."""
    return null_safe_join(events, sites, [*by, "popid"])


def build_event_core(
    measures: DataFrame,
    sites: DataFrame,
    publisher: Publisher,
    by: Sequence[str] = (),
    ordered: bool = False,
) -> DataFrame:
    """Build the event table from ``event_measures`` and ``build_location_information``."""
    events = with_event_terms(with_location_terms(measures, sites, by), publisher)
    return select_terms(
        sort_for_output(events, EVENT_ORDER) if ordered else events, EVENT, by
    )


def with_taxon_terms(
    pair_counts: DataFrame, taxa: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join taxon terms to the pair counts by species code.

    A code that maps to several taxa fans out to one row per taxon, each with the full count.
    Abundance must therefore be summed from the pair counts, never from occurrences.
    """
    taxon_terms = taxa.selectExpr(
        *by, "SpeciesID AS species", "usagekey", *(f"`{term}`" for term in TAXON_TERMS)
    )
    return null_safe_join(pair_counts, taxon_terms, [*by, "species"])


def with_occurrence_terms(
    pair_counts: DataFrame, quantity_type: str = BREEDING_PAIRS
) -> DataFrame:
    """Rename ``n`` to ``organismQuantity`` and add the constant occurrence terms."""
    return pair_counts.withColumnRenamed("n", "organismQuantity").withColumns(
        {
            "organismQuantityType": lit(quantity_type),
            "occurrenceStatus": lit("present"),
            "basisOfRecord": lit("HumanObservation"),
        }
    )


def with_occurrence_id(occurrences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a deterministic ``occurrenceID`` by numbering each event's rows in column value order.

    Each window partition holds one row per taxon of a single species, regardless of brood count.
    """
    leading_cols = ("usagekey", "scientificName", "vernacularName", "organismQuantity")
    sort_cols = dict.fromkeys(
        (*leading_cols, *TAXON_TERMS, "popid", "breedingseason", "species")
    )
    order_by = ", ".join(f"`{column}` NULLS LAST" for column in sort_cols)
    partition_by = ", ".join((*by, "eventID"))
    numbered = occurrences.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS occurrence_no",
    )
    return numbered.selectExpr(
        "*", "concat(eventID, '_', occurrence_no) AS occurrenceID"
    )


def build_occurrence_extension(
    pair_counts: DataFrame,
    taxa: DataFrame,
    quantity_type: str = BREEDING_PAIRS,
    by: Sequence[str] = (),
    ordered: bool = False,
) -> DataFrame:
    """Build the occurrence table from pair counts and the output of ``build_taxon_information``."""
    enriched_counts = with_event_id(with_taxon_terms(pair_counts, taxa, by))
    occurrences = with_occurrence_id(
        with_occurrence_terms(enriched_counts, quantity_type), by
    )
    return select_terms(
        sort_for_output(occurrences, OCCURRENCE_ORDER) if ordered else occurrences,
        OCCURRENCE,
        by,
    )


def measurement_extension(broods: DataFrame) -> DataFrame:
    """Compute mean clutch size, mean fledglings and nest success per event.

    Negative counts are treated as null.
    """
    event_stats = (
        filter_first_clutches(broods)
        .selectExpr(
            f"{event_id()} AS eventID",
            "IF(clutchsize_observed >= 0, clutchsize_observed, NULL) AS eggs",
            "IF(numberfledged_observed >= 0, numberfledged_observed, NULL) AS young",
        )
        .groupBy("eventID")
        .agg(
            *exprs(
                "avg(eggs) AS mean_eggs",
                "count(eggs) AS clutches",
                "avg(young) AS mean_young",
                "avg(int(young > 0)) AS success",
                "count(young) AS outcomes",
            )
        )
    )
    return event_stats.selectExpr(
        "eventID",
        """stack(3,
            'clutch size', mean_eggs, 'eggs', clutches,
            'fledglings', mean_young, 'young', outcomes,
            'nest success', success, 'proportion', outcomes
        ) AS (measurementType, measurementValue, measurementUnit, records)""",
    ).filter("records > 0")


def map_to_archive(
    inputs: ArchiveInputs,
    publisher: Publisher,
    quantity_type: str = BREEDING_PAIRS,
    continent: str = "Europe",
) -> Archive:
    """Build the archive from two scans of the broods: one for events and one for used boxes."""
    measures, sites = run_concurrently(
        inputs.broods.sparkSession,
        lambda: materialize(event_measures(inputs.broods)),
        lambda: inputs.sites(continent),
    )
    taxa = inputs.taxa(measures)
    return Archive(
        event=build_event_core(measures, sites, publisher),
        occurrence=build_occurrence_extension(measures, taxa, quantity_type),
        taxa=taxa,
        sites=sites,
    )
