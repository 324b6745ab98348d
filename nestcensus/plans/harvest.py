"""Combine the published archives of a network into one table of occurrences."""

from pyspark.sql import DataFrame, SparkSession

from nestcensus.functions import exprs
from nestcensus.operators.joins import null_safe_join
from nestcensus.schemas import EVENT, OCCURRENCE
from nestcensus.sources.archive_reader import read_archives
from nestcensus.sources.tables import dimension_store
from nestcensus.sources.workspace import resolve_output_folder

_EVENT_TERMS = (
    "year",
    "eventDate",
    "sampleSizeValue",
    "samplingProtocol",
    "institutionCode",
    "countryCode",
    "verbatimLocality",
    "decimalLatitude",
    "decimalLongitude",
    "coordinateUncertaintyInMeters",
)
_OCCURRENCE_TERMS = ("scientificName", "vernacularName", "organismQuantity")
_TERMS = ("eventID", "occurrenceID", *_EVENT_TERMS, *_OCCURRENCE_TERMS)


def harvest_archives(
    spark: SparkSession, archives_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine all complete archives in a folder into one table, with each row's source and licence.

    An archive may be a folder or a ZIP file. Its descriptor defines its files, CSV dialect and
    columns. Events are deduplicated across archives by keeping the lowest ``packageid``, and
    ``copies`` counts the archives containing each event. Archives that are incomplete or not fully
    readable are skipped and reported with each ``problem`` in ``skipped_archives.parquet``. A rerun
    overwrites both that report and ``network_occurrences.parquet``.
    """
    folder = resolve_output_folder(spark, output_dir, "harvest")
    archives = read_archives(spark, archives_dir)
    dimension_store(archives.problems, folder, "skipped_archives")

    sources = archives.whole.select("folder", "packageid", "licence")
    event_sources = (
        null_safe_join(archives.rows(EVENT), sources, ["folder"], "inner")
        .repartition("eventID")
        .distinct()
        .groupBy("eventID")
        .agg(
            *exprs(
                "min(struct(packageid, folder, licence)) AS source",
                "count(*) AS copies",
            )
        )
        .select("eventID", "source.*", "copies")
    )
    events = archives.rows(EVENT, *_EVENT_TERMS)
    occurrences = archives.rows(OCCURRENCE, "occurrenceID", *_OCCURRENCE_TERMS)
    joined = events.join(event_sources, ["folder", "eventID"]).join(
        occurrences, ["folder", "eventID"]
    )
    network_occurrences = joined.select("packageid", "licence", "copies", *_TERMS)
    return dimension_store(network_occurrences, folder, "network_occurrences")
