"""Build and export the archive of yearly breeding pairs."""

from dataclasses import asdict, dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nestcensus import schemas
from nestcensus.functions import exprs
from nestcensus.operators import abundance, archive, reconciliation
from nestcensus.operators.archive import BREEDING_PAIRS, ArchiveInputs, Publisher
from nestcensus.operators.ranking import add_row_numbers
from nestcensus.schemas import EVENT, MEASUREMENT, OCCURRENCE
from nestcensus.session import run_concurrently
from nestcensus.sources.archive_files import (
    Section,
    archive_sink,
    read_descriptor,
    reopen_archive,
)
from nestcensus.sources.csv_files import csv_sink, read_csv
from nestcensus.sources.csv_input import CsvTable, read_code_list, read_records
from nestcensus.sources.csv_problems import CsvOptions, MalformedCsvError
from nestcensus.sources.tables import (
    Tables,
    dimension_store,
    create_empty_table,
    parquet_scan,
)
from nestcensus.sources.workspace import materialize, resolve_output_folder

DEFAULT_PREFIX = "census"
EXAMPLE_PUBLISHER = Publisher(
    protocol='Weekly box checks, "standard" rounds',
    institution="EXAMPLE-FS",
    institution_id="https://registry.example/fs",
)

# Input columns required to build an archive; any others are ignored.
BROOD_COLUMNS = {
    **schemas.EVENT_KEY,
    "locationid": "string",
    "clutchtype_calculated": "string",
    "laydate_observed": "string",
    "laydate_min": "string",
    "laydate_max": "string",
}
LOCATION_COLUMNS = {
    "locationid": "string",
    "popid": "string",
    "latitude": "double",
    "longitude": "double",
}
CANDIDATE_COLUMNS = {
    name: dtype
    for name, dtype in schemas.TAXON_CANDIDATES.items()
    if name != "acceptedusagekey"
}
_INPUT_READERS = {
    "broods": (read_records, BROOD_COLUMNS),
    "nest_locations": (read_records, LOCATION_COLUMNS),
    "pop_codes": (read_code_list, schemas.POP_CODES),
    "species_codes": (read_code_list, schemas.SPECIES_CODES),
    "taxon_candidates": (read_records, CANDIDATE_COLUMNS),
    "extent_overrides": (read_records, schemas.EXTENT_OVERRIDES),
}


@dataclass(frozen=True)
class InputPaths:
    """Paths to the archive's input tables.

    The first four are CSV with a header row; the last two are Parquet unless they end in ``.csv``.
    """

    broods: str
    nest_locations: str
    pop_codes: str
    species_codes: str
    taxon_candidates: str
    extent_overrides: str | None = None


def build_archive(
    spark: SparkSession,
    paths: InputPaths,
    publisher: Publisher,
    output_dir: str,
    prefix: str = DEFAULT_PREFIX,
    quantity_type: str = BREEDING_PAIRS,
    continent: str = "Europe",
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Build an archive in ``output_dir`` from CSV records, overwriting any existing archive.

    This is the main job. Each input's columns, encoding, quoting, field counts and types are
    validated before anything is written. Non-UTF-8 files need an explicit ``encoding``, such as
    cp1252. ``tolerate`` sets the largest unit that can be dropped without failing the job:
    ``nothing``, a ``value``, a ``record`` or a ``file``. All dropped data is reported in
    ``input_problems.parquet``. Returns the written events joined to their occurrences.
    """
    tables = run_concurrently(
        spark,
        *(
            partial(_read_input, spark, *item, options)
            for item in asdict(paths).items()
        ),
    )
    inputs = ArchiveInputs(*(table.rows for table in tables))
    problems = reduce(DataFrame.union, (table.problems for table in tables))
    sections, _ = run_concurrently(
        spark,
        lambda: write_archive(
            inputs, publisher, output_dir, prefix, quantity_type, continent
        ),
        lambda: dimension_store(problems, output_dir, "input_problems"),
    )
    events, occurrences = _read_events_and_occurrences(spark, sections)
    return events.join(occurrences, "eventID")


def check_csv(
    spark: SparkSession, path: str, table: str = "broods", encoding: str = "utf-8"
) -> DataFrame:
    """Validate the CSV files of the input named by ``table`` and report all parse errors at once.

    Returns one row per value, record or file that :func:`build_archive` could not read, with the
    unit ``lost``, its ``line``, the ``problem`` and the offending ``text``.
    """
    if table not in _INPUT_READERS:
        raise MalformedCsvError(f"table must be one of: {', '.join(_INPUT_READERS)}")
    reader, columns = _INPUT_READERS[table]
    return reader(spark, path, columns, CsvOptions(encoding, tolerate="file")).problems


def _read_input(
    spark: SparkSession, name: str, path: str | None, options: CsvOptions
) -> CsvTable:
    reader, columns = _INPUT_READERS[name]
    if path is None:
        return CsvTable.without_loss(create_empty_table(spark, columns))
    if name in ("taxon_candidates", "extent_overrides") and not path.endswith(".csv"):
        return CsvTable.without_loss(parquet_scan(spark, path, columns))
    return reader(spark, path, columns, options)


def write_archive(
    inputs: ArchiveInputs,
    publisher: Publisher,
    folder: str,
    prefix: str = DEFAULT_PREFIX,
    quantity_type: str = BREEDING_PAIRS,
    continent: str = "Europe",
    ordered: bool = False,
) -> list[Section]:
    """Write the taxon, site and laying range tables, then the events, occurrences and descriptor.

    If the folder already contains an archive, its descriptor and metadata are deleted first.
    """
    spark = inputs.broods.sparkSession
    measures, site_locations = run_concurrently(
        spark,
        lambda: materialize(abundance.event_measures(inputs.broods)),
        lambda: inputs.sites(continent),
    )
    laying_ranges = measures.groupBy("popid").agg(
        *exprs(*abundance.LAY_DATE_RANGE_AGGS)
    )
    reopen_archive(spark, folder)
    taxa, sites, _ = run_concurrently(
        spark,
        lambda: dimension_store(inputs.taxa(measures), folder, "taxon_information"),
        lambda: dimension_store(site_locations, folder, "location_information"),
        lambda: dimension_store(laying_ranges, folder, "laying_ranges"),
    )
    events = archive.build_event_core(measures, sites, publisher, ordered=ordered)
    occurrences = archive.build_occurrence_extension(
        measures, taxa, quantity_type, ordered=ordered
    )
    return archive_sink((EVENT, events), [(OCCURRENCE, occurrences)], folder, prefix)


def read_archive(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read an archive's events and occurrences, using only its descriptor to locate them."""
    return _read_events_and_occurrences(spark, read_descriptor(spark, folder))


def _read_events_and_occurrences(
    spark: SparkSession, sections: list[Section]
) -> tuple[DataFrame, DataFrame]:
    sections_by_type = {section.row_type: section for section in sections}
    return (
        sections_by_type[EVENT.iri].read(spark).drop("id"),
        sections_by_type[OCCURRENCE.iri]
        .read(spark)
        .withColumnRenamed("coreid", "eventID"),
    )


def load_archive_inputs(tables: Tables) -> ArchiveInputs:
    """Load the archive inputs from a folder of Parquet tables."""
    return ArchiveInputs(*(tables.read(name) for name in ArchiveInputs._fields))


def breeding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breeding pairs by site, season and species.

    ``n`` counts records whose clutch type is exactly ``first``, including duplicates. A null site,
    season or species forms its own group. Seasons with no matching records are omitted.
    """
    return abundance.breeding_pairs(Tables(spark, data_dir).broods)


def event_core(
    spark: SparkSession, data_dir: str, publisher: Publisher = EXAMPLE_PUBLISHER
) -> DataFrame:
    """Build the archive's event table with sampling dates, locations and sample sizes.

    Returns one row per site, season and species with a first clutch. The sample size is the number
    of nest boxes with a first clutch. ``eventDate`` is the range of their lay dates, or null if
    either bound is unknown.
    """
    inputs = load_archive_inputs(Tables(spark, data_dir))
    return archive.build_event_core(
        abundance.event_measures(inputs.broods), inputs.sites(), publisher
    )


def occurrence_extension(
    spark: SparkSession, data_dir: str, quantity_type: str = BREEDING_PAIRS
) -> DataFrame:
    """Build the archive's occurrence table with each event's pair count and scientific name.

    An event has one row per accepted taxon of its species code, each with the full count, or a
    single row without taxonomy if the code has no accepted taxon.
    """
    inputs = load_archive_inputs(Tables(spark, data_dir))
    pair_counts = abundance.breeding_pairs(inputs.broods)
    return archive.build_occurrence_extension(pair_counts, inputs.taxa(), quantity_type)


def map_to_archive(
    spark: SparkSession, data_dir: str, publisher: Publisher = EXAMPLE_PUBLISHER
) -> DataFrame:
    """Preview the archive as events joined to their occurrences, without writing it."""
    archive_tables = archive.map_to_archive(
        load_archive_inputs(Tables(spark, data_dir)), publisher
    )
    return archive_tables.event.join(archive_tables.occurrence, "eventID")


def taxon_information(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the taxonomic classification of every species code that has a first clutch.

    Returns one row per accepted exact match and code, so a homonym has several rows and a misspelt
    name has none. ``SpeciesID`` is null for matches that correspond to no species name in use.
    """
    taxa = load_archive_inputs(Tables(spark, data_dir)).taxa()
    return dimension_store(
        taxa, resolve_output_folder(spark, output_dir, "taxa"), "taxon_information"
    )


def location_information(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    continent: str = "Europe",
) -> DataFrame:
    """Write the name, country, centre and uncertainty radius of every site with a brood.

    Sites missing from the code list are retained, with only the continent and datum populated.
    """
    sites = load_archive_inputs(Tables(spark, data_dir)).sites(continent)
    return dimension_store(
        sites, resolve_output_folder(spark, output_dir, "sites"), "location_information"
    )


def measurement_extension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Write mean clutch size, mean fledglings and nest success per event as CSV.

    Returns one row per event and non-null measure, with the number of first clutches it is based
    on.
    """
    measurements = archive.measurement_extension(Tables(spark, data_dir).broods)
    path = csv_sink(
        measurements,
        resolve_output_folder(spark, output_dir, "archive"),
        prefix,
        MEASUREMENT.name,
    )
    return read_csv(spark, path, MEASUREMENT.columns)


def archive_descriptor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    publisher: Publisher = EXAMPLE_PUBLISHER,
) -> DataFrame:
    """Write the archive from Parquet tables and list the elements of its descriptor.

    Returns one row per ``id``, ``coreid`` and ``field`` element, with its table's CSV dialect and
    the row count of the files referenced by the descriptor.
    """
    folder = resolve_output_folder(spark, output_dir, "archive")
    sections = write_archive(
        load_archive_inputs(Tables(spark, data_dir)), publisher, folder
    )
    element_rows = [
        {
            "section": section.role,
            "element": field.element,
            "column_index": field.index,
            "term": field.term,
            "row_type": section.row_type,
            "encoding": section.encoding,
            "separator": section.separator,
            "enclosure": section.enclosure,
            "header_lines": section.header_lines,
        }
        for section in sections
        for field in section.fields
    ]
    elements = spark.createDataFrame(
        pa.Table.from_pylist(element_rows),
        "section string, element string, column_index int, term string, row_type string,"
        " encoding string, separator string, enclosure string, header_lines int",
    )
    records = reduce(
        DataFrame.unionByName,
        (
            section.read(spark).selectExpr(f"'{section.role}' AS section")
            for section in sections
        ),
    )
    row_counts = records.groupBy("section").agg(*exprs("count(*) AS records"))
    return elements.join(row_counts, "section", "left").selectExpr(
        "* EXCEPT (records)", "coalesce(records, 0) AS data_rows"
    )


def ordered_archive_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    publisher: Publisher = EXAMPLE_PUBLISHER,
) -> DataFrame:
    """Export the archive globally sorted across files and return each record's row number.

    Two releases exported this way can be compared line by line.
    """
    folder = resolve_output_folder(spark, output_dir, "archive")
    write_archive(
        load_archive_inputs(Tables(spark, data_dir)), publisher, folder, ordered=True
    )
    events, occurrences = (
        read_csv(
            spark, f"{folder}/{DEFAULT_PREFIX}_{table.name}", table.columns
        ).selectExpr(
            f"'{table.name}' AS section",
            "_metadata.file_name AS file",
            f"{key} AS record_id",
        )
        for table, key in ((EVENT, "eventID"), (OCCURRENCE, "occurrenceID"))
    )
    numbered = add_row_numbers(
        events.unionByName(occurrences), "file", "record_no", ["section"]
    )
    return numbered.select("section", "record_no", "record_id")


def archive_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    publisher: Publisher = EXAMPLE_PUBLISHER,
) -> DataFrame:
    """Write the archive, read it back via its descriptor and reconcile it with the source records.

    Returns one row per ``eventID``, with double counts and missing terms listed in ``findings``.
    Fails on an orphaned occurrence or a duplicate ``occurrenceID``.
    """
    folder = resolve_output_folder(spark, output_dir, "archive")
    inputs = load_archive_inputs(Tables(spark, data_dir))
    write_archive(inputs, publisher, folder)
    events, occurrences = read_archive(spark, folder)
    reconciliation.check_integrity(events, occurrences)
    return reconciliation.reconcile_pair_counts(events, occurrences, inputs.broods)


def event_term_issues(
    spark: SparkSession, data_dir: str, max_radius_m: int = 500_000, max_days: int = 183
) -> DataFrame:
    """Find events that would be published with implausible term values.

    A single bad record can extend an event's date range into another year or a site's radius across
    a continent. ``issues`` lists the problems with the dates, centre, radius or country code.
    """
    return reconciliation.event_term_issues(
        event_core(spark, data_dir), max_radius_m, max_days
    )
