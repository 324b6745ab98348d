"""Package each published archive as a single ZIP file for ingestion by an aggregator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, create_map, explode, lit

from nestcensus.functions import delimited
from nestcensus.operators.joins import null_safe_join
from nestcensus.plans.archive import DEFAULT_PREFIX
from nestcensus.schemas import EVENT, OCCURRENCE
from nestcensus.sources.archive_files import DESCRIPTOR_FILE, METADATA_FILE, descriptor
from nestcensus.sources.archive_reader import (
    ARCHIVE_TABLES,
    ZIP_SUFFIX,
    get_cell_columns,
    read_archives,
)
from nestcensus.sources.documents import retire_folders
from nestcensus.sources.release_folder import record_chunks
from nestcensus.sources.tables import dimension_store
from nestcensus.sources.workspace import resolve_output_folder, claim_output_path
from nestcensus.sources.zip_files import replace_zip_files

CHUNK_BYTES = 4 << 20

_EVENT_TERMS = (
    "eventDate",
    "sampleSizeValue",
    "samplingProtocol",
    "countryCode",
    "verbatimLocality",
    "coordinateUncertaintyInMeters",
    "institutionCode",
)
_OCCURRENCE_TERMS = ("scientificName", "vernacularName", "organismQuantity")


def package_archives(
    spark: SparkSession,
    archives_dir: str,
    output_dir: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Write each complete archive in a folder to ``packages/<archive>.zip``, one CSV per table.

    ``archives_dir`` may also be a release or a single archive with metadata. Each ZIP file contains
    ``<prefix>_event.csv``, ``<prefix>_occurrence.csv``, their descriptor and the archive's metadata
    document. Archives that are incomplete, cannot be fully read, or have terms outside these
    tables' schemas are skipped and listed with their ``problem`` in ``unpackaged_archives.parquet``.
    A rerun keeps up-to-date ZIP files and moves the rest to ``packages_retired``. Returns the events
    joined to their occurrences, read back from the ZIP files.
    """
    archives = read_archives(spark, archives_dir)
    folder = resolve_output_folder(spark, output_dir, "packages")
    root = claim_output_path(spark, folder, "packages")
    unsupported = archives.whole.filter("size(extras) > 0").selectExpr(
        "folder", "'no place for ' || array_join(extras, ', ')"
    )
    skipped = dimension_store(
        archives.problems.union(unsupported), folder, "unpackaged_archives"
    )
    valid_inputs = (
        df.join(skipped, "folder", "anti") for df in (archives.whole, archives.records)
    )
    chunks = _build_zip_chunks(*valid_inputs, prefix)

    # A file corrupted since a previous run is only detected on read-back, so allow one retry.
    for _ in range(2):
        replace_zip_files(chunks, root)
        packages = read_archives(spark, root)
        if not (corrupt := packages.problems.first()):
            break
        retire_folders(packages.problems.select("folder").distinct(), root)
    else:
        raise OSError(
            f"{corrupt.folder} does not read back as written: {corrupt.problem}"
        )

    entries_expr = "array_join(entries, ',') AS entries"
    package_info = packages.whole.selectExpr("folder", "packageid", entries_expr)
    occurrences = packages.rows(OCCURRENCE, "occurrenceID", *_OCCURRENCE_TERMS)
    records = packages.rows(EVENT, *_EVENT_TERMS).join(
        occurrences, ["folder", "eventID"]
    )
    return null_safe_join(records, package_info, ["folder"], "inner").select(
        "packageid",
        "entries",
        "eventID",
        "occurrenceID",
        *_EVENT_TERMS,
        *_OCCURRENCE_TERMS,
    )


def _build_zip_chunks(
    archives: DataFrame, records: DataFrame, prefix: str
) -> DataFrame:
    """Build the chunks of each ZIP file: metadata, descriptor, CSV headers and record batches."""
    file_names = {table.name: f"{prefix}_{table.name}.csv" for table in ARCHIVE_TABLES}
    contents = {
        file_names[table.name]: ",".join(table.columns) + "\n"
        for table in ARCHIVE_TABLES
    }
    contents[DESCRIPTOR_FILE] = descriptor(
        [(t, [file_names[t.name]]) for t in ARCHIVE_TABLES], METADATA_FILE
    )
    literals = (
        lit(item) for name, text in contents.items() for item in (name, text.encode())
    )
    initial_chunks = explode(create_map(lit(METADATA_FILE), "metadata", *literals))
    chunks = archives.select(
        "folder", lit(-1).alias("part"), initial_chunks.alias("entry", "content")
    )
    for table in ARCHIVE_TABLES:
        table_records = records.filter(f"kind = '{table.name}'")
        lines = table_records.selectExpr(
            "folder", f"{delimited.record(get_cell_columns(table))} AS record"
        )
        table_chunks = record_chunks(lines, CHUNK_BYTES).withColumn(
            "entry", lit(file_names[table.name])
        )
        chunks = chunks.union(
            table_chunks.selectExpr("folder", "part", "entry", "binary(lines)")
        )
    return chunks.withColumn("folder", concat("folder", lit(ZIP_SUFFIX)))
