"""Compute the coverage of each dataset in the network and generate its EML metadata."""

import logging
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nestcensus.operators import coverage, eml
from nestcensus.operators.coverage import DATASET_KEY
from nestcensus.operators.eml import InvalidMetadataError
from nestcensus.operators.joins import repartition_by_key
from nestcensus.schemas import DATASETS, to_ddl
from nestcensus.session import run_concurrently
from nestcensus.sources.archive_files import (
    METADATA_FILE,
    VERDICT_TABLE,
    archive_edition,
    attach_metadata,
    withdraw_metadata,
)
from nestcensus.sources.csv_files import escape_glob_path
from nestcensus.sources.documents import read_documents, retire_folders, write_documents
from nestcensus.sources.files import Storage
from nestcensus.sources.release_folder import DATASET_FOLDER, dataset_folders
from nestcensus.sources.tables import Tables, dimension_store
from nestcensus.sources.workspace import (
    materialize,
    resolve_output_folder,
    claim_output_path,
    new_scratch_path,
)

BUNDLED_SCHEMA = "bundled profile of EML 2.2.0"


class _CoverageInputs:
    """Input DataFrames for computing each dataset's coverage.

    If ``shared`` is set, the brood summary is materialized up front instead of recomputed per use.
    """

    def __init__(self, tables: Tables, shared: bool = False):
        summary = coverage.summarize_sites(tables.broods)
        summary = materialize(summary) if shared else summary
        links = coverage.get_dataset_site_links(tables.datasets, tables.dataset_sites)
        self._tables = tables
        self._summary = summary
        self._links = links

    def sites(self) -> DataFrame:
        return coverage.get_dataset_centres(
            self._summary, self._tables.pop_codes, self._links
        )

    def ranges(self) -> DataFrame:
        return coverage.get_dataset_date_ranges(self._summary, self._links)

    def taxa(self) -> DataFrame:
        codes = self._tables.species_codes
        candidates = self._tables.taxon_candidates
        return coverage.get_dataset_taxa(self._summary, codes, candidates, self._links)


def with_schema_validation(documents: DataFrame, schema_path: str | None) -> DataFrame:
    """Validate against the given or bundled XSD, adding ``schema_valid`` and ``schema`` columns."""
    spark = documents.sparkSession
    xsd_path = schema_path
    if not xsd_path:
        xsd_path = f"{new_scratch_path(spark)}.xsd"
        profile = resources.files("nestcensus.operators") / "eml_profile.xsd"
        Storage(spark, xsd_path).write(xsd_path, profile.read_text("utf-8"))
    validated = eml.validate_schema(documents, xsd_path)
    return validated.withColumn("schema", lit(schema_path or BUNDLED_SCHEMA))


def _replace_documents(documents: DataFrame, folder: str, name: str) -> DataFrame:
    """Write one ``eml.xml`` per dataset, retire stale folders and read the documents back."""
    spark = documents.sparkSession
    root = claim_output_path(spark, folder, name)
    files = documents.selectExpr(
        "packageid", "eml", DATASET_FOLDER, f"'{METADATA_FILE}' AS name"
    )
    files = repartition_by_key(files, "folder")
    retire_folders(dataset_folders(spark, root).join(files, "folder", "anti"), root)
    write_documents(files.selectExpr("folder", "map(name, eml) AS documents"), root)
    return read_documents(files.drop("eml"), root).selectExpr(
        "packageid", "text AS eml"
    )


def _write_metadata(tables: Tables, folder: str) -> DataFrame:
    spark = tables.spark
    inputs = _CoverageInputs(tables, shared=True)
    sites, taxa = run_concurrently(
        spark,
        lambda: dimension_store(inputs.sites(), folder, "dataset_centres"),
        lambda: dimension_store(inputs.taxa(), folder, "dataset_taxa"),
    )
    rendered = materialize(
        eml.dataset_metadata(tables.datasets, sites, inputs.ranges(), taxa)
    )
    invalid = rendered.filter("NOT valid").select("packageid", "problems")
    _, written_documents = run_concurrently(
        spark,
        lambda: dimension_store(invalid, folder, "invalid_datasets"),
        lambda: _replace_documents(rendered.filter("valid"), folder, "documents"),
    )
    return written_documents


def describe_archive(
    spark: SparkSession,
    archive_dir: str,
    description: str | DataFrame,
    schema_path: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Add a validated metadata document, ``eml.xml``, to an archive written by ``build_archive``.

    ``description`` is a single row of the datasets table, or the path of a JSON file containing
    one. Coverage is computed from the sites, laying date ranges and taxa stored with the archive.
    Returns a summary of the written document, with one row per taxon. The validation result, the
    schema used and the archive's ``edition`` are stored in ``metadata_verdict.parquet``.

    An invalid document is not written, and any previous one is withdrawn. This raises
    ``InvalidMetadataError`` if ``strict`` is set; otherwise it logs a warning and returns an empty
    DataFrame. Incomplete archives are rejected.
    """
    edition = archive_edition(spark, archive_dir)
    if isinstance(description, str):
        description = spark.read.json(
            description, to_ddl(DATASETS), multiLine=True, mode="FAILFAST"
        )
    key_rows = description.select(*DATASET_KEY).take(2)
    if len(key_rows) != 1 or key_rows[0].packageid is None:
        raise InvalidMetadataError(
            "The description must be of one dataset, with its packageid"
        )
    packageid = lit(key_rows[0].packageid)
    inputs = (
        spark.read.parquet(f"{archive_dir}/{name}.parquet").withColumn(
            "packageid", packageid
        )
        for name in ("location_information", "laying_ranges", "taxon_information")
    )
    validated = with_schema_validation(
        eml.dataset_metadata(description, *inputs), schema_path
    )
    validated = validated.join(eml.incomplete_parts(description), "packageid")
    validated = validated.withColumn("edition", lit(edition))
    validation_results = dimension_store(validated, archive_dir, VERDICT_TABLE)
    result = validation_results.first()
    written_documents = validation_results.limit(0)
    if result.schema_valid:
        attach_metadata(spark, archive_dir, result.eml, edition)
        path = escape_glob_path(f"{archive_dir}/{METADATA_FILE}")
        written_documents = spark.read.schema("eml string").text(path, wholetext=True)
    else:
        withdraw_metadata(spark, archive_dir)
        message = f"The metadata lacks: {result.problems}"
        if result.valid:
            incomplete_parts = result.incomplete or "none"
            message = f"The metadata breaks the {result.schema}; incomplete parts: {incomplete_parts}"
        if strict:
            raise InvalidMetadataError(message)
        logging.warning(message)
    columns = (
        "packageid",
        "title",
        "west",
        "east",
        "north",
        "south",
        "beginDate",
        "endDate",
        "eml",
    )
    return eml.stated_taxa(eml.summarise_documents(written_documents).select(*columns))


def geographic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each dataset's site centres, formatted as in its metadata.

    Only sites with broods are included. Sites without a centre are skipped and counted separately.
    """
    tables = Tables(spark, data_dir)
    bboxes = coverage.geographic_coverage(_CoverageInputs(tables).sites(), DATASET_KEY)
    all_datasets = tables.datasets.select(*DATASET_KEY).join(
        bboxes, list(DATASET_KEY), "left"
    )
    return all_datasets.fillna(0, ["sites", "sites_missing_centre"])


def temporal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's date range, from its earliest to its latest first clutch.

    A bound is null if no record from the dataset's sites has a parseable date for it.
    """
    tables = Tables(spark, data_dir)
    date_ranges = coverage.temporal_coverage(
        _CoverageInputs(tables).ranges(), DATASET_KEY
    )
    return tables.datasets.select(*DATASET_KEY).join(
        date_ranges, list(DATASET_KEY), "left"
    )


def taxonomic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per taxon entry in each dataset's metadata.

    Taxa, including homonyms and aliases, are resolved using only the dataset's own broods.
    """
    return coverage.build_taxon_entries(
        _CoverageInputs(Tables(spark, data_dir)).taxa(), DATASET_KEY
    )


def metadata_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dataset has the required metadata and report any missing fields.

    A document requires a title, named creators, a named contact, a geographic description, and
    geographic, temporal and taxonomic coverage.
    """
    tables = Tables(spark, data_dir)
    inputs = _CoverageInputs(tables, shared=True)
    datasets = coverage.with_coverage(
        tables.datasets, inputs.sites(), inputs.ranges(), inputs.taxa()
    )
    return eml.validate_metadata(datasets).select("packageid", "valid", "problems")


def dataset_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an EML document for each valid dataset and return a summary of the written documents.

    Each document is written to ``documents/dataset=<packageid>/eml.xml``. Invalid datasets are
    skipped and listed in ``invalid_datasets.parquet``. The site and taxon rows used to compute
    coverage are also stored. A rerun overwrites all outputs.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "metadata")
    return eml.summarise_documents(_write_metadata(tables, folder))


def metadata_schema_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_path: str | None = None,
) -> DataFrame:
    """Validate every written metadata file against an XML schema and release those that pass.

    The files are written as in ``dataset_metadata``. ``schema_path`` points to an XSD on shared
    storage, such as the official EML schema. The default is a bundled EML profile covering the
    elements written here; the ``schema`` column records which was used. Valid documents are written
    to ``released/``, and all documents are stored with their validation results in
    ``schema_verdicts.parquet``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "metadata")
    validation_results = with_schema_validation(
        _write_metadata(tables, folder), schema_path
    ).join(eml.incomplete_parts(tables.datasets), "packageid")
    validation_results = dimension_store(validation_results, folder, "schema_verdicts")
    _replace_documents(validation_results.filter("schema_valid"), folder, "released")
    return validation_results.selectExpr(
        "packageid",
        "schema_valid",
        "IF(schema_valid, 'released', 'withheld') AS status",
        "incomplete",
        "schema",
    )
