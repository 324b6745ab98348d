"""Read a monitoring network's Parquet tables and write tables for downstream jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nestcensus.schemas import INPUT_TABLES, ColumnTypes, to_ddl, require_columns
from nestcensus.sources.files import Storage
from nestcensus.sources.workspace import claim_output_path


def _lazy_table(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


@dataclass
class Tables:
    """The input tables in a folder, each stored as a ``<name>.parquet`` file or folder.

    Tables are read with their declared schemas, so opening one does not trigger a Spark job.
    """

    spark: SparkSession
    folder: str

    broods = _lazy_table("broods")
    brood_updates = _lazy_table("brood_updates")
    nest_locations = _lazy_table("nest_locations")
    pop_codes = _lazy_table("pop_codes")
    extent_overrides = _lazy_table("extent_overrides")
    species_codes = _lazy_table("species_codes")
    taxon_candidates = _lazy_table("taxon_candidates")
    taxon_responses = _lazy_table("taxon_responses")
    datasets = _lazy_table("datasets")
    dataset_sites = _lazy_table("dataset_sites")
    csv_deliveries = _lazy_table("csv_deliveries")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
            self.path(name)
        )

    def missing_columns(self) -> list[str]:
        """Return the declared columns missing from the existing tables, as ``table.column``."""
        storage = Storage(self.spark, self.folder)
        missing = []
        for name, columns in INPUT_TABLES.items():
            if storage.names(self.path(name)):
                actual_columns = {
                    c.lower() for c in self.spark.read.parquet(self.path(name)).columns
                }
                missing += [
                    f"{name}.{column}"
                    for column in columns
                    if column not in actual_columns
                ]
        return missing

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a file stream that processes each file once."""
        reader = self.spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
        # The file stream source only accepts a single file if the path is a glob pattern.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def parquet_scan(spark: SparkSession, path: str, columns: ColumnTypes) -> DataFrame:
    """Read and cast ``columns`` from a Parquet table of unknown schema; raise if any is missing."""
    df = spark.read.parquet(path)
    require_columns(df.columns, columns, path)
    return df.selectExpr(
        *(f"cast(`{c}` AS {dtype}) AS `{c}`" for c, dtype in columns.items())
    )


def dimension_store(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to ``<name>.parquet``, overwriting the previous version, and read it back."""
    path = claim_output_path(df.sparkSession, folder, f"{name}.parquet")
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_table(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Create a DataFrame with the given columns that the optimizer knows to be empty."""
    null_columns = ", ".join(
        f"cast(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")
