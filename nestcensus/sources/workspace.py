"""Scratch and output folders on shared cluster storage, so that data survives executor loss."""

import tempfile
from functools import cache, partial
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from nestcensus.session import run_concurrently
from nestcensus.sources.files import Storage

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_scratch_folders: dict[str, str] = {}
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="nestcensus-")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run in the shared folder."""
    return (
        output_dir or f"{get_shared_folder(spark)}/nestcensus-{job_name}-{uuid4().hex}"
    )


def claim_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return an output path that is safe to overwrite; raise if it holds unrelated data.

    Jobs write an ownership marker before each output and only overwrite paths that have one.
    """
    storage = Storage(spark, folder)
    path = f"{folder}/{name}"
    marker_path = f"{folder}/_outputs/{name}"
    if not storage.exists(marker_path):
        if storage.exists(path):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier run"
            )
        storage.write(marker_path)
    return path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _scratch_folders:
        folder = resolve_output_folder(spark, None, "scratch")
        Storage(spark, folder).make_temporary_folder(folder)
        _scratch_folders[shared_folder] = folder
    return f"{_scratch_folders[shared_folder]}/{uuid4().hex}"


def materialize(table: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage.

    Downstream steps benefit from column pruning, and Spark picks join strategies from the actual
    size instead of an estimate. The files remain until ``release_materialized`` or application
    exit. ``compression`` overrides the session's Parquet codec, which helps with repetitive text.
    """
    spark = table.sparkSession
    path = new_scratch_path(spark)
    writer = table.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(path, compression=compression)
    materialized = spark.read.schema(table.schema).parquet(path)
    _scratch_tables[materialized] = path
    return materialized


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files that ``materialize`` wrote for these tables, ignoring any other tables."""
    for table in tables:
        if path := _scratch_tables.pop(table, None):
            Storage(table.sparkSession, path).remove_folder(path)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *(partial(materialize, table) for table in tables)
    )
