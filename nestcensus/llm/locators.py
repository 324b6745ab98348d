"""Select Parquet rows by file path and row index, without shuffling their text."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import StructType

from nestcensus.functions import exprs
from nestcensus.llm.corpus import DOC_ID, alias_passthrough_columns
from nestcensus.operators.joins import null_safe_join
from nestcensus.session import run_concurrently
from nestcensus.sources.csv_files import escape_glob_path
from nestcensus.sources.csv_layouts import file_path
from nestcensus.sources.workspace import (
    materialize,
    release_materialized,
    new_scratch_path,
)

LOCATOR = (
    "named_struct('file', _metadata.file_path, 'row', _metadata.row_index) AS locator"
)
LOCATOR_TYPE = "struct<file: string, row: long>"

BROADCAST_WORDS = 1_000_000
"""Maximum number of bitmap words per broadcast. Each word covers 64 rows of one file."""

_FILES_PER_GROUP = 10_000
_MAX_CONCURRENT_GROUPS = 4


class LocatedDocuments:
    """Documents backed by Parquet ``files`` at ``path``: the source files, or else a scratch copy.

    In a copy, only ``doc_id``, ``text`` and the ``required_columns`` keep their names.
    """

    def __init__(self, docs: DataFrame, *required_columns: str):
        spark = docs.sparkSession
        self._columns = docs.columns
        self.path = _get_parquet_path(docs)
        if not self.path:
            docs, _ = alias_passthrough_columns(
                docs, "doc_id", "text", *required_columns
            )
            self.path = new_scratch_path(spark)
            docs.write.parquet(self.path)
        self.files = spark.read.schema(docs.schema).parquet(escape_glob_path(self.path))

    def at(self, locators: DataFrame) -> DataFrame:
        """Return the documents referenced by the ``locator`` column, with their original columns."""
        return (
            read_rows_by_locator(locators, self.files.schema)
            .drop("origin")
            .toDF(*self._columns)
        )

    def by_id(self, ids: DataFrame, how: str = "semi") -> DataFrame:
        """Run a ``semi`` or ``anti`` join with ``ids`` on ``doc_id``, without shuffling text."""
        locators = self.files.selectExpr(LOCATOR, DOC_ID)
        return self.at(
            null_safe_join(locators, ids.select("doc_id").distinct(), ["doc_id"], how)
        )


def read_rows_by_locator(locators: DataFrame, schema: StructType) -> DataFrame:
    """Read the rows referenced by the ``locator`` column, adding each locator as ``origin``.

    Only referenced files are read, once each. Files are grouped so that each group's row bitmaps
    are small enough to broadcast, which filters rows during the scan however many are selected.
    Multiple groups are materialized a few at a time to limit the number of concurrent broadcasts.
    """
    bitmaps = materialize(
        locators.groupBy(
            "locator.file", *exprs("shiftright(locator.row, 6) AS word")
        ).agg(*exprs("bit_or(shiftleft(1L, int(locator.row & 63))) AS bits"))
    )
    scans = (
        _scan(bitmaps, files, size, schema) for files, size in _group_files(bitmaps)
    )
    results = []
    while batch := list(islice(scans, _MAX_CONCURRENT_GROUPS)):
        if len(batch) == 1 and not results:
            return batch[0]
        results += run_concurrently(
            locators.sparkSession, *(partial(materialize, scan) for scan in batch)
        )
    release_materialized(bitmaps)
    return reduce(DataFrame.union, results)


def _group_files(bitmaps: DataFrame) -> Iterator[tuple[list[str], int]]:
    """Yield one or more groups of files in name order, each with its bitmap size in words."""
    files, size = [], 0
    for file, word_count in (
        bitmaps.groupBy("file").count().orderBy("file").toLocalIterator()
    ):
        if (
            files
            and size + word_count > BROADCAST_WORDS
            or len(files) == _FILES_PER_GROUP
        ):
            yield files, size
            files, size = [], 0
        files.append(file)
        size += word_count
    yield files, size


def _scan(
    bitmaps: DataFrame, files: list[str], size: int, schema: StructType
) -> DataFrame:
    rows = bitmaps.sparkSession.read.schema(schema).parquet(*map(file_path, files))
    group_bitmaps = bitmaps.filter(
        col("file").between(min(files, default=""), max(files, default=""))
    )
    group_bitmaps = group_bitmaps.selectExpr(
        "unhex(md5(file)) AS file", "word", "bits"
    ).alias("r")
    join_condition = exprs(
        "unhex(md5(l.origin.file)) = r.file",
        "shiftright(l.origin.row, 6) = r.word",
        "bit_get(r.bits, int(l.origin.row & 63)) = 1",
    )
    # Only a single very large file can exceed the broadcast limit; it falls back to a shuffle join.
    group_bitmaps = (
        broadcast(group_bitmaps) if size <= BROADCAST_WORDS else group_bitmaps
    )
    located = rows.select("*", expr(LOCATOR).alias("origin"))
    return located.alias("l").join(group_bitmaps, join_condition, "semi")


def _get_parquet_path(docs: DataFrame) -> str | None:
    """Return the source folder or file if ``docs`` is a plain Parquet scan, otherwise ``None``."""
    reader = docs.sparkSession.read.schema(docs.schema)
    files = docs.inputFiles()
    conflicting_columns = {"_metadata", "origin"} & {
        name.lower() for name in docs.columns
    }
    if not files or not files[0].endswith(".parquet") or conflicting_columns:
        return None
    file = unquote(files[0])
    for path in [file] * (len(files) == 1) + [file.rpartition("/")[0]]:
        for path_variant in (path, path.removeprefix("file://")):
            if docs.sameSemantics(reader.parquet(escape_glob_path(path_variant))):
                return path
    return None
