"""Read published archives in parallel, each according to its descriptor and all-or-nothing.

An archive is a folder with a ``FINISHED`` file, or a ZIP file. Data files are streamed, so they do
not have to fit in memory. Invalid content is reported as a ``problem`` for its archive; storage
errors fail the task so that Spark retries it.
"""

import csv
import io
import json
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import islice, zip_longest
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from zipfile import BadZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nestcensus.functions import delimited, exprs
from nestcensus.operators.joins import null_safe_join, repartition_by_key
from nestcensus.schemas import EVENT, OCCURRENCE, RowType
from nestcensus.sources.archive_files import (
    DESCRIPTOR_FILE,
    FINISHED_FILE,
    METADATA_FILE,
    Section,
    parse_descriptor,
)
from nestcensus.sources.documents import list_folders, open_file, task_uri
from nestcensus.sources.files import Storage
from nestcensus.sources.workspace import materialize
from nestcensus.sources.zip_files import open_zip

ARCHIVE_TABLES = (EVENT, OCCURRENCE)
ZIP_SUFFIX = ".zip"

_BATCH_ROWS = 2000
_MAX_FIELD_SIZE = 64 << 20
# Raised by corrupt ZIP, CSV or XML content, or by an unknown or mismatched encoding.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    zlib.error,
    csv.Error,
    SyntaxError,
    LookupError,
    ValueError,
)

_ARCHIVES_SCHEMA = """
    folder string, problem string, packageid string, licence string, metadata binary,
    entries array<string>, promised map<string, bigint>, extras array<string>,
    files array<struct<
        name: string, kind: string, encoding: string, separator: string, enclosure: string,
        header_lines: int, width: int, positions: array<int>, defaults: array<string>>>"""
_CELL_COLUMNS = [
    f"cell_{index}"
    for index in range(max(len(table.columns) for table in ARCHIVE_TABLES))
]
_RECORDS_SCHEMA = ", ".join(
    f"{name} string" for name in ("folder", "kind", "problem", *_CELL_COLUMNS)
)


class ArchiveReadResult(NamedTuple):
    """The valid archives (``whole``), their ``records``, and the ``problems`` of invalid archives.

    Archives are keyed by ``folder``. Each has a ``packageid``, a ``licence``, raw ``metadata``
    bytes, ``entries`` if it is a ZIP file, and ``extras`` listing any non-standard tables and terms
    it declares. A record's ``kind`` names its table. Its raw strings are stored in that table's
    :func:`get_cell_columns`, so downstream steps read only the columns they need.
    """

    whole: DataFrame
    records: DataFrame
    problems: DataFrame

    def rows(self, table: RowType, *terms: str) -> DataFrame:
        """Return a table's records with ``folder``, ``eventID`` and the given typed terms."""
        value_exprs = _values(table)
        typed_columns = (
            f"{value_exprs[term]} AS `{term}`" for term in ("eventID", *terms)
        )
        return self.records.where(f"kind = '{table.name}'").selectExpr(
            "folder", *typed_columns
        )


def get_cell_columns(table: RowType) -> list[str]:
    """Return the names of the cell columns that hold a table's terms, in schema order."""
    return _CELL_COLUMNS[: len(table.columns)]


def read_archives(spark: SparkSession, path: str) -> ArchiveReadResult:
    """Read the archives in a folder or release, or the single archive written by the main job.

    Problems are reported for missing, undecodable or badly quoted files, missing headers, field
    counts that differ from the first line, values of the wrong type, unmatched events or
    occurrences, and record counts that differ from those in the ``FINISHED`` file.
    """
    root, folders = _find_archives(spark, path)
    archives = materialize(
        _flat_map_archives(
            folders, root, _read_archive_metadata, _ARCHIVES_SCHEMA, _batch_from_dicts
        )
    )
    files = archives.where("problem IS NULL").selectExpr("folder", "inline(files)")
    files = repartition_by_key(files, "folder", "name").sortWithinPartitions(
        "kind", "folder", "name"
    )
    records = materialize(
        _flat_map_archives(
            files, root, _read_data_file, _RECORDS_SCHEMA, _batch_from_lists
        )
    )

    problem_columns = ["folder", "problem"]
    read_problems = (
        archives.select(problem_columns)
        .union(records.select(problem_columns))
        .where("problem IS NOT NULL")
    )
    record_problems = _find_record_problems(archives, records).join(
        read_problems, "folder", "anti"
    )
    problems = materialize(read_problems.union(record_problems).distinct())
    valid_dfs = (
        df.drop("problem").join(problems, "folder", "anti")
        for df in (archives, records)
    )
    return ArchiveReadResult(*valid_dfs, problems)


def _find_archives(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    storage = Storage(spark, path)
    if not storage.exists(path):
        raise FileNotFoundError(f"{path} does not exist")
    if storage.exists(f"{path}/_outputs/{DESCRIPTOR_FILE}"):
        root, _, name = storage.qualified(path).rpartition("/")
        return root, spark.range(1, numPartitions=1).select(lit(name).alias("folder"))
    root = f"{path}/archives" if storage.exists(f"{path}/_outputs/archives") else path
    return root, list_folders(spark, root)


def _values(table: RowType) -> dict[str, str]:
    return {
        term: delimited.lenient_value(f"nullif({_CELL_COLUMNS[index]}, '')", data_type)
        for index, (term, data_type) in enumerate(table.columns.items())
    }


def _find_record_problems(archives: DataFrame, records: DataFrame) -> DataFrame:
    """Find type errors, referential integrity violations and record count mismatches."""
    type_error_cases = " ".join(
        f"WHEN kind = '{table.name}' AND {_CELL_COLUMNS[index]} != '' AND {value} IS NULL THEN '{term}'"
        for table in ARCHIVE_TABLES
        for index, (term, value) in enumerate(_values(table).items())
        if table.columns[term] != "string"
    )
    type_problems = records.selectExpr(
        "folder", f"'unreadable ' || CASE {type_error_cases} END AS problem"
    )
    count_exprs = (
        f"count_if(kind = '{table.name}') AS {table.name}s" for table in ARCHIVE_TABLES
    )
    totals = (
        records.groupBy("folder", *exprs(f"{_CELL_COLUMNS[0]} AS id"))
        .agg(*exprs(*count_exprs))
        .groupBy("folder")
        .agg(
            *exprs(
                "sum(events) AS events",
                "sum(occurrences) AS occurrences",
                "any(id = '') AS unnamed",
                "any(occurrences = 0) AS childless",
                "any(events = 0) AS orphaned",
            )
        )
    )
    integrity_problems = null_safe_join(
        archives.select("folder", "promised"), totals, ["folder"]
    ).selectExpr(
        "folder",
        """CASE
            WHEN unnamed THEN 'a record without an eventID'
            WHEN childless THEN 'an event without an occurrence'
            WHEN orphaned THEN 'an occurrence without an event'
            WHEN promised['event'] != coalesce(events, 0)
                OR promised['occurrence'] != coalesce(occurrences, 0)
                THEN 'not as many records as were published'
        END""",
    )
    return type_problems.union(integrity_problems).dropna()


def _batch_from_dicts(rows: list[dict], layout: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, layout)


def _batch_from_lists(rows: list[list[str]], layout: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists of strings, padding short rows with nulls."""
    columns = [pa.array(column, pa.string()) for column in zip_longest(*rows)]
    null_columns = [pa.nulls(len(rows), pa.string())] * (len(layout) - len(columns))
    return pa.RecordBatch.from_arrays(columns + null_columns, schema=layout)


def _flat_map_archives(
    rows: DataFrame, root: str, read_rows: Callable, schema: str, build_batch: Callable
) -> DataFrame:
    """Flat-map each row with ``read_rows``, passing it the file system and the archive's path."""
    uri = task_uri(rows.sparkSession, root)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in read_rows(filesystem, f"{base_path}/{row['folder']}", row)
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield build_batch(chunk, arrow_schema)

    return rows.mapInArrow(read_partition, schema)


@contextmanager
def _open_member(filesystem: FileSystem, archive: str, name: str) -> Iterator[BinaryIO]:
    if not _is_zip(filesystem, archive):
        with open_file(filesystem, f"{archive}/{name}") as file:
            yield file
        return
    with open_zip(filesystem, archive) as zip_file:
        if (entry := name.removeprefix("./")) not in zip_file.namelist():
            raise FileNotFoundError(name)
        try:
            member = zip_file.open(entry)
        except RuntimeError as error:
            raise BadZipFile(
                f"{name} is encrypted, or packed in an unknown way"
            ) from error
        with member:
            yield member


def _is_zip(filesystem: FileSystem, path: str) -> bool:
    return path.endswith(ZIP_SUFFIX) and filesystem.get_file_info(path).is_file


def _read_archive_metadata(
    filesystem: FileSystem, path: str, row: dict
) -> Iterator[dict]:
    """Yield an archive's parsed completion marker, descriptor and metadata, or its ``problem``."""

    def read_member(name: str) -> bytes:
        with _open_member(filesystem, path, name) as file:
            return file.read()

    problem = "unfinished"
    try:
        if _is_zip(filesystem, path):
            with open_zip(filesystem, path) as zip_file:
                row["entries"] = sorted(zip_file.namelist())
        else:
            row["promised"] = _parse_expected_counts(read_member(FINISHED_FILE))

        problem = f"unreadable {DESCRIPTOR_FILE}"
        descriptor = read_member(DESCRIPTOR_FILE)
        row |= _describe_data_files(parse_descriptor(descriptor, "."))
        metadata_name = _validate_member_path(
            ElementTree.fromstring(descriptor).get("metadata", METADATA_FILE)
        )

        problem = f"unreadable {metadata_name}"
        row["metadata"] = read_member(metadata_name)
        document = ElementTree.fromstring(row["metadata"])
        row["packageid"] = document.get("packageId") or None
        row["licence"] = document.findtext("dataset/licensed/identifier") or None
        if row["packageid"] or document.find("dataset") is not None:
            problem = None
    except (FileNotFoundError, *_CORRUPT_ARCHIVE_ERRORS):
        row = {"folder": row["folder"]}
    yield row | {"problem": problem}


def _parse_expected_counts(marker: bytes) -> dict[str, int]:
    """Return each table's published record count, if the completion marker includes it."""
    totals = json.loads(marker) if marker.startswith(b"{") else {}
    counts = {table.name: totals.get(f"{table.name}_rows") for table in ARCHIVE_TABLES}
    return {name: count for name, count in counts.items() if isinstance(count, int)}


def _validate_member_path(name: str) -> str:
    if ".." in name.split("/"):
        raise ValueError(f"{name} lies outside its archive")
    return name


def _describe_data_files(sections: list[Section]) -> dict:
    """Describe the event and occurrence ``files``, including their dialects and term positions."""
    tables_by_iri = {table.iri: table for table in ARCHIVE_TABLES}
    if not tables_by_iri.keys() <= {section.row_type for section in sections}:
        raise ValueError("An archive needs events and occurrences")
    files, extras = [], []
    for section in sections:
        if not (table := tables_by_iri.get(section.row_type)):
            extras.append(section.row_type)
            continue
        fields = {
            field.column if field.term else "eventID": field for field in section.fields
        }
        extras += [
            term for term in (*fields, *section.defaults) if term not in table.columns
        ]
        layout = {
            "kind": table.name,
            "encoding": section.encoding,
            "separator": section.separator.replace("\\t", "\t"),
            "enclosure": section.enclosure,
            "header_lines": section.header_lines,
            "width": max(field.index for field in section.fields) + 1,
            "positions": [
                fields[term].index if term in fields else None for term in table.columns
            ],
            "defaults": [section.defaults.get(term, "") for term in table.columns],
        }
        offsets = [section.header_lines, *(field.index for field in section.fields)]
        in_bounds = all(0 <= offset < 1 << 20 for offset in offsets)
        if len(layout["separator"]) != 1 or len(section.enclosure) > 1 or not in_bounds:
            raise ValueError(f"{section.row_type} has a layout that cannot be read")
        files += [
            {"name": _validate_member_path(name), **layout} for name in section.files
        ]
    return {"files": files, "extras": extras}


def _read_data_file(filesystem: FileSystem, path: str, file: dict) -> Iterator[list]:
    """Yield one row per record in a data file, ending with a ``problem`` row if reading fails."""
    folder = file["folder"]
    kind = file["kind"]
    name = file["name"]
    row_prefix = [folder, kind, None]
    column_specs = list(zip(file["positions"], file["defaults"]))
    try:
        with _open_member(filesystem, path, name) as stream:
            for fields in _split(stream, file):
                yield row_prefix + [
                    index is not None and fields[index] or default
                    for index, default in column_specs
                ]
    except FileNotFoundError:
        yield [folder, kind, f"missing {name}"]
    except _CORRUPT_ARCHIVE_ERRORS:
        yield [folder, kind, f"unreadable {name}"]


def _split(stream: BinaryIO, file: dict) -> Iterator[list[str]]:
    """Yield the fields of each record after the header, requiring a consistent field count."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    encoding = (
        "utf-8-sig"
        if file["encoding"].upper() in ("UTF-8", "UTF8")
        else file["encoding"]
    )
    reader = csv.reader(
        io.TextIOWrapper(stream, encoding, newline=""),
        delimiter=file["separator"],
        quotechar=file["enclosure"] or None,
        strict=True,
    )
    row_number = expected_width = 0
    for row_number, fields in enumerate(filter(None, reader), 1):
        if row_number <= max(file["header_lines"], 1):
            expected_width = len(fields)
        if (
            row_number >= file["header_lines"]
            and not file["width"] <= len(fields) == expected_width
        ):
            raise csv.Error(f"line {reader.line_num} has {len(fields)} fields")
        if row_number > file["header_lines"]:
            yield fields
    if row_number < file["header_lines"]:
        raise csv.Error("the header is missing")
