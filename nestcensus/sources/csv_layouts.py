"""Detect each CSV file's encoding and header before its records are parsed."""

import codecs
import csv
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nestcensus.functions import exprs
from nestcensus.functions.delimited import odd_quotes
from nestcensus.operators.joins import never_broadcast, get_shuffle_partitions
from nestcensus.schemas import ColumnTypes, MissingColumnError, require_columns
from nestcensus.sources.csv_files import escape_glob_path
from nestcensus.sources.csv_problems import CsvOptions, MalformedCsvError
from nestcensus.sources.workspace import materialize, release_materialized

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

_HEADER_BYTES = 1 << 16
_SCAN_WAVES = 4
_LAYOUT_SCHEMA = (
    "file string, is_utf8 boolean, header string, width int, positions array<int>,"
    " problem string, lacks_column boolean"
)


class CsvLayouts(NamedTuple):
    """The number of ``files``, the layouts of the ``usable`` ones, and any ``problems`` in the rest.

    Each layout has the ``file``, its ``header``, its column count (``width``), the ``positions`` of
    the required columns, and an ``is_utf8`` flag.
    """

    files: int
    usable: DataFrame
    problems: list[DataFrame]


class CodePage:
    """A single-byte, ASCII-compatible encoding such as ``cp1252``.

    Commas, quotes and line endings have the same bytes as in UTF-8, so files are split the same
    way. The name ``utf-8`` means that no code page is used.
    """

    def __init__(self, name: str):
        self.name = codecs.lookup(name).name
        self._characters = bytes(range(256)).decode(self.name, "replace")
        if len(self._characters) != 256 or self._characters[:128].encode() != bytes(
            range(128)
        ):
            raise MalformedCsvError(
                f"{name} is neither UTF-8 nor a single-byte code page"
            )

    def decoded(self, text_expr: str) -> str:
        """Build SQL that decodes ``text_expr``, mapping undefined bytes to ``REPLACEMENT_CHAR``."""
        latin1_chars = bytes(range(128, 256)).decode("latin-1")
        code_page_chars = self._characters[128:]
        translate_args = ", ".join(
            f"string(X'{chars.encode().hex()}')"
            for chars in (latin1_chars, code_page_chars)
        )
        return f"translate(decode(binary({text_expr}), 'ISO-8859-1'), {translate_args})"


def open_text_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Return a text DataFrame for these paths. The file listing is reused across scans."""
    return spark.read.text(list(paths), lineSep="\n")


def prune_files(
    source: DataFrame, required_files: DataFrame, max_files: int
) -> DataFrame:
    """Scan only ``required_files``, or all of ``source`` if there are more than ``max_files``."""
    files = [
        row.file
        for row in required_files.select("file")
        .distinct()
        .limit(max_files + 1)
        .collect()
    ]
    return (
        source
        if len(files) > max_files
        else open_text_files(source.sparkSession, map(file_path, files))
    )


def read_raw_lines(source: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each line's undecoded ``text`` with an ``id`` that is sequential per file ``block``.

    Partitions are coalesced because Spark would otherwise start a task for every few dozen files,
    however small they are.
    """
    parallelism = source.sparkSession.sparkContext.defaultParallelism
    location_columns = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )
    return (
        source.selectExpr(*location_columns, "value AS text", *extra_columns)
        .coalesce(max(get_shuffle_partitions(source), _SCAN_WAVES * parallelism))
        .selectExpr("*", "monotonically_increasing_id() AS id")
    )


def file_path(uri: str) -> str:
    """Convert a line's ``file`` URI to a glob pattern that matches only that file."""
    return escape_glob_path(unquote(uri))


def detect_layouts(
    source: DataFrame,
    path: str,
    columns: ColumnTypes,
    options: CsvOptions,
    max_files: int,
) -> CsvLayouts:
    """Detect the layout of each usable file and report a problem for every other non-blank file."""
    code_page = CodePage(options.encoding)
    is_multiline = f"{odd_quotes('string(header)')} = 1"
    headers = first_lines = materialize(_read_first_lines(source))
    file_count, multiline_count = first_lines.selectExpr(
        "count(*)", f"count_if({is_multiline})"
    ).first()
    if not file_count:
        raise MissingColumnError(
            f"{path} has no header line to name {', '.join(columns)}"
        )
    if multiline_count:
        multiline_headers = _read_multiline_headers(
            source, first_lines.where(is_multiline), max_files
        )
        headers = first_lines.join(
            never_broadcast(multiline_headers), "file", "left"
        ).selectExpr("file", "coalesce(whole, header) AS header", "invalid_line")
    layouts = materialize(_parse_headers(headers, columns, code_page))
    release_materialized(first_lines)

    usable = layouts.where("problem IS NULL").drop("problem", "lacks_column")
    unusable = layouts.where("problem IS NOT NULL")
    if not (first_problem := unusable.orderBy("file").first()):
        return CsvLayouts(file_count, usable, [])
    if not options.tolerates("file"):
        error_class = (
            MissingColumnError if first_problem.lacks_column else MalformedCsvError
        )
        raise error_class(f"{first_problem.file} {first_problem.problem}")
    constant_columns = (
        "bigint(NULL) AS line",
        "'file' AS lost",
        "string(NULL) AS column",
    )
    problems = unusable.selectExpr(
        "file", *constant_columns, "problem", "string(NULL) AS text"
    )
    return CsvLayouts(file_count, usable, [problems])


def _parse_headers(
    headers: DataFrame, columns: ColumnTypes, code_page: CodePage
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_LAYOUT_SCHEMA))

    def parse_header(file: str, header: bytes, invalid_line: bytes | None) -> dict:
        try:
            text = _decode_header(file, header, invalid_line, code_page)
            return {
                "file": file,
                "is_utf8": invalid_line is None,
                **_parse_layout(file, text, columns),
            }
        except (MalformedCsvError, MissingColumnError) as error:
            reason = str(error)
            lacks_column = isinstance(error, MissingColumnError)
            return {
                "file": file,
                "problem": reason.removeprefix(f"{file} "),
                "lacks_column": lacks_column,
            }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [parse_header(**row) for row in batch.to_pylist()], schema
            )

    return headers.mapInArrow(parse_batches, _LAYOUT_SCHEMA)


def _read_first_lines(source: DataFrame) -> DataFrame:
    """Return the raw ``header`` of each ``file``, and a sample ``invalid_line`` if it is not UTF-8.

    A file with a blank first block is omitted if that is its only block, and otherwise gets an
    empty header.
    """
    has_more_blocks = "_metadata.file_block_length < _metadata.file_size AS goes_on"
    header_expr = r"min_by(text, id) FILTER (WHERE block = 0 AND text RLIKE r'\S')"
    # Including collect_set makes Spark use hash aggregation instead of sorting the lines.
    return (
        read_raw_lines(source, has_more_blocks, "is_valid_utf8(value) AS valid")
        .where("block = 0 OR NOT valid")
        .groupBy("file")
        .agg(
            *exprs(
                f"left(binary(coalesce({header_expr}, '')), {_HEADER_BYTES}) AS header",
                "left(binary(min(text) FILTER (WHERE NOT valid)), 200) AS invalid_line",
                "collect_set(goes_on)[0] AS goes_on",
            )
        )
        .where("length(header) > 0 OR goes_on")
        .drop("goes_on")
    )


def _read_multiline_headers(
    source: DataFrame, files: DataFrame, max_files: int
) -> DataFrame:
    """Read the full header, as ``whole``, of files with a line break in a quoted column name."""
    quote_parity = odd_quotes("text")
    window = "OVER (PARTITION BY file ORDER BY id)"
    header_expr = r"binary(array_join(sort_array(collect_list(struct(id, text))).text, '\n')) AS whole"
    return (
        read_raw_lines(prune_files(source, files, max_files))
        .where("block = 0")
        .join(never_broadcast(files), "file", "semi")
        .selectExpr("*", f"sum({quote_parity}) {window} AS cuts")
        .selectExpr("*", f"sum(octet_length(text) + 1) {window} AS end")
        .where(
            f"(cuts = 1 OR cuts = 2 AND {quote_parity} = 1) AND end < {_HEADER_BYTES}"
        )
        .groupBy("file")
        .agg(*exprs(header_expr))
    )


def _decode_header(
    file: str, header: bytes, invalid_line: bytes | None, code_page: CodePage
) -> str:
    if b"\0" in header:
        raise MalformedCsvError(
            f"{file} has zero bytes, as UTF-16 does; save it as UTF-8"
        )
    if invalid_line and code_page.name == "utf-8":
        raise MalformedCsvError(
            f"{file} has bytes that are not UTF-8, so its encoding must be given:"
            f" {invalid_line.decode(errors='backslashreplace')}"
        )
    if len(header) == _HEADER_BYTES:
        raise MalformedCsvError(
            f"{file} has an unreadable header of {_HEADER_BYTES} bytes or more"
        )
    return header.decode(
        code_page.name if invalid_line else "utf-8", "replace"
    ).removesuffix("\r")


def _parse_layout(file: str, header: str, columns: ColumnTypes) -> dict:
    try:
        names = next(csv.reader([header.lower()], strict=True))
    except csv.Error as error:
        raise MalformedCsvError(f"{file} has an unreadable header: {error}") from error
    require_columns(names, columns, file)
    if duplicates := [name for name in columns if names.count(name.lower()) > 1]:
        raise MalformedCsvError(
            f"{file} repeats required columns: {', '.join(duplicates)}"
        )
    positions = [names.index(name.lower()) for name in columns]
    return {"header": header, "width": len(names), "positions": positions}
