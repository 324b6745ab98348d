"""Read external CSV files in parallel, matching columns by header name and reporting data loss.

Files are split across tasks at line breaks, which can also occur inside quoted fields. A task
cannot tell whether a line is inside quotes, so it parses every line that looks like a complete
record and keeps raw text only for the rest. Those few lines are then reassembled into multiline
records by counting quotes.
"""

from collections.abc import Collection
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from nestcensus.functions import delimited, exprs
from nestcensus.operators.joins import never_broadcast
from nestcensus.schemas import ColumnTypes
from nestcensus.sources import workspace
from nestcensus.sources.csv_layouts import (
    REPLACEMENT_CHAR,
    CodePage,
    CsvLayouts,
    detect_layouts,
    prune_files,
    read_raw_lines,
    open_text_files,
)
from nestcensus.sources.csv_problems import (
    PROBLEMS_SCHEMA,
    CsvOptions,
    MalformedCsvError,
)
from nestcensus.sources.tables import create_empty_table
from nestcensus.sources.workspace import release_materialized

FILES_PER_SCAN = 10_000
"""Maximum file count for collecting names or broadcasting layouts; above it, joins use a shuffle."""

RECORD_LINES = 100_000
"""Maximum lines per record. A quote still open after this many is rejected as unclosed."""

_PARSE_ERRORS_TYPE = "array<struct<column: string, problem: string, text: string>>"
_FIELD_COUNT_MESSAGE = "has a record without"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# This reader only materializes repetitive text, which compresses well.
materialize = partial(workspace.materialize, compression="zstd")


class CsvTable(NamedTuple):
    """The successfully parsed, typed ``rows``, and one row in ``problems`` per read error."""

    rows: DataFrame
    problems: DataFrame

    @classmethod
    def without_loss(cls, rows: DataFrame) -> "CsvTable":
        return cls(rows, create_empty_table(rows.sparkSession, PROBLEMS_SCHEMA))


def read_records(
    spark: SparkSession,
    path: str,
    columns: ColumnTypes,
    options: CsvOptions = CsvOptions(),
    na_is_text: Collection[str] = (),
) -> CsvTable:
    """Read columns by header name from a CSV file, folder or glob, casting to the declared types.

    Files may differ in column order, have extra columns, and mix LF and CRLF line endings. A file
    that is valid UTF-8 is always read as UTF-8. Empty fields are null, as is ``NA`` except in the
    ``na_is_text`` columns. Integers may be written as ``2020.0`` or ``1e+05``. Blank lines and
    repeated headers are skipped. The read is eager, so any data loss that ``options`` does not
    tolerate raises here.
    """
    source = open_text_files(spark, [path])
    layouts = detect_layouts(source, path, columns, options, FILES_PER_SCAN)
    rows, *scan_problems = _CsvScan(
        source, layouts, columns, na_is_text, CodePage(options.encoding)
    ).read()
    problem_dfs = layouts.problems + scan_problems
    if not problem_dfs:
        return CsvTable.without_loss(rows)
    problems = materialize(reduce(DataFrame.unionByName, problem_dfs))
    options.review(problems)
    return CsvTable(rows, problems)


def read_code_list(
    spark: SparkSession,
    path: str,
    columns: ColumnTypes,
    options: CsvOptions = CsvOptions(),
) -> CsvTable:
    """Read a site or species code list, keyed by the first of ``columns``.

    The country code ``NA`` is Namibia, not a missing value. Rows without a code, such as trailing
    spreadsheet rows, are dropped because they would match every record with a null code.
    """
    table = read_records(spark, path, columns, options, na_is_text=("countrycode",))
    return table._replace(
        rows=table.rows.filter(f"`{next(iter(columns))}` IS NOT NULL")
    )


def csv_scan(
    spark: SparkSession, path: str, columns: ColumnTypes, **options: str
) -> DataFrame:
    """Return the rows from :func:`read_records`, passing ``options`` to ``CsvOptions``."""
    return read_records(spark, path, columns, CsvOptions(**options)).rows


def lookup_scan(
    spark: SparkSession, path: str, columns: ColumnTypes, **options: str
) -> DataFrame:
    """Return the rows from :func:`read_code_list`, passing ``options`` to ``CsvOptions``."""
    return read_code_list(spark, path, columns, CsvOptions(**options)).rows


class _CsvScan:
    """A single scan over CSV files that may have different layouts."""

    def __init__(
        self,
        source: DataFrame,
        layouts: CsvLayouts,
        columns: ColumnTypes,
        na_is_text: Collection[str],
        code_page: CodePage,
    ):
        self._source = source
        self._columns = columns
        self._na_is_text = na_is_text
        self._per_file = (
            broadcast if layouts.files <= FILES_PER_SCAN else never_broadcast
        )
        self._code_page, self._layouts = code_page, self._per_file(layouts.usable)
        self._values = [f"value_{index}" for index in range(len(columns))]

    def read(self) -> list[DataFrame]:
        """Return the parsed rows, followed by a DataFrame of problems if there are any."""
        parsed = self._parse(self._lines(self._source), "block", "id", "checksum")
        lines = materialize(parsed)
        malformed_count, cast_error_count = lines.selectExpr(
            "count(fault)", "count(unreadable)"
        ).first()
        if not malformed_count and not cast_error_count:
            return [self._rows(lines)]

        blocks = _blocks(lines)
        numbered_lines = _add_line_numbers(lines, blocks)
        fragments = numbered_lines.filter("text IS NOT NULL")
        records = self._join_lines(fragments)
        incomplete_count, record_error_count = records.selectExpr(
            "count_if(has_gap)", "count(lost) + count(unreadable)"
        ).first()
        if not incomplete_count and not record_error_count and not cast_error_count:
            return [self._rows(lines).union(self._rows(records))]

        # One quoting error makes all record boundaries in the file unreliable.
        first_problem_expr = (
            "min(struct(line, lost, string(NULL) AS column, problem, text)) AS first"
        )
        file_problems = (
            records.filter("lost = 'file'")
            .groupBy("file")
            .agg(*exprs(first_problem_expr))
        )
        file_problems = materialize(file_problems.select("file", "first.*"))
        rejected_files = self._per_file(file_problems.select("file"))
        if incomplete_count:
            incomplete_records = records.filter("has_gap").join(
                rejected_files, "file", "anti"
            )
            inner_lines = self._inner_lines(numbered_lines, incomplete_records)
            release_materialized(records)
            records = self._join_lines(fragments.unionByName(inner_lines))
            lines = lines.join(inner_lines, "id", "anti")
        lines, records = (
            df.join(rejected_files, "file", "anti") for df in (lines, records)
        )

        record_problems = records.filter("lost = 'record'").withColumn(
            "column", lit(None)
        )
        value_problems = (
            df.filter("unreadable IS NOT NULL").selectExpr(
                "file", "line", "'value'", "inline(array_compact(unreadable))"
            )
            for df in (_add_line_numbers(lines, blocks), records)
        )
        problems = reduce(
            DataFrame.union,
            [file_problems, record_problems.select(*PROBLEMS_SCHEMA), *value_problems],
        )
        return [self._rows(lines).union(self._rows(records)), problems]

    def _rows(self, parsed: DataFrame) -> DataFrame:
        return (
            parsed.filter("text IS NULL").selectExpr(*self._values).toDF(*self._columns)
        )

    def _lines(self, source: DataFrame) -> DataFrame:
        lines = read_raw_lines(source).join(self._layouts, "file")
        text_expr = f"IF(is_utf8, text, {self._code_page.decoded('text')}) AS text"
        return lines.selectExpr(
            "* EXCEPT (text)", "xxhash64(text) AS checksum", text_expr
        )

    def _parse(self, texts: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Parse records into typed values, listing cast errors in ``unreadable``.

        Skipped or malformed records keep their raw ``text``; malformed ones also get a ``fault``.
        """
        cell_exprs, value_exprs, cast_errors = [], [], {}
        for index, (name, data_type) in enumerate(self._columns.items()):
            cell, value = f"cell_{index}", self._values[index]
            cell_exprs.append(
                f"{delimited.unquote(f'get(cells, positions[{index}])')} AS {cell}"
            )
            keep_na = name in self._na_is_text
            nullable_cell = (
                f"nullif({cell}, '')" if keep_na else delimited.null_if_missing(cell)
            )
            value_exprs.append(
                f"{delimited.lenient_value(nullable_cell, data_type)} AS {value}"
            )
            if data_type != "string":
                cast_failed = f"{value} IS NULL AND trim({cell}) NOT IN ('', 'NA')"
                problem = f"'has a value that is no {data_type}'"
                cast_errors[cast_failed] = (
                    f"IF({cast_failed}, struct({name!r}, {problem}, {cell} AS text), NULL)"
                )
        cast_errors_expr = f"IF({' OR '.join(cast_errors) or 'false'}, array({', '.join(cast_errors.values())}), NULL)"

        record_expr = r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
        fields_expr = f"""CASE
            WHEN NOT contains(record, '"') THEN split(record, ',')
            WHEN {delimited.is_well_quoted("record")} THEN {delimited.fields("record")}
        END"""
        skip_condition = (
            r"record = header OR size(fields) <=> 1 AND record NOT RLIKE r'\S'"
        )
        error_expr = f"""CASE
            WHEN NOT is_utf8 AND contains(record, '{REPLACEMENT_CHAR}')
                THEN 'has bytes that are not {self._code_page.name}'
            WHEN {skip_condition} THEN NULL
            WHEN fields IS NULL THEN 'has bad quoting'
            WHEN size(fields) != width
                THEN concat('{_FIELD_COUNT_MESSAGE} the ', width, ' fields of its header')
        END"""
        return (
            texts.selectExpr("*", f"{record_expr} AS record")
            .selectExpr("*", f"{fields_expr} AS fields")
            .selectExpr("*", f"{error_expr} AS fault")
            .selectExpr(
                "*", f"IF(fault IS NOT NULL OR {skip_condition}, NULL, fields) AS cells"
            )
            .selectExpr("*", *cell_exprs)
            .selectExpr("*", *value_exprs)
            .selectExpr(
                "file",
                *passthrough_columns,
                "IF(cells IS NULL, text, NULL) AS text",
                "fault",
                f"cast({cast_errors_expr} AS {_PARSE_ERRORS_TYPE}) AS unreadable",
                *self._values,
            )
        )

    def _join_lines(self, fragments: DataFrame) -> DataFrame:
        """Reassemble and parse records, setting ``has_gap`` on those still missing inner lines."""
        window = (
            f"OVER (PARTITION BY file, block ORDER BY line {_PRECEDING_ROWS_FRAME})"
        )
        in_quotes = f"(cuts + coalesce(sum(odd) {window}, 0)) % 2 = 1"
        opening_line = f"coalesce(max(IF(odd = 1, line, NULL)) {window}, last_cut)"
        records = (
            fragments.selectExpr("*", f"{delimited.odd_quotes('text')} AS odd")
            .selectExpr(
                "file",
                "line",
                "text",
                "odd",
                f"IF({in_quotes}, {opening_line}, line) AS start",
            )
            .filter(f"line - start < {RECORD_LINES}")
            .groupBy("file", "start")
            .agg(
                *exprs(
                    r"array_join(sort_array(collect_list(struct(line, text))).text, '\n') AS text",
                    "max(line) AS last_line",
                    "count(*) <= max(line) - start AS has_gap",
                    "sum(odd) = 1 AS is_open",
                )
            )
            .join(self._layouts, "file")
        )
        passthrough_columns = ("start AS line", "last_line", "has_gap", "is_open")
        problem_expr = "IF(is_open, 'has a quote that is never closed', fault)"
        loss_level_expr = (
            f"IF(startswith(problem, '{_FIELD_COUNT_MESSAGE}'), 'record', 'file')"
        )
        return materialize(
            self._parse(records, *passthrough_columns)
            .selectExpr("*", f"{problem_expr} AS problem")
            .selectExpr("*", f"IF(problem IS NULL, NULL, {loss_level_expr}) AS lost")
        )

    def _inner_lines(
        self, numbered_lines: DataFrame, incomplete_records: DataFrame
    ) -> DataFrame:
        """Re-read the text of lines that parsed as complete records but are inside a quoted field."""
        spanned_lines = incomplete_records.selectExpr(
            "file", "explode(sequence(line, last_line)) AS line"
        )
        inner_lines = numbered_lines.filter("text IS NULL").join(
            spanned_lines, ["file", "line"], "semi"
        )
        inner_lines = materialize(inner_lines.drop("text"))
        join_keys = ["file", "checksum"]
        files = prune_files(self._source, incomplete_records, FILES_PER_SCAN)
        texts = (
            self._lines(files)
            .join(inner_lines, join_keys, "semi")
            .select(*join_keys, "text")
            .distinct()
        )
        restored = materialize(inner_lines.join(texts, join_keys))
        if restored.count() != inner_lines.count():
            file = incomplete_records.first().file
            raise MalformedCsvError(
                f"{file} or a file beside it changed while it was read"
            )
        release_materialized(inner_lines)
        return restored


def _blocks(lines: DataFrame) -> DataFrame:
    """Compute each block's offset from ids to line numbers, and its initial quote state.

    ``cuts`` counts the lines in preceding blocks that open or close a quoted field. The running
    sums per file operate on block totals rather than individual lines.
    """
    quote_parity = delimited.odd_quotes("text")
    window = f"OVER (PARTITION BY file ORDER BY block {_PRECEDING_ROWS_FRAME})"
    return (
        lines.groupBy("file", "block")
        .agg(
            *exprs(
                f"coalesce(sum(count(*)) {window}, 0) - min(id) + 1 AS shift",
                f"coalesce(sum(sum({quote_parity})) {window}, 0) AS cuts",
                f"max(IF({quote_parity} = 1, id, NULL)) AS own_cut",
            )
        )
        .selectExpr(
            "file",
            "block",
            "shift",
            "cuts",
            f"max(own_cut + shift) {window} AS last_cut",
        )
    )


def _add_line_numbers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    return lines.join(blocks, ["file", "block"]).selectExpr("*", "id + shift AS line")
