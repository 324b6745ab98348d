"""Read and write the library's own CSV format, which includes a header row.

Commas, quotes, line breaks and surrounding whitespace are preserved.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nestcensus.functions.delimited import record
from nestcensus.functions.geo import coordinate_text
from nestcensus.schemas import ColumnTypes, to_ddl
from nestcensus.sources.workspace import claim_output_path

_CSV_DIALECT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}
_COORDINATE_COLUMNS = ("decimalLatitude", "decimalLongitude")


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return "".join("\\" + char if char in "\\*?[]{}" else char for char in path)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: ColumnTypes,
    **options: object,
) -> DataFrame:
    """Read CSV files with a known column order, such as those written by :func:`csv_sink`."""
    reader = spark.read.schema(to_ddl(columns)).options(
        **{**_CSV_DIALECT, "multiLine": True, **options}
    )
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def csv_sink(
    df: DataFrame,
    folder: str,
    prefix: str,
    name: str,
    null_value: str = "",
    compression: str | None = None,
) -> str:
    """Write CSV files to ``<prefix>_<name>``, overwriting earlier output, and return the path.

    Each file has a header, and coordinates are formatted as plain decimal degrees.
    """
    path = claim_output_path(df.sparkSession, folder, f"{prefix}_{name}")
    df.selectExpr(
        *(f"{_format_column(column)} AS `{column}`" for column in df.columns)
    ).write.csv(
        path,
        mode="overwrite",
        **_CSV_DIALECT,
        compression=compression,
        lineSep="\n",
        nullValue=null_value,
        emptyValue="",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


def csv_record_expr(columns: ColumnTypes) -> str:
    """Build SQL that serializes strings and numbers as a CSV record, for tasks to write directly."""
    return record(f"string({_format_column(column)})" for column in columns)


def _format_column(column: str) -> str:
    return coordinate_text(column) if column in _COORDINATE_COLUMNS else f"`{column}`"
