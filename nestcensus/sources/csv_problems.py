"""Error reporting and data loss tolerance for CSV reads."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from nestcensus.functions import exprs

LOSS_LEVELS = ("nothing", "value", "record", "file")

PROBLEMS_SCHEMA = {
    "file": "string",
    "line": "bigint",
    "lost": "string",
    "column": "string",
    "problem": "string",
    "text": "string",
}


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be read without losing or corrupting data."""


class CsvProblem(NamedTuple):
    """A read error: what was ``lost`` and why, with the offending ``line`` and ``text``."""

    file: str
    line: int | None
    lost: str
    column: str | None
    problem: str
    text: str | None

    def __str__(self) -> str:
        location = f" in line {self.line}" if self.line else ""
        return f"{self.file} {self.problem}{location}" + (
            f": {self.text[:200]}" if self.text else ""
        )


@dataclass(frozen=True)
class CsvOptions:
    """The single-byte ``encoding`` for non-UTF-8 files, and the highest loss level to ``tolerate``.

    The levels are ``nothing``; ``value`` (wrong type, read as null); ``record`` (wrong field
    count); and ``file`` (invalid bytes, header or quoting). Bad data within the tolerance is
    dropped, logged as a warning and reported. Anything worse fails the job, naming the file.
    """

    encoding: str = "utf-8"
    tolerate: str = "value"

    def __post_init__(self) -> None:
        if self.tolerate not in LOSS_LEVELS:
            raise MalformedCsvError(
                f"tolerate must be one of: {', '.join(LOSS_LEVELS)}"
            )

    def tolerates(self, loss_level: str) -> bool:
        return LOSS_LEVELS.index(loss_level) <= LOSS_LEVELS.index(self.tolerate)

    def review(self, problems: DataFrame) -> None:
        """Count problems by loss level and column; raise if any exceeds the tolerance, else warn."""
        example_expr = "min(struct(file, line, lost, column, problem, left(text, 200)))"
        groups = (
            problems.groupBy("lost", "column")
            .agg(*exprs(example_expr, "count(*)"))
            .collect()
        )
        groups.sort(key=lambda row: (-LOSS_LEVELS.index(row.lost), row.column))
        summary = "\n".join(
            f"{count} {loss_level}{'s' * (count > 1)}{f' of {column}' if column else ''} cannot be read."
            f" {CsvProblem(*example)}"
            for loss_level, column, example, count in groups
        )
        if not all(self.tolerates(row.lost) for row in groups):
            raise MalformedCsvError(summary)
        logging.warning(summary)
