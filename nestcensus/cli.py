"""Command-line interface: ``python -m nestcensus <job> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import MISSING, fields, is_dataclass

from pyspark.sql import DataFrame

from nestcensus.catalog import JOBS
from nestcensus.operators.eml import InvalidMetadataError
from nestcensus.operators.reconciliation import BrokenArchiveError
from nestcensus.plans.archive import build_archive, check_csv
from nestcensus.plans.harvest import harvest_archives
from nestcensus.plans.metadata import describe_archive
from nestcensus.plans.packaging import package_archives
from nestcensus.plans.publishing import publish_next_release
from nestcensus.schemas import MissingColumnError
from nestcensus.session import build_session
from nestcensus.sources.archive_files import UnfinishedArchiveError
from nestcensus.sources.csv_problems import MalformedCsvError
from nestcensus.sources.tables import Tables

_ARCHIVE_JOBS = (
    check_csv,
    build_archive,
    describe_archive,
    publish_next_release,
    harvest_archives,
    package_archives,
)
_COMMANDS = {**{job.__name__: job for job in _ARCHIVE_JOBS}, **JOBS}
_USER_ERRORS = (
    MissingColumnError,
    MalformedCsvError,
    InvalidMetadataError,
    BrokenArchiveError,
    UnfinishedArchiveError,
    FileExistsError,
    FileNotFoundError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show the first rows of its result or write all of it as Parquet."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    spark = build_session()
    job = _COMMANDS[options["job"]]
    if "data_dir" in options:
        for column in Tables(spark, options["data_dir"]).missing_columns():
            logging.warning("%s is missing and will be read as null", column)
    try:
        result = job(
            spark,
            **{
                p.name: _get_parameter_value(p, options)
                for p in _get_job_parameters(job)
            },
        )
    except _USER_ERRORS as error:
        parser.exit(1, f"{error}\n")
    if options["result"]:
        result.write.parquet(options["result"])
    else:
        result.show()


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per parameter or dataclass field."""
    parser = argparse.ArgumentParser(prog="nestcensus")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in _COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            if is_dataclass(parameter.annotation):
                for field in fields(parameter.annotation):
                    _add_option(subparser, field.name, field.default)
            else:
                _add_option(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--result", help="a new folder for the whole result, as Parquet"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    help_text = "default: %(default)s"
    if default is MISSING or default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, bool):
        action = argparse.BooleanOptionalAction
        parser.add_argument(flag, action=action, default=default, help=help_text)
    else:
        parser.add_argument(flag, type=type(default), default=default, help=help_text)


def _get_parameter_value(parameter: inspect.Parameter, options: dict) -> object:
    param_type = parameter.annotation
    if is_dataclass(param_type):
        return param_type(
            **{field.name: options[field.name] for field in fields(param_type)}
        )
    return options[parameter.name]
