"""Registry of the jobs that run on a directory of input tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from nestcensus.plans import (
    archive,
    ecology,
    estimates,
    geography,
    intake,
    maintenance,
    metadata,
    publishing,
    quality,
    stages,
    taxonomy,
)
from nestcensus.streaming import arrivals, feeds

_MODULES = (
    archive,
    metadata,
    publishing,
    intake,
    maintenance,
    quality,
    taxonomy,
    geography,
    ecology,
    estimates,
    arrivals,
    feeds,
    stages,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
