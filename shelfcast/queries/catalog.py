"""Catalog of predefined queries keyed by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.queries import (
    baseline,
    evaluation,
    exploration,
    features,
    monitoring,
    serving,
    streams,
    training,
)

QUERY_MODULES = (
    features,
    exploration,
    training,
    baseline,
    evaluation,
    serving,
    monitoring,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
