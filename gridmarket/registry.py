"""Registry of built-in queries. A query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    "plans.queries",
    "plans.steps",
    "reports.queries",
    "quality.queries",
    "features.queries",
    "analytics.queries",
    "models.queries",
    "evaluation.queries",
    "streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"gridmarket.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
