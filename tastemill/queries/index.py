"""Registry of built-in reports, keyed by name."""

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tastemill.queries import (
    behaviour,
    catalogue,
    comparison,
    genres,
    loading,
    recommendations,
    serving,
    similarity,
    statistics,
    training,
)

Report = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    catalogue,
    statistics,
    genres,
    behaviour,
    recommendations,
    similarity,
    comparison,
    training,
    serving,
)

REPORTS: dict[str, Report] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_report_sql(name: str) -> str | None:
    """Return the report's DuckDB reference query, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(REPORTS[name]), f"{name.upper()}_SQL", None)


def takes_date(name: str) -> bool:
    """Return whether the report accepts a reporting date or cutoff as its third argument."""
    return date in inspect.get_annotations(REPORTS[name]).values()
