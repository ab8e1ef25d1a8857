"""Registry of named queries. Each takes a SparkSession and an input directory and returns a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tabaudit.sources.sinks import write_json_reports
from tabaudit.workspace import new_run_folder

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("tabaudit.plans", "tabaudit.streaming")
_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function under its name so that ``tabaudit query`` can run it."""
    _QUERIES[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Discover and return all registered queries, sorted by name."""
    for package in _PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))


def publish(label: str, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Write reports to a new run folder and return the stored version of the first one."""
    first_name, first_df = next(iter(reports.items()))
    return write_json_reports(reports, new_run_folder(first_df.sparkSession, label))[
        first_name
    ]
