"""Predefined queries that take a SparkSession and a folder containing a fleet's tables and saved models.

Each runs an operator or a job with the defaults in `spindlecast.smart`. Any output is written to the session's shared
scratch directory; to keep outputs, call the job in `plans` or `streaming` with your own locations.

Queries that can be expressed in SQL have an adjacent constant with the DuckDB equivalent, and tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all public functions in this package's modules with the signature `(spark, folder)`, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
