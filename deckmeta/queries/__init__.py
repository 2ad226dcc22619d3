"""Predefined queries. Each takes a SparkSession and a folder of Parquet input tables, and returns a DataFrame.

Queries that write tables or quarantine input use a new folder under ``spark.checkpoint.dir``. To set the
output location, call the job in ``deckmeta.plans`` or ``deckmeta.streaming``, or use the command line.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        f"{__name__}.{module.name}"
        for module in pkgutil.iter_modules(__path__)
        if not module.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }
