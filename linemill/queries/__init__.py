"""Predefined queries over a directory of Parquet tables.

Each query takes (spark, sf_dir), where `sf_dir` is the table directory, and returns a DataFrame.
Output is written to the shared scratch directory unless `spark.linemill.keepIn` specifies a
persistent one. A `<NAME>_SQL` constant next to a query defines its expected result in DuckDB SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has no exact expected result."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
