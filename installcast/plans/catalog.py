"""Discovery of the predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from installcast import plans


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `plans` that take a `tables_dir` parameter, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if (
                is_public_definition
                and "tables_dir" in inspect.signature(function).parameters
            ):
                queries[name] = function
    return queries
