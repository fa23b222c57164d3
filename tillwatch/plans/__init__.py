"""Named queries over a data directory: functions of `(spark, data_dir)` that return a DataFrame.

Queries that write output take an `output_dir`, which defaults to a new directory in shared storage.
Where a result can be expressed in SQL, the matching `*_sql` module provides an independent DuckDB
reference implementation that the tests compare against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module_name in module_names
        if not module_name.endswith("_sql")
        for name, function in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name and not name.startswith("_")
    }
