"""Predefined reports over a directory containing one ``<table>.parquet`` per raw table.

Each report takes ``(spark, data_dir)`` and returns a DataFrame. Reports that also write data take
an ``output`` directory, which defaults to a new one in the shared scratch space. Where a report can
be expressed in plain SQL, an adjacent ``*_SQL`` constant holds the equivalent DuckDB query, and the
tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all reports by name: every submodule's public functions, excluding ``read_*``."""
    reports = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and not name.startswith(
                ("_", "read_")
            ):
                reports[name] = function
    return reports
