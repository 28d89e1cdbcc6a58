"""Registry of the predefined queries in all packages, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "plans",
    "incremental",
    "quality",
    "reports",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return each ``queries`` module's public functions. All take a session and a dataset path."""
    modules = (import_module(f"orderlake.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
