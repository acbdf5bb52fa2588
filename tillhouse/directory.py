"""Registry of the predefined queries in all packages."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "marts",
    "plans",
    "quality",
    "metrics",
    "analytics",
    "monitoring",
    "lineage",
    "incremental",
    "streaming",
    "learning",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules, keyed by name.

    Each function takes a SparkSession and a data directory.
    """
    modules = [import_module(f"tillhouse.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
