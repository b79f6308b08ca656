"""Registry of built-in queries. Each query takes a SparkSession and a directory of source tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans.loading",
    "plans.curation",
    "plans.quality",
    "plans.temperature",
    "plans.logistics",
    "plans.dosing",
    "plans.enrollment",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name in definition order."""
    modules = [
        import_module(f"vialtrace.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
