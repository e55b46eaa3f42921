"""All reports and trial runs by name. Each is a function of a session and a folder of input tables."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "ingest",
    "models",
    "operators",
    "quality",
    "plans",
    "streaming",
    "analytics",
    "learning",
)


def get_reports_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module."""
    modules = [import_module(f"quotelake.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
