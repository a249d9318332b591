"""All ready-made queries by name. Each takes a session and a folder of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "touchline.plans.loading",
    "touchline.plans.reports",
    "touchline.plans.quality",
    "touchline.plans.maintenance",
    "touchline.plans.analytics",
    "touchline.plans.models",
    "touchline.plans.inspection",
    "touchline.streaming",
)


def all_queries() -> dict[str, Query]:
    """The public functions of every package's `queries` module."""
    modules = [import_module(f"{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
