"""Discover the library's queries: public functions with the signature ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse import analytics, learning, plans, replays

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in alphabetical order."""
    queries = {}
    for package in (analytics, learning, plans, replays):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return dict(sorted(queries.items()))


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
