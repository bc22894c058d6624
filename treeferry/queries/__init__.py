"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries write any output to a new directory under ``spark.checkpoint.dir``. Each module has a companion
``*_sql`` module with DuckDB reference SQL; the tests compare the results of the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from treeferry.queries import content, health, history, listing, state, streams, syncs

QUERY_MODULES = (listing, state, content, syncs, health, history, streams)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
