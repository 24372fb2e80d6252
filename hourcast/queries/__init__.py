"""Analyses and jobs, each exposed as a function of a Spark session and the input data directory.

Queries that run a full job also accept ``out``, the output directory. If it is omitted, outputs
are written to scratch storage that is kept for the lifetime of the application.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourcast.queries import (
    baselines,
    exploration,
    learning,
    live,
    loading,
    quality,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in (loading, quality, exploration, trends, baselines, learning, live)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
