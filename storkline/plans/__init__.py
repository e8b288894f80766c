"""Predefined queries. Each takes a SparkSession and a directory of register tables and returns a DataFrame.

Queries that write output use a new scratch directory. To keep the output, call the underlying job with
your own paths.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storkline.plans import (
    certificates,
    gold,
    landing,
    models,
    quality,
    silver,
    streaming,
    warehouse,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in (
            landing,
            silver,
            quality,
            certificates,
            gold,
            warehouse,
            streaming,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
