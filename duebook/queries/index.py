"""Discovery of built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duebook.queries import (
    features,
    intake,
    labels,
    models,
    portfolio,
    scores,
    streams,
    zone,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in pipeline order."""
    return {
        name: member
        for module in (
            intake,
            zone,
            labels,
            features,
            models,
            scores,
            portfolio,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
