"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelpulse.plans import (
    catalog,
    deliveries,
    models,
    quality,
    streams,
    telemetry,
    visits,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in (deliveries, quality, catalog, telemetry, visits, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
