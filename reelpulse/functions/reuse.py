"""Prevent Spark from evaluating an expensive expression multiple times per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often it is referenced, even in a conditional branch."""
    return F.transform(F.array(expr), func)[0]


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter through a projection by inlining the projected expressions. A generator prevents this.
    """
    return F.explode(F.array(expr))
