"""Exact quantiles for arbitrarily large groups, computed from a cumulative histogram."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.ordered import with_window_columns, group_sum, running_sum
from reelpulse.sources.scratch import stage


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct non-null value of ``value_col``.

    ``copies`` is the value's frequency, ``last_place`` is its cumulative frequency (the 1-based position of its last
    occurrence in the sorted group), and ``size`` is the group total. Rows are weighted by ``weight_col`` if given.
    """
    frequency = F.sum(weight_col) if weight_col else F.count("*")
    histogram = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, F.col(value_col).alias("value"))
        .agg(frequency.alias("copies"))
    )
    totals = {
        "last_place": running_sum(F.col("copies")),
        "size": group_sum(F.col("copies")),
    }
    return with_window_columns(stage(histogram), keys, ["value"], totals)


def nearest_rank_percentile(percent: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value whose cumulative percentage is at least ``percent``."""
    return F.min(
        F.when(F.col("last_place") * 100 >= F.col("size") * percent, F.col("value"))
    )


def interpolated_quantile(probability: float) -> Column:
    """Aggregate a cumulative histogram to the linearly interpolated quantile at ``probability`` (0 to 1)."""
    position = (F.col("size") - 1) * probability
    lower = F.min(F.when(F.col("last_place") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("last_place") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
