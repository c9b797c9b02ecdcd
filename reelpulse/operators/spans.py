"""Sessionization and gap detection over activity spans.

A span has ``started_at``, ``ended_at`` and an ``events`` count. Time is bucketed by the maximum allowed gap. Spans
that start in the same bucket always merge, so they are pre-aggregated before any window function runs. Each window
partition then holds at most one row per time bucket, regardless of how many events the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.instants import (
    MICROS_PER_SECOND,
    micros_between,
    period_number,
)


def events_to_spans(
    df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Convert each row to a single-event span."""
    event_time = F.col(timestamp_col)
    return df.select(
        *keys,
        event_time.alias("started_at"),
        event_time.alias("ended_at"),
        F.lit(1).cast("bigint").alias("events"),
    )


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart. The result can be merged again."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = (
        micros_between(prev_max_end, "started_at") > gap_seconds * MICROS_PER_SECOND
    )
    numbered_df = (
        _aggregate_spans(spans_df, keys, period_number("started_at", gap_seconds))
        .withColumn("_opens", is_new_span)
        .withColumn(
            "_span",
            F.count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    return _aggregate_spans(numbered_df, keys, F.col("_span"))


def find_gaps(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    gap_seconds: int,
    now: Column,
) -> DataFrame:
    """Find gaps longer than ``gap_seconds`` for each key. A gap still open at ``now`` is flagged as ``ongoing``."""
    bucketed_df = _aggregate_spans(
        events_to_spans(df, keys, timestamp_col),
        keys,
        period_number("started_at", gap_seconds),
    )
    next_start = F.lead("started_at").over(
        Window.partitionBy(*keys).orderBy("started_at")
    )
    gaps_df = bucketed_df.withColumn("_resumed", next_start).select(
        *keys,
        F.col("ended_at").alias("silent_from"),
        F.coalesce("_resumed", now).alias("silent_until"),
        F.isnull("_resumed").alias("ongoing"),
    )
    return gaps_df.filter(
        micros_between("silent_from", "silent_until") > gap_seconds * MICROS_PER_SECOND
    )


def _aggregate_spans(
    spans_df: DataFrame, keys: Sequence[str], group_id: Column
) -> DataFrame:
    return (
        spans_df.groupBy(*keys, group_id.alias("_label"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
        )
        .drop("_label")
    )
