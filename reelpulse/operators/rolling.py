"""Rolling statistics over a trailing time window, at a cost independent of the number of rows in the window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.instants import MICROS_PER_SECOND, period_number
from reelpulse.operators.ordered import with_window_columns, running_max, running_sum

# Events with the same timestamp sort as enter, query, leave, which makes both window bounds inclusive.
_ENTERS, _ASKS, _LEAVES = range(3)


def compute_rolling_stats(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    tie_breakers: Sequence[str],
    value_col: str,
    window_seconds: int,
) -> DataFrame:
    """Replace ``value_col`` with its rolling ``samples``, ``mean`` and ``maximum`` per group.

    The window covers the trailing ``window_seconds``, with both bounds inclusive.

    A sliding frame would rescan the whole window for every row. Instead, time is split into buckets of the window's
    length, so each window is the tail of one bucket plus the head of the next. Each value emits an enter event in its
    own bucket and a leave event at the same offset in the next. A row's statistics then come from two running
    aggregates within its bucket: one over the preceding enter events and one over the following leave events.

    The keys, timestamp and tie-breakers together must uniquely identify a row.
    """
    bucket = period_number(timestamp_col, window_seconds)
    event_type = F.col("_kind")
    value = F.col(value_col)
    events_df = df.withColumn(
        "_kind", F.explode(F.lit([_ENTERS, _ASKS, _LEAVES]))
    ).filter((event_type == _ASKS) | value.isNotNull())
    events_df = events_df.withColumns(
        {
            "_slot": F.when(event_type == _LEAVES, bucket + 1).otherwise(bucket),
            "_offset": F.pmod(
                F.unix_micros(timestamp_col), F.lit(window_seconds * MICROS_PER_SECOND)
            ),
        }
    )
    running_aggs = {}
    for part, target_type, reverse in (
        ("head", _ENTERS, False),
        ("tail", _LEAVES, True),
    ):
        running_aggs[f"_{part}_count"] = running_sum(
            (event_type == target_type).cast("int"), reverse
        )
        running_aggs[f"_{part}_sum"] = running_sum(
            F.when(event_type == target_type, value).otherwise(0.0), reverse
        )
        running_aggs[f"_{part}_max"] = running_max(
            F.when(event_type == target_type, value), reverse
        )
    stats_df = with_window_columns(
        events_df, [*keys, "_slot"], ["_offset", "_kind", *tie_breakers], running_aggs
    )
    sample_count = F.col("_head_count") + F.col("_tail_count")
    return stats_df.filter(event_type == _ASKS).select(
        *[name for name in df.columns if name != value_col],
        sample_count.alias("samples"),
        F.try_divide(F.col("_head_sum") + F.col("_tail_sum"), sample_count).alias(
            "mean"
        ),
        F.greatest("_head_max", "_tail_max").alias("maximum"),
    )
