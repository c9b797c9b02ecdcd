"""Window functions over arbitrarily large groups.

A standard window processes a whole group in one task. Here the window runs within each shard of a group (see
``blocks``). The shards of split groups are also aggregated into a small summary table, which is accumulated across
each group and broadcast back. Results are exact regardless of the shard boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelpulse.operators.blocks import SHARD_COLUMN, RangeBlocks
from reelpulse.operators.sorting import Order, sort_columns, sort_key


@dataclass(frozen=True)
class _WindowFrames:
    """Window specs for one level: the rows within a shard, or the shards within a group."""

    whole: WindowSpec
    forwards: WindowSpec
    backwards: WindowSpec

    @classmethod
    def of(cls, partition_cols: Sequence[str], order: Order) -> _WindowFrames:
        window = Window.partitionBy(*partition_cols)
        return cls(
            window,
            window.orderBy(*sort_columns(order)),
            window.orderBy(*sort_columns(order, reverse=True)),
        )

    def up_to(self, offset: int, backwards: bool = False) -> WindowSpec:
        """Return an expanding frame ending at ``offset``, which Spark evaluates in one pass."""
        return (self.backwards if backwards else self.forwards).rowsBetween(
            Window.unboundedPreceding, offset
        )


@dataclass(frozen=True)
class ShardedWindowFunction:
    """A window function decomposed into four phases so it can be evaluated per shard.

    ``in_share`` evaluates the function within a shard, ``summarise`` aggregates a shard to one value, ``carry``
    computes a shard's carry-in from the group's summaries, and ``finish`` merges it with each row's local result.
    """

    in_share: Callable[[_WindowFrames], Column]
    summarise: Callable[[Column], Column]
    carry: Callable[[Column, _WindowFrames], Column]
    finish: Callable[[Column, Column], Column]


def running_sum(value: Column, backwards: bool = False) -> ShardedWindowFunction:
    """Compute the group's cumulative sum through the current row, in reverse order if ``backwards``."""
    return _running_aggregate(
        F.sum,
        value,
        backwards,
        lambda local, carry_in: F.coalesce(local + carry_in, local, carry_in),
    )


def running_max(value: Column, backwards: bool = False) -> ShardedWindowFunction:
    """Compute the group's cumulative maximum through the current row, in reverse order if ``backwards``."""
    return _running_aggregate(F.max, value, backwards, F.greatest)


def row_number() -> ShardedWindowFunction:
    """Compute the 1-based row number within the group as a 64-bit integer."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> ShardedWindowFunction:
    """Compute the sum over the whole group."""
    return ShardedWindowFunction(
        in_share=lambda shard_frames: F.sum(value).over(shard_frames.whole),
        summarise=lambda order_key: F.sum(value),
        carry=lambda summary, group_frames: F.sum(summary).over(group_frames.whole),
        finish=lambda local, carry_in: F.coalesce(carry_in, local),
    )


def last_non_null(value: Column, backwards: bool = False) -> ShardedWindowFunction:
    """Get the nearest non-null value before the current row, or after it if ``backwards``."""
    nearest_by = F.min_by if backwards else F.max_by
    return ShardedWindowFunction(
        in_share=lambda shard_frames: F.last(value, ignorenulls=True).over(
            shard_frames.up_to(-1, backwards)
        ),
        summarise=lambda order_key: nearest_by(
            value, F.when(value.isNotNull(), order_key)
        ),
        carry=lambda summary, group_frames: F.last(summary, ignorenulls=True).over(
            group_frames.up_to(-1, backwards)
        ),
        finish=F.coalesce,
    )


def previous(value: Column) -> ShardedWindowFunction:
    """Get the previous row's value (lag), or null for a group's first row."""
    return _offset_function(value, F.lag, F.max_by)


def next_value(value: Column) -> ShardedWindowFunction:
    """Get the next row's value (lead), or null for a group's last row."""
    return _offset_function(value, F.lead, F.min_by)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    *steps: Mapping[str, ShardedWindowFunction],
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``. With no keys, the table is one group.

    Each step maps new column names to window functions and may reference columns from earlier steps. All steps share
    one shuffle. ``order`` must be unique within each group. ``df`` is scanned several times, so stage it first
    unless it is cheap to compute and deterministic.
    """
    blocks = RangeBlocks(df, keys, order)
    if blocks.single:
        return _apply_single_block(df, _WindowFrames.of(keys, order), steps)

    order_key = sort_key(df, order)
    shard_frames = _WindowFrames.of([*keys, SHARD_COLUMN], order)
    group_frames = _WindowFrames.of(keys, [SHARD_COLUMN])
    df = blocks.with_shares()
    for step_index, window_funcs in enumerate(steps):
        summaries = [
            func.summarise(order_key).alias(name) for name, func in window_funcs.items()
        ]
        shards = blocks.with_keys(
            df.filter(F.isnotnull(SHARD_COLUMN)).groupBy(SHARD_COLUMN).agg(*summaries)
        )
        carry_cols = [
            func.carry(F.col(name), group_frames).alias(name)
            for name, func in window_funcs.items()
        ]
        carry_df = shards.select(SHARD_COLUMN, F.struct(*carry_cols).alias("_carried"))
        local_cols = {
            name: func.in_share(shard_frames) for name, func in window_funcs.items()
        }
        final_cols = {
            name: func.finish(F.col(name), F.col("_carried")[name])
            for name, func in window_funcs.items()
        }
        df = df if step_index else blocks.in_tasks(df)
        df = (
            df.withColumns(local_cols)
            .join(F.broadcast(carry_df), SHARD_COLUMN, "left")
            .withColumns(final_cols)
            .drop("_carried")
        )
    return df.drop(SHARD_COLUMN)


def _apply_single_block(
    df: DataFrame,
    frames: _WindowFrames,
    steps: Sequence[Mapping[str, ShardedWindowFunction]],
) -> DataFrame:
    for window_funcs in steps:
        df = df.withColumns(
            {
                name: func.finish(func.in_share(frames), F.lit(None))
                for name, func in window_funcs.items()
            }
        )
    return df


def _running_aggregate(
    agg_func: Callable, value: Column, backwards: bool, merge_func: Callable
) -> ShardedWindowFunction:
    return ShardedWindowFunction(
        in_share=lambda shard_frames: agg_func(value).over(
            shard_frames.up_to(0, backwards)
        ),
        summarise=lambda order_key: agg_func(value),
        carry=lambda summary, group_frames: agg_func(summary).over(
            group_frames.up_to(-1, backwards)
        ),
        finish=merge_func,
    )


def _offset_function(
    value: Column, shift_func: Callable, boundary_agg: Callable
) -> ShardedWindowFunction:
    # Wrap the value in a struct to distinguish an adjacent row with a null value from no adjacent row.
    wrapped = F.struct(value.alias("value"))
    return ShardedWindowFunction(
        in_share=lambda shard_frames: shift_func(wrapped).over(shard_frames.forwards),
        summarise=lambda order_key: boundary_agg(wrapped, order_key),
        carry=lambda summary, group_frames: shift_func(summary).over(
            group_frames.forwards
        ),
        finish=lambda local, carry_in: F.coalesce(local, carry_in)["value"],
    )
