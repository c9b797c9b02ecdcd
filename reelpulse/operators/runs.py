"""Collapse consecutive rows into runs (gaps and islands), in groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.operators.blocks import SHARD_COLUMN, RangeBlocks
from reelpulse.operators.ordered import (
    with_window_columns,
    previous,
    row_number,
    running_sum,
)
from reelpulse.operators.sorting import sort_columns
from reelpulse.sources.scratch import stage

# An aggregate function and its input. The function must be able to merge its own partial results, like min, max or sum.
AggregateSpec = tuple[Callable[[str], Column], Column]


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state: Column,
    is_same_run: Callable[[Column, Column], Column],
    aggregates: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Return one row per run with its keys, 1-based ``run_no``, first row's ``order_by`` columns and aggregates.

    A row extends the previous row's run if ``is_same_run(previous_state, current_state)`` is true. The result also
    includes each run's ``first_state`` and ``last_state``. Runs are first collapsed within each shard of a group.
    Only these partial runs, usually few, are then ordered across shards to merge those split by a shard boundary.
    """
    partial_runs_df = df.select(
        *keys,
        *order_by,
        state.alias("first_state"),
        state.alias("last_state"),
        *[value.alias(name) for name, (_, value) in aggregates.items()],
    )
    new_run_flag = F.when(
        (F.col("_place") > 1) & is_same_run(F.col("_before"), F.col("first_state")), 0
    ).otherwise(1)
    agg_exprs = [
        *[F.min_by(name, "_place").alias(name) for name in (*order_by, "first_state")],
        F.max_by("last_state", "_place").alias("last_state"),
        *[agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()],
    ]

    blocks = RangeBlocks(partial_runs_df, keys, order_by)
    shard_window = Window.partitionBy(*keys, SHARD_COLUMN).orderBy(
        *sort_columns(order_by)
    )
    partial_runs_df = (
        blocks.in_tasks(blocks.with_shares())
        .withColumns(
            {
                "_before": F.lag("last_state").over(shard_window),
                "_place": F.row_number().over(shard_window),
            }
        )
        .withColumn(
            "run_no",
            F.sum(new_run_flag).over(
                shard_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, SHARD_COLUMN, "run_no")
        .agg(*agg_exprs)
        .drop(SHARD_COLUMN)
    )
    if blocks.single:
        return partial_runs_df

    window_cols = {"_before": previous(F.col("last_state")), "_place": row_number()}
    numbered_df = with_window_columns(
        stage(partial_runs_df.drop("run_no")),
        keys,
        order_by,
        window_cols,
        {"run_no": running_sum(new_run_flag)},
    )
    return numbered_df.groupBy(*keys, "run_no").agg(*agg_exprs)
