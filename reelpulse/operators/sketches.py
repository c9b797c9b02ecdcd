"""Approximate aggregations using mergeable sketches whose size is independent of the data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# 2^14 registers give HyperLogLog a standard error of 0.8%.
HLL_PRECISION = 14
# A frequent-items sketch that tracks M items overestimates by at most this factor times N / M.
FREQUENT_ITEMS_ERROR = 3.5
# Per-task sketches are first merged into this many groups, so that no single task receives them all.
MERGE_GROUPS = 256


def group_for_partial_sketches(df: DataFrame, *keys: str) -> GroupedData:
    """Group rows for building partial sketches, to be merged by a second aggregation over ``keys``."""
    return df.withColumn("_merge_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "_merge_group", *keys
    )


def distinct_sketch(column: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed first so that empty strings count."""
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), HLL_PRECISION
    )


def frequent_items(df: DataFrame, item_col: str, min_support: float) -> DataFrame:
    """Return items that make up at least ``min_support`` of a column, with ``estimated_count`` and ``total``.

    For N non-null values, counts are never underestimated and are overestimated by less than ``min_support * N / 2``.
    Every frequent item is therefore reported, and none with a frequency below half of ``min_support``.
    """
    max_items_tracked = math.ceil(2 * FREQUENT_ITEMS_ERROR / min_support)
    num_candidates = math.ceil(2 / min_support)
    # Merging fails in a task with no sketch. Add a null row to guarantee one, and merge the few sketches in one task.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select(F.lit(None))
    sketches_df = group_for_partial_sketches(
        df.select(item_col).union(null_row_df)
    ).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col(item_col), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.count(item_col).alias("cells"),
    )
    merged_df = sketches_df.repartition(1).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("cells").alias("total"),
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(num_candidates)
    )
    is_frequent = F.isnotnull(item_col) & (
        F.try_divide("estimated_count", "total") >= min_support
    )
    return merged_df.select(
        F.inline(estimates).alias(item_col, "estimated_count"), "total"
    ).filter(is_frequent)
