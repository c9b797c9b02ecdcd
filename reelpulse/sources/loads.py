"""Split tables into batches and compute checksums for incremental loads."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.instants import utc_date


def split_into_loads(
    df: DataFrame, order_by: str, num_loads: int, grain: int = 1
) -> list[DataFrame]:
    """Split ``df`` into ``num_loads`` similarly sized loads, in ascending order of an integer or timestamp column.

    Every row belongs to exactly one load, and a load may be empty. Boundaries are multiples of ``grain`` (seconds for
    timestamps). Each load is a simple range filter, so the scan can skip the files and row groups of other loads.
    """
    if num_loads == 1:
        return [df]
    order_col = F.col(order_by)
    is_timestamp = dict(df.dtypes)[order_by] == "timestamp"
    probabilities = [i / num_loads for i in range(1, num_loads)]
    quantiles = df.agg(
        F.percentile_approx(
            F.unix_seconds(order_by) if is_timestamp else order_by, probabilities, 100
        )
    ).first()[0]
    bounds = [
        F.lit(quantile - quantile % grain)
        for quantile in quantiles or [0] * len(probabilities)
    ]
    if is_timestamp:
        bounds = [F.timestamp_seconds(bound) for bound in bounds]
    inner_predicates = [
        (order_col >= low) & (order_col < high) for low, high in pairwise(bounds)
    ]
    predicates = [
        order_col.isNull() | (order_col < bounds[0]),
        *inner_predicates,
        order_col >= bounds[-1],
    ]
    return [df.filter(predicate) for predicate in predicates]


def daily_checksums(df: DataFrame, timestamp_col: str, key_col: str) -> dict[str, str]:
    """Map each UTC date (ISO format) to a checksum of its row count and an order-independent hash of its keys.

    ``timestamp_col`` must come from a trusted clock.
    """
    checksum = F.concat_ws(":", F.count("*"), F.bit_xor(F.xxhash64(key_col)))
    return dict(
        df.groupBy(utc_date(timestamp_col).cast("string")).agg(checksum).collect()
    )
