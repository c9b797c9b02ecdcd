"""Top-k and ranking operators. Ranks start at 1, and tied rows get distinct ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.operators.ordered import with_window_columns, row_number
from reelpulse.operators.sorting import Order, sort_columns, sort_key
from reelpulse.sources.scratch import stage


def top_k(rows: DataFrame, order_by: Order, k: int | None) -> DataFrame:
    """Return the top ``k`` rows without a full sort, or all rows sorted if ``k`` is None."""
    sorted_df = rows.orderBy(*sort_columns(order_by))
    return sorted_df if k is None else sorted_df.limit(k)


def numbered_top_k(
    rows: DataFrame, order_by: Order, k: int, first: int = 1
) -> DataFrame:
    """Return the top ``k`` rows with a leading ``position`` column that starts at ``first``.

    Only the top rows are collected into a single task.
    """
    sortable_row = F.struct(
        sort_key(rows, order_by), F.struct(*rows.columns).alias("row")
    )
    collected_df = top_k(rows, order_by, k).agg(
        F.sort_array(F.collect_list(sortable_row))["row"].alias("rows")
    )
    return collected_df.select(F.posexplode("rows")).select(
        (F.col("pos") + first).alias("position"), "col.*"
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``rank_col``.

    Spark's window group limit keeps only ``n`` rows per group and task before the shuffle, so large groups cause no
    skew. It applies only up to a configured threshold; for larger ``n``, groups are ranked in range blocks.
    """
    if n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = rows.withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(*keys).orderBy(*sort_columns(order_by))
            ),
        )
    else:
        ranked_df = rank_in_group(rows, keys, order_by, rank_col)
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def first_per_group(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def rank_in_group(
    rows: DataFrame, keys: Sequence[str], order_by: Order, rank_col: str
) -> DataFrame:
    """Rank every row within its group, or globally if ``keys`` is empty.

    A materialized row id is the final tie-breaker, so even a large set of identical rows can be split into blocks.
    """
    staged_df = stage(rows.withColumn("_row_id", F.monotonically_increasing_id()))
    return with_window_columns(
        staged_df, keys, [*order_by, "_row_id"], {rank_col: row_number()}
    ).drop("_row_id")


def latest_per_key(rows: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """Return the row with the highest ``sequence`` per key, using a plain aggregation that also works on streams."""
    value_cols = [name for name in rows.columns if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), sequence).alias("latest"))
        .select(*keys, "latest.*")
    )
