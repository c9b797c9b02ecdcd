"""Split arbitrarily large groups into task-sized shards.

The table is range-partitioned by group keys and then sort order into blocks of similar size. Most groups fall within
one block. A group that spans a block boundary is split into one shard per block, so a block has at most two shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.reuse import pushdown_barrier
from reelpulse.operators.sorting import Order, sort_fields

# Session config key for the row count at or below which a table is processed as a single block.
SINGLE_BLOCK_SETTING = "spark.reelpulse.singleBlockRows"
SINGLE_BLOCK_ROWS = 20_000
BLOCKS_PER_PARTITION = 8
ROWS_PER_TASK = 200_000
# Bounds the data sent to every task: there are fewer than twice this many boundaries, with two shards per boundary.
MAX_BLOCKS = 1 << 16

SHARD_COLUMN = "_share"


def repartition_by_row_count(
    rows: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` before a window or aggregation, scaling partitions with the approximate ``row_count``.

    Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count, which is a poor proxy
    for sort memory. Inputs too small to fill a task on every core are returned unchanged.
    """
    num_partitions = row_count // ROWS_PER_TASK + 1
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


class RangeBlocks:
    """Range partitioning of ``rows``, which must be cheap to rescan and have a unique ``order`` within each group.

    Boundary rows are sampled by hash, so they are deterministic across scans and task retries.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Order) -> None:
        self._rows, self._keys = rows, list(keys)
        conf = rows.sparkSession.conf
        row_count = rows.count()
        self._total = row_count
        self.single = row_count <= int(
            conf.get(SINGLE_BLOCK_SETTING, str(SINGLE_BLOCK_ROWS))
        )
        if self.single:
            return

        target_blocks = BLOCKS_PER_PARTITION * max(
            int(conf.get("spark.sql.shuffle.partitions")), row_count // ROWS_PER_TASK
        )
        num_blocks = min(target_blocks, MAX_BLOCKS)
        self._most_cuts = 2 * num_blocks - 1
        fields = [*map(F.col, keys), *sort_fields(rows, order)]
        self._place = F.struct(
            *[field.alias(f"_{index}") for index, field in enumerate(fields)]
        ).alias("_place")
        sampled = rows.filter(
            F.pmod(F.xxhash64(*fields), F.lit(row_count // num_blocks + 2)) == 0
        ).select(self._place)
        boundaries = sampled.orderBy(F.xxhash64("_place"), "_place").limit(
            self._most_cuts
        )
        self._cuts = boundaries.agg(F.sort_array(F.collect_list("_place"))).scalar()

    def with_shares(self) -> DataFrame:
        """Return the rows with a shard id that increases in sort order and is null for unsplit groups."""
        if self.single:
            return self._rows.withColumn(SHARD_COLUMN, F.lit(None).cast("int"))
        # Binary search counts the boundaries at or before each row, using one projection per step. The projections
        # compile into a single loop in which the boundary array is a constant and is not copied into each row.
        block = F.col("_block")
        search_df = self._rows.withColumns(
            {"_place": self._place, "_cuts": self._cuts, "_block": F.lit(0)}
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            probe_index = f"_block + {1 << bit}"
            step = F.expr(
                f"if(try_element_at(_cuts, {probe_index}) <= _place, {probe_index}, _block)"
            )
            search_df = search_df.withColumn("_block", step)
        lower_bound = F.get("_cuts", block - 1)
        upper_bound = F.get("_cuts", block)
        shard_id = F.when(self._splits(lower_bound), 2 * block - 1).when(
            self._splits(upper_bound), 2 * block
        )
        return search_df.select(
            *self._rows.columns, pushdown_barrier(shard_id).alias(SHARD_COLUMN)
        )

    def in_tasks(self, rows: DataFrame) -> DataFrame:
        """Repartition sharded rows by group keys and shard id, if needed, for per-shard windows."""
        return repartition_by_row_count(rows, self._total, *self._keys, SHARD_COLUMN)

    def with_keys(self, shards: DataFrame) -> DataFrame:
        """Add the group keys to rows with a shard id, reading them from the shard's adjacent boundary."""
        keys = {key: F.col(f"_cut._{index}") for index, key in enumerate(self._keys)}
        return (
            shards.withColumn("_cut", F.get(self._cuts, F.shiftright(SHARD_COLUMN, 1)))
            .withColumns(keys)
            .drop("_cut")
        )

    def _splits(self, boundary: Column) -> Column:
        key_matches = [
            boundary[f"_{index}"].eqNullSafe(F.col(key))
            for index, key in enumerate(self._keys)
        ]
        return reduce(
            lambda acc, condition: acc & condition, key_matches, boundary.isNotNull()
        )
