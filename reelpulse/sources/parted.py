"""Partitioned Parquet state tables for jobs that process batches in arrival order.

After each append, the version pointer records ``arrival_seq`` as a high-water mark. Readers filter out rows above it,
so a partially written batch is never visible. Periodic compaction into a new folder keeps the file count low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.sources.snapshots import REWRITE_RATIO, CombineFn, VersionPointer

# Compact a folder once its batch count reaches a quarter of the table's total, clamped to these bounds.
FEWEST_BATCHES, MOST_BATCHES = 3, 256


class PartitionedTable(VersionPointer):
    """A table at ``path``, partitioned by the numeric expression ``part``.

    ``combine`` reduces rows to one per key. Duplicates must not affect it, as a replayed batch may be stored twice.
    """

    def __init__(
        self, spark: SparkSession, path: str, combine: CombineFn, part: Column
    ):
        super().__init__(spark, path)
        self._combine, self._part = combine, part

    def read(self) -> DataFrame:
        """Read the committed rows, reduced to one per key."""
        return self._combine(self._published().drop("part"))

    def parts_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` map to, without applying ``combine``. All other partitions are pruned."""
        partition_values = [
            part for (part,) in rows.select(self._part).distinct().collect()
        ]
        return (
            self._published().filter(F.col("part").isin(partition_values)).drop("part")
        )

    def append(
        self, rows: DataFrame, arrival_seq: int | None, **progress: object
    ) -> None:
        """Append ``rows`` and record ``progress``. They must be newer than all stored rows, up to ``arrival_seq``."""
        rows = self._combine(rows)
        batch_limit = min(
            max(self._version.number // REWRITE_RATIO, FEWEST_BATCHES), MOST_BATCHES
        )
        batch_count = self.progress.get("batches_in_folder", batch_limit)
        if batch_count < batch_limit:
            (folder,) = self._version.top_folders()
        else:
            folder, batch_count = self._new_folder().name, 0
            if self.exists:
                rows = self._combine(self._published().drop("part").unionByName(rows))
        partitioned_df = rows.withColumn("part", self._part).hint("rebalance", "part")
        partitioned_df.write.mode("append").partitionBy("part").parquet(
            f"{self._path}/{folder}"
        )
        batch_progress = {
            "arrival_seq": arrival_seq,
            "batches_in_folder": batch_count + 1,
        }
        self._publish(
            partitioned_df.schema, {"all": {folder: 0}}, progress | batch_progress
        )

    def _published(self) -> DataFrame:
        stored_df = self._scan(self._version.partitions.values(), self._schema())
        if "part" not in stored_df.columns:
            # State written as a SnapshotTable is read in its existing layout until the next batch rewrites it.
            stored_df = stored_df.withColumn("part", self._part)
        return stored_df.filter(
            F.col("arrival_seq") <= F.lit(self.progress["arrival_seq"])
        )
