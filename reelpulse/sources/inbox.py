"""Read and write an inbox (landing zone) of CSV deliveries keyed by file ID.

Deliveries arrive in drops. A drop is a folder with one ``file_id=<id>`` subfolder per delivery. A drop in an inbox is
complete once it has a ``_SUCCESS`` marker and must not change afterwards, so jobs never rescan a processed drop.
"""

from __future__ import annotations

import time
from collections.abc import Collection, Iterable
from itertools import groupby
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelpulse.sources.csv_files import CSV_OPTIONS
from reelpulse.sources.files import (
    ManagedFolder,
    SharedPath,
    limit_listing_parallelism,
    pack_small_files,
)
from reelpulse.sources.scratch import stage
from reelpulse.sources.tables import empty_table, ensure_parallelism

_CORRUPT_RECORD_COLUMN = "_unfit_record"
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def land_deliveries(files_df: DataFrame, inbox: str) -> None:
    """Write a new drop with ``content`` partitioned by ``file_id``. Each task commits its own files."""
    drop = ManagedFolder(files_df.sparkSession, inbox, f"drop-{time.time_ns()}")
    contents_df = ensure_parallelism(files_df.select("file_id", "content"))
    if local_path := drop.mounted():
        _write_to_mount(contents_df, local_path)
    else:
        contents_df.write.partitionBy("file_id").options(**_TASK_COMMIT_OPTIONS).text(
            drop.location
        )


class Deliveries:
    """The deliveries in an inbox, excluding ``processed_drops``. ``drops`` lists the remaining complete drops' paths.

    ``inbox`` may also point to a single drop, which is always read. ``files`` holds the ``file_id`` and ``folder`` of
    each delivery, even one with no records. Deliveries are deduplicated by ``file_id``, keeping the last drop by name.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, processed_drops: Collection[str] = ()
    ) -> None:
        if not SharedPath(spark, inbox).exists():
            raise FileNotFoundError(inbox)
        names = [
            name
            for name in SharedPath(spark, inbox).names()
            if not name.startswith(("_", "."))
        ]
        is_drop = any(name.startswith("file_id=") for name in names)
        pending = (
            []
            if is_drop
            else sorted(
                {f"{inbox.rstrip('/')}/{name}" for name in names}.difference(
                    processed_drops
                )
            )
        )
        self.drops = [drop for drop in pending if _is_complete(spark, drop)]
        self._spark, self._folders = spark, [inbox] if is_drop else self.drops
        self.files = empty_table(spark, "file_id bigint, folder string")
        if self._folders:
            with limit_listing_parallelism(spark):
                listing_df = spark.read.format("binaryFile").load(
                    self._folders, recursiveFileLookup=True
                )
            file_id = F.regexp_extract("folder", r"/file_id=(-?\d+)$", 1).try_cast(
                "bigint"
            )
            path_error = F.raise_error(
                F.concat(
                    F.lit("a delivery must lie in a subfolder file_id=<id>: "), "folder"
                )
            )
            by_id = listing_df.select(_parent_folder_column()).groupBy(
                F.coalesce(file_id, path_error).alias("file_id")
            )
            with pack_small_files(spark):
                self.files = stage(by_id.agg(F.max("folder").alias("folder")))

    def records(self, schema: str, files_df: DataFrame | None = None) -> DataFrame:
        """Read the CSV records of all deliveries, or only those in ``files_df``.

        Adds ``file_id`` and ``fits``, which is true when the record's field count matches the schema.
        """
        if not self._folders:
            return empty_table(self._spark, f"{schema}, file_id bigint, fits boolean")
        reader = self._spark.read.options(
            **CSV_OPTIONS,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
            columnPruning="false",
        )
        with limit_listing_parallelism(self._spark):
            raw_df = reader.schema(f"{schema}, {_CORRUPT_RECORD_COLUMN} string").csv(
                self._folders, recursiveFileLookup=True
            )
        joined_df = raw_df.select("*", _parent_folder_column()).join(
            self.files if files_df is None else files_df, "folder"
        )
        return joined_df.withColumn("fits", F.isnull(_CORRUPT_RECORD_COLUMN)).drop(
            "folder", _CORRUPT_RECORD_COLUMN
        )


def _write_to_mount(contents_df: DataFrame, drop_path: Path) -> None:
    """Write the same output as Spark's text writer, which on a mount may spawn ``chmod`` for every file and folder."""

    def write_partition(rows: Iterable[Row]) -> None:
        task = TaskContext.get()
        for file_id, file_rows in groupby(rows, lambda row: row.file_id):
            folder = drop_path / f"file_id={file_id}"
            folder.mkdir(exist_ok=True)
            temp_path = folder / f".attempt-{task.taskAttemptId()}"
            temp_path.write_bytes(
                b"".join((row.content or b"") + b"\n" for row in file_rows)
            )
            temp_path.replace(folder / f"part-{task.partitionId():05}.txt")

    drop_path.mkdir(parents=True)
    contents_df.select("file_id", F.col("content").cast("binary")).sortWithinPartitions(
        "file_id"
    ).foreachPartition(write_partition)
    (drop_path / "_SUCCESS").touch()


def _parent_folder_column() -> Column:
    path = F.col("_metadata.file_path")
    name = F.col("_metadata.file_name")
    return F.left(path, F.length(path) - F.length(name) - 1).alias("folder")


def _is_complete(spark: SparkSession, drop_path: str) -> bool:
    if SharedPath(spark, f"{drop_path}/_SUCCESS").exists():
        return True
    file = SharedPath(spark, drop_path).any_data_file()
    if file and "/file_id=" not in file:
        raise ValueError(f"a delivery must lie in a subfolder file_id=<id>: {file}")
    return False
