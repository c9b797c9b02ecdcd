"""Backfill streaming jobs by replaying archived tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelpulse.sources.loads import split_into_loads
from reelpulse.sources.scratch import temporary_path
from reelpulse.sources.tables import ensure_parallelism
from reelpulse.streaming.runner import TriggerConfig

NUM_BATCHES = 3

Job = Callable[..., StreamingQuery]


def land_parquet(rows: DataFrame, folder: str) -> None:
    """Append ``rows`` as Parquet files to a streaming job's source folder."""
    ensure_parallelism(rows).write.mode("append").parquet(folder)


@dataclass(frozen=True)
class Archive:
    """An archived table, its arrival order column, and the function that writes its rows to a source folder."""

    rows: DataFrame
    position: str
    land: Callable[[DataFrame, str], None] = land_parquet


def backfill(
    job: Job, archives: list[Archive], output: str, batches: int = NUM_BATCHES
) -> None:
    """Run ``job(spark, *sources, output)`` in sequential batches, with one source folder per archive.

    The job processes each batch and stops, then resumes from its checkpoint for the next. This preserves the archive's
    order on any file system, regardless of file modification times. After the backfill, the job can continue from a
    live source with the same output.
    """
    spark = archives[0].rows.sparkSession
    loads = [
        split_into_loads(archive.rows, archive.position, batches)
        for archive in archives
    ]
    with temporary_path(spark, "inboxes") as inbox_root:
        sources = [f"{inbox_root}/{i}" for i in range(len(archives))]
        for batch_dfs in zip(*loads):
            for archive, batch_df, source in zip(archives, batch_dfs, sources):
                archive.land(batch_df, source)
            job(spark, *sources, output).awaitTermination()


def backfill_in_any_order(
    job: Job, archives: list[Archive], output: str, batches: int = NUM_BATCHES
) -> None:
    """Backfill an order-independent job from whole Parquet tables.

    If every table is a single folder with enough files, stream them in place without copying. Otherwise fall back to
    ``backfill``.
    """
    input_files = [archive.rows.inputFiles() for archive in archives]
    folders = [
        {unquote(file.rpartition("/")[0]) for file in table_files}
        for table_files in input_files
    ]
    if min(map(len, input_files)) < batches or max(map(len, folders)) > 1:
        backfill(job, archives, output, batches)
        return
    trigger = TriggerConfig(files_per_batch=max(map(len, input_files)) // batches)
    job(
        archives[0].rows.sparkSession,
        *[folder for (folder,) in folders],
        output,
        pace=trigger,
    ).awaitTermination()
