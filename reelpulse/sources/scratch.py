"""Temporary storage in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelpulse.session import setting
from reelpulse.sources.files import ManagedFolder
from reelpulse.sources.tables import read_with_schema_of

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], ManagedFolder] = {}


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors. It is deleted when the application exits."""
    return ManagedFolder(spark, _get_application_folder(spark), label).location


@contextmanager
def temporary_path(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path like ``scratch_path``, but delete it when the context exits."""
    folder = ManagedFolder(spark, _get_application_folder(spark), label)
    try:
        yield folder.location
    finally:
        folder.remove()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to the system temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and return the staged table, which is kept until the application exits.

    Unlike a cache, the table survives executor loss, truncates the lineage, and gives the planner its actual size.
    """
    return _materialise(rows, scratch_path(rows.sparkSession, "stage"))


class Workspace:
    """A context manager for temporary staged tables. Any that have not been freed are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.free(*self._folders)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like the module-level ``stage``, and track the table for cleanup."""
        folder = ManagedFolder(
            rows.sparkSession, _get_application_folder(rows.sparkSession), "stage"
        )
        staged_df = _materialise(rows, folder.location)
        self._folders[staged_df] = folder
        return staged_df

    def free(self, *tables: DataFrame) -> None:
        """Delete any of ``tables`` staged by this workspace. Do not read DataFrames derived from them afterwards."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable eager cleanup of shuffle files after each write in this context."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialise(rows: DataFrame, path: str) -> DataFrame:
    with shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return read_with_schema_of(rows, path)


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        _application_folders[key] = ManagedFolder(spark, checkpoint_dir, "reelpulse")
        _application_folders[key].remove_at_exit()
    return _application_folders[key].location
