"""Shared streaming utilities: sources, triggers and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from reelpulse.sources.snapshots import SnapshotTable, VersionPointer
from reelpulse.sources.tables import replace_table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings. Without an ``interval`` such as "10 seconds", the query stops once caught up."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()
SMALL_STATE_PARTITIONS = 4
SETTINGS_PREFIX = "spark.reelpulse."
# Spark ignores files this much older than the newest it has seen. Moved or copied files keep their modification time.
MAX_FILE_AGE = "365000d"


def build_small_state_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark`` but few shuffle partitions, for queries with little state.

    Spark keeps one state store per shuffle partition and commits them all with every batch. Rows are still read and
    pre-aggregated by all cores.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (
        spark.conf.getAll
        | {"spark.sql.shuffle.partitions": str(SMALL_STATE_PARTITIONS)}
    ).items():
        # An existing session reused with different startup configs lists them, though they can no longer be set.
        if inherited_conf.get(name) != value and (
            spark.conf.isModifiable(name) or name.startswith(SETTINGS_PREFIX)
        ):
            session.conf.set(name, value)
    return session


def build_stream_reader(
    spark: SparkSession, schema: str, trigger_config: TriggerConfig
) -> DataStreamReader:
    """Build a stream reader that discovers files recursively, regardless of their modification time."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
        if trigger_config.files_per_batch
        else reader
    )


def start(
    writer: DataStreamWriter, output: str, trigger_config: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint in its output directory."""
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger_kwargs)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger_config: TriggerConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its id. A batch may be replayed after a failure."""
    return start(
        stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
        output,
        trigger_config,
    )


def is_batch_committed(table: VersionPointer, batch_id: int) -> bool:
    """Return whether this batch has already been committed to the table."""
    return table.progress.get("batch_id", -1) >= batch_id


def merge_batch(table: SnapshotTable, changes: DataFrame, batch_id: int) -> None:
    """Merge the changes from a batch of a stateless stream into the table exactly once."""
    if not is_batch_committed(table, batch_id):
        table.merge(changes, batch_id=batch_id)


def validate_batch_order(
    table: VersionPointer, batch_df: DataFrame, batch_id: int
) -> dict:
    """Return the progress metadata to commit with a batch, or raise ``ValueError`` if it is out of arrival order."""
    committed_seq = table.progress.get("arrival_seq")
    min_seq, max_seq = batch_df.agg(F.min("arrival_seq"), F.max("arrival_seq")).first()
    if min_seq is not None and committed_seq is not None and min_seq <= committed_seq:
        raise ValueError(
            f"batch {batch_id} is out of order: arrival_seq {min_seq} comes after {committed_seq}"
        )
    return {
        "batch_id": batch_id,
        "arrival_seq": committed_seq if max_seq is None else max_seq,
    }


def append_batch(df: DataFrame, output: str, name: str, batch_id: int) -> None:
    """Append a batch to a plain Parquet table. A replayed batch overwrites its own partition."""
    replace_table(df, output, f"{name}/batch_id={batch_id}")


def read_appended(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read all rows written to the table by ``append_batch``."""
    return spark.read.parquet(f"{output}/{name}").drop("batch_id")
