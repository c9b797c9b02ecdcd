"""Storing the message stream: a durable log, each sensor's latest message, and the newest messages overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelpulse.sources.snapshots import SnapshotTable
from reelpulse.sources.tables import MESSAGES_SCHEMA
from reelpulse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    is_batch_committed,
    merge_batch,
    start,
    start_foreach_batch,
    build_stream_reader,
)
from reelpulse.telemetry import messages
from reelpulse.telemetry.messages import MAX_RECENT_MESSAGES, SENSOR_TOPICS


def subscribe(
    spark: SparkSession, source: str, topic_filter: str, pace: TriggerConfig
) -> DataFrame:
    """Stream raw messages from ``source`` that match ``topic_filter``, filling in missing ``received_at`` values."""
    return messages.fill_received_at(
        messages.filter_by_topic(
            build_stream_reader(spark, MESSAGES_SCHEMA, pace).parquet(source),
            topic_filter,
        )
    )


def ingest(
    spark: SparkSession,
    source: str,
    output: str,
    topic_filter: str = SENSOR_TOPICS,
    pace: TriggerConfig = AVAILABLE_NOW,
    length: int = MAX_RECENT_MESSAGES,
) -> StreamingQuery:
    """Keep each sensor's latest message in the table ``state``, and the newest of all messages in ``recent``."""
    state_table = _open_state_table(spark, output)
    recent_table = _open_recent_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(state_table, messages.with_sensor_keys(batch_df), batch_id)
        _update_recent_messages(recent_table, batch_df, batch_id, length)

    return start_foreach_batch(
        subscribe(spark, source, topic_filter, pace), process_batch, output, pace
    )


def read_state(spark: SparkSession, output: str) -> DataFrame:
    """Each sensor's latest message, as ``ingest`` has stored it."""
    return _open_state_table(spark, output).read()


def read_store(spark: SparkSession, output: str) -> DataFrame:
    """Build the keys and JSON records for a key-value store, using only the tables written by ``ingest``."""
    return messages.build_store_contents(
        read_state(spark, output), read_recent(spark, output)
    )


def keep_recent(
    spark: SparkSession,
    source: str,
    output: str,
    topic_filter: str = SENSOR_TOPICS,
    pace: TriggerConfig = AVAILABLE_NOW,
    length: int = MAX_RECENT_MESSAGES,
) -> StreamingQuery:
    """Maintain the newest messages across all sensors in the ``recent`` table, capped at ``length`` rows."""
    recent_table = _open_recent_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _update_recent_messages(recent_table, batch_df, batch_id, length)

    return start_foreach_batch(
        subscribe(spark, source, topic_filter, pace), process_batch, output, pace
    )


def read_recent(spark: SparkSession, output: str) -> DataFrame:
    """Read the recent messages written by ``ingest`` or ``keep_recent``."""
    return _open_recent_table(spark, output).read()


def keep_log(
    spark: SparkSession,
    source: str,
    output: str,
    topic_filter: str = SENSOR_TOPICS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append every message, decoded and keyed, to the Parquet table ``log`` exactly once."""
    log_df = messages.with_sensor_keys(subscribe(spark, source, topic_filter, pace))
    return start(
        log_df.writeStream.format("parquet").option("path", f"{output}/log"),
        output,
        pace,
    )


def read_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the message log written by ``keep_log``."""
    return spark.read.parquet(f"{output}/log")


def _open_state_table(spark: SparkSession, output: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output}/state", messages.latest_per_sensor)


def _open_recent_table(spark: SparkSession, output: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output}/recent")


def _update_recent_messages(
    recent_table: SnapshotTable, batch_df: DataFrame, batch_id: int, length: int
) -> None:
    if is_batch_committed(recent_table, batch_id):
        return
    candidates_df = messages.decode_payloads(
        messages.get_recent_messages(batch_df, length)
    )
    if recent_table.exists:
        candidates_df = candidates_df.unionByName(recent_table.read())
    recent_table.replace(
        messages.get_recent_messages(candidates_df, length), batch_id=batch_id
    )
