"""Idempotent batch jobs that persist telemetry."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions.instants import utc_date
from reelpulse.sources.files import SharedPath
from reelpulse.sources.loads import daily_checksums
from reelpulse.sources.scratch import stage
from reelpulse.sources.snapshots import SnapshotTable
from reelpulse.sources.tables import (
    replace_partitions,
    ensure_parallelism,
    read_with_schema_of,
)
from reelpulse.telemetry.messages import (
    ENVELOPE_FIELDS,
    decode_payloads,
    build_envelopes,
    with_sensor_keys,
)
from reelpulse.telemetry.readings import READING_KEYS, MEASURES, validate_messages
from reelpulse.telemetry.series import distinct_readings, compute_hourly_stats


def export_envelopes(messages: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``envelopes`` directory with one JSON line per message, and return the envelopes."""
    envelopes_df = build_envelopes(decode_payloads(messages))
    envelopes_df.select("record").write.mode("overwrite").text(f"{output}/envelopes")
    return envelopes_df


def load_readings(messages: DataFrame, output: str) -> DataFrame:
    """Validate and store messages, and return each message's status and fields.

    Valid readings are appended to the ``readings`` table. Rejected messages go to ``quarantine`` with their raw
    payloads. Both tables are partitioned by UTC date of receipt. Messages already in their partition are skipped, so
    batches may overlap and a day may span several batches.
    """
    is_valid = F.col("status") == "ok"
    columns = {
        "payload": F.when(~is_valid, F.col("payload")),
        "received_on": utc_date("received_at"),
    }
    validated_df = stage(validate_messages(messages).withColumns(columns))
    valid_df = validated_df.filter(is_valid).select(
        "arrival_seq", "received_at", *READING_KEYS, *MEASURES, "received_on"
    )
    rejected_df = validated_df.filter(~is_valid).select(
        "arrival_seq", *ENVELOPE_FIELDS, "status", "received_on"
    )
    days = daily_checksums(validated_df, "received_at", "arrival_seq").keys()
    _append_new_messages(valid_df, f"{output}/readings", days)
    _append_new_messages(rejected_df, f"{output}/quarantine", days)
    return validated_df.select("arrival_seq", "status", *READING_KEYS, *MEASURES)


def merge_sensor_state(messages: DataFrame, output: str) -> None:
    """Merge whole UTC days of messages into the table ``sensors``: each sensor's message count and latest message.

    The table records a checksum of each day it holds. A day that comes again is not counted again, whatever load it is
    in, and is refused if its messages are not the same.
    """
    sensors = _open_sensors_table(messages.sparkSession, output)
    stored_checksums = sensors.progress.get("days", {})
    incoming_checksums = daily_checksums(messages, "received_at", "arrival_seq")
    if changed_days := sorted(
        day
        for day, checksum in incoming_checksums.items()
        if stored_checksums.get(day, checksum) != checksum
    ):
        raise ValueError(
            f"already merged with other messages: {', '.join(changed_days)}"
        )
    new_days = sorted(incoming_checksums.keys() - stored_checksums.keys())
    if new_days or not sensors.exists:
        new_messages_df = with_sensor_keys(
            ensure_parallelism(
                messages.filter(utc_date("received_at").cast("string").isin(new_days))
            )
        )
        updates_df = new_messages_df.withColumns(
            {"messages": F.lit(1), "first_arrival_seq": F.col("arrival_seq")}
        )
        sensors.merge(updates_df, days=stored_checksums | incoming_checksums)


def read_sensor_state(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``sensors`` table written by ``merge_sensor_state``."""
    return _open_sensors_table(spark, output).read()


def update_hourly_stats(log: DataFrame, output: str) -> DataFrame:
    """Merge log rows into the ``readings`` table and recompute the affected daily partitions of the ``hourly`` table.

    Persisting the readings ensures that late-arriving rows and duplicates across batches are counted exactly once.
    """
    readings = SnapshotTable(
        log.sparkSession, f"{output}/readings", distinct_readings, utc_date("sent_at")
    )
    affected_days = readings.merge(log)
    hourly_stats_df = compute_hourly_stats(readings.read(affected_days)).withColumn(
        "day", utc_date("hour_start")
    )
    replace_partitions(hourly_stats_df, output, "hourly", "day")
    return read_with_schema_of(hourly_stats_df, f"{output}/hourly").drop("day")


def _append_new_messages(df: DataFrame, table_path: str, days: Collection[str]) -> None:
    names = SharedPath(df.sparkSession, table_path).names()
    if partition_paths := [
        f"{table_path}/{name}"
        for name in names
        if name.removeprefix("received_on=") in days
    ]:
        existing_df = df.sparkSession.read.schema("arrival_seq bigint").parquet(
            *partition_paths
        )
        df = df.join(existing_df, "arrival_seq", "left_anti")
    df.hint("rebalance", "received_on").write.mode("append").partitionBy(
        "received_on"
    ).parquet(table_path)


def _open_sensors_table(spark: SparkSession, output: str) -> SnapshotTable:
    def aggregate_sensor_state(df: DataFrame) -> DataFrame:
        state_df = df.groupBy("sensor_id").agg(
            F.sum("messages").alias("messages"),
            F.min("first_arrival_seq").alias("first_arrival_seq"),
            F.max_by(F.struct("arrival_seq", *ENVELOPE_FIELDS), "arrival_seq").alias(
                "latest"
            ),
        )
        return state_df.select("sensor_id", "messages", "first_arrival_seq", "latest.*")

    return SnapshotTable(spark, f"{output}/sensors", aggregate_sensor_state)
