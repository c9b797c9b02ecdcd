"""Decode subscribed messages for storage and key them by the sensor id in their payload.

Malformed messages are never rejected here. Ordering uses only ``arrival_seq``, because timestamps can tie or go
backwards. The functions up to ``build_envelopes`` are stateless and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.instants import SECONDS_PER_HOUR, iso_utc
from reelpulse.functions.payloads import decode_utf8, to_json_record
from reelpulse.functions.reuse import pushdown_barrier
from reelpulse.functions.topics import levels, matches_filter
from reelpulse.operators.ordered import with_window_columns, next_value
from reelpulse.operators.ranking import latest_per_key, numbered_top_k, top_n_per_group
from reelpulse.operators.sorting import Descending
from reelpulse.operators.spans import find_gaps
from reelpulse.sources.scratch import stage
from reelpulse.telemetry.readings import PAYLOAD_SHAPE

# Default topic filter and maximum length of the recent messages list.
SENSOR_TOPICS = "edge/sensor/#"
MAX_RECENT_MESSAGES = 100
# Key-value store keys for each sensor's latest message and for the recent messages list.
STATE_KEY_PREFIX = "mqtt:last:"
RECENT_KEY = "mqtt:messages"
# Placeholder sensor ids for payloads whose id is missing or JSON null.
MISSING_ID = "unknown"
NULL_ID = "None"

ENVELOPE_FIELDS = ("received_at", "topic", "payload")
NEWEST_FIRST = (Descending("arrival_seq"),)


def filter_by_topic(
    messages_df: DataFrame, topic_filter: str = SENSOR_TOPICS
) -> DataFrame:
    """Return the messages whose topic matches ``topic_filter``."""
    return messages_df.filter(matches_filter(F.col("topic"), topic_filter))


def fill_received_at(messages_df: DataFrame) -> DataFrame:
    """Fill missing ``received_at`` values with the current timestamp.

    In streaming this is the batch timestamp, which Spark checkpoints up front, so a replayed batch gets the same values.
    """
    received_at = (
        F.col("received_at") if "received_at" in messages_df.columns else F.lit(None)
    )
    return messages_df.withColumn(
        "received_at", F.coalesce(received_at, F.current_timestamp())
    )


def decode_payloads(messages_df: DataFrame) -> DataFrame:
    """Decode each message's payload as UTF-8."""
    return messages_df.withColumn("payload", decode_utf8(F.col("payload")))


def with_sensor_keys(messages_df: DataFrame) -> DataFrame:
    """Decode messages and add ``sensor_id`` and ``state_key``. The id is never derived from the topic."""
    sensor_id = F.coalesce(
        PAYLOAD_SHAPE.read_text(F.col("payload"), "sensor_id", _format_sensor_id),
        F.lit(MISSING_ID),
    )
    keyed_df = decode_payloads(messages_df).select(
        "arrival_seq", *ENVELOPE_FIELDS, pushdown_barrier(sensor_id).alias("sensor_id")
    )
    return keyed_df.withColumn(
        "state_key", F.concat(F.lit(STATE_KEY_PREFIX), "sensor_id")
    )


def build_envelopes(log: DataFrame) -> DataFrame:
    """Format each decoded message's ``received_at`` as ISO 8601, and add a JSON ``record`` of time, topic and payload."""
    return log.withColumn("received_at", iso_utc("received_at")).withColumn(
        "record", to_json_record(*ENVELOPE_FIELDS)
    )


def latest_per_sensor(log: DataFrame) -> DataFrame:
    """Return each sensor's latest keyed message by arrival order, even if it contains an older reading."""
    return latest_per_key(log, ["sensor_id", "state_key"], "arrival_seq")


def get_recent_messages(log: DataFrame, n: int = MAX_RECENT_MESSAGES) -> DataFrame:
    """Return the ``n`` most recent decoded messages across all sensors, with a zero-based ``position``."""
    return numbered_top_k(
        log.select("arrival_seq", *ENVELOPE_FIELDS), NEWEST_FIRST, n, first=0
    )


def build_store_contents(latest_df: DataFrame, recent_df: DataFrame) -> DataFrame:
    """Union ``latest_per_sensor`` and ``get_recent_messages`` rows into envelopes keyed by ``store_key`` and ``position``."""
    state_df = latest_df.select(
        F.col("state_key").alias("store_key"),
        F.lit(0).alias("position"),
        "arrival_seq",
        *ENVELOPE_FIELDS,
    )
    return build_envelopes(
        state_df.union(
            recent_df.select(
                F.lit(RECENT_KEY), "position", "arrival_seq", *ENVELOPE_FIELDS
            )
        )
    )


def build_store_entries(latest_df: DataFrame, recent_df: DataFrame) -> DataFrame:
    """Project ``build_store_contents`` to key-value entries: ``key``, ``position`` (list items only) and ``record``."""
    position = F.when(F.col("store_key") == RECENT_KEY, F.col("position")).alias(
        "position"
    )
    return build_store_contents(latest_df, recent_df).select(
        F.col("store_key").alias("key"), position, "record"
    )


def get_recent_per_sensor(log: DataFrame, n: int = MAX_RECENT_MESSAGES) -> DataFrame:
    """Return the ``n`` most recent keyed messages per sensor, with a zero-based ``position``."""
    ranked_df = top_n_per_group(log, ["sensor_id"], NEWEST_FIRST, n, "rank")
    return ranked_df.select(
        "sensor_id",
        (F.col("rank") - 1).alias("position"),
        "arrival_seq",
        *ENVELOPE_FIELDS,
    )


def build_state_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per sensor, with each keyed message's validity interval and the message that replaced it."""
    versions_df = stage(
        log.select("arrival_seq", "sensor_id", F.col("received_at").alias("valid_from"))
    )
    lead_columns = {
        "valid_to": next_value(F.col("valid_from")),
        "replaced_by": next_value(F.col("arrival_seq")),
    }
    return with_window_columns(
        versions_df, ["sensor_id"], ["arrival_seq"], lead_columns
    )


def find_topic_mismatches(log: DataFrame) -> DataFrame:
    """Summarize, per topic and sensor, the keyed messages whose sensor id matches no topic level after the first two."""
    topic_levels = levels("topic")
    topic_has_sensor_id = F.array_contains(
        F.slice(topic_levels, 3, F.size(topic_levels)), F.col("sensor_id")
    )
    return (
        log.filter(~topic_has_sensor_id)
        .groupBy("topic", "sensor_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("arrival_seq").alias("first_arrival_seq"),
            F.max("arrival_seq").alias("last_arrival_seq"),
        )
    )


def find_sensor_gaps(
    messages_df: DataFrame, gap_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find each sensor's gaps longer than ``gap_seconds``, up to the latest ``received_at`` across all sensors."""
    max_received_at = messages_df.agg(F.max("received_at")).scalar()
    return find_gaps(
        with_sensor_keys(messages_df),
        ["sensor_id"],
        "received_at",
        gap_seconds,
        max_received_at,
    )


def _format_sensor_id(variant: Column) -> Column:
    text = variant.try_cast("string")
    is_boolean = F.schema_of_variant(variant) == "BOOLEAN"
    return (
        F.when(F.is_variant_null(variant), NULL_ID)
        .when(is_boolean, F.initcap(text))
        .otherwise(text)
    )
