"""Batch queries on the ``sensor_messages``, ``sensor_readings`` and ``topic_filters`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.functions.instants import SECONDS_PER_DAY
from reelpulse.sources.loads import split_into_loads
from reelpulse.sources.scratch import scratch_path
from reelpulse.sources.tables import read_table, ensure_parallelism
from reelpulse.telemetry import delivery, jobs, messages, routing, series
from reelpulse.telemetry.readings import extract_readings


def sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's latest message, rebuilt from the whole archive in one batch."""
    return messages.latest_per_sensor(
        messages.with_sensor_keys(_read_subscribed_messages(spark, data_dir))
    )


def recent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent messages across all sensors, recomputed from the full archive in one batch."""
    return messages.decode_payloads(
        messages.get_recent_messages(
            messages.filter_by_topic(read_table(spark, data_dir, "sensor_messages"))
        )
    )


def message_store_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor state and recent messages as keys and JSON records for loading into a key-value store."""
    return messages.build_store_entries(
        sensor_state(spark, data_dir), recent_messages(spark, data_dir)
    )


def recent_messages_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent messages for each sensor."""
    return messages.get_recent_per_sensor(
        messages.with_sensor_keys(_read_subscribed_messages(spark, data_dir))
    )


def sensor_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sensor's state history, with a validity interval for every message."""
    return messages.build_state_history(
        messages.with_sensor_keys(_read_subscribed_messages(spark, data_dir))
    )


def topic_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages stored under a sensor id that differs from the one in their topic."""
    return messages.find_topic_mismatches(
        messages.with_sensor_keys(_read_subscribed_messages(spark, data_dir))
    )


def sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in each sensor's messages."""
    return messages.find_sensor_gaps(_read_subscribed_messages(spark, data_dir))


def topic_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the traffic each configured subscription would receive."""
    filters_df = read_table(spark, data_dir, "topic_filters")
    return routing.build_routing_report(
        read_table(spark, data_dir, "sensor_messages"), filters_df
    )


def topic_tree_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by topic prefix to show the cost of subscribing to each branch of the topic tree."""
    return routing.rollup_topic_traffic(read_table(spark, data_dir, "sensor_messages"))


def message_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each message in a JSON envelope and export the result as JSON Lines."""
    return jobs.export_envelopes(
        _read_subscribed_messages(spark, data_dir), scratch_path(spark, "envelopes")
    )


def reading_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or quarantine each message, and return its typed fields and validation status."""
    return jobs.load_readings(
        _read_subscribed_messages(spark, data_dir), scratch_path(spark, "readings")
    )


def sensor_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's message count and latest message, merged from three loads of whole days, one of them twice."""
    output_dir = scratch_path(spark, "state")
    batches = split_into_loads(
        read_table(spark, data_dir, "sensor_messages"),
        "received_at",
        3,
        grain=SECONDS_PER_DAY,
    )
    for batch_df in [*batches, batches[0]]:
        jobs.merge_sensor_state(messages.filter_by_topic(batch_df), output_dir)
    return jobs.read_sensor_state(spark, output_dir)


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a late reading overwrites a newer one, per sensor."""
    return delivery.count_stale_overwrites(
        extract_readings(_read_subscribed_messages(spark, data_dir))
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delivered, lost, duplicate and unlogged readings per publisher."""
    return delivery.reconcile_readings(
        _read_sensor_readings(spark, data_dir),
        extract_readings(_read_subscribed_messages(spark, data_dir)),
    )


def delivery_delay_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery latency statistics per edge node."""
    return delivery.compute_delay_by_node(
        extract_readings(_read_subscribed_messages(spark, data_dir))
    )


def publisher_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each publisher's runs between restarts."""
    return series.find_publisher_runs(_read_sensor_readings(spark, data_dir))


def sensor_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly summary per sensor in two incremental loads and return the stored table."""
    output_dir = scratch_path(spark, "hourly")
    for batch_df in split_into_loads(
        _read_sensor_readings(spark, data_dir), "sent_at", 2
    ):
        summary_df = jobs.update_hourly_stats(batch_df, output_dir)
    return summary_df


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's temperature statistics over a trailing ten-minute window at every reading."""
    return series.compute_rolling_temperature(_read_sensor_readings(spark, data_dir))


def out_of_range_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a measurement stayed below or above its normal range."""
    return series.find_out_of_range_episodes(_read_sensor_readings(spark, data_dir))


def reading_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing measurements with the publisher's last known values."""
    return series.forward_fill(_read_sensor_readings(spark, data_dir))


def reading_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all publishers' readings to a common five-minute grid, interpolating only gaps of up to an hour."""
    return series.resample_readings(_read_sensor_readings(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily fleet-wide percentiles of the three measurements."""
    return series.estimate_daily_quantiles(_read_sensor_readings(spark, data_dir))


def battery_drain_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's battery drain rate and forecast its level one week ahead."""
    return series.fit_battery_drain(_read_sensor_readings(spark, data_dir))


def _read_subscribed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.filter_by_topic(
        ensure_parallelism(read_table(spark, data_dir, "sensor_messages"))
    )


def _read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")
