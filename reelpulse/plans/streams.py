"""Queries that replay a table through a streaming job in several micro-batches and return the job's output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelpulse.sources.csv_files import land_files
from reelpulse.sources.scratch import scratch_path
from reelpulse.sources.tables import read_table
from reelpulse.streaming import catalog, messages, readings, visits
from reelpulse.streaming.backfill import Archive, Job, backfill, backfill_in_any_order
from reelpulse.telemetry.readings import MEASURES


def sensor_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's latest message."""
    return messages.read_state(
        spark,
        _run_streaming_job(messages.ingest, _read_message_archive(spark, data_dir)),
    )


def subscriber_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages without ``received_at``, so the job assigns it, and return the key-value store entries."""
    archive = Archive(
        read_table(spark, data_dir, "sensor_messages").drop("received_at"),
        "arrival_seq",
    )
    return messages.read_store(spark, _run_in_order(messages.ingest, archive))


def recent_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent messages across all sensors."""
    return messages.read_recent(
        spark,
        _run_streaming_job(
            messages.keep_recent, _read_message_archive(spark, data_dir)
        ),
    )


def message_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of all subscribed messages, decoded and keyed."""
    return messages.read_log(
        spark,
        _run_streaming_job(messages.keep_log, _read_message_archive(spark, data_dir)),
    )


def stream_sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's readings in ten-minute event-time windows, excluding late data."""
    return readings.read_windows(
        spark,
        _run_streaming_job(
            readings.keep_windows, _read_message_archive(spark, data_dir)
        ),
    )


def stream_unique_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the first occurrence of each."""
    return readings.read_unique(
        spark,
        _run_in_order(readings.keep_unique, _read_message_archive(spark, data_dir)),
    ).drop(*MEASURES)


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged reading arrived within ten minutes."""
    readings_archive = Archive(
        read_table(spark, data_dir, "sensor_readings"), "sent_at"
    )
    return readings.read_verdicts(
        spark,
        _run_streaming_job(
            readings.match_deliveries,
            readings_archive,
            _read_message_archive(spark, data_dir),
        ),
    )


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings at which a publisher's temperature left or re-entered its normal range."""
    return readings.read_alerts(
        spark,
        _run_in_order(readings.raise_alerts, _read_message_archive(spark, data_dir)),
    )


def visit_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count and the most recent client."""
    return visits.read_counter(
        spark,
        _run_streaming_job(visits.keep_counter, _read_visit_archive(spark, data_dir)),
    )


def visit_replies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each visit."""
    return visits.read_replies(
        spark, _run_in_order(visits.keep_replies, _read_visit_archive(spark, data_dir))
    )


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize visits by client."""
    return visits.read_sessions(
        spark,
        _run_streaming_job(visits.keep_sessions, _read_visit_archive(spark, data_dir)),
    )


def stream_visit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits in five-minute sliding windows with a one-minute slide."""
    return visits.read_rate(
        spark,
        _run_streaming_job(visits.keep_rate, _read_visit_archive(spark, data_dir)),
    )


def stream_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre statistics across all delivered CSV files."""
    files_archive = Archive(
        read_table(spark, data_dir, "film_files"), "file_id", land_files
    )
    return catalog.read_genre_stats(
        spark, _run_in_order(catalog.keep_genre_stats, files_archive)
    )


def _run_streaming_job(
    job: Job, *archives: Archive, feed: Callable = backfill_in_any_order
) -> str:
    output_dir = scratch_path(archives[0].rows.sparkSession, job.__name__)
    feed(job, list(archives), output_dir)
    return output_dir


def _run_in_order(job: Job, archive: Archive) -> str:
    return _run_streaming_job(job, archive, feed=backfill)


def _read_message_archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive(read_table(spark, data_dir, "sensor_messages"), "arrival_seq")


def _read_visit_archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive(read_table(spark, data_dir, "site_visits"), "arrival_seq")
