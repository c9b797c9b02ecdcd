"""Streaming jobs on parsed sensor readings: windowed aggregation, deduplication, delivery checks and alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelpulse.functions.instants import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    period_number,
    period_start,
    utc_date,
    within_seconds,
)
from reelpulse.operators.ordered import with_window_columns, previous
from reelpulse.operators.ranking import latest_per_key
from reelpulse.sources.parted import PartitionedTable
from reelpulse.sources.scratch import cached
from reelpulse.sources.snapshots import SnapshotTable
from reelpulse.sources.tables import READINGS_SCHEMA
from reelpulse.streaming.messages import subscribe
from reelpulse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_batch,
    is_batch_committed,
    merge_batch,
    validate_batch_order,
    read_appended,
    start_foreach_batch,
    build_stream_reader,
)
from reelpulse.telemetry.messages import SENSOR_TOPICS
from reelpulse.telemetry.readings import (
    READING_KEYS,
    MEASURES,
    PUBLISHER_KEYS,
    extract_readings,
    classify_range,
)

# Deduplicated readings are partitioned by event hour modulo this count, since payload timestamps are unbounded.
HOUR_BUCKETS = 1024
PUBLISHER_BUCKETS = 32


def keep_windows(
    spark: SparkSession,
    source: str,
    output: str,
    topic_filter: str = SENSOR_TOPICS,
    pace: TriggerConfig = AVAILABLE_NOW,
    window_seconds: int = 10 * SECONDS_PER_MINUTE,
    tolerance_seconds: int = SECONDS_PER_HOUR,
) -> StreamingQuery:
    """Maintain temperature aggregates per sensor and event-time window in the ``windows`` table.

    Readings whose ``sent_at`` and ``received_at`` differ by more than the tolerance go to the ``untimely`` table instead.
    Unlike a watermark, this check is independent of earlier readings, so one skewed clock cannot affect other sensors.
    """
    windows_table = _open_windows_table(spark, output)
    within_tolerance = within_seconds("sent_at", "received_at", tolerance_seconds)
    window_columns = {
        "window_start": period_start("sent_at", window_seconds),
        "readings": F.lit(1),
        "temperatures": F.isnotnull("temperature").cast("int"),
        "temperature_sum": F.col("temperature"),
        "max_temperature": F.col("temperature"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_batch(
                batch_df.filter(~within_tolerance), output, "untimely", batch_id
            )
            merge_batch(
                windows_table,
                batch_df.filter(within_tolerance).withColumns(window_columns),
                batch_id,
            )

    return start_foreach_batch(
        extract_readings(subscribe(spark, source, topic_filter, pace)),
        process_batch,
        output,
        pace,
    )


def read_windows(spark: SparkSession, output: str) -> DataFrame:
    """Read the window aggregates written by ``keep_windows``."""
    return (
        _open_windows_table(spark, output)
        .read()
        .drop("temperatures", "temperature_sum")
    )


def keep_unique(
    spark: SparkSession,
    source: str,
    output: str,
    topic_filter: str = SENSOR_TOPICS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate readings into the ``readings`` table, keeping the first occurrence however late duplicates arrive.

    An out-of-order batch fails the query. The target table serves as the deduplication state, and each batch reads
    only the keys in the hour partitions it touches. Small files are compacted as they accumulate.
    """
    readings_table = _open_unique_readings_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(readings_table, batch_id):
            return
        with cached(batch_df):
            progress = validate_batch_order(readings_table, batch_df, batch_id)
            value_columns = [
                name for name in batch_df.columns if name not in READING_KEYS
            ]
            deduped_df = batch_df.groupBy(*READING_KEYS).agg(
                *[F.min_by(name, "arrival_seq").alias(name) for name in value_columns]
            )
            if readings_table.exists:
                # Semi-join the stored rows first so Spark can broadcast a small batch instead of shuffling whole partitions.
                existing_df = readings_table.parts_of(batch_df).join(
                    deduped_df, READING_KEYS, "left_semi"
                )
                deduped_df = deduped_df.join(existing_df, READING_KEYS, "left_anti")
            readings_table.append(deduped_df, **progress)

    return start_foreach_batch(
        extract_readings(subscribe(spark, source, topic_filter, pace)),
        process_batch,
        output,
        pace,
    )


def read_unique(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated readings written by ``keep_unique``."""
    return (
        _open_unique_readings_table(spark, output)
        .read()
        .select(*READING_KEYS, "arrival_seq", "received_at", *MEASURES)
    )


def match_deliveries(
    spark: SparkSession,
    log_source: str,
    source: str,
    output: str,
    topic_filter: str = SENSOR_TOPICS,
    pace: TriggerConfig = AVAILABLE_NOW,
    deadline_seconds: int = 10 * SECONDS_PER_MINUTE,
) -> StreamingQuery:
    """Track in the ``verdicts`` table whether each reading in the publisher logs arrived within the deadline.

    Confirmations that arrive before their log row are buffered in the same table, so either stream may lag.
    """
    logged_df = (
        build_stream_reader(spark, READINGS_SCHEMA, pace)
        .parquet(log_source)
        .select(*READING_KEYS, F.lit(True).alias("logged"))
    )
    confirmations_df = (
        extract_readings(subscribe(spark, source, topic_filter, pace))
        .filter(within_seconds("sent_at", "received_at", deadline_seconds))
        .select(*READING_KEYS, F.lit(False).alias("logged"), "arrival_seq")
    )
    events_df = logged_df.unionByName(confirmations_df, allowMissingColumns=True)
    return start_foreach_batch(
        events_df,
        partial(merge_batch, _open_verdicts_table(spark, output)),
        output,
        pace,
    )


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per logged reading seen by ``match_deliveries``, with ``on_time`` and the confirming ``arrival_seq``."""
    verdicts_df = _open_verdicts_table(spark, output).read()
    return verdicts_df.filter("logged").select(
        *READING_KEYS, F.isnotnull("arrival_seq").alias("on_time"), "arrival_seq"
    )


def raise_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    topic_filter: str = SENSOR_TOPICS,
    pace: TriggerConfig = AVAILABLE_NOW,
    measure: str = "temperature",
) -> StreamingQuery:
    """Append to the ``alerts`` table each reading that changes its publisher's state between low, normal and high.

    An out-of-order batch fails the query. Each publisher's latest reading is stored in the ``publishers`` table, and a
    batch reads only the buckets it needs. That reading is prepended to the publisher's next batch, so even a hot key
    can be processed across many tasks.
    """
    bucket = F.pmod(F.xxhash64(*PUBLISHER_KEYS), F.lit(PUBLISHER_BUCKETS))
    publishers_table = PartitionedTable(
        spark, f"{output}/publishers", _get_latest_readings, bucket
    )
    readings_df = extract_readings(subscribe(spark, source, topic_filter, pace)).filter(
        F.isnotnull(measure)
    )
    state_columns = [
        classify_range(F.col("value_before"), measure).alias("previous_state"),
        classify_range(F.col(measure), measure).alias("new_state"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(publishers_table, batch_id):
            return
        with cached(batch_df), cached(
            _union_with_previous_readings(batch_df, publishers_table)
        ) as history_df:
            progress = validate_batch_order(publishers_table, batch_df, batch_id)
            lag_columns = {"value_before": previous(F.col(measure))}
            lagged_df = with_window_columns(
                history_df, PUBLISHER_KEYS, ["is_new", "arrival_seq"], lag_columns
            ).filter("is_new")
            alerts_df = lagged_df.select(
                "arrival_seq", *PUBLISHER_KEYS, *state_columns, measure
            ).filter("previous_state != new_state")
            append_batch(alerts_df, output, "alerts", batch_id)
            publishers_table.append(batch_df, **progress)

    return start_foreach_batch(
        readings_df.select(*PUBLISHER_KEYS, "arrival_seq", measure),
        process_batch,
        output,
        pace,
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written by ``raise_alerts``."""
    return read_appended(spark, output, "alerts")


def _open_windows_table(spark: SparkSession, output: str) -> SnapshotTable:
    def merge_aggregates(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("sensor_id", "window_start").agg(
            F.sum("readings").alias("readings"),
            F.try_divide(F.sum("temperature_sum"), F.sum("temperatures")).alias(
                "avg_temperature"
            ),
            F.max("max_temperature").alias("max_temperature"),
            F.sum("temperatures").alias("temperatures"),
            F.sum("temperature_sum").alias("temperature_sum"),
        )

    return SnapshotTable(
        spark, f"{output}/windows", merge_aggregates, utc_date("window_start")
    )


def _open_unique_readings_table(spark: SparkSession, output: str) -> PartitionedTable:
    bucket = F.pmod(period_number("sent_at", SECONDS_PER_HOUR), F.lit(HOUR_BUCKETS))
    return PartitionedTable(
        spark,
        f"{output}/readings",
        lambda df: df.dropDuplicates(list(READING_KEYS)),
        bucket,
    )


def _open_verdicts_table(spark: SparkSession, output: str) -> SnapshotTable:
    def merge_delivery_events(events_df: DataFrame) -> DataFrame:
        first_confirmation = F.min("arrival_seq").alias("arrival_seq")
        return events_df.groupBy(*READING_KEYS).agg(
            F.max("logged").alias("logged"), first_confirmation
        )

    return SnapshotTable(
        spark, f"{output}/verdicts", merge_delivery_events, utc_date("sent_at")
    )


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return latest_per_key(readings, PUBLISHER_KEYS, "arrival_seq")


def _union_with_previous_readings(
    batch_df: DataFrame, publishers_table: PartitionedTable
) -> DataFrame:
    """Union the batch, flagged ``is_new``, with the latest stored reading for each of its publishers."""
    new_df = batch_df.withColumn("is_new", F.lit(True))
    if not publishers_table.exists:
        return new_df
    existing_df = publishers_table.parts_of(batch_df).join(
        batch_df.select(*PUBLISHER_KEYS).distinct(), PUBLISHER_KEYS, "left_semi"
    )
    return new_df.unionByName(
        _get_latest_readings(existing_df).withColumn("is_new", F.lit(False))
    )
