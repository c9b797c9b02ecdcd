"""Streaming jobs on site visits: the visit counter, replies, sessionization and visit rate."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelpulse.functions.instants import SECONDS_PER_MINUTE, utc_date
from reelpulse.operators.ranking import latest_per_key
from reelpulse.operators.spans import events_to_spans, merge_spans
from reelpulse.sources.snapshots import SnapshotTable
from reelpulse.sources.tables import VISITS_SCHEMA, empty_table
from reelpulse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_batch,
    is_batch_committed,
    merge_batch,
    validate_batch_order,
    read_appended,
    build_small_state_session,
    start_foreach_batch,
    build_stream_reader,
)
from reelpulse.visits import traffic

SESSION_GAP_SECONDS = 30 * SECONDS_PER_MINUTE


def keep_counter(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the visit count and the latest client in the single-row ``counter`` table."""
    counter_table = SnapshotTable(spark, f"{output}/counter")
    totals_df = traffic.count_visits(_read_visit_stream(spark, source, pace))
    return start_foreach_batch(
        totals_df,
        lambda batch_df, _: counter_table.replace(batch_df),
        output,
        pace,
        mode="complete",
    )


def read_counter(spark: SparkSession, output: str) -> DataFrame:
    """Read the row written by ``keep_counter``, or return zero visits and no client before its first batch."""
    counter_table = SnapshotTable(spark, f"{output}/counter")
    return (
        counter_table.read()
        if counter_table.exists
        else traffic.count_visits(empty_table(spark, VISITS_SCHEMA))
    )


def keep_replies(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each visit's reply to the ``replies`` table, continuing from the running count in the ``total`` table.

    An out-of-order batch fails the query. The total is committed last, so a replayed batch gets the same counts.
    """
    total_table = SnapshotTable(spark, f"{output}/total")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(total_table, batch_id):
            return
        progress = validate_batch_order(total_table, batch_df, batch_id)
        previous_count = (
            total_table.read().first()["visit_count"] if total_table.exists else 0
        )
        append_batch(
            traffic.build_replies(batch_df, previous_count), output, "replies", batch_id
        )
        total_table.replace(
            batch_df.agg((F.count("*") + previous_count).alias("visit_count")),
            **progress,
        )

    return start_foreach_batch(
        _read_visit_stream(spark, source, pace), process_batch, output, pace
    )


def read_replies(spark: SparkSession, output: str) -> DataFrame:
    """Read the replies written by ``keep_replies``."""
    return read_appended(spark, output, "replies")


def keep_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain each client's sessions, including open ones, in the ``sessions`` table. A late visit can merge two sessions."""
    visits_df = _read_visit_stream(spark, source, pace).withColumn(
        "client", traffic.client_address()
    )
    process_batch = partial(
        merge_batch, _open_sessions_table(spark, output, gap_seconds)
    )
    return start_foreach_batch(
        events_to_spans(visits_df, ["client"], "received_at"),
        process_batch,
        output,
        pace,
    )


def read_sessions(
    spark: SparkSession, output: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Read the sessions written by ``keep_sessions``. ``gap_seconds`` must match the value used to write them."""
    return (
        _open_sessions_table(spark, output, gap_seconds)
        .read()
        .withColumnRenamed("events", "visits")
    )


def keep_rate(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain visit counts per five-minute window, sliding every minute, in the ``rate`` table.

    The state store holds one row per minute regardless of traffic, so no watermark is needed.
    """
    rate_table = _open_rate_table(spark, output)
    windows_df = traffic.compute_visit_rate(
        _read_visit_stream(build_small_state_session(spark), source, pace)
    )
    # A replayed batch must be recomputed to restore Spark's state. Merging its windows is idempotent.
    return start_foreach_batch(
        windows_df,
        lambda batch_df, _: rate_table.merge(batch_df),
        output,
        pace,
        mode="update",
    )


def read_rate(spark: SparkSession, output: str) -> DataFrame:
    """Read the windowed visit counts written by ``keep_rate``."""
    return _open_rate_table(spark, output).read()


def _read_visit_stream(
    spark: SparkSession, source: str, pace: TriggerConfig
) -> DataFrame:
    return build_stream_reader(spark, VISITS_SCHEMA, pace).parquet(source)


def _open_sessions_table(
    spark: SparkSession, output: str, gap_seconds: int
) -> SnapshotTable:
    return SnapshotTable(
        spark,
        f"{output}/sessions",
        lambda spans_df: merge_spans(spans_df, ["client"], gap_seconds),
    )


def _open_rate_table(spark: SparkSession, output: str) -> SnapshotTable:
    # A window's count only increases, so the row with the highest count is the latest version.
    get_latest_counts = partial(
        latest_per_key, keys=["window_start"], sequence="visits"
    )
    return SnapshotTable(
        spark, f"{output}/rate", get_latest_counts, utc_date("window_start")
    )
