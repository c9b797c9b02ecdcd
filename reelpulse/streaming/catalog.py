"""Update catalog reports from a stream of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelpulse.catalog import records, reports
from reelpulse.sources.csv_files import CSV_OPTIONS
from reelpulse.sources.snapshots import SnapshotTable
from reelpulse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    build_small_state_session,
    start_foreach_batch,
    build_stream_reader,
)


def keep_genre_stats(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the genre report in the ``genres`` table. The state store holds one row of running totals per genre."""
    genres_table = SnapshotTable(spark, f"{output}/genres")
    reader = build_stream_reader(
        build_small_state_session(spark),
        records.infer_catalog_schema(spark, source),
        pace,
    )
    raw_df = reader.options(**CSV_OPTIONS).csv(source)
    stats_df = reports.genre_stats(records.get_rated_records(raw_df))
    return start_foreach_batch(
        stats_df,
        lambda batch_df, _: genres_table.replace(batch_df),
        output,
        pace,
        mode="complete",
    )


def read_genre_stats(spark: SparkSession, output: str) -> DataFrame:
    """Read the genre report written by ``keep_genre_stats``."""
    return SnapshotTable(spark, f"{output}/genres").read()
