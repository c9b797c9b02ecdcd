"""Delivery metrics from publisher to store: data loss, duplicates, latency and out-of-order arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.instants import micros_between
from reelpulse.operators.ordered import with_window_columns, previous
from reelpulse.operators.quantiles import cumulative_histogram, nearest_rank_percentile
from reelpulse.sources.scratch import stage
from reelpulse.telemetry.readings import READING_KEYS, PUBLISHER_KEYS


def reconcile_readings(logged_df: DataFrame, received_df: DataFrame) -> DataFrame:
    """Count the logged, delivered, lost, unlogged and duplicate readings per publisher.

    The inputs are unioned and aggregated rather than joined, so duplicates are combined before the shuffle.
    """
    combined_df = logged_df.select(
        *READING_KEYS, F.lit(True).alias("in_log")
    ).unionByName(received_df.select(*READING_KEYS, F.lit(False).alias("in_log")))
    in_log = F.col("in_log")
    received_count = F.col("copies")
    key_counts_df = combined_df.groupBy(*READING_KEYS).agg(
        F.max(in_log).alias("in_log"), F.count_if(~in_log).alias("copies")
    )
    return key_counts_df.groupBy(*PUBLISHER_KEYS).agg(
        F.count_if(in_log).alias("logged"),
        F.count_if(in_log & (received_count > 0)).alias("delivered"),
        F.count_if(received_count == 0).alias("lost"),
        F.count_if(~in_log).alias("unlogged"),
        (F.sum(received_count) - F.count_if(received_count > 0)).alias("extra_copies"),
    )


def compute_delay_by_node(received_df: DataFrame) -> DataFrame:
    """Compute exact delivery latency statistics per node, in microseconds. Negative values mean its clock is ahead."""
    delays_df = received_df.withColumn(
        "delay", micros_between("sent_at", "received_at")
    )
    return (
        cumulative_histogram(delays_df, ["edge_node"], "delay")
        .groupBy("edge_node")
        .agg(
            F.sum("copies").alias("readings"),
            F.min("value").alias("min_delay_us"),
            nearest_rank_percentile(50).alias("median_delay_us"),
            nearest_rank_percentile(95).alias("p95_delay_us"),
            F.max("value").alias("max_delay_us"),
            F.sum(F.when(F.col("value") < 0, F.col("copies")).otherwise(0)).alias(
                "early_readings"
            ),
        )
    )


def count_stale_overwrites(received_df: DataFrame) -> DataFrame:
    """Count the readings per sensor that overwrote one with a later ``sent_at``, and flag whether the current one is stale."""
    arrivals_df = stage(received_df.select("sensor_id", "arrival_seq", "sent_at"))
    lagged_df = with_window_columns(
        arrivals_df,
        ["sensor_id"],
        ["arrival_seq"],
        {"replaced": previous(F.col("sent_at"))},
    )
    return (
        lagged_df.groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("sent_at") < F.col("replaced")).alias("stale_overwrites"),
            F.max("sent_at").alias("newest_sent_at"),
            F.max_by("sent_at", "arrival_seq").alias("shown_sent_at"),
        )
        .withColumn("ends_stale", F.col("shown_sent_at") != F.col("newest_sent_at"))
    )
