"""Visit and client traffic metrics. Requests are not deduplicated, so a request sent twice counts twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.instants import SECONDS_PER_MINUTE, period_number, utc_date
from reelpulse.operators.ordered import with_window_columns, row_number
from reelpulse.operators.ranking import top_n_per_group
from reelpulse.operators.sketches import distinct_sketch, group_for_partial_sketches
from reelpulse.operators.sorting import Descending
from reelpulse.sources.scratch import stage


def client_address() -> Column:
    """Return ``forwarded_for`` as is, even if empty or a proxy chain, falling back to ``remote_addr`` only when null."""
    return F.coalesce("forwarded_for", "remote_addr")


def count_visits(visits: DataFrame) -> DataFrame:
    """Return one row with the total visit count and the latest client's address. Supports streaming input."""
    return visits.groupBy().agg(
        F.count("*").alias("visit_count"),
        F.max_by(client_address(), "arrival_seq").alias("last_client_ip"),
    )


def build_replies(visits: DataFrame, initial_count: int = 0) -> DataFrame:
    """Build the response to each visit: the counter value including that visit, and the client's address."""
    arrivals = visits.select("arrival_seq", client_address().alias("last_client_ip"))
    numbered = with_window_columns(
        arrivals, [], ["arrival_seq"], {"place": row_number()}
    )
    return numbered.select(
        "arrival_seq",
        (F.col("place") + initial_count).alias("visit_count"),
        "last_client_ip",
    )


def compute_running_counts(visits: DataFrame) -> DataFrame:
    """Compute the overall and per-client running visit counts in arrival order."""
    overall_counts = build_replies(visits).select(
        "arrival_seq", F.col("last_client_ip").alias("client"), "visit_count"
    )
    return with_window_columns(
        stage(overall_counts),
        ["client"],
        ["arrival_seq"],
        {"client_visit_count": row_number()},
    )


def daily_top_clients(visits: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` clients by visit count, with their percentage of that day's visits."""
    per_client = (
        _select_client_dates(visits)
        .groupBy("visit_date", "client")
        .agg(F.count("*").alias("visits"))
    )
    per_day = (
        _select_client_dates(visits)
        .groupBy("visit_date")
        .agg(F.count("*").alias("all_visits"))
    )
    top_clients = top_n_per_group(
        per_client, ["visit_date"], [Descending("visits"), "client"], n, "position"
    )
    share = (100 * F.col("visits") / F.col("all_visits")).alias("share_percent")
    return top_clients.join(per_day, "visit_date").select(
        "visit_date", "position", "client", "visits", share
    )


def compute_cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute daily retention for client cohorts defined by first visit date.

    Both windows run over aggregated rows, so each window partition has at most one row per calendar day.
    """
    first_visit_date = F.min("visit_date").over(Window.partitionBy("client"))
    cohort_activity = (
        _select_client_dates(visits)
        .distinct()
        .withColumn("cohort_date", first_visit_date)
        .groupBy(
            "cohort_date", F.datediff("visit_date", "cohort_date").alias("days_later")
        )
        .agg(F.count("*").alias("active_clients"))
    )
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("active_clients").over(Window.partitionBy("cohort_date"))
    )
    return with_cohort_size.withColumn(
        "retained_share", F.col("active_clients") / F.col("cohort_size")
    )


def estimate_daily_visitors(visits: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct client counts from one HyperLogLog sketch per day."""
    daily_sketches = (
        group_for_partial_sketches(_select_client_dates(visits), "visit_date")
        .agg(
            F.count("*").alias("visits"),
            distinct_sketch(F.col("client")).alias("sketch"),
        )
        .groupBy("visit_date")
        .agg(F.sum("visits").alias("visits"), F.hll_union_agg("sketch").alias("sketch"))
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("visit_date", "days_later").alias("visit_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("visits"))).alias("visits"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "clients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("clients_7d"),
        )
        .filter(F.isnotnull("visits"))
    )


def compute_visit_rate(
    visits: DataFrame, length: str = "5 minutes", step: str = "1 minute"
) -> DataFrame:
    """Count total and proxied visits per sliding window. Supports streaming input."""
    window_counts = visits.groupBy(F.window("received_at", length, step)).agg(
        F.count("*").alias("visits"), F.count("forwarded_for").alias("forwarded_visits")
    )
    return window_counts.select(
        F.col("window.start").alias("window_start"), "visits", "forwarded_visits"
    )


def detect_bursts(visits: DataFrame, min_visits_per_minute: int = 20) -> DataFrame:
    """Find runs of consecutive UTC minutes in which a client made at least ``min_visits_per_minute`` visits each minute.

    Each window partition has at most one row per calendar minute.
    """
    minute = period_number("received_at", SECONDS_PER_MINUTE).alias("minute")
    minute_counts = visits.groupBy(client_address().alias("client"), minute).agg(
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
        F.count("*").alias("visits"),
    )
    burst_id = F.col("minute") - F.row_number().over(
        Window.partitionBy("client").orderBy("minute")
    )
    return (
        minute_counts.filter(F.col("visits") >= min_visits_per_minute)
        .withColumn("burst", burst_id)
        .groupBy("client", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("visits").alias("visits"),
            F.max("visits").alias("peak_per_minute"),
        )
        .drop("burst")
    )


def _select_client_dates(visits: DataFrame) -> DataFrame:
    return visits.select(
        utc_date("received_at").alias("visit_date"), client_address().alias("client")
    )
