"""Batch queries on the ``site_visits`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.sources.tables import read_table
from reelpulse.visits import traffic


def visit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count and the most recent client, recomputed from the full history in one batch."""
    return traffic.count_visits(_read_visits(spark, data_dir))


def visit_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running visit counts, overall and per client."""
    return traffic.compute_running_counts(_read_visits(spark, data_dir))


def daily_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by visit count for each day."""
    return traffic.daily_top_clients(_read_visits(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention by days since each client's first visit."""
    return traffic.compute_cohort_retention(_read_visits(spark, data_dir))


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients per day and per seven-day window."""
    return traffic.estimate_daily_visitors(_read_visits(spark, data_dir))


def visit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals in which a single client, such as a load test, made at least twenty visits every minute."""
    return traffic.detect_bursts(_read_visits(spark, data_dir))


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_visits")
