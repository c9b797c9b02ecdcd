"""Refresh the cleaned catalogue and its reports as deliveries insert and update film records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.catalog import deliveries, records, reports
from reelpulse.catalog.records import DEFAULT_CLEANING_RULES, CleaningRules
from reelpulse.catalog.reports import DEFAULT_REPORT_SETTINGS, ReportSettings
from reelpulse.sources.scratch import Workspace
from reelpulse.sources.snapshots import SnapshotTable


def refresh(
    spark: SparkSession,
    source: str,
    output: str,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> None:
    """Merge new deliveries into the stored catalogue, and rebuild the ``cleaned`` and ``reports`` tables.

    Both are fully recomputed from each film's latest record, so superseded records are excluded and changed settings
    take effect immediately. Each table is replaced atomically, and an interrupted run is safe to retry.
    """
    deliveries.merge_deliveries(spark, source, output)
    latest_df = deliveries.read_latest(spark, output).drop("file_id")
    SnapshotTable(spark, f"{output}/cleaned").replace(records.cleaned(latest_df, rules))
    with Workspace() as workspace:
        rated_df = records.get_rated_records(latest_df).select(
            "movie_id", "title", "genres", "countries", *records.NUMERIC_COLUMNS
        )
        SnapshotTable(spark, f"{output}/reports").replace(
            build_combined_report(workspace.stage(rated_df), settings)
        )


def read_cleaned(spark: SparkSession, output: str) -> DataFrame:
    """Read the current cleaned records written by ``refresh``."""
    return SnapshotTable(spark, f"{output}/cleaned").read()


def read_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``build_combined_report`` output written by ``refresh``."""
    return SnapshotTable(spark, f"{output}/reports").read()


def build_combined_report(
    rated_df: DataFrame, settings: ReportSettings = DEFAULT_REPORT_SETTINGS
) -> DataFrame:
    """Union the genre stats, yearly trend, top films per country and most-rated films into one table.

    For genre and year rows, ``n`` is the film count, and ``rating`` and ``collects`` are means. For film rows, they
    hold the rating count, rating and collect count, and ``position`` is the film's rank within its ``label``.
    """
    group_columns = [
        F.lit(1),
        F.lit(None).cast("string"),
        "movie_count",
        "avg_rating",
        "avg_collect_count",
    ]
    film_columns = [
        "movie_id",
        "rating_count_num",
        "rating_score_num",
        "collect_count_num",
    ]
    by_year_df = reports.compute_yearly_trend(
        rated_df, settings.first_year, settings.last_year
    )
    detail_columns = ("movie_id", "collect_count_num")
    by_country_df = reports.get_top_films_by_country(
        rated_df, settings.films_per_country, settings.min_raters, detail_columns
    )
    report_dfs = [
        reports.genre_stats(rated_df).select(F.lit("genre"), "genre", *group_columns),
        by_year_df.select(
            F.lit("year"), F.col("year_num").cast("string"), *group_columns
        ),
        by_country_df.select(
            F.lit("country"), "country", "rank_in_country", *film_columns
        ),
        reports.most_rated(rated_df).select(
            F.lit("most_rated"), F.lit(""), "position", *film_columns
        ),
    ]
    return reduce(DataFrame.union, report_dfs).toDF(
        "report", "label", "position", "movie_id", "n", "rating", "collects"
    )
