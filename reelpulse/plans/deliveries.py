"""Queries that write the CSV files in the ``film_files`` table to an inbox and run a catalog job on them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelpulse.catalog import deliveries, jobs, records, refresh, versions
from reelpulse.sources.csv_files import land_files
from reelpulse.sources.inbox import Deliveries, land_deliveries
from reelpulse.sources.loads import split_into_loads
from reelpulse.sources.scratch import scratch_path
from reelpulse.sources.tables import FILMS_SCHEMA, read_table

NUM_LOADS = 2


def delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the CSV files as raw strings."""
    return records.read_catalog(spark, _prepare_inbox(spark, data_dir))


def catalog_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, print its report, and return the cleaned table it wrote."""
    result = jobs.clean(
        spark, _prepare_inbox(spark, data_dir), scratch_path(spark, "cleaning")
    )
    result.show()
    return result.cleaned


def catalog_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the reports on genres, most-rated films, years and countries."""
    return jobs.analyse(spark, _prepare_inbox(spark, data_dir)).stacked()


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent words in the delivered titles and summaries."""
    return jobs.count_words(spark, _prepare_inbox(spark, data_dir))


def genre_top_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest genres among the delivered records."""
    return jobs.top_genres(spark, _prepare_inbox(spark, data_dir))


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each CSV column and return it with supporting statistics."""
    return jobs.infer_types(
        spark, _prepare_inbox(spark, data_dir), scratch_path(spark, "inferred")
    )


def catalog_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries incrementally and report the accepted and quarantined records per file."""
    inbox_dir = scratch_path(spark, "inbox")
    output_dir = scratch_path(spark, "validated")
    for files_df in split_into_loads(_files(spark, data_dir), "file_id", NUM_LOADS):
        land_deliveries(files_df, inbox_dir)
        audit_df = deliveries.load_validated(spark, inbox_dir, output_dir)
    return audit_df


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into the stored catalog and return the latest record for each film."""
    return deliveries.read_latest(
        spark, _run_incremental_loads(spark, data_dir, deliveries.merge_deliveries)
    )


def catalog_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports on each film's latest record, refreshed after every incremental load."""
    return refresh.read_reports(
        spark, _run_incremental_loads(spark, data_dir, refresh.refresh)
    )


def catalog_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the new, updated and unchanged films in each delivery."""
    inbox_dir = scratch_path(spark, "inbox")
    land_deliveries(_files(spark, data_dir), inbox_dir)
    return versions.build_change_report(
        read_table(spark, data_dir, "films"),
        Deliveries(spark, inbox_dir).records(FILMS_SCHEMA),
    )


def _run_incremental_loads(
    spark: SparkSession, data_dir: str, job: Callable[[SparkSession, str, str], None]
) -> str:
    inbox_dir = scratch_path(spark, "inbox")
    output_dir = scratch_path(spark, job.__name__)
    deliveries.start_catalog(read_table(spark, data_dir, "films"), output_dir)
    for files_df in split_into_loads(_files(spark, data_dir), "file_id", NUM_LOADS):
        land_deliveries(files_df, inbox_dir)
        job(spark, inbox_dir, output_dir)
    return output_dir


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_files")


def _prepare_inbox(spark: SparkSession, data_dir: str) -> str:
    inbox_dir = scratch_path(spark, "inbox")
    land_files(_files(spark, data_dir), inbox_dir)
    return inbox_dir
