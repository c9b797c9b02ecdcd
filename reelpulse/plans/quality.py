"""Data quality queries that profile the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.catalog import records
from reelpulse.operators import profiling
from reelpulse.sources.tables import read_table, table_path

PROFILED_TABLES = ("films", "sensor_readings", "site_visits")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values in each catalog column."""
    return profiling.missing_profile(read_table(spark, data_dir, "films")).drop(
        "row_count"
    )


def incomplete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values in the catalog, sensor readings and site visits."""
    profiles = []
    for table_name in PROFILED_TABLES:
        raw_df = spark.read.parquet(table_path(data_dir, table_name))
        profiles.append(
            profiling.missing_profile(raw_df).select(
                F.lit(table_name).alias("table_name"), "*"
            )
        )
    return profiling.filter_incomplete_columns(reduce(DataFrame.union, profiles))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped and the missing values filled during cleaning."""
    return records.cleaning_audit(read_table(spark, data_dir, "films"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, minimum and maximum of the cleaned catalog's four numeric columns."""
    return profiling.numeric_summary(
        records.cleaned(read_table(spark, data_dir, "films")), records.NUMERIC_COLUMNS
    )


def numeric_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values nulled or truncated by lenient casting in each numeric column."""
    return profiling.audit_casts(
        read_table(spark, data_dir, "films"), records.NUMERIC_PARSERS
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each catalog column."""
    return profiling.profile_cardinality(read_table(spark, data_dir, "films"))
