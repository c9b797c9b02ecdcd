"""Duplicate detection, deduplication and change tracking across deliveries, keyed by film id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.catalog.records import get_records_with_id
from reelpulse.functions.cells import concat_flag_names
from reelpulse.operators.joins import join_lookup
from reelpulse.operators.ordered import with_window_columns, previous
from reelpulse.operators.ranking import first_per_group
from reelpulse.operators.sorting import Descending
from reelpulse.sources.scratch import stage
from reelpulse.sources.tables import FILM_COLUMNS

ATTRIBUTE_COLUMNS = [name for name in FILM_COLUMNS if name != "movie_id"]


def to_baseline_delivery(raw_df: DataFrame) -> DataFrame:
    """Convert the catalogue to the delivery schema. A null ``file_id`` marks it as older than every delivery."""
    return raw_df.select(*FILM_COLUMNS, F.lit(None).cast("bigint").alias("file_id"))


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return duplicate ids with their row count, distinct version count and the fields that differ."""
    records = get_records_with_id(raw_df)
    # Count ids first to avoid comparing the long text columns of records with unique ids.
    duplicate_ids_df = stage(
        records.groupBy("movie_id")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
    versions_df = join_lookup(
        records.select(*FILM_COLUMNS), duplicate_ids_df, ["movie_id"], "row_count"
    ).distinct()
    attributes = {name: F.coalesce(name, F.lit("")) for name in ATTRIBUTE_COLUMNS}
    differing_fields = concat_flag_names(
        {name: F.min(column) != F.max(column) for name, column in attributes.items()}
    )
    return versions_df.groupBy("movie_id", "row_count").agg(
        F.count("*").alias("versions"), differing_fields.alias("differing_fields")
    )


def latest(records: DataFrame) -> DataFrame:
    """Return the latest record for each film by ``file_id``, breaking ties by ascending attribute values.

    The result depends only on the records, so loads are idempotent and can be applied in any order.
    """
    return first_per_group(
        records, ["movie_id"], [Descending("file_id"), *ATTRIBUTE_COLUMNS]
    )


def build_change_report(raw_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Label each film in each delivery as new, same or changed from its previous version, and list changed fields."""
    records = get_records_with_id(
        to_baseline_delivery(raw_df).unionByName(
            delivered_df.select(*FILM_COLUMNS, "file_id")
        )
    )
    versions_df = first_per_group(
        records, ["movie_id", "file_id"], ATTRIBUTE_COLUMNS
    ).select(
        "movie_id",
        F.isnotnull("file_id").alias("delivered"),
        "file_id",
        F.struct(*ATTRIBUTE_COLUMNS).alias("now"),
    )
    current, prior = F.col("now"), F.col("before")
    lagged_df = with_window_columns(
        stage(versions_df),
        ["movie_id"],
        ["delivered", "file_id"],
        {"before": previous(current)},
    )
    change_flags = {
        name: prior.isNotNull() & ~current[name].eqNullSafe(prior[name])
        for name in ATTRIBUTE_COLUMNS
    }
    return lagged_df.filter("delivered").select(
        "file_id",
        "movie_id",
        F.when(prior.isNull(), "new")
        .when(current == prior, "same")
        .otherwise("changed")
        .alias("change_type"),
        concat_flag_names(change_flags).alias("changed_fields"),
    )
