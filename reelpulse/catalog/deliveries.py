"""Incremental loads of catalogue deliveries from an inbox. Each load reads only unprocessed file drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.catalog import versions
from reelpulse.catalog.records import (
    NUMERIC_COLUMNS,
    NUMERIC_PARSERS,
    get_records_with_id,
    cast_records,
)
from reelpulse.functions.cells import is_blank
from reelpulse.sources.files import pack_small_files
from reelpulse.sources.inbox import Deliveries
from reelpulse.sources.scratch import stage
from reelpulse.sources.snapshots import SnapshotTable
from reelpulse.sources.tables import (
    FILM_COLUMNS,
    FILMS_SCHEMA,
    empty_table,
    replace_table,
)

VALIDATION_STATUSES = ("accepted", "bad_shape", "no_director", "bad_number")
LOAD_AUDIT_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("file_id", "records", *VALIDATION_STATUSES)
)


def validate_records(delivered_df: DataFrame) -> DataFrame:
    """Cast delivered records and set ``verdict`` to the first failed check, or ``accepted`` if all pass."""
    parse_failures = F.array(
        *[F.isnotnull(name) & F.isnull(f"{name}_num") for name in NUMERIC_PARSERS]
    )
    status = (
        F.when(~F.col("fits"), "bad_shape")
        .when(F.isnull("directors"), "no_director")
        .when(F.array_contains(parse_failures, True), "bad_number")
        .otherwise("accepted")
    )
    return cast_records(delivered_df).withColumn("verdict", status).drop("fits")


def load_validated(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate and load new deliveries, and return the ledger of record counts by file and validation status.

    Each run writes a ``load=<n>`` partition to the ``catalog`` and ``quarantine`` tables, and updates ``ledger`` last.
    Retrying an interrupted run overwrites the same partition, so no records are duplicated.
    """
    ledger = SnapshotTable(spark, f"{output}/ledger", DataFrame.distinct)
    ledger_df = (
        ledger.read() if ledger.exists else empty_table(spark, LOAD_AUDIT_SCHEMA)
    )
    load = ledger.progress.get("loads", 0)
    processed_drops = ledger.progress.get("drops", [])
    deliveries = Deliveries(spark, source, processed_drops)
    pending_files_df = stage(deliveries.files.join(ledger_df, "file_id", "left_anti"))
    if not deliveries.drops and pending_files_df.isEmpty():
        return ledger_df

    with pack_small_files(spark):
        validated_df = stage(
            validate_records(deliveries.records(FILMS_SCHEMA, pending_files_df))
        )
    is_accepted = F.col("verdict") == "accepted"
    counts_df = (
        validated_df.unionByName(pending_files_df, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.count("verdict").alias("records"),
            *[
                F.count_if(F.col("verdict") == status).alias(status)
                for status in VALIDATION_STATUSES
            ],
        )
    )
    replace_table(
        validated_df.filter(is_accepted).drop("verdict"), output, f"catalog/load={load}"
    )
    replace_table(
        validated_df.filter(~is_accepted).drop(*NUMERIC_COLUMNS),
        output,
        f"quarantine/load={load}",
    )
    ledger.merge(counts_df, loads=load + 1, drops=processed_drops + deliveries.drops)
    return ledger.read()


def start_catalog(raw: DataFrame, output: str) -> None:
    """Seed the ``latest`` table with the raw catalogue as a baseline that precedes all deliveries."""
    _upsert_records(versions.to_baseline_delivery(raw), output, "start")


def merge_deliveries(spark: SparkSession, source: str, output: str) -> None:
    """Upsert deliveries into the ``latest`` table. Records without an id are quarantined in ``unidentified``.

    The quarantine has one partition per load, named from its file ids, so a retry overwrites the same partition.
    """
    processed_drops = _get_latest_table(spark, output).progress.get("drops", [])
    deliveries = Deliveries(spark, source, processed_drops)
    min_file_id, checksum = deliveries.files.agg(
        F.min("file_id"), F.hex(F.bit_xor(F.xxhash64("file_id")))
    ).first()
    if min_file_id is not None:
        with pack_small_files(spark):
            records = stage(
                deliveries.records(FILMS_SCHEMA).select(*FILM_COLUMNS, "file_id")
            )
        _upsert_records(
            records,
            output,
            f"{min_file_id}-{checksum}",
            drops=processed_drops + deliveries.drops,
        )


def read_latest(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest stored record for each film, with its source ``file_id``."""
    return _get_latest_table(spark, output).read()


def _get_latest_table(spark: SparkSession, output: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output}/latest", versions.latest)


def _upsert_records(
    records: DataFrame, output: str, load: str, **progress: object
) -> None:
    replace_table(
        records.filter(is_blank(F.col("movie_id"))), output, f"unidentified/load={load}"
    )
    _get_latest_table(records.sparkSession, output).merge(
        get_records_with_id(records), **progress
    )
