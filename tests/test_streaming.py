"""Test how streaming jobs handle restarts, replayed batches and late data."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelpulse.sources import snapshots
from reelpulse.sources.parted import PartitionedTable
from reelpulse.sources.snapshots import SnapshotTable
from reelpulse.sources.tables import MESSAGES_SCHEMA, READINGS_SCHEMA, VISITS_SCHEMA
from reelpulse.streaming import catalog, messages, readings, visits
from reelpulse.streaming.backfill import Archive, backfill, land_parquet
from reelpulse.streaming.runner import TriggerConfig, read_appended
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_csv_text,
    make_film_row,
    create_df,
    make_message_row,
    make_payload,
    make_reading_row,
    rows_of,
    stopping_before_publishing,
    make_visit_row,
)

SECONDS_PER_DAY = 86_400


class JobWorkspace:
    """Test harness that manages the source and output directories of one streaming job."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.spark = spark
        self.source = str(base_dir / "in")
        self.output = str(base_dir / "out")
        Path(self.source).mkdir()

    def land(self, rows: list[tuple], schema: str) -> None:
        create_df(self.spark, rows, schema).coalesce(1).write.mode("append").parquet(
            self.source
        )

    def run(self, job, *other_sources: str, **options) -> None:
        job(
            self.spark, *other_sources, self.source, self.output, **options
        ).awaitTermination()

    def run_twice(self, job, *other_sources: str, **options) -> None:
        """Run the job, then force a replay of the last batch, simulating a crash before the checkpoint commit."""
        self.run(job, *other_sources, **options)
        commits_dir = Path(self.output, "_checkpoint", "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        self.run(job, *other_sources, **options)
        assert (commits_dir / f"{last_batch_id}").exists()

    def feed(self, job, schema: str, *batches: list[tuple], **options) -> None:
        for rows in batches:
            self.land(rows, schema)
            self.run_twice(job, **options)

    def read(self, reader, *args):
        return reader(self.spark, self.output, *args)


@pytest.fixture
def site(spark, tmp_path) -> JobWorkspace:
    return JobWorkspace(spark, tmp_path)


# The malformed payloads are synthetic test data.
FIRST_BATCH = [
    make_message_row(1, 9, make_payload("a", 5, 0)),
    make_message_row(2, 8, make_payload("b", 1, 0), "edge/sensor/b"),
    make_message_row(4, 6, b"not json", "edge/sensor"),
]
SECOND_BATCH = [
    make_message_row(3, 7, make_payload("a", 4, 0), "edge/sensor/b"),
    make_message_row(5, 5, make_payload("a", 6, 0), "edge/sensors/a"),
    make_message_row(6, 4, b'{"sensor_id": null}', "edge/sensor/c/aux"),
    make_message_row(7, 3, b"[1,\xff2]", "edge/sensor/d"),
]


def test_ingest_keeps_latest_arrival_with_out_of_order_batches(site):
    site.feed(messages.ingest, MESSAGES_SCHEMA, SECOND_BATCH, FIRST_BATCH, length=3)
    state_df = site.read(messages.read_state).select("state_key", "arrival_seq")
    assert_same_rows(
        state_df,
        [
            ("mqtt:last:a", 3),
            ("mqtt:last:b", 2),
            ("mqtt:last:None", 6),
            ("mqtt:last:unknown", 7),
        ],
    )
    assert_same_rows(
        site.read(messages.read_recent).select("position", "arrival_seq"),
        [(0, 7), (1, 6), (2, 4)],
    )


def test_default_received_at_is_stable_across_batch_replay(site):
    site.land(
        [(1, "edge/sensor/温", make_payload("a", 1, 0))],
        "arrival_seq bigint, topic string, payload binary",
    )
    started_at = time.time()
    with stopping_before_publishing():
        site.run(messages.ingest)
    stopped_at = time.time()
    site.run(messages.ingest)

    state_entry, recent_entry = sorted(rows_of(site.read(messages.read_store)))
    assert (state_entry[:3], recent_entry[:3]) == (
        ("mqtt:last:a", 0, 1),
        ("mqtt:messages", 0, 1),
    ) and state_entry[3:] == recent_entry[3:]
    assert (
        started_at <= datetime.fromisoformat(state_entry[3]).timestamp() <= stopped_at
    )
    assert json.loads(state_entry[6]) == {
        "received_at": state_entry[3],
        "topic": "edge/sensor/温",
        "payload": state_entry[5],
    }


def test_recent_messages_respect_topic_filter(site):
    site.feed(
        messages.keep_recent,
        MESSAGES_SCHEMA,
        FIRST_BATCH,
        SECOND_BATCH,
        topic_filter="edge/+/+",
        length=2,
    )
    recent_df = site.read(messages.read_recent).select("position", "topic")
    assert_same_rows(recent_df, [(0, "edge/sensor/d"), (1, "edge/sensors/a")])


def test_log_contains_each_subscribed_message_exactly_once(site):
    site.feed(messages.keep_log, MESSAGES_SCHEMA, FIRST_BATCH, SECOND_BATCH)
    log_df = site.read(messages.read_log).select("arrival_seq", "payload")
    assert [arrival_seq for arrival_seq, _ in sorted(rows_of(log_df))] == [
        1,
        2,
        3,
        4,
        6,
        7,
    ]
    assert (7, "[1,2]") in rows_of(log_df)


def test_windows_accept_late_batches_and_quarantine_readings_outside_time_bounds(site):
    first_rows = [
        make_message_row(1, 0, make_payload("a", 1, 0, temperature=20)),
        make_message_row(2, 0, make_payload("a", 2, 999 * SECONDS_PER_DAY)),
    ]
    newer_rows = [
        make_message_row(
            3,
            9 * SECONDS_PER_DAY,
            make_payload("a", 3, 9 * SECONDS_PER_DAY, temperature=None),
        )
    ]
    late_rows = [
        make_message_row(4, 4199, make_payload("a", 4, 599, temperature=23)),
        make_message_row(5, 4200, make_payload("a", 5, 599)),
    ]
    site.feed(
        readings.keep_windows, MESSAGES_SCHEMA, first_rows + newer_rows, late_rows
    )
    windows_df = site.read(readings.read_windows)
    assert_same_rows(
        windows_df,
        [
            ("a", timestamp_at(0), 2, 21.5, 23.0),
            ("a", timestamp_at(9 * SECONDS_PER_DAY), 1, None, None),
        ],
    )
    assert_same_rows(
        site.read(read_appended, "untimely").select("arrival_seq"), [(2,), (5,)]
    )


def test_deduplicates_across_restarts_regardless_of_lateness(site):
    first_batch = [
        make_message_row(2, 0, make_payload("a", 1, 0)),
        make_message_row(1, 5, make_payload("a", 1, 0)),
    ]
    same_instant_payload = make_payload(
        "a", 1, 0, timestamp="2025-03-01T01:00:00+01:00"
    )
    second_batch = [
        make_message_row(3, 90 * SECONDS_PER_DAY, same_instant_payload),
        make_message_row(4, 90 * SECONDS_PER_DAY, make_payload("a", 1, 7)),
    ]
    site.feed(readings.keep_unique, MESSAGES_SCHEMA, first_batch, second_batch)
    deduplicated_df = site.read(readings.read_unique).select(
        "sent_at", "arrival_seq", "received_at"
    )
    assert_same_rows(
        deduplicated_df,
        [
            (timestamp_at(0), 1, timestamp_at(5)),
            (timestamp_at(7), 4, timestamp_at(90 * SECONDS_PER_DAY)),
        ],
    )


def test_delivery_match_handles_either_stream_arriving_first(site, tmp_path):
    logs_dir = str(tmp_path / "logs")
    for logged_seqs, deliveries in ([1, 3], [(8, -600, 2), (9, 0, 4)]), (
        [2, 1],
        [(6, 600, 1), (7, 601, 3)],
    ):
        land_parquet(
            create_df(
                site.spark,
                [make_reading_row("a", seq, 0) for seq in logged_seqs],
                READINGS_SCHEMA,
            ),
            logs_dir,
        )
        site.land(
            [
                make_message_row(arrival_seq, delay, make_payload("a", seq, 0))
                for arrival_seq, delay, seq in deliveries
            ],
            MESSAGES_SCHEMA,
        )
        site.run_twice(readings.match_deliveries, logs_dir)
    result_df = site.read(readings.read_verdicts).select(
        "seq", "on_time", "arrival_seq"
    )
    assert_same_rows(result_df, [(1, True, 6), (2, True, 8), (3, False, None)])


def test_alerts_track_state_per_publisher_and_recover_from_mid_batch_failure(site):
    def make_temperature_message(
        arrival_seq: int, temperature: float | None, node: str = "n1"
    ) -> tuple:
        return make_message_row(
            arrival_seq,
            0,
            make_payload("a", arrival_seq, 0, temperature=temperature, edge_node=node),
        )

    site.feed(
        readings.raise_alerts,
        MESSAGES_SCHEMA,
        [
            make_temperature_message(2, 36),
            make_temperature_message(1, 35),
            make_temperature_message(3, None),
        ],
    )
    site.land(
        [
            make_temperature_message(4, 40),
            make_temperature_message(5, 40, "n2"),
            make_temperature_message(6, 19),
            make_temperature_message(7, 20),
        ],
        MESSAGES_SCHEMA,
    )
    with stopping_before_publishing():
        site.run(readings.raise_alerts)
    site.run(readings.raise_alerts)
    alerts_df = site.read(readings.read_alerts).select(
        "arrival_seq", "previous_state", "new_state"
    )
    assert_same_rows(
        alerts_df,
        [
            (2, "normal", "high"),
            (5, "normal", "high"),
            (6, "high", "low"),
            (7, "low", "normal"),
        ],
    )


def test_counter_is_idempotent_on_batch_replay(site):
    site.run(visits.keep_counter)
    assert rows_of(site.read(visits.read_counter)) == [(0, None)]
    forwarded_for = "198.51.100.7, 192.0.2.2"
    site.feed(
        visits.keep_counter,
        VISITS_SCHEMA,
        [make_visit_row(35, 0, forwarded_for)],
        [make_visit_row(10, 5, None), make_visit_row(20, 9, "")],
    )
    assert rows_of(site.read(visits.read_counter)) == [(3, forwarded_for)]


def test_reply_count_resumes_after_mid_batch_failure(site):
    site.feed(
        visits.keep_replies,
        VISITS_SCHEMA,
        [make_visit_row(20, 0, ""), make_visit_row(10, 5, None)],
    )
    site.land([make_visit_row(35, 0, "x")], VISITS_SCHEMA)
    with stopping_before_publishing():
        site.run(visits.keep_replies)
    site.feed(visits.keep_replies, VISITS_SCHEMA, [make_visit_row(99, 0, "x")])
    assert_same_rows(
        site.read(visits.read_replies),
        [(10, 1, "192.0.2.1"), (20, 2, ""), (35, 3, "x"), (99, 4, "x")],
    )


def test_backfilled_job_resumes_from_live_source(site):
    history_df = create_df(
        site.spark,
        [make_visit_row(arrival_seq, 0, "x") for arrival_seq in range(9, 0, -1)],
        VISITS_SCHEMA,
    )
    backfill(
        visits.keep_replies,
        [Archive(history_df, "arrival_seq")],
        site.output,
        batches=2,
    )
    site.land([make_visit_row(10, 0, "x")], VISITS_SCHEMA)
    site.run(visits.keep_replies)
    assert_same_rows(
        site.read(visits.read_replies), [(i, i, "x") for i in range(1, 11)]
    )


def test_late_visit_merges_two_sessions_across_midnight(site):
    first_batch = [
        make_visit_row(1, -1000, "x"),
        make_visit_row(2, 2600, "x"),
        make_visit_row(3, 5 * SECONDS_PER_DAY, "x"),
        make_visit_row(4, -3 * SECONDS_PER_DAY, "y"),
    ]
    site.feed(
        visits.keep_sessions, VISITS_SCHEMA, first_batch, [make_visit_row(5, 800, "x")]
    )
    single_visit_sessions = [
        ("x", timestamp_at(5 * SECONDS_PER_DAY), timestamp_at(5 * SECONDS_PER_DAY), 1),
        (
            "y",
            timestamp_at(-3 * SECONDS_PER_DAY),
            timestamp_at(-3 * SECONDS_PER_DAY),
            1,
        ),
    ]
    assert_same_rows(
        site.read(visits.read_sessions),
        [("x", timestamp_at(-1000), timestamp_at(2600), 3), *single_visit_sessions],
    )


def test_visit_rate_includes_late_visits(site):
    site.feed(
        visits.keep_rate,
        VISITS_SCHEMA,
        [make_visit_row(1, 0, None), make_visit_row(2, 9 * SECONDS_PER_DAY, "")],
        [make_visit_row(3, 60, "")],
    )
    windows = {start: counts for start, *counts in rows_of(site.read(visits.read_rate))}
    assert [windows[timestamp_at(minute * 60)] for minute in range(-4, 2)] == [
        [1, 0],
        *[[2, 1]] * 4,
        [1, 1],
    ]
    assert sum(count for count, _ in windows.values()) == 15


def test_genre_stats_count_each_file_once(site):
    for i, rating in enumerate(["6", "9"]):
        record = make_film_row("1", rating_score=rating, genres="a", summary="\n")
        Path(site.source, f"{i}.csv").write_text(make_csv_text([record]))
        site.run_twice(catalog.keep_genre_stats)
    assert rows_of(site.read(catalog.read_genre_stats)) == [("a", 2, 7.5, None)]


def test_processing_time_trigger_keeps_running_and_limits_files_per_batch(site):
    trigger = TriggerConfig("100 milliseconds", files_per_batch=1)
    site.land([make_visit_row(1, 0, "x")], VISITS_SCHEMA)
    site.land([make_visit_row(2, 0, "y")], VISITS_SCHEMA)
    query = visits.keep_counter(site.spark, site.source, site.output, trigger)
    try:
        query.processAllAvailable()
        site.land([make_visit_row(3, 0, "z")], VISITS_SCHEMA)
        query.processAllAvailable()
        assert [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ] == [1, 1, 1]
    finally:
        query.stop()
    assert rows_of(site.read(visits.read_counter)) == [(3, "z")]


@pytest.mark.parametrize(
    ("job", "reader", "total"),
    [
        (visits.keep_counter, visits.read_counter, "sum(visit_count)"),
        (visits.keep_sessions, visits.read_sessions, "sum(visits)"),
        (messages.keep_log, messages.read_log, "count(*)"),
        (catalog.keep_genre_stats, catalog.read_genre_stats, "sum(movie_count)"),
    ],
)
def test_file_with_month_old_mtime_is_processed_after_restart(site, job, reader, total):
    for i, age_seconds in (1, 0), (2, 30 * SECONDS_PER_DAY):
        files_before = set(Path(site.source).iterdir())
        if job is catalog.keep_genre_stats:
            Path(site.source, f"{i}.csv").write_text(
                make_csv_text([make_film_row("1", genres="a")])
            )
        elif job is messages.keep_log:
            site.land([make_message_row(i, 0, b"")], MESSAGES_SCHEMA)
        else:
            site.land([make_visit_row(i, 0, str(i))], VISITS_SCHEMA)
        for file in set(Path(site.source).iterdir()) - files_before:
            os.utime(file, (time.time() - age_seconds,) * 2)
        site.run(job)
    assert rows_of(site.read(reader).selectExpr(total)) == [(2,)]


@pytest.mark.parametrize("job", [visits.keep_rate, catalog.keep_genre_stats])
def test_job_starts_in_session_reused_with_different_startup_config(site, job):
    reused_session = SparkSession.builder.config(
        "spark.driver.memory", "1234m"
    ).getOrCreate()
    assert reused_session.conf.get("spark.driver.memory") == "1234m"
    job(reused_session, site.source, site.output).awaitTermination()


@pytest.mark.parametrize(
    ("job", "reader"),
    [
        (visits.keep_replies, visits.read_replies),
        (readings.keep_unique, readings.read_unique),
        (readings.raise_alerts, readings.read_alerts),
    ],
)
def test_out_of_order_batch_fails_order_dependent_job(site, job, reader):
    def write_source_row(arrival_seq: int) -> None:
        high_temperature_message = make_message_row(
            arrival_seq, 0, make_payload(str(arrival_seq), 1, 0, temperature=99)
        )
        site.land(
            *(
                ([make_visit_row(arrival_seq, 0, "x")], VISITS_SCHEMA)
                if job is visits.keep_replies
                else ([high_temperature_message], MESSAGES_SCHEMA)
            )
        )

    write_source_row(5)
    site.run(job)
    write_source_row(4)
    with pytest.raises(Exception, match="out of order"):
        site.run(job)
    assert rows_of(site.read(reader).select("arrival_seq")) == [(5,)]


@pytest.mark.parametrize("job", [readings.keep_unique, readings.raise_alerts])
def test_small_batch_reads_only_affected_state_partition(site, job):
    site.land(
        [make_message_row(i, 0, make_payload(str(i), 1, i * 3_600)) for i in range(12)],
        MESSAGES_SCHEMA,
    )
    site.run(job)
    site.land(
        [make_message_row(99, 0, make_payload("3", 2, 3 * 3_600))], MESSAGES_SCHEMA
    )
    state_files = set(Path(site.output).glob("*/v1-*/part=*/*.parquet"))
    required_files = {
        file
        for file in state_files
        if "3" in pq.ParquetFile(file).read()["sensor_id"].to_pylist()
    }
    for file in state_files - required_files:
        # Deliberately corrupt the other files so the job fails if it reads any of them.
        file.write_bytes(b"not parquet")
    site.run(job)
    assert (
        len(required_files) == 1
        and len(list(Path(site.output).glob("*/v1-*/part=*"))) > 8
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [(readings.keep_unique, "readings"), (readings.raise_alerts, "publishers")],
)
def test_partitioned_state_is_readable_as_single_parquet_table(site, job, name):
    for i in 1, 2:
        site.land(
            [make_message_row(i, 0, make_payload(str(i), 1, i * 3_600))],
            MESSAGES_SCHEMA,
        )
        site.run(job)
    (version_dir,) = Path(site.output, name).glob("v*")
    assert_same_rows(
        site.spark.read.parquet(str(version_dir))
        .filter("part >= 0")
        .select("arrival_seq"),
        [(1,), (2,)],
    )


def test_partitioned_state_migrates_snapshot_and_hides_uncommitted_batch(
    spark, tmp_path
):
    first_df, second_df, third_df = (
        create_df(spark, [(arrival_seq,)], "arrival_seq bigint")
        for arrival_seq in (1, 2, 3)
    )
    table_args = (
        spark,
        str(tmp_path),
        lambda df: df.distinct(),
        F.col("arrival_seq") % 2,
    )
    SnapshotTable(*table_args).merge(first_df, arrival_seq=1)
    PartitionedTable(*table_args).append(second_df, arrival_seq=2)
    with stopping_before_publishing():
        PartitionedTable(*table_args).append(third_df, arrival_seq=3)
    assert_same_rows(PartitionedTable(*table_args).read(), [(1,), (2,)])
    PartitionedTable(*table_args).append(third_df, arrival_seq=3)
    assert_same_rows(PartitionedTable(*table_args).read(), [(1,), (2,), (3,)])


def test_unique_readings_file_count_stays_bounded_across_batches(site, monkeypatch):
    monkeypatch.setattr(snapshots, "KEPT_VERSIONS", 2)
    query = readings.keep_unique(
        site.spark, site.source, site.output, pace=TriggerConfig("10 milliseconds")
    )
    try:
        for i in range(8):
            site.land(
                [make_message_row(i, 0, make_payload("a", i, i))], MESSAGES_SCHEMA
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert site.read(readings.read_unique).count() == 8
    assert len(list(Path(site.output, "readings").rglob("*.parquet"))) <= 3
