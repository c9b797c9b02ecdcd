"""Test telemetry batch job outputs and estimated sensor and visit statistics."""

from __future__ import annotations

import json
import math
import random
from datetime import date

import pytest

from reelpulse.sources.tables import MESSAGES_SCHEMA, READINGS_SCHEMA, VISITS_SCHEMA
from reelpulse.telemetry import jobs, messages, series
from reelpulse.visits import traffic
from tests import awkward_rows
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    make_message_row,
    make_payload,
    make_reading_row,
    rows_of,
    stopping_before_publishing,
    make_visit_row,
)

SECONDS_PER_DAY = 86_400


def test_envelopes_are_exported_as_json_lines(spark, tmp_path):
    message_rows = [
        *awkward_rows.MESSAGES,
        make_message_row(1, 0.12, "温\r\n\x00😀 ".encode(), "edge/sensor/温"),
    ]
    envelopes = rows_of(
        jobs.export_envelopes(
            create_df(spark, message_rows, MESSAGES_SCHEMA), str(tmp_path)
        )
    )
    expected = [
        (seq, received_at.isoformat(), topic, payload.decode(errors="ignore"))
        for seq, received_at, topic, payload in message_rows
    ]
    assert_same_rows([envelope[:4] for envelope in envelopes], expected)
    for _, *fields, record in envelopes:
        assert list(json.loads(record).items()) == list(
            zip(["received_at", "topic", "payload"], fields)
        )
        assert all(
            character in record for character in fields[2] if not character.isascii()
        )
    lines = [
        line.decode()
        for file in tmp_path.glob("envelopes/part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert sorted(lines) == sorted(envelope[4] for envelope in envelopes)


def test_store_entries_match_sequential_reference(spark):
    message_rows = [
        make_message_row(seq, -seq, make_payload(sensor, seq, 0))
        for seq, sensor in enumerate(["a", 7, "a", None])
    ]
    state_entries, recent = {}, []
    for _, received_at, topic, payload in message_rows:
        record = {
            "received_at": received_at.isoformat(),
            "topic": topic,
            "payload": payload.decode(),
        }
        state_entries[f"mqtt:last:{json.loads(payload)['sensor_id']}", None] = record
        recent = [record, *recent][:3]

    log_df = messages.with_sensor_keys(create_df(spark, message_rows, MESSAGES_SCHEMA))
    entries = rows_of(
        messages.build_store_entries(
            messages.latest_per_sensor(log_df), messages.get_recent_messages(log_df, 3)
        )
    )
    recent_entries = {
        ("mqtt:messages", position): record for position, record in enumerate(recent)
    }
    assert {
        (key, position): json.loads(record) for key, position, record in entries
    } == state_entries | recent_entries


def test_readings_are_partitioned_by_day_and_quarantine_keeps_raw_payloads(
    spark, tmp_path
):
    # The malformed payload is synthetic test data.
    malformed_payload = b"\xff{"
    out_of_range_payload = make_payload("a", 3, 0, temperature=35.1)
    message_rows = [
        make_message_row(1, -1, make_payload("a", 1, 5)),
        make_message_row(2, 0, make_payload("a", 2, 0)),
    ]
    message_rows += [
        make_message_row(3, 0, out_of_range_payload),
        make_message_row(4, 0, malformed_payload),
    ]
    for _ in range(2):
        jobs.load_readings(
            create_df(spark, message_rows, MESSAGES_SCHEMA), str(tmp_path)
        )
        readings_df = spark.read.parquet(str(tmp_path / "readings")).select(
            "seq", "received_on"
        )
        assert_same_rows(readings_df, [(1, date(2025, 2, 28)), (2, date(2025, 3, 1))])
        quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
            "status", "payload"
        )
        assert_same_rows(
            quarantined_df,
            [("out_of_range", out_of_range_payload), ("not_object", malformed_payload)],
        )


def test_sensor_state_merge_is_idempotent_per_day(spark, tmp_path):
    def merge_days(*days: int):
        message_rows = [
            make_message_row(
                day * 10 + i, day * SECONDS_PER_DAY, make_payload("a", day, 0)
            )
            for day in days
            for i in range(2)
        ]
        jobs.merge_sensor_state(
            create_df(spark, message_rows, MESSAGES_SCHEMA), str(tmp_path)
        )

    def read_state():
        return [
            row[:4] for row in rows_of(jobs.read_sensor_state(spark, str(tmp_path)))
        ]

    merge_days(2, 3)
    with stopping_before_publishing():
        merge_days(4)
    assert read_state() == [("a", 4, 20, 31)]
    for days in ([3, 4], [3, 4], [1]):
        merge_days(*days)
    assert read_state() == [("a", 8, 10, 41)]


def test_reloading_day_with_different_messages_is_rejected(spark, tmp_path):
    first_message = make_message_row(1, 0, make_payload("a", 1, 0))
    late_message = make_message_row(2, 5, make_payload("a", 2, 0))
    jobs.merge_sensor_state(
        create_df(spark, [first_message], MESSAGES_SCHEMA), str(tmp_path)
    )
    for batch in [late_message], [first_message, late_message]:
        with pytest.raises(ValueError, match="2025-03-01"):
            jobs.merge_sensor_state(
                create_df(spark, batch, MESSAGES_SCHEMA), str(tmp_path)
            )
    assert rows_of(jobs.read_sensor_state(spark, str(tmp_path)).select("messages")) == [
        (1,)
    ]


def test_second_load_of_same_day_merges_with_existing_readings(spark, tmp_path):
    message_rows = [
        make_message_row(seq, seq, make_payload("a", seq, 0) if seq % 2 else b"")
        for seq in range(6)
    ]
    for batch in message_rows[:4], message_rows[2:]:
        jobs.load_readings(create_df(spark, batch, MESSAGES_SCHEMA), str(tmp_path))
    for table, expected in ("readings", [(1,), (3,), (5,)]), (
        "quarantine",
        [(0,), (2,), (4,)],
    ):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / table)).select("arrival_seq"), expected
        )


def test_late_readings_rewrite_only_their_day_partition(spark, tmp_path):
    def list_second_day_files():
        return sorted((tmp_path / "hourly" / "day=2025-03-02").iterdir())

    first_batch = [
        make_reading_row("a", 1, 0, 20.0),
        make_reading_row("a", 9, SECONDS_PER_DAY, 30.0),
    ]
    jobs.update_hourly_stats(
        create_df(spark, first_batch, READINGS_SCHEMA), str(tmp_path)
    )
    files_before = list_second_day_files()
    late_batch = [
        first_batch[0],
        make_reading_row("a", 2, 3599, 22.0),
        make_reading_row("a", 3, 5, math.nan, None, 3.2),
    ]
    hourly_stats_df = jobs.update_hourly_stats(
        create_df(spark, late_batch, READINGS_SCHEMA), str(tmp_path)
    )
    expected = [
        ("a", timestamp_at(0), 3, 21.0, 20.0, 22.0, 50.0, 3.2),
        ("a", timestamp_at(SECONDS_PER_DAY), 1, 30.0, 30.0, 30.0, 50.0, 3.7),
    ]
    assert_same_rows(hourly_stats_df, expected)
    assert list_second_day_files() == files_before


def test_resampling_interpolates_each_measure_independently_over_gaps_up_to_one_hour(
    spark,
):
    readings = [
        make_reading_row("a", 1, -150, 20.0, 40.0, None),
        *[make_reading_row("a", 2, 150, 21.0, math.nan, None)] * 2,
        make_reading_row("a", 3, 150, 23.0, None, None),
        make_reading_row("a", 4, 3450, None, 76.0, None),
        make_reading_row("a", 5, 7051, 30.0, 50.0, None),
        make_reading_row("a", 1, 300, None, None, 3.5, node="n2"),
    ]
    humidity_only_rows = [
        ("a", "n1", timestamp_at(300 * step), None, 41.5 + 3 * step, None)
        for step in range(1, 12)
    ]
    expected = [
        ("a", "n1", timestamp_at(0), 21.0, 41.5, None),
        *humidity_only_rows,
        ("a", "n2", timestamp_at(300), None, None, 3.5),
    ]
    assert_same_rows(
        series.resample_readings(create_df(spark, readings, READINGS_SCHEMA)), expected
    )


def test_battery_drain_is_exactly_zero_for_constant_voltage(spark):
    readings_df = create_df(
        spark,
        [make_reading_row("a", seq, seq * 9_601.3, voltage=3.3) for seq in range(11)],
        READINGS_SCHEMA,
    )
    assert series.fit_battery_drain(readings_df).first()["volts_per_day"] == 0.0


def test_daily_quantiles_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(11)
    values = [rng.lognormvariate(3, 1) for _ in range(20_000)]
    readings = [
        make_reading_row("a", seq, seq, value, math.nan, None)
        for seq, value in enumerate(values)
    ]
    duplicates = [readings[0]] * 10_000
    next_day_reading = make_reading_row("a", 1, SECONDS_PER_DAY, None, math.inf, 3.5)
    first_day, second_day = sorted(
        rows_of(
            series.estimate_daily_quantiles(
                create_df(
                    spark, [*readings, *duplicates, next_day_reading], READINGS_SCHEMA
                )
            )
        )
    )
    assert first_day[:3] == (date(2025, 3, 1), "temperature", 20_000)
    ranks = [sorted(values).index(estimate) / 20_000 for estimate in first_day[3:]]
    assert ranks == pytest.approx([0.05, 0.5, 0.95], abs=0.002)
    assert second_day == (date(2025, 3, 2), "voltage", 1, 3.5, 3.5, 3.5)


def test_daily_visitors_use_rolling_window_of_seven_calendar_days(spark):
    clients_by_day = {
        0: range(20_000),
        6: range(15_000, 30_000),
        7: range(29_000, 31_000),
    }
    visits = [
        make_visit_row(0, day * SECONDS_PER_DAY, f"client {client_id}")
        for day, client_ids in clients_by_day.items()
        for client_id in client_ids
    ]
    visits += [
        make_visit_row(0, 20 * SECONDS_PER_DAY, ""),
        make_visit_row(0, 20 * SECONDS_PER_DAY, ""),
    ]
    estimates = sorted(
        rows_of(
            traffic.estimate_daily_visitors(create_df(spark, visits, VISITS_SCHEMA))
        )
    )
    assert [(day.day, count) for day, count, *_ in estimates] == [
        (1, 20_000),
        (7, 15_000),
        (8, 2_000),
        (21, 2),
    ]
    exact_counts = [(20_000, 20_000), (15_000, 30_000), (2_000, 16_000), (1, 1)]
    assert [row[2:] for row in estimates] == [
        pytest.approx(counts, rel=0.05) for counts in exact_counts
    ]
