"""Tests for column expressions against hand-computed results and Python's standard parsers."""

from __future__ import annotations

import itertools
import json
import math
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from reelpulse.functions import cells, instants, lists, numbers, payloads, topics
from reelpulse.functions.json_objects import INTEGER, NUMBER, STRING, JsonObjectSchema
from reelpulse.sources.tables import MESSAGES_SCHEMA
from reelpulse.telemetry.messages import with_sensor_keys
from reelpulse.telemetry.readings import PAYLOAD_SHAPE
from reelpulse.telemetry.routing import with_matching_filters
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    make_message_row,
    make_payload,
    rows_of,
)


def assert_function_outputs(
    spark, function, cases: dict, input_type: str = "string"
) -> None:
    df = create_df(spark, [(value,) for value in cases], f"given {input_type}")
    assert_same_rows(
        df.select("given", function(F.col("given")).alias("result")),
        list(cases.items()),
    )


def test_only_null_empty_and_ascii_space_values_are_blank(spark):
    cases = {
        None: True,
        "": True,
        "   ": True,
        "\t": False,
        " ": False,
        "　": False,
        " a ": False,
    }
    assert_function_outputs(spark, cells.is_blank, cases)
    assert_function_outputs(
        spark,
        cells.null_if_blank,
        {value: None if is_blank else value for value, is_blank in cases.items()},
    )


def test_lenient_int_truncates_decimals_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "1994": 1994,
        " 1994.7\t": 1994,
        "-3.9": -3,
        ".5": 0,
        "-.5": 0,
        "+7.": 7,
        "000000000000012": 12,
    }
    boundary_cases = {
        "2147483647.99999999999999999": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": None,
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            ".",
            "-",
            "1e3",
            "1,200",
            "1.2.3",
            "1 2",
            "１２",
            "12 ",
            "NaN",
            "7.5万",
        ]
    )
    assert_function_outputs(
        spark, numbers.lenient_int, valid_cases | boundary_cases | invalid_cases
    )


def test_lenient_double_parses_exponents_and_special_values(spark):
    valid_cases = {
        " 7.5\n": 7.5,
        "7.": 7.0,
        ".5": 0.5,
        "-1E3": -1000.0,
        "1e999": math.inf,
    }
    special_cases = {
        "nan": math.nan,
        " NaN ": math.nan,
        "-INF": -math.inf,
        "+Infinity": math.inf,
    }
    assert_function_outputs(
        spark,
        numbers.lenient_double,
        valid_cases
        | special_cases
        | dict.fromkeys([None, "", "7,5", "e3", "1e", "7f"]),
    )


def test_percent_rounds_half_to_even(spark):
    assert_function_outputs(
        spark,
        lambda part: numbers.percent(part, F.lit(128)),
        {1: 0.7812, 3: 2.3438, 128: 100.0},
        "bigint",
    )
    assert_function_outputs(
        spark, lambda total: numbers.percent(F.lit(0), total), {0: None}, "bigint"
    )


def test_lists_split_into_raw_elements_or_normalized_names(spark):
    assert_function_outputs(
        spark, lists.elements, {"a//a/": ["a", "", "a", ""], None: None}
    )
    assert_function_outputs(
        spark, lambda column: lists.elements(column, "|"), {"a|b/c": ["a", "b/c"]}
    )
    assert_function_outputs(
        spark, lists.distinct_elements, {"a// a/a/": ["a", "", " a"]}
    )
    assert_function_outputs(
        spark, lists.names, {" a / /b c/a\t/a ": ["a", "b c", "a\t"], " ": []}
    )


def test_timestamp_functions_use_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc)
    timestamps = [
        timestamp_at(0),
        timestamp_at(-0.000001),
        timestamp_at(29_109.12),
        before_epoch,
    ]
    assert_function_outputs(
        spark,
        instants.iso_utc,
        {ts: ts.isoformat() for ts in timestamps} | {None: None},
        "timestamp",
    )
    assert_function_outputs(
        spark,
        instants.utc_date,
        {timestamp_at(-1): date(2025, 2, 28), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    hour_starts = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    assert_function_outputs(
        spark,
        lambda ts: instants.period_start(ts, instants.SECONDS_PER_HOUR),
        hour_starts,
        "timestamp",
    )


def test_parse_iso_requires_valid_date_and_utc_offset(spark):
    valid = [
        "2024-02-29T23:59:59Z",
        "2025-03-01T05:45:00.120+05:45",
        "2025-03-01T00:00:00.000001-23:59",
    ]
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-02-29T00:00:00+01:00",
        "2025-03-01T24:00:00Z",
        "2025-03-01T00:00:60Z",
        "0000-03-01T00:00:00Z",
        "2025-03-01T00:00:00",
        "2025-03-01T00:00:00+0100",
        "2025-03-01T00:00:00+24:00",
        "2025-03-01T00:00:00.Z",
        "2025-03-01T00:00:00Z\n",
        "now",
    ]
    expected = {
        text: datetime.fromisoformat(text).astimezone(timezone.utc) for text in valid
    }
    assert_function_outputs(
        spark, instants.parse_iso, expected | dict.fromkeys(invalid)
    )


def test_decode_utf8_drops_same_invalid_bytes_as_python(spark):
    # Synthetic byte sequences, deliberately corrupted for this test.
    rng = random.Random(1)
    edge_case_bytes = b"\x00a$\\\x7f\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xdf\xe0\xe6\xed\xef\xf0\xf1\xf4\xf5\xff"
    samples = [
        bytes(rng.choices(edge_case_bytes, k=rng.randrange(12))) for _ in range(5000)
    ]
    samples.append(b"\xe6\xb8\xa9\xff" * 20_000)
    assert_function_outputs(
        spark,
        payloads.decode_utf8,
        {sample: sample.decode(errors="ignore") for sample in samples},
        "binary",
    )


def make_corrupted_payloads() -> list[str]:
    """Generate synthetic JSON payloads and deliberately corrupted variants for fuzz testing."""
    rng = random.Random(2)
    fragments = [
        *"\"\\',:{[]. -+e0\t温",
        "",
        "null",
        "NaN",
        "+INF",
        "-Infinity",
        "true",
    ]
    fragments += ['"seq": 7, ', '"sensor_id": 7, ']
    valid_payload = make_payload("a 1", 12, 0, temperature=-20.5).decode()
    texts = {
        valid_payload,
        valid_payload + " and more",
        '{"sensor_id": "+INF", "temperature": 1e+1}',
        '{"sensor_id": true, "voltage": {"a": 1, "a": 2}}',
        json.dumps({"sensor_id": "long", "trace": ["x\\" * 10] * 5000}),
    }
    for _ in range(6000):
        text = rng.choice(
            [valid_payload, valid_payload.replace(", ", ",").replace(": ", ":")]
        )
        start = rng.randrange(len(text))
        texts.add(
            text[:start] + rng.choice(fragments) + text[start + rng.randrange(6) :]
        )
    return sorted(texts)


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_payload_fields_match_python_json_parser(spark):
    def parse_expected_fields(text: str) -> dict | None:
        fields = parse_json_object(text)
        if fields is None:
            return None
        field_types = {
            "sensor_id": [str],
            "seq": [int],
            "edge_node": [str],
            "timestamp": [str],
        }
        field_types |= dict.fromkeys(
            ["temperature", "humidity", "voltage"], [int, float]
        )
        return {
            name: fields[name] if type(fields.get(name)) in allowed_types else None
            for name, allowed_types in field_types.items()
        }

    def normalize_nans(fields: dict | None) -> dict | None:
        return fields and {
            name: "NaN" if value != value else value for name, value in fields.items()
        }

    payloads_df = create_df(
        spark, [(text,) for text in make_corrupted_payloads()], "text string"
    )
    for text, fields in rows_of(
        payloads_df.select("text", PAYLOAD_SHAPE.read(F.col("text")).alias("members"))
    ):
        assert normalize_nans(fields) == normalize_nans(
            parse_expected_fields(text)
        ), text


def test_sensor_ids_match_python_json_parser(spark):
    messages_df = create_df(
        spark,
        [
            make_message_row(i, 0, text.encode())
            for i, text in enumerate(make_corrupted_payloads())
        ],
        MESSAGES_SCHEMA,
    )
    for text, sensor_id in rows_of(
        with_sensor_keys(messages_df).select("payload", "sensor_id")
    ):
        expected_id = (parse_json_object(text) or {}).get("sensor_id", "unknown")
        assert isinstance(expected_id, (float, list, dict)) or sensor_id == str(
            expected_id
        ), text


def test_json_schema_supports_numeric_first_and_last_fields(spark):
    schema = JsonObjectSchema(count=INTEGER, name=STRING, share=NUMBER)
    fields = {"count": 3, "name": "x, y}", "share": 0.5}
    assert_function_outputs(
        spark,
        schema.read,
        {json.dumps(fields): fields, json.dumps(fields, indent=1): fields},
    )


def matches_topic_filter(pattern: str, topic: str) -> bool:
    if pattern[0] in "+#" and topic.startswith("$"):
        return False
    for filter_level, topic_level in itertools.zip_longest(
        pattern.split("/"), topic.split("/")
    ):
        if filter_level == "#":
            return True
        if topic_level is None or filter_level not in ("+", topic_level):
            return False
    return True


def test_topic_filter_join_and_expression_match_reference_implementation(spark):
    def generate_paths(levels: list[str], depths: range) -> list[str]:
        return [
            "/".join(path)
            for depth in depths
            for path in itertools.product(levels, repeat=depth)
        ]

    topic_names = generate_paths(["a", "", "$a", ".", "+", "#"], range(1, 4))
    prefixes = [
        prefix
        for prefix in generate_paths(["a", "", "$a", ".", "+"], range(1, 3))
        if prefix
    ]
    patterns = ["#", "/#", *prefixes, *[f"{prefix}/#" for prefix in prefixes]]
    filter_rows = list(enumerate(patterns))
    expected = [
        (filter_id, topic)
        for filter_id, pattern in filter_rows
        for topic in topic_names
        if matches_topic_filter(pattern, topic)
    ]

    topics_df = create_df(spark, [(topic,) for topic in topic_names], "topic string")
    filters_df = create_df(spark, filter_rows, "filter_id bigint, topic_filter string")
    matched_df = with_matching_filters(topics_df, filters_df).join(
        filters_df, "topic_filter"
    )
    assert_same_rows(matched_df.select("filter_id", "topic"), expected)
    match_flags = F.array(
        *[topics.matches_filter(F.col("topic"), pattern) for pattern in patterns]
    )
    assert_same_rows(
        topics_df.select(F.posexplode(match_flags), "topic").filter("col").drop("col"),
        expected,
    )


def test_topic_filters_with_misplaced_wildcards_are_rejected(spark):
    invalid = ["", "a#", "#/a", "a/+b", "a+/b", "++", "#\n"]
    assert_function_outputs(
        spark,
        topics.is_valid_filter,
        dict.fromkeys([*invalid, None], False) | {"+/a/#": True, "/": True},
    )
    for pattern in invalid:
        with pytest.raises(ValueError):
            topics.matches_filter(F.col("topic"), pattern)
