"""Parse raw payloads into typed readings. All transformations are stateless and support both batch and streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.instants import parse_iso
from reelpulse.functions.json_objects import INTEGER, NUMBER, STRING, JsonObjectSchema
from reelpulse.functions.numbers import finite_or_null
from reelpulse.functions.payloads import decode_utf8
from reelpulse.functions.reuse import pushdown_barrier

# Payload schema of a reading, with fields in the order publishers write them.
PAYLOAD_SHAPE = JsonObjectSchema(
    sensor_id=STRING,
    seq=INTEGER,
    temperature=NUMBER,
    humidity=NUMBER,
    voltage=NUMBER,
    edge_node=STRING,
    timestamp=STRING,
)

# Normal range for each measure, with inclusive bounds.
NORMAL_RANGES = {
    "temperature": (20.0, 35.0),
    "humidity": (35.0, 80.0),
    "voltage": (3.1, 4.2),
}
MEASURES = list(NORMAL_RANGES)

# Several nodes may share a sensor id, and seq resets when a publisher restarts.
PUBLISHER_KEYS = ["sensor_id", "edge_node"]
READING_KEYS = [*PUBLISHER_KEYS, "seq", "sent_at"]


def classify_range(value: Column, measure: str) -> Column:
    """Classify a finite value of the measure as ``low``, ``normal`` or ``high``."""
    lower_bound, upper_bound = NORMAL_RANGES[measure]
    return (
        F.when(value < lower_bound, "low")
        .when(value > upper_bound, "high")
        .otherwise("normal")
    )


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse payloads, adding ``is_object`` and the reading fields. Each field is null unless it has the expected JSON type."""
    return (
        messages_df.withColumn("text", decode_utf8(F.col("payload")))
        .withColumn("members", pushdown_barrier(PAYLOAD_SHAPE.read(F.col("text"))))
        .select(
            *messages_df.columns,
            F.isnotnull("members").alias("is_object"),
            *[f"members.{name}" for name in (*PUBLISHER_KEYS, "seq")],
            pushdown_barrier(parse_iso(F.col("members.timestamp"))).alias("sent_at"),
            *[
                finite_or_null(F.col(f"members.{name}")).alias(name)
                for name in MEASURES
            ],
        )
    )


def extract_readings(messages_df: DataFrame) -> DataFrame:
    """Parse messages into readings, dropping rows with a null key column. Measures may be null."""
    return (
        parse_messages(messages_df)
        .dropna(subset=READING_KEYS)
        .select("arrival_seq", "received_at", *READING_KEYS, *MEASURES)
    )


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Parse messages and set ``status`` to the first failed validation check, or ``ok`` if all pass."""

    def any_of(conditions: list[Column]) -> Column:
        return F.array_contains(F.array(*conditions), True)

    status = (
        F.when(~F.col("is_object"), "not_object")
        .when(
            any_of([F.isnull(name) for name in (*PUBLISHER_KEYS, "seq")]),
            "bad_identity",
        )
        .when(F.isnull("sent_at"), "bad_timestamp")
        .when(any_of([F.isnull(name) for name in MEASURES]), "missing_measure")
        .when(
            any_of(
                [
                    ~F.col(name).between(*bounds)
                    for name, bounds in NORMAL_RANGES.items()
                ]
            ),
            "out_of_range",
        )
        .otherwise("ok")
    )
    return parse_messages(messages_df).withColumn("status", status).drop("is_object")
