"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import io
import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from reelpulse.sources.files import SharedPath
from reelpulse.sources.tables import FILM_COLUMNS

BASE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=timezone.utc)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def create_df(spark, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def make_film_row(movie_id: str | None, **overrides: str | None) -> tuple:
    defaults = {
        "movie_id": movie_id,
        "title": f"Film {movie_id}",
        "rating_score": "7.0",
        "directors": "Ann",
    }
    return tuple((defaults | overrides).get(name) for name in FILM_COLUMNS)


def make_csv_text(
    records: list[tuple],
    line_terminator: str = "\n",
    header: tuple[str, ...] = FILM_COLUMNS,
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *records])
    return buffer.getvalue()


def make_payload(
    sensor: object, seq: object, seconds: float, **overrides: object
) -> bytes:
    defaults = {
        "sensor_id": sensor,
        "seq": seq,
        "temperature": 25.0,
        "humidity": 50.0,
        "voltage": 3.7,
        "edge_node": "n1",
        "timestamp": timestamp_at(seconds).isoformat(),
    }
    return json.dumps(defaults | overrides, ensure_ascii=False).encode()


def make_message_row(
    arrival_seq: int, seconds: float, payload: bytes, topic: str = "edge/sensor/a"
) -> tuple:
    return arrival_seq, timestamp_at(seconds), topic, payload


def make_reading_row(
    sensor: str,
    seq: int,
    seconds: float,
    temperature=25.0,
    humidity=50.0,
    voltage=3.7,
    node="n1",
) -> tuple:
    return sensor, seq, temperature, humidity, voltage, node, timestamp_at(seconds)


def make_visit_row(
    arrival_seq: int,
    seconds: float,
    forwarded_for: str | None,
    peer_ip: str = "192.0.2.1",
) -> tuple:
    return arrival_seq, timestamp_at(seconds), forwarded_for, peer_ip


@contextmanager
def stopping_before_publishing():
    """Make the wrapped job fail after writing its data but before publishing its commit marker."""
    publish_patch = mock.patch.object(
        SharedPath, "publish_text", side_effect=RuntimeError("stopped by the test")
    )
    with publish_patch, pytest.raises(Exception, match="stopped by the test"):
        yield


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def measure_max_operator_rows(result: DataFrame) -> int:
    """Execute the query and return the maximum output row count of any operator in its physical plan."""

    def get_max_output_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_max_output_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_max_output_rows(node.plan())
        row_metric = node.metrics().get("numOutputRows")
        children = node.children()
        child_max_rows = [
            get_max_output_rows(children.apply(i)) for i in range(children.size())
        ]
        return max(
            [row_metric.get().value() if row_metric.isDefined() else 0, *child_max_rows]
        )

    result.collect()
    return get_max_output_rows(result._jdf.queryExecution().executedPlan())


def run_duckdb_query(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table | list[tuple], expected: list[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a small tolerance."""
    actual = actual if isinstance(actual, list) else rows_of(actual)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, statement: str, data_dir: str | Path, allow_empty: bool = False
) -> None:
    actual = result.toArrow()
    expected = run_duckdb_query(statement, data_dir)
    assert expected.num_rows or allow_empty, "two empty results prove nothing"
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(actual, rows_of(expected))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value:.6g}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )
