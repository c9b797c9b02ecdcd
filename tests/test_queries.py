"""Test the built-in queries against their reference SQL, using sample tables plus edge-case rows."""

from __future__ import annotations

from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelpulse.plans.index import all_queries
from reelpulse.plans.sql import list_statements, load_statement
from reelpulse.sources.tables import SCHEMAS, read_table
from tests.awkward_rows import TABLES
from tests.support import create_arrow_table, assert_matches_sql

STREAMING_TO_BATCH_QUERY = {
    "sensor_ingest_job": "sensor_state",
    "recent_messages_job": "recent_messages",
    "visit_counter_job": "visit_state",
}
QUERY_TO_SQL_NAME = {
    name: name for name in list_statements()
} | STREAMING_TO_BATCH_QUERY


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, schema in SCHEMAS.items():
        edge_cases = create_arrow_table(TABLES[name], schema)
        sample = pq.read_table(
            data_root / "sf0.001" / f"{name}.parquet", columns=edge_cases.column_names
        )
        pq.write_table(
            pa.concat_tables([sample.cast(edge_cases.schema), edge_cases]),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


@pytest.mark.parametrize("name", QUERY_TO_SQL_NAME)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        all_queries()[name](spark, data_dir),
        load_statement(QUERY_TO_SQL_NAME[name]),
        data_dir,
    )


def test_multi_file_tables_are_streamed_without_copying(spark, data_dir, tmp_path):
    for name in ("sensor_readings", "sensor_messages"):
        read_table(spark, data_dir, name).repartition(3).write.parquet(
            f"{tmp_path}/many files/{name}.parquet"
        )
    with mock.patch(
        "reelpulse.streaming.backfill.backfill", side_effect=AssertionError("copied")
    ):
        result_df = all_queries()["stream_delivery_match"](
            spark, f"{tmp_path}/many files"
        )
    assert_matches_sql(result_df, load_statement("stream_delivery_match"), data_dir)
