"""Tests that approximate queries stay within their error bounds on the sample tables."""

from __future__ import annotations

import pandas as pd
import pytest

from reelpulse.plans.index import all_queries
from reelpulse.plans.sql import load_statement
from tests.support import rows_of, run_duckdb_query


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def result_of(spark, data_dir):
    return (
        lambda query_name: all_queries()[query_name](spark, data_dir)
        .toArrow()
        .to_pandas()
    )


def test_frequent_words(result_of, data_dir):
    exact_counts = pd.Series(
        dict(rows_of(run_duckdb_query(load_statement("word_count_cjk"), data_dir)))
    )
    estimates = result_of("approx_frequent_words").set_index("word")
    total = exact_counts.sum()
    assert (
        set(exact_counts[exact_counts >= total / 1000].index)
        <= set(estimates.index)
        <= set(exact_counts[exact_counts >= total / 2000].index)
    )
    assert (
        (estimates.estimated_count - exact_counts)
        .dropna()
        .between(0, total / 2000)
        .all()
    )
    assert (estimates.total_words == total).all()


def test_column_cardinality(result_of, data_dir):
    query = "SELECT count(DISTINCT if(trim(COLUMNS(*), ' ') <> '', COLUMNS(*), NULL)) FROM films"
    estimates = (
        result_of("approx_column_cardinality")
        .set_index("field")
        .distinct_estimate.to_dict()
    )
    assert estimates == pytest.approx(
        run_duckdb_query(query, data_dir).to_pylist()[0], rel=0.03
    )
