"""Tests for top-k search against a brute-force reference that scores every pair."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from reelpulse.llm import search
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, rows_of


def create_embeddings_df(spark, rows: list[tuple]):
    columns = {"vec_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["embedding"] = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def run_top_k_search(spark, rows: list[tuple], k: int, **options):
    vectors = search.quantise_embeddings(create_embeddings_df(spark, rows), 1)
    return search.search_top_k(
        search.build_index(vectors, **options),
        vectors.filter("vec_id % 5 = 0"),
        k,
        annulus_rows=4,
    )


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    top_k = []
    for query_id, query in (row for row in rows if row[0] % 5 == 0):
        candidates = [(vec_id, vector) for vec_id, vector in rows if vec_id != query_id]
        scores = [
            (-sum(math.floor(a) * math.floor(b) for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return top_k


@pytest.mark.parametrize("shape", ["clustered", "tied", "huge"])
def test_results_are_exact_with_many_pivots_and_split_cells(spark, shape):
    rng = np.random.default_rng(1)
    points = {
        "clustered": rng.normal(0, 300, (12, 3))[rng.integers(12, size=400)]
        + rng.normal(0, 15, (400, 3)),
        "tied": np.where(rng.random((400, 1)) < 0.4, 1, rng.integers(-1, 2, (400, 4))),
        "huge": 2.0**29 + rng.integers(-3, 4, (400, 8)),
    }[shape]
    rows = list(enumerate(points.astype(float).tolist(), start=-20))
    assert_same_rows(
        run_top_k_search(spark, rows, 7, pivots=20, cell_rows=16),
        brute_force_top_k(rows, 7),
    )


def test_drops_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [
        (0, [1.5, -2.5]),
        (1, [3.0]),
        (2, []),
        (3, [1.0, 1.0]),
        (5, [0.0, 0.0]),
    ]
    invalid_rows = [
        (10, None),
        (15, [1.0, None]),
        (20, [math.nan]),
        (25, [-math.inf]),
        (30, [1e30]),
        (None, [9.0]),
        (3, [2.0, 0.0]),
    ]
    assert_same_rows(
        run_top_k_search(spark, [*valid_rows, *invalid_rows, valid_rows[0]], 20),
        brute_force_top_k(valid_rows, 20),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert rows_of(run_top_k_search(spark, rows, 3)) == []


def test_bounds_terminate_search_after_few_annuli():
    angles = np.linspace(0, np.pi, 2000)
    vectors = np.floor(
        10_000 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    order = np.argsort(distances)
    cell = search.Cell(order, vectors[order], distances[order], annulus_rows=20)
    _, ids, _ = cell.search(
        np.array([-1]), vectors[[700]], distances[[700]], np.array([-(2**62)]), 5
    )
    assert (
        ids.tolist() == np.argsort(-vectors @ vectors[700], kind="stable")[:5].tolist()
        and cell.scored <= 100
    )
