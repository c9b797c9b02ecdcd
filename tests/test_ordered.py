"""Test the ordered window operators against plain Python reference implementations."""

from __future__ import annotations

import itertools
import math
import operator
import random
import statistics

import pytest
from pyspark.sql import functions as F

from reelpulse.operators import ordered
from reelpulse.operators.blocks import SHARD_COLUMN, SINGLE_BLOCK_SETTING, RangeBlocks
from reelpulse.operators.quantiles import (
    cumulative_histogram,
    interpolated_quantile,
    nearest_rank_percentile,
)
from reelpulse.operators.ranking import rank_in_group, top_k, top_n_per_group
from reelpulse.operators.rolling import compute_rolling_stats
from reelpulse.operators.runs import collapse_runs
from reelpulse.operators.sorting import Descending
from reelpulse.operators.spans import events_to_spans, merge_spans, find_gaps
from reelpulse.session import setting
from tests.support import assert_same_rows, timestamp_at, create_df, rows_of

SCHEMA = "key string, step bigint, value bigint"


@pytest.fixture(params=["0", "1000000"], ids=["in blocks", "whole"])
def either_way(spark, request):
    with setting(spark, SINGLE_BLOCK_SETTING, request.param):
        yield spark


def make_skewed_rows(count: int = 600) -> list[tuple]:
    """Generate shuffled rows with a hot key in about half of them, some null keys and long runs of null values."""
    rng = random.Random(3)
    keys = ["hot"] * 40 + [None] * 6 + [f"k{i}" for i in range(34)]
    rows = [
        (
            rng.choice(keys),
            step * 7 - 900,
            None if step % 200 < 90 else rng.choice([None, 1, 2, 2, 3, -5]),
        )
        for step in range(count)
    ]
    return rng.sample(rows, count)


def group_rows_by_key(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [
        list(group)
        for _, group in itertools.groupby(sorted_rows, key=lambda row: row[0])
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_columns_match_reference(either_way, keys):
    rows, value = make_skewed_rows(), F.col("value")
    measures = {
        "number": ordered.row_number(),
        "before": ordered.previous(value),
        "after": ordered.next_value(value),
        "known": ordered.last_non_null(value),
        "next_known": ordered.last_non_null(value, backwards=True),
        "so_far": ordered.running_sum(value),
        "to_come": ordered.running_max(value, backwards=True),
        "total": ordered.group_sum(value),
    }
    dependent_measures = {"number_before": ordered.previous(F.col("number"))}
    result_df = ordered.with_window_columns(
        create_df(either_way, rows, SCHEMA),
        keys,
        ["step"],
        measures,
        dependent_measures,
    )

    def aggregate_non_null(agg_func, values):
        non_null = [value for value in values if value is not None]
        return agg_func(non_null) if non_null else None

    expected = []
    for group in (
        group_rows_by_key(rows) if keys else [sorted(rows, key=lambda row: row[1])]
    ):
        values = [row[2] for row in group]
        for i, row in enumerate(group):
            lag_lead = [None, *values][i], [*values, None][i + 1]
            nearest_non_null = [
                aggregate_non_null(lambda non_null: non_null[0], frame)
                for frame in (values[:i][::-1], values[i + 1 :])
            ]
            aggregates = (
                aggregate_non_null(sum, values[: i + 1]),
                aggregate_non_null(max, values[i:]),
                aggregate_non_null(sum, values),
            )
            expected.append(
                (*row, i + 1, *lag_lead, *nearest_non_null, *aggregates, i or None)
            )
    assert_same_rows(result_df, expected)


def test_hot_key_is_split_into_small_shards(spark):
    df = spark.range(60_000).selectExpr(
        "if(id < 20000, -1, id % 500) AS key", "id * id AS step"
    )
    with setting(spark, "spark.sql.shuffle.partitions", "16"):
        shards = (
            RangeBlocks(df, ["key"], ["step"])
            .with_shares()
            .groupBy("key", SHARD_COLUMN)
            .count()
            .collect()
        )
    assert max(shard["count"] for shard in shards) < 60_000 / 16
    assert sum(shard[SHARD_COLUMN] is not None for shard in shards) < 4 * 16 * 8


@pytest.mark.parametrize("total", [20_000, 60_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, total):
    monkeypatch.setattr(
        "reelpulse.operators.blocks.ROWS_PER_TASK", 2_000, raising=False
    )
    df = spark.range(total).selectExpr(
        "if(id % 2 = 0, -1, id % 500) AS key", "id AS step"
    )
    numbered_df = ordered.with_window_columns(
        df, ["key"], ["step"], {"place": ordered.row_number()}
    )
    mismatch_count = F.count_if(F.expr("place != step div if(key = -1, 2, 500) + 1"))
    partition_stats = rows_of(
        numbered_df.groupBy(F.spark_partition_id()).agg(F.count("*"), mismatch_count)
    )
    assert sum(size for _, size, _ in partition_stats) == total
    assert all(
        size < 4 * 2_000 and not mismatches for _, size, mismatches in partition_stats
    )


def test_runs_continue_across_block_boundaries(either_way):
    rows = make_skewed_rows()
    aggregations = {"rows": (F.sum, F.lit(1)), "last_step": (F.max, F.col("step"))}
    runs_df = collapse_runs(
        create_df(either_way, rows, SCHEMA),
        ["key"],
        ["step"],
        F.col("value"),
        F.equal_null,
        aggregations,
    )
    expected = []
    for group in group_rows_by_key(rows):
        for run_number, (value, run_rows) in enumerate(
            itertools.groupby(group, key=lambda row: row[2]), start=1
        ):
            steps = [row[1] for row in run_rows]
            expected.append(
                (group[0][0], run_number, steps[0], value, value, len(steps), steps[-1])
            )
    assert_same_rows(runs_df, expected)


def test_run_continuation_compares_against_last_state(either_way):
    rows = [("k", step, step % 100) for step in range(250)]
    runs_df = collapse_runs(
        create_df(either_way, rows, SCHEMA),
        ["key"],
        ["step"],
        F.col("value"),
        operator.lt,
        {},
    )
    assert_same_rows(
        runs_df, [("k", 1, 0, 0, 99), ("k", 2, 100, 0, 99), ("k", 3, 200, 0, 49)]
    )


def test_rank_puts_nan_first_and_nulls_last_and_gives_ties_distinct_ranks(either_way):
    expected_order = [
        (math.nan, "a"),
        (math.inf, "a"),
        (2.0, "a"),
        (2.0, "b"),
        (2.0, None),
        (-math.inf, "a"),
        (None, "a"),
    ]
    rows = [row for row in expected_order for _ in range(30)]
    df = create_df(
        either_way,
        random.Random(4).sample(rows, len(rows)),
        "score double, name string",
    )
    ranked_df = rank_in_group(df, [], [Descending("score"), "name"], "rank")
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(rows, start=1)]
    )


@pytest.mark.parametrize(
    "limit", ["1000", "2"], ids=["limited early", "ranked in blocks"]
)
def test_top_n_per_group(spark, limit):
    rows = make_skewed_rows()
    with setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", limit):
        top_rows = rows_of(
            top_n_per_group(
                create_df(spark, rows, SCHEMA), ["key"], [Descending("step")], 3, "rank"
            )
        )
    assert_same_rows(
        top_rows,
        [
            (*row, rank)
            for group in group_rows_by_key(rows)
            for rank, row in enumerate(group[:-4:-1], 1)
        ],
    )


def test_top_k_without_limit_sorts_all_rows(spark):
    df = create_df(spark, [(2,), (None,), (3,), (1,)], "value bigint")
    assert rows_of(top_k(df, [Descending("value")], None)) == [
        (3,),
        (2,),
        (1,),
        (None,),
    ]


def test_exact_quantiles(either_way):
    rng = random.Random(5)
    groups = {
        "one": [4],
        "two": [1, 2],
        "twenty": list(range(20)),
        "hot": [rng.randrange(150) for _ in range(401)],
    }
    rows = [
        (key, 0, value) for key, values in groups.items() for value in [*values, None]
    ]
    histogram_df = cumulative_histogram(
        create_df(either_way, rows, SCHEMA), ["key"], "value"
    )
    expected = [
        (
            key,
            sorted(values)[math.ceil(95 * len(values) / 100) - 1],
            float(statistics.median(values)),
            (
                statistics.quantiles(values, n=4, method="inclusive")[0]
                if len(values) > 1
                else 4.0
            ),
        )
        for key, values in groups.items()
    ]
    quantiles = [
        nearest_rank_percentile(95).alias("p95"),
        interpolated_quantile(0.5).alias("median"),
        interpolated_quantile(0.25).alias("q1"),
    ]
    assert_same_rows(histogram_df.groupBy("key").agg(*quantiles), expected)


def test_rolling_stats_include_both_bounds_and_tied_timestamps(either_way):
    rng = random.Random(6)
    offsets = [
        rng.randrange(-8, 30) * 5 + rng.choice([0, 0, 0.000001]) for _ in range(200)
    ] + [60] * 100
    values = [None, 1e15, 0.25, 0.5, -3.0, 7.0]
    rows = [
        (rng.choice("aab"), timestamp_at(offset), tiebreaker, rng.choice(values))
        for tiebreaker, offset in enumerate(offsets)
    ]
    rows.append(("alone", timestamp_at(0), 0, None))
    df = create_df(
        either_way, rows, "key string, moment timestamp, tie bigint, value double"
    )

    expected = []
    for key, timestamp, tiebreaker, _ in rows:
        window_values = [
            row[3]
            for row in rows
            if row[0] == key and 0 <= (timestamp - row[1]).total_seconds() <= 20
        ]
        non_null = [value for value in window_values if value is not None]
        mean = statistics.mean(non_null) if non_null else None
        expected.append(
            (
                key,
                timestamp,
                tiebreaker,
                len(non_null),
                mean,
                max(non_null, default=None),
            )
        )
    assert_same_rows(
        compute_rolling_stats(df, ["key"], "moment", ["tie"], "value", 20), expected
    )


def test_spans_split_and_gaps_are_reported_only_above_threshold(spark):
    rows = [
        ("a", timestamp_at(seconds)) for seconds in (0, 9, 9, 19, 29.000001, 60)
    ] + [("b", timestamp_at(5))]
    events_df = create_df(spark, rows, "key string, t timestamp")
    spans_df = merge_spans(events_to_spans(events_df, ["key"], "t"), ["key"], 10)
    expected_spans = [
        ("a", timestamp_at(0), timestamp_at(19), 4),
        ("a", timestamp_at(29.000001), timestamp_at(29.000001), 1),
        ("a", timestamp_at(60), timestamp_at(60), 1),
    ]
    assert_same_rows(
        spans_df, [*expected_spans, ("b", timestamp_at(5), timestamp_at(5), 1)]
    )
    expected_gaps = [
        ("a", timestamp_at(19), timestamp_at(29.000001), False),
        ("a", timestamp_at(29.000001), timestamp_at(60), False),
        ("b", timestamp_at(5), timestamp_at(70), True),
    ]
    assert_same_rows(
        find_gaps(events_df, ["key"], "t", 10, F.lit(timestamp_at(70))), expected_gaps
    )


def test_merge_spans_handles_nested_spans(spark):
    rows = [
        ("a", timestamp_at(0), timestamp_at(500), 9),
        ("a", timestamp_at(100), timestamp_at(100), 1),
        ("a", timestamp_at(510), timestamp_at(511), 2),
    ]
    spans_df = create_df(
        spark,
        rows,
        "key string, started_at timestamp, ended_at timestamp, events bigint",
    )
    assert_same_rows(
        merge_spans(spans_df, ["key"], 10),
        [("a", timestamp_at(0), timestamp_at(511), 12)],
    )
