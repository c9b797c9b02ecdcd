"""Tests for join, graph, correlation and sketch operators against brute-force results."""

from __future__ import annotations

import collections
import math
import random
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from reelpulse.operators import profiling
from reelpulse.operators.centrality import page_rank
from reelpulse.operators.components import connected_components
from reelpulse.operators.correlation import compute_correlations
from reelpulse.operators.joins import join_lookup
from reelpulse.operators.sketches import frequent_items
from reelpulse.session import setting
from reelpulse.sources.scratch import Workspace
from tests.support import assert_same_rows, create_df, rows_of


def create_teams_df(spark, teams: list[list[str] | None]):
    return create_df(spark, [(team,) for team in teams], "members array<string>")


@pytest.mark.parametrize(
    ("hot_keys", "threshold"), [(1, "-1"), (100, "-1"), (1, "10m")]
)
def test_lookup_join_matches_inner_join_regardless_of_broadcast_settings(
    spark, hot_keys, threshold
):
    facts_df = create_df(
        spark,
        [("a", 1), ("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)],
        "key string, fact int",
    )
    lookup_df = create_df(
        spark, [("a", 3), ("b", 1), ("d", 0), (None, 1)], "key string, facts bigint"
    )
    expected = [("a", 1, 3), ("a", 1, 3), ("a", 2, 3), ("b", 3, 1)]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        assert_same_rows(
            join_lookup(facts_df, lookup_df, ["key"], "facts", hot_keys), expected
        )


def test_connected_components_with_long_chain_star_and_isolated_node(spark):
    chain = random.Random(7).sample([f"c{i:03}" for i in range(100)], 100)
    spokes = [f"s{i:02}" for i in range(50)]
    teams = [
        *map(list, zip(chain, chain[1:])),
        *[["the hub", spoke] for spoke in spokes],
    ]
    teams += [["loner"], ["loner"], [], None]
    expected = [(node, "c000", 100) for node in chain] + [
        (node, "s00", 51) for node in [*spokes, "the hub"]
    ]
    assert_same_rows(
        connected_components(create_teams_df(spark, teams)),
        [*expected, ("loner", "loner", 1)],
    )


@pytest.mark.parametrize("large_team", [99, 4])
def test_page_rank_with_sharded_hub_and_overlapping_large_cliques(spark, large_team):
    cliques = [
        *map(list, ["abcdefg", "gfedcba", "abcdefh", "efxij", "ab", "bm"]),
        [*"aklm", "hub"],
    ]
    hub_edges = [["hub", f"n{i}"] for i in range(20)]
    teams = [
        *cliques,
        *hub_edges,
        ["n1", "n2", "x"],
        ["x", "n2"],
        ["y", "z"],
        ["loner"],
    ]
    neighbors = collections.defaultdict(set)
    for team in teams[:-1]:
        for member in team:
            neighbors[member] |= set(team) - {member}
    scores = dict.fromkeys(neighbors, 1 / len(neighbors))
    for _ in range(20):
        contributions = {
            node: score / len(neighbors[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(contributions[neighbor] for neighbor in neighbors[node])
            for node in scores
        }
    expected = [(node, len(neighbors[node]), score) for node, score in scores.items()]
    assert_same_rows(
        page_rank(
            create_teams_df(spark, teams), 20, 0.85, large_team, edges_per_shard=3
        ),
        expected,
    )


def test_page_rank_avoids_pair_explosion_for_large_near_duplicate_cliques(spark):
    nodes = [f"d{i}" for i in range(50_000)]
    ranks_df = page_rank(
        create_teams_df(spark, [nodes, [*nodes[1:], "newcomer"]]), 2, 0.85
    )
    assert_same_rows(
        ranks_df.groupBy("degree").count(), [(49_999, 2), (50_000, 49_999)]
    )
    assert ranks_df.groupBy().sum("score").first()[0] == pytest.approx(1)


def test_page_rank_staged_rows_are_bounded_by_node_count_for_half_overlapping_cliques(
    spark,
):
    nodes = [f"d{i}" for i in range(30_000)]
    original_stage = Workspace.stage
    row_counts = []

    def stage_spy(workspace: Workspace, df):
        row_counts.append((staged_df := original_stage(workspace, df)).count())
        return staged_df

    with mock.patch.object(Workspace, "stage", stage_spy):
        ranks_df = page_rank(
            create_teams_df(spark, [nodes[:20_000], nodes[10_000:]]), 2, 0.85
        )
    assert_same_rows(
        ranks_df.groupBy("degree").count(), [(19_999, 20_000), (29_999, 10_000)]
    )
    assert (
        ranks_df.groupBy().sum("score").first()[0] == pytest.approx(1)
        and max(row_counts) == 30_000
    )


def test_correlations_with_ties_missing_values_and_constant_columns(spark):
    rng = random.Random(8)
    rows = [
        (
            float(x // 9),
            rng.choice([None, math.inf, math.nan, x * x, 5.0, 1e9]),
            0.1,
            None,
        )
        for x in range(300)
    ]
    df = create_df(spark, rows, "x double, y double, flat double, void double")
    correlations_df = compute_correlations(df, df.columns)
    finite_pairs = pd.DataFrame(
        [row[:2] for row in rows if row[1] is not None and math.isfinite(row[1])]
    )
    expected = [
        (
            "x",
            "y",
            len(finite_pairs),
            finite_pairs.corr().loc[0, 1],
            finite_pairs.rank().corr().loc[0, 1],
        ),
        ("x", "flat", 300, None, None),
        ("y", "flat", len(finite_pairs), None, None),
        *[(name, "void", 0, None, None) for name in ("x", "y", "flat")],
    ]
    assert_same_rows(correlations_df, expected)


def test_frequent_items_stay_within_error_bounds_when_sketch_overflows(spark):
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.25))}" for _ in range(60_000)] + [
        "on the edge"
    ] * 1200
    words = rng.sample(words, len(words)) + [
        f"once{i}" for i in range(120_000 - len(words))
    ]
    exact_counts = collections.Counter(words)
    estimates = rows_of(
        frequent_items(
            create_df(spark, [(word,) for word in words], "word string"), "word", 0.01
        )
    )
    assert {word for word, count in exact_counts.items() if count >= 1200} <= {
        word for word, _, _ in estimates
    }
    for word, estimate, total in estimates:
        assert (
            total == 120_000
            and exact_counts[word] >= 600
            and 0 <= estimate - exact_counts[word] <= 600
        )


def test_frequent_items_handles_empty_input_with_empty_shuffle_partitions(spark):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert (
            rows_of(frequent_items(create_df(spark, [], "word string"), "word", 0.01))
            == []
        )


def test_cardinality_is_within_five_percent(spark):
    columns = [
        "string(id) AS many",
        "string(id % 3) AS few",
        "' ' AS blank",
        "id % 7 AS `a.b`",
    ]
    df = spark.range(90_000).selectExpr(*columns)
    profile = {
        field: stats for field, *stats in rows_of(profiling.profile_cardinality(df))
    }
    assert profile == {
        "many": [90_000, pytest.approx(90_000, rel=0.05)],
        "few": [90_000, 3],
        "blank": [0, 0],
        "a.b": [90_000, 7],
    }
