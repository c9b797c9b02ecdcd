"""Exact Pearson and Spearman correlations between columns with missing values."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.numbers import finite_or_null
from reelpulse.operators.joins import join_lookup
from reelpulse.operators.ordered import with_window_columns, group_sum, running_sum
from reelpulse.sources.scratch import stage

_SIDES = ("a", "b")


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute correlations for each pair of ``columns`` over the ``n`` rows where both are finite.

    Ties get their average rank. Both correlations are null if either column is constant in those rows.
    """
    pairs = list(combinations(columns, 2))
    numeric_df = df.select(
        *[finite_or_null(F.col(name).cast("double")).alias(name) for name in columns]
    )
    pair_structs = [
        F.struct(F.lit(pair_id).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b"))
        for pair_id, (a, b) in enumerate(pairs)
    ]
    joint_counts = stage(
        numeric_df.select(F.inline(F.array(*pair_structs)))
        .dropna()
        .groupBy("pair", *_SIDES)
        .count()
    )
    centred = stage(_centre_values_and_ranks(joint_counts))
    for side in _SIDES:
        side_lookup = centred.filter(F.col("side") == side).select(
            "pair",
            F.col("value").alias(side),
            F.col("deviation").alias(f"deviation_{side}"),
            F.col("rank").alias(f"rank_{side}"),
            "copies",
        )
        joint_counts = join_lookup(
            joint_counts, side_lookup, ["pair", side], "copies"
        ).drop("copies")

    all_pairs = df.sparkSession.range(len(pairs), numPartitions=1).select(
        F.col("id").cast("int").alias("pair")
    )
    correlations = (
        joint_counts.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("pair")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("n"),
            _cosine_similarity("deviation_a", "deviation_b").alias("pearson"),
            _cosine_similarity("rank_a", "rank_b").alias("spearman"),
        )
    )
    # A constant column's centred ranks are exactly zero, whereas its centred values may have rounding error.
    has_variance = F.isnotnull("spearman")
    fields = F.lit([list(pair) for pair in pairs])[F.col("pair")]
    return correlations.select(
        fields[0].alias("field_a"),
        fields[1].alias("field_b"),
        "n",
        F.when(has_variance, F.col("pearson")).alias("pearson"),
        "spearman",
    )


def _centre_values_and_ranks(joint_counts: DataFrame) -> DataFrame:
    """Return the mean-centred value and rank of each distinct value on each side of a pair."""
    values = joint_counts.unpivot(["pair", "count"], list(_SIDES), "side", "value")
    histogram = stage(
        values.groupBy("pair", "side", "value").agg(F.sum("count").alias("copies"))
    )
    frequency, value = F.col("copies"), F.col("value")
    totals = {
        "last_place": running_sum(frequency),
        "size": group_sum(frequency),
        "total": group_sum(frequency * value),
    }
    return with_window_columns(histogram, ["pair", "side"], ["value"], totals).select(
        "pair",
        "side",
        "value",
        "copies",
        (value - F.col("total") / F.col("size")).alias("deviation"),
        (F.col("last_place") - (frequency + F.col("size")) / 2).alias("rank"),
    )


def _cosine_similarity(a: str, b: str) -> Column:
    def weighted_dot(x: str, y: str) -> Column:
        return F.sum(F.col(x) * F.col(y) * F.col("count"))

    return F.try_divide(
        weighted_dot(a, b), F.sqrt(weighted_dot(a, a) * weighted_dot(b, b))
    )
