"""Train/test splitting and model evaluation against a naive baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and a single-row report comparing its test metric with the baseline's."""

    predictions: DataFrame
    report: DataFrame


def is_held_out(key: str, target: str) -> Column:
    """Flag about a fifth of the rows with a non-null target as test rows. Hashing only the key keeps the split stable."""
    return F.isnotnull(target) & (F.pmod(F.xxhash64(key), F.lit(FOLDS)) == 0)


def compare_to_baseline(
    test_df: DataFrame, metric: str, model: Column, baseline: Column
) -> DataFrame:
    """Return one row with the test row count and the model and baseline metrics, given as aggregate expressions."""
    return test_df.agg(
        F.lit(metric).alias("metric"),
        F.count("*").alias("tested"),
        model.alias("model"),
        baseline.alias("baseline"),
    )
