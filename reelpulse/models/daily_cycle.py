"""Model fleet-wide daily seasonality with harmonic regression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.instants import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_number,
)
from reelpulse.sources.scratch import cached

# The daily cycle is a weighted sum of Fourier terms with 24-hour and 12-hour periods.
HARMONICS = {
    "sin_1": (F.sin, 1),
    "cos_1": (F.cos, 1),
    "sin_2": (F.sin, 2),
    "cos_2": (F.cos, 2),
}
# Changes above this multiple of the mean absolute change are treated as faults and excluded from training.
OUTLIER_STEP_FACTOR = 4
# The ridge penalty, in equivalent hours of data. It keeps the cycle flat when there is little training data.
PRIOR_HOURS = 1.0


def fourier_features(timestamp: Column) -> dict[str, Column]:
    """Return the value of each Fourier term at a timestamp."""
    angle = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) * (
        2 * math.pi / SECONDS_PER_DAY
    )
    return {
        name: trig_fn(angle * frequency)
        for name, (trig_fn, frequency) in HARMONICS.items()
    }


def aggregate_hourly(
    readings: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the given aggregates and the mean of each Fourier feature per key and ``hour`` since the epoch."""
    features = [
        F.avg(feature).alias(name)
        for name, feature in fourier_features(F.col("sent_at")).items()
    ]
    return readings.groupBy(
        *keys, period_number("sent_at", SECONDS_PER_HOUR).alias("hour")
    ).agg(*aggregates, *features)


def with_previous_hour(hourly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the previous hour's ``level`` and Fourier features as a ``before`` struct, dropping rows without that hour."""
    previous = F.lag(F.struct("hour", "level", *HARMONICS)).over(
        Window.partitionBy(*keys).orderBy("hour")
    )
    return hourly_df.withColumn("before", previous).filter(
        F.col("before.hour") == F.col("hour") - 1
    )


def fit_cycle(lagged_df: DataFrame) -> dict[str, float]:
    """Fit Fourier coefficients to the output of ``with_previous_hour``. Differencing removes each sensor's baseline."""
    level_diff = F.col("level") - F.col("before.level")
    feature_diffs = F.array(
        *[F.col(name) - F.col(f"before.{name}") for name in HARMONICS]
    )
    with cached(
        lagged_df.select(
            level_diff.alias("label"), array_to_vector(feature_diffs).alias("features")
        )
    ) as examples:
        n_examples, mean_abs_diff = examples.agg(
            F.count("*"), F.avg(F.abs("label"))
        ).first()
        if not mean_abs_diff:
            return dict.fromkeys(HARMONICS, 0.0)
        ridge = LinearRegression(solver="normal", regParam=PRIOR_HOURS / n_examples)
        model = ridge.fit(
            examples.filter(F.abs("label") <= OUTLIER_STEP_FACTOR * mean_abs_diff)
        )
    # Round off floating-point noise that depends on summation order.
    return {
        name: round(float(weight), 6)
        for name, weight in zip(HARMONICS, model.coefficients)
    }


def evaluate_cycle(
    weights: Mapping[str, float], features: Mapping[str, Column] | Column
) -> Column:
    """Return the value of the daily cycle, given the Fourier features as a mapping or a struct."""
    return sum(features[name] * weight for name, weight in weights.items())
