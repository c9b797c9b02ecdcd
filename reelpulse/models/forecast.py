"""Forecast each publisher's mean temperature one hour ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.instants import SECONDS_PER_HOUR
from reelpulse.models.daily_cycle import (
    evaluate_cycle,
    fit_cycle,
    aggregate_hourly,
    fourier_features,
    with_previous_hour,
)
from reelpulse.models.evaluation import EvaluationResult, compare_to_baseline
from reelpulse.sources.scratch import stage
from reelpulse.telemetry.readings import NORMAL_RANGES, PUBLISHER_KEYS
from reelpulse.telemetry.series import distinct_readings


def backtest(log: DataFrame, test_hours: int = 48) -> EvaluationResult:
    """Forecast each of the last ``test_hours`` as the previous hour's value plus the change in the daily cycle.

    The cycle is fitted on earlier hours. The baseline is a persistence (no-change) forecast. Temperatures outside the
    normal range are excluded from both training and testing.
    """
    in_range_df = log.filter(
        F.col("temperature").between(*NORMAL_RANGES["temperature"])
    )
    hourly_df = stage(
        aggregate_hourly(
            distinct_readings(in_range_df, ["temperature"]),
            PUBLISHER_KEYS,
            F.avg("temperature").alias("level"),
        )
    )
    last_hour = hourly_df.agg(F.max("hour")).first()[0] or 0
    is_test = F.col("hour") > last_hour - test_hours
    weights = fit_cycle(with_previous_hour(hourly_df.filter(~is_test), PUBLISHER_KEYS))

    hour_start = F.col("hour") * SECONDS_PER_HOUR
    seasonal_change = evaluate_cycle(
        weights,
        fourier_features(F.timestamp_seconds(hour_start + SECONDS_PER_HOUR // 2)),
    ) - evaluate_cycle(weights, F.col("before"))
    forecasts = with_previous_hour(
        hourly_df.filter(F.col("hour") >= last_hour - test_hours), PUBLISHER_KEYS
    ).select(
        *PUBLISHER_KEYS,
        F.timestamp_seconds(hour_start).alias("hour_start"),
        F.col("level").alias("actual"),
        F.col("before.level").alias("previous"),
        (F.col("before.level") + seasonal_change).alias("predicted"),
    )
    mae_exprs = [
        F.avg(F.abs(F.col(forecast_col) - F.col("actual")))
        for forecast_col in ("predicted", "previous")
    ]
    return EvaluationResult(
        forecasts, compare_to_baseline(forecasts, "mean absolute error", *mae_exprs)
    )
