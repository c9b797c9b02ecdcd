"""Detect sensor faults that fixed range checks miss, using per-publisher baselines.

A ``stuck`` sensor repeats a value for an improbably long run. A ``spike`` differs from both neighbours by far more than
the typical step. A ``drift`` deviates from the typical level for hours, after removing daily seasonality. Baselines use
medians and geometric means, which are robust to these faults. The fleet median is a lower bound for short histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.instants import SECONDS_PER_HOUR, period_number, within_seconds
from reelpulse.models.daily_cycle import (
    HARMONICS,
    evaluate_cycle,
    fit_cycle,
    aggregate_hourly,
    with_previous_hour,
)
from reelpulse.operators.blocks import repartition_by_row_count
from reelpulse.operators.joins import join_lookup
from reelpulse.operators.ordered import (
    with_window_columns,
    last_non_null,
    running_max,
    running_sum,
)
from reelpulse.sources.scratch import stage
from reelpulse.telemetry.readings import READING_KEYS, MEASURES, PUBLISHER_KEYS
from reelpulse.telemetry.series import (
    SENDING_ORDER,
    distinct_readings,
    unpivot_measures,
    classify_measure_range,
)

SERIES_KEYS = [*PUBLISHER_KEYS, "measure"]
# Voltage is excluded because normal battery discharge is not drift.
DRIFTING_MEASURES = ("temperature", "humidity")

# A run of equal values is flagged as stuck when its surprisal, -log10(probability), reaches this threshold.
STUCK_SURPRISAL_THRESHOLD = 6.0
# A multiple of the geometric mean step size. For Gaussian noise, 10 corresponds to 7.5 standard deviations.
SPIKE_STEP_FACTOR = 10.0
NEIGHBOUR_SECONDS = 2 * SECONDS_PER_HOUR
DRIFT_DEVIATIONS = 7.0
DRIFT_HOURS = 2


def detect_faults(log: DataFrame) -> DataFrame:
    """Return one row per fault with its time range, reading count, worst ``value`` and whether it is ``within_range``.

    ``severity`` is 1 at the fault type's detection threshold and increases with the strength of the anomaly.
    """
    row_count = log.count()
    readings = stage(
        distinct_readings(repartition_by_row_count(log, row_count, *READING_KEYS))
    )
    faults = _detect_stuck_and_spikes(readings).unionByName(
        _detect_drifts(unpivot_measures(readings), row_count)
    )
    return faults.select(
        *SERIES_KEYS,
        "fault",
        "started_at",
        "ended_at",
        "readings",
        "value",
        F.round("severity", 3).alias("severity"),
        (classify_measure_range() == "normal").alias("within_range"),
    )


def _detect_stuck_and_spikes(readings: DataFrame) -> DataFrame:
    runs = stage(_collapse_equal_value_runs(readings))
    has_repeats = F.col("readings") > 1
    baselines = runs.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("runs"),
        ((F.count_if(has_repeats) + 1) / (F.count("*") + 2)).alias("repeat_chance"),
        F.exp(F.avg(F.log("step"))).alias("usual"),
    )
    stuck_severity = (
        -F.log10("repeat_chance") * (F.col("readings") - 1) / STUCK_SURPRISAL_THRESHOLD
    )
    spike_severity = F.try_divide(F.col("leap"), F.col("usual") * SPIKE_STEP_FACTOR)
    return (
        join_lookup(
            runs.filter(has_repeats | F.isnotnull("leap")),
            _floor_at_fleet_median(baselines),
            SERIES_KEYS,
            "runs",
        )
        .withColumn("fault", F.when(has_repeats, "stuck").otherwise("spike"))
        .withColumn(
            "severity", F.when(has_repeats, stuck_severity).otherwise(spike_severity)
        )
        .filter(F.col("severity") >= 1)
        .select(
            *SERIES_KEYS,
            "fault",
            "started_at",
            "ended_at",
            "readings",
            "value",
            "severity",
        )
    )


def _collapse_equal_value_runs(readings: DataFrame) -> DataFrame:
    """Run-length encode each series, including single-reading runs. The three measures share one shuffle."""
    window_cols, run_start_cols = {}, {}
    for name in MEASURES:
        point = F.when(
            F.isnotnull(name), F.struct("sent_at", F.col(name).alias("value"))
        )
        window_cols[f"{name}_before"] = last_non_null(point)
        window_cols[f"{name}_after"] = last_non_null(point, backwards=True)
        window_cols[f"{name}_place"] = running_sum(F.isnotnull(name).cast("int"))
        is_run_start = F.isnotnull(name) & ~F.equal_null(name, f"{name}_before.value")
        run_start_cols[f"{name}_start"] = running_max(
            F.when(is_run_start, F.struct(f"{name}_place", "sent_at"))
        )
    windowed_df = with_window_columns(
        readings, PUBLISHER_KEYS, SENDING_ORDER, window_cols, run_start_cols
    )
    return (
        windowed_df.select(
            *PUBLISHER_KEYS, F.inline(F.array(*map(_current_run_stats, MEASURES)))
        )
        .filter("closes")
        .drop("closes")
    )


def _current_run_stats(name: str) -> Column:
    """Return a struct describing a measure's run up to the current reading.

    ``step`` is the absolute difference from the next value. ``leap`` is the smaller absolute difference from the two
    neighbours, and is null unless the reading is a local extremum.
    """
    value, position_col = F.col(name), f"{name}_place"
    before, after, start = (
        F.col(f"{name}_{suffix}") for suffix in ("before", "after", "start")
    )
    prev_diff, next_diff = (
        F.when(
            within_seconds("sent_at", neighbour["sent_at"], NEIGHBOUR_SECONDS),
            value - neighbour["value"],
        )
        for neighbour in (before, after)
    )
    return F.struct(
        F.lit(name).alias("measure"),
        (value.isNotNull() & ~value.eqNullSafe(after["value"])).alias("closes"),
        start["sent_at"].alias("started_at"),
        F.col("sent_at").alias("ended_at"),
        (F.col(position_col) - start[position_col] + 1).alias("readings"),
        value.alias("value"),
        F.abs(next_diff).alias("step"),
        F.when(
            prev_diff * next_diff > 0, F.least(F.abs(prev_diff), F.abs(next_diff))
        ).alias("leap"),
    )


def _detect_drifts(readings: DataFrame, row_count: int) -> DataFrame:
    """Detect drifts in ``row_count`` readings. Windows hold one row per series and hour, whatever the sampling rate."""
    period_aggs = [
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("ended_at"),
        F.count("*").alias("readings"),
    ]
    measure = F.col("measure")
    trimmed_mean = (F.sum("value") - F.min("value") - F.max("value")) / (
        F.count("*") - 2
    )
    level = (
        F.when(F.count("*") > 2, trimmed_mean).otherwise(F.avg("value")).alias("level")
    )
    eligible_df = readings.filter(measure.isin(*DRIFTING_MEASURES))
    partitioned_df = repartition_by_row_count(
        eligible_df,
        row_count,
        *PUBLISHER_KEYS,
        period_number("sent_at", SECONDS_PER_HOUR),
    )
    hourly_df = repartition_by_row_count(
        stage(aggregate_hourly(partitioned_df, SERIES_KEYS, level, *period_aggs)),
        row_count,
        *SERIES_KEYS,
    )
    cycles = {
        name: fit_cycle(
            with_previous_hour(hourly_df.filter(measure == name), SERIES_KEYS)
        )
        for name in DRIFTING_MEASURES
    }
    seasonal_terms = [
        F.when(measure == name, evaluate_cycle(weights, F.struct(*HARMONICS)))
        for name, weights in cycles.items()
    ]
    series_window = Window.partitionBy(*SERIES_KEYS)
    deviations = (
        hourly_df.withColumn("adjusted", F.col("level") - F.coalesce(*seasonal_terms))
        .withColumn(
            "deviation", F.col("adjusted") - F.median("adjusted").over(series_window)
        )
        .withColumn("usual", F.median(F.abs("deviation")).over(series_window))
    )
    severity = F.try_divide(F.abs("deviation"), F.col("usual") * DRIFT_DEVIATIONS)
    run_id = F.col("hour") - F.row_number().over(series_window.orderBy("hour"))
    return (
        _floor_at_fleet_median(deviations)
        .withColumn("severity", severity)
        .filter(F.col("severity") >= 1)
        .withColumn("stretch", run_id)
        .groupBy(*SERIES_KEYS, "stretch")
        .agg(
            F.lit("drift").alias("fault"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.max_by("level", "severity").alias("value"),
            F.max("severity").alias("severity"),
            F.count("*").alias("hours"),
        )
        .filter(F.col("hours") >= DRIFT_HOURS)
        .drop("stretch", "hours")
    )


def _floor_at_fleet_median(df: DataFrame) -> DataFrame:
    """Clamp ``usual`` to at least the fleet median. The broadcast table has only one row per measure."""
    df = stage(df)
    medians = df.groupBy("measure").agg(
        F.percentile_approx("usual", 0.5).alias("fleet")
    )
    return (
        df.join(F.broadcast(medians), "measure")
        .withColumn("usual", F.greatest("usual", "fleet"))
        .drop("fleet")
    )
