"""Time series analysis of the publishers' logs. The log may contain duplicate rows; every function counts each row once."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.instants import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
    period_number,
    period_start,
    utc_date,
)
from reelpulse.functions.numbers import finite_or_null, is_finite
from reelpulse.operators.ordered import with_window_columns, next_value, last_non_null
from reelpulse.operators.rolling import compute_rolling_stats
from reelpulse.operators.runs import AggregateSpec, collapse_runs
from reelpulse.sources.scratch import stage
from reelpulse.telemetry.readings import (
    READING_KEYS,
    MEASURES,
    PUBLISHER_KEYS,
    classify_range,
)

SENDING_ORDER = ["sent_at", "seq"]
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def distinct_readings(log: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Return deduplicated readings with the given measures, replacing NaN and infinite values with null."""
    return log.select(
        *READING_KEYS, *[finite_or_null(F.col(name)).alias(name) for name in measures]
    ).distinct()


def unpivot_measures(readings: DataFrame) -> DataFrame:
    """Unpivot deduplicated readings to one row per reading and ``measure``, dropping rows with a null ``value``."""
    return readings.unpivot(READING_KEYS, MEASURES, "measure", "value").filter(
        F.isnotnull("value")
    )


def classify_measure_range() -> Column:
    """Classify each value from ``unpivot_measures`` as ``low``, ``normal`` or ``high``."""
    return F.coalesce(
        *[
            F.when(F.col("measure") == name, classify_range(F.col("value"), name))
            for name in MEASURES
        ]
    )


def find_publisher_runs(log: DataFrame) -> DataFrame:
    """Return each publisher's runs between restarts, with a count of missing sequence numbers per run."""
    readings = stage(distinct_readings(log, []))
    runs = collapse_runs(
        readings,
        PUBLISHER_KEYS,
        SENDING_ORDER,
        F.col("seq"),
        operator.lt,
        _run_extent_aggregates(),
    )
    return runs.select(
        *PUBLISHER_KEYS,
        "run_no",
        F.col("sent_at").alias("started_at"),
        "ended_at",
        F.col("first_state").alias("first_seq"),
        F.col("last_state").alias("last_seq"),
        "readings",
        (F.col("last_state") - F.col("first_state") - F.col("readings") + 1).alias(
            "missing"
        ),
    )


def compute_hourly_stats(readings: DataFrame) -> DataFrame:
    """Aggregate the output of ``distinct_readings`` by sensor and UTC hour."""
    return readings.groupBy(
        "sensor_id", period_start("sent_at", SECONDS_PER_HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.min("voltage").alias("min_voltage"),
    )


def compute_rolling_temperature(
    log: DataFrame, seconds: int = 10 * SECONDS_PER_MINUTE
) -> DataFrame:
    """For each reading, compute its sensor's mean and maximum temperature over a trailing window of ``seconds``."""
    readings = stage(distinct_readings(log, ["temperature"]))
    rolling_stats = compute_rolling_stats(
        readings, ["sensor_id"], "sent_at", ["edge_node", "seq"], "temperature", seconds
    )
    return rolling_stats.withColumnsRenamed(
        {"mean": "avg_temperature", "maximum": "max_temperature"}
    )


def find_out_of_range_episodes(log: DataFrame) -> DataFrame:
    """Find runs of consecutive values that are all above or all below the normal range, per publisher and measure."""
    values = unpivot_measures(stage(distinct_readings(log)))
    # Null for in-range values. These also form runs, which are filtered out at the end.
    is_high = F.when(
        classify_measure_range() != "normal", classify_measure_range() == "high"
    )
    min_max_aggregates = {
        "lowest": (F.min, F.col("value")),
        "highest": (F.max, F.col("value")),
    }
    series_keys = [*PUBLISHER_KEYS, "measure"]
    runs = collapse_runs(
        values,
        series_keys,
        SENDING_ORDER,
        is_high,
        F.equal_null,
        _run_extent_aggregates() | min_max_aggregates,
    )
    is_high_run = F.col("first_state")
    return runs.filter(is_high_run.isNotNull()).select(
        *series_keys,
        F.col("sent_at").alias("started_at"),
        F.col("seq").alias("first_seq"),
        "ended_at",
        F.when(is_high_run, "high").otherwise("low").alias("side"),
        "readings",
        F.when(is_high_run, F.col("highest"))
        .otherwise(F.col("lowest"))
        .alias("extreme"),
    )


def forward_fill(log: DataFrame) -> DataFrame:
    """Forward-fill null measures per publisher. The ``filled`` column counts the values filled in each reading."""
    last_known_cols = {f"known_{name}": last_non_null(F.col(name)) for name in MEASURES}
    with_last_known = with_window_columns(
        stage(distinct_readings(log)), PUBLISHER_KEYS, SENDING_ORDER, last_known_cols
    )
    filled_count = sum(
        (F.isnull(name) & F.isnotnull(f"known_{name}")).cast("int") for name in MEASURES
    )
    filled_measures = [
        F.coalesce(name, f"known_{name}").alias(name) for name in MEASURES
    ]
    return with_last_known.select(
        *READING_KEYS, *filled_measures, filled_count.alias("filled")
    )


def resample_readings(
    log: DataFrame,
    step_seconds: int = 5 * SECONDS_PER_MINUTE,
    max_gap_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Resample each publisher's measures at multiples of ``step_seconds`` (``grid_at``), dropping all-null grid points.

    Values sent exactly at a grid point are averaged. Otherwise the measure is linearly interpolated between the nearest
    values on either side, unless they are more than ``max_gap_seconds`` apart. Each timestamp generates the grid points
    from itself up to, but excluding, the next timestamp, which avoids duplicates. Long gaps generate no extra rows.
    """
    means = [F.avg(name).alias(name) for name in MEASURES]
    per_timestamp = (
        distinct_readings(log).groupBy(*PUBLISHER_KEYS, "sent_at").agg(*means)
    )
    points = {
        name: F.when(F.isnotnull(name), F.struct("sent_at", F.col(name).alias("value")))
        for name in MEASURES
    }
    neighbour_cols = {
        f"{name}_before": last_non_null(point) for name, point in points.items()
    }
    neighbour_cols |= {
        f"{name}_after": last_non_null(point, backwards=True)
        for name, point in points.items()
    }
    with_neighbours = with_window_columns(
        stage(per_timestamp),
        PUBLISHER_KEYS,
        ["sent_at"],
        neighbour_cols | {"next_at": next_value(F.col("sent_at"))},
    )

    def is_within_max_gap(start: Column, end: Column) -> Column:
        return micros_between(start, end) <= max_gap_seconds * MICROS_PER_SECOND

    def interpolate_measure(name: str) -> Column:
        before = F.coalesce(points[name], f"{name}_before")
        after = F.col(f"{name}_after")
        elapsed_fraction = micros_between(
            before["sent_at"], "grid_at"
        ) / micros_between(before["sent_at"], after["sent_at"])
        interpolated = (
            before["value"] + (after["value"] - before["value"]) * elapsed_fraction
        )
        exact_match = F.when(before["sent_at"] == F.col("grid_at"), before["value"])
        return exact_match.when(
            is_within_max_gap(before["sent_at"], after["sent_at"]), interpolated
        ).alias(name)

    sent_at = F.col("sent_at")
    grid_at = F.col("grid_at")
    interval_end = F.when(
        is_within_max_gap(sent_at, F.col("next_at")), F.col("next_at")
    ).otherwise(sent_at)
    steps = F.explode(
        F.sequence(
            period_number(sent_at, step_seconds),
            period_number(interval_end, step_seconds),
        )
    )
    grid = with_neighbours.withColumn("step", steps).withColumn(
        "grid_at", F.timestamp_seconds(F.col("step") * step_seconds)
    )
    in_interval = grid.filter(
        (grid_at == sent_at) | (grid_at > sent_at) & (grid_at < interval_end)
    )
    return in_interval.select(
        *PUBLISHER_KEYS, "grid_at", *map(interpolate_measure, MEASURES)
    ).dropna("all", subset=MEASURES)


def estimate_daily_quantiles(log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate daily fleet-wide percentiles of each measure, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx("value", list(PERCENTILES.values()), accuracy)
    return (
        unpivot_measures(distinct_readings(log))
        .groupBy(utc_date("sent_at").alias("reading_date"), "measure")
        .agg(
            F.count("*").alias("n"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def fit_battery_drain(
    log: DataFrame, min_readings: int = 10, min_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Fit a least-squares voltage trend for each publisher with at least ``min_readings`` spanning ``min_seconds`` or more."""
    epoch_days = F.unix_micros("sent_at") / (SECONDS_PER_DAY * MICROS_PER_SECOND)
    voltage = F.col("voltage")
    slope = F.when(F.min(voltage) == F.max(voltage), 0.0).otherwise(
        F.regr_slope(voltage, epoch_days)
    )
    fits = (
        distinct_readings(log.filter(is_finite(voltage)), ["voltage"])
        .groupBy(*PUBLISHER_KEYS)
        .agg(
            F.count("*").alias("readings"),
            micros_between(F.min("sent_at"), F.max("sent_at")).alias("span"),
            slope.alias("volts_per_day"),
            (F.avg(voltage) + slope * (F.max(epoch_days) - F.avg(epoch_days))).alias(
                "voltage_now"
            ),
        )
    )
    valid_fits = fits.filter(
        (F.col("readings") >= min_readings)
        & (F.col("span") >= min_seconds * MICROS_PER_SECOND)
    )
    return valid_fits.drop("span").withColumn(
        "voltage_in_7d", F.col("voltage_now") + 7 * F.col("volts_per_day")
    )


def _run_extent_aggregates() -> dict[str, AggregateSpec]:
    return {"ended_at": (F.max, F.col("sent_at")), "readings": (F.sum, F.lit(1))}
