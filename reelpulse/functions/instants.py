"""UTC timestamp arithmetic using epoch microseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period containing the timestamp; negative before the epoch."""
    epoch_micros = F.unix_micros(instant)
    period_micros = F.lit(period_seconds * MICROS_PER_SECOND)
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(instant: Column | str, period_seconds: int) -> Column:
    """Floor the timestamp to the start of its epoch-aligned period."""
    return F.timestamp_seconds(period_number(instant, period_seconds) * period_seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(period_number(instant, SECONDS_PER_DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def within_seconds(
    left: Column | str, right: Column | str, tolerance_seconds: int
) -> Column:
    """Return true if the absolute difference between two timestamps is at most ``tolerance_seconds``."""
    return F.abs(micros_between(left, right)) <= tolerance_seconds * MICROS_PER_SECOND


def iso_utc(instant: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. ``2025-03-01T08:05:09.120000+00:00``, omitting a zero fraction."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(instant),
        F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
    )
    iso_seconds = F.replace(
        F.substring_index(utc_ntz.cast("string"), ".", 1), F.lit(" "), F.lit("T")
    )
    micros = F.pmod(F.unix_micros(instant), F.lit(MICROS_PER_SECOND))
    fraction = F.when(micros > 0, F.lpad(micros.cast("string"), 6, "0"))
    return F.when(
        F.isnotnull(instant),
        F.concat(F.concat_ws(".", iso_seconds, fraction), F.lit("+00:00")),
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset. Return null for other formats and invalid dates.

    The offset is applied manually because Spark's cast only supports offsets up to 18 hours.
    """
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    offset = (
        F.substring(text, -5, 2).cast("bigint") * SECONDS_PER_HOUR
        + F.substring(text, -2, 2).cast("bigint") * SECONDS_PER_MINUTE
    )
    parsed_as_utc = F.concat(F.left(text, F.length(text) - 6), F.lit("Z")).try_cast(
        "timestamp"
    )
    offset_adjusted = F.timestamp_micros(
        F.unix_micros(parsed_as_utc) - sign * offset * MICROS_PER_SECOND
    )
    is_utc = text.endswith("+00:00") | text.endswith("Z")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.when(is_utc, text.try_cast("timestamp")).otherwise(offset_adjusted),
    )
