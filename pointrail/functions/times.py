"""Time arithmetic on epoch milliseconds. Nothing here depends on the session's time zone."""

from __future__ import annotations

import functools
import zoneinfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    split,
    timestamp_millis,
    try_make_timestamp,
    unix_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_to(value: Column, size: int | Column) -> Column:
    """Round the integer ``value`` down to a multiple of ``size``."""
    return value - pmod(value, lit(size))


def floor_divide(value: Column, divisor: int | Column) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def format_duration(ms: int) -> str:
    """Format a duration as an interval string for Spark's window and watermark functions."""
    return f"{ms} milliseconds"


def date_from_ms(ms: Column) -> Column:
    """Convert epoch milliseconds to a calendar date."""
    return date_from_unix_date(floor_divide(ms, DAY_MS).cast("int"))


def format_timestamp_ms(ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.SSS``."""

    def format_field(unit: int, period: int, digits: int) -> Column:
        return lpad(
            floor_divide(pmod(ms, lit(period)), unit).cast("string"), digits, "0"
        )

    time = concat_ws(
        ":",
        format_field(HOUR_MS, DAY_MS, 2),
        format_field(MINUTE_MS, HOUR_MS, 2),
        format_field(SECOND_MS, MINUTE_MS, 2),
    )
    return concat(
        date_from_ms(ms).cast("string"),
        lit(" "),
        time,
        lit("."),
        format_field(1, SECOND_MS, 3),
    )


def wall_clock_ms(ms: Column, zone: Column) -> Column:
    """Convert the instant ``ms`` to wall-clock time in ``zone``, in milliseconds since 1970."""
    return unix_millis(from_utc_timestamp(timestamp_millis(ms), _to_jvm_zone(zone)))


def is_iana_zone(zone: Column) -> Column:
    """Return whether ``zone`` exactly matches an IANA time zone name that Spark supports.

    Spark alone would also accept offsets and abbreviations such as ``+02:00`` or ``PST``.
    """
    is_iana_name = array_contains(split(lit(_iana_names()), " "), zone)
    dummy_timestamp_parts = [lit(part) for part in (2000, 1, 1, 12, 0, 0)]
    return (
        is_iana_name
        & try_make_timestamp(*dummy_timestamp_parts, _to_jvm_zone(zone)).isNotNull()
    )


@functools.cache
def _iana_names() -> str:
    return " ".join(sorted(zoneinfo.available_timezones()))


def _to_jvm_zone(zone: Column) -> Column:
    """Map ``ROC``, the one IANA alias missing from the JVM's zone database, to ``Asia/Taipei``."""
    return when(zone == "ROC", "Asia/Taipei").otherwise(zone)
