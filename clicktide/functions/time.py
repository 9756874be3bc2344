"""Arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.functions.numeric import integer_divide

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

# 9999-12-31 23:59:59.999 UTC, the latest timestamp with a four-digit year.
LAST_CALENDAR_MS = 253_402_300_799_999

EARLIEST_MS = -(2**63)
LATEST_MS = 2**63 - 1


def saturating_add_ms(time_ms: Column, delta_ms: int) -> Column:
    """Add ``delta_ms``, clamping to the int64 range. Use for timestamp comparisons only, not for output values."""
    if delta_ms >= 0:
        return F.when(time_ms > LATEST_MS - delta_ms, LATEST_MS).otherwise(
            time_ms + delta_ms
        )
    return F.when(time_ms < EARLIEST_MS - delta_ms, EARLIEST_MS).otherwise(
        time_ms + delta_ms
    )


def floor_to(time_ms: Column, step_ms: int) -> Column:
    """Round down to a multiple of ``step_ms``, including before 1970. Clamp to ``EARLIEST_MS`` on underflow."""
    would_underflow = time_ms < EARLIEST_MS + -EARLIEST_MS % step_ms
    return F.when(would_underflow, EARLIEST_MS).otherwise(
        time_ms - F.pmod(time_ms, F.lit(step_ms))
    )


def last_multiple(time_ms: Column, step_ms: int) -> Column:
    """Return the largest multiple of ``step_ms`` at or below ``time_ms``, or null on int64 overflow."""
    return F.try_subtract(time_ms, F.pmod(time_ms, F.lit(step_ms)))


def next_multiple(time_ms: Column, step_ms: int) -> Column:
    """Return the smallest multiple of ``step_ms`` above ``time_ms``, or null on int64 overflow."""
    return F.try_add(time_ms, step_ms - F.pmod(time_ms, F.lit(step_ms)))


def in_calendar_range(time_ms: Column) -> Column:
    """Check whether the timestamp falls in the years 1970 to 9999; false for null."""
    return time_ms.isNotNull() & time_ms.between(0, LAST_CALENDAR_MS)


def to_epoch_seconds(time_ms: Column) -> Column:
    return integer_divide(time_ms, F.lit(SECOND))


def event_time(time_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds; null outside the years 1970 to 9999."""
    return F.when(
        in_calendar_range(time_ms), F.timestamp_seconds(to_epoch_seconds(time_ms))
    )


def format_utc(time_ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC; null outside the years 1970 to 9999."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_ntz = epoch + F.expr("INTERVAL '1' SECOND") * to_epoch_seconds(time_ms)
    millis = F.lpad((time_ms % SECOND).cast("string"), 3, "0")
    return F.when(
        in_calendar_range(time_ms),
        F.concat(timestamp_ntz.cast("string"), F.lit("."), millis),
    )
