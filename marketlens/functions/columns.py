"""Column expressions for event time, calendar buckets, labels and filters.

Event times arrive as epoch numbers (seconds, or milliseconds for marketing
events).  Calendar buckets are computed with exact integer arithmetic on the
epoch value, so they never depend on the session time zone: a business day
is the date at UTC+8 whatever clock the cluster runs on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
# The shop's business day runs on the UTC+8 clock.
BUSINESS_TZ_OFFSET_SECONDS = 8 * SECONDS_PER_HOUR
# Epoch seconds of the years 1 to 9999, which a timestamp can show.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, n: int) -> Column:
    """Exact integer floor division by a positive constant, also for negatives."""
    return _floor_div(col_(c), n)


def _floor_div(c: Column, n: int) -> Column:
    # (c - pmod(c, n)) is an exact multiple of n; dividing it is exact for
    # magnitudes below 2**53, which covers epoch milliseconds.
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("bigint")


def epoch_to_ts(c, unit: str = "s") -> Column:
    """Epoch seconds (``unit='s'``) or milliseconds (``'ms'``) to a timestamp; null outside the years 1 to 9999."""
    units = {"s": (F.timestamp_seconds, 1), "ms": (F.timestamp_millis, 1000)}
    if unit not in units:
        raise ValueError(f"unknown epoch unit {unit!r}")
    (convert, per_second), c = units[unit], col_(c)
    return convert(F.when(c.between(FIRST_SECOND * per_second, LAST_SECOND * per_second + per_second - 1), c))


def day_of(c, offset_seconds: int = 0, unit_per_second: int = 1) -> Column:
    """Calendar date of an epoch value on the clock ``offset_seconds`` from UTC."""
    c = col_(c)
    per_day = SECONDS_PER_DAY * unit_per_second
    shifted = c + F.lit(offset_seconds * unit_per_second)
    return F.date_from_unix_date(_floor_div(shifted, per_day).cast("int"))


def utc_day(c, unit_per_second: int = 1) -> Column:
    return day_of(c, 0, unit_per_second)


def business_day(c, unit_per_second: int = 1) -> Column:
    """Date of the event at UTC+8, the shop's business day."""
    return day_of(c, BUSINESS_TZ_OFFSET_SECONDS, unit_per_second)


def hour_start(c) -> Column:
    """Start of the UTC hour of an epoch-seconds value, as a timestamp."""
    return F.timestamp_seconds(_floor_div(col_(c), SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def local_datetime(c, offset_seconds: int = 0) -> Column:
    """Wall-clock date-time (``timestamp_ntz``) of an epoch-seconds value at UTC+offset.

    Built from the date and the second of day, so the session zone plays no part.
    """
    shifted = col_(c) + F.lit(offset_seconds)
    days = _floor_div(shifted, SECONDS_PER_DAY)
    second_of_day = shifted - days * SECONDS_PER_DAY
    return (F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), second_of_day.cast("decimal(18,6)")))


def local_hour(c, offset_seconds: int = BUSINESS_TZ_OFFSET_SECONDS) -> Column:
    """Wall-clock hour (``timestamp_ntz``) of an epoch-seconds value at UTC+offset."""
    return local_datetime(_floor_div(col_(c), SECONDS_PER_HOUR) * SECONDS_PER_HOUR, offset_seconds)


def window_label(c, fmt: str = "yyyy-MM-dd HH:mm:ss.S", offset_seconds: int = 0) -> Column:
    """Render an epoch-seconds window bound as text on the UTC+offset clock.

    The default format matches ``2026-03-02 01:00:00.0``; use
    ``yyyy/MM/dd-HH:mm:ss`` for the compact label.
    """
    return F.date_format(local_datetime(c, offset_seconds), fmt)


def alert_message(template: str, *cols) -> Column:
    """Alert text from a ``printf``-style template and columns."""
    return F.format_string(template, *[col_(c) for c in cols])


def keep_events(c, value: str) -> Column:
    """Case-sensitive equality predicate; null never matches."""
    return col_(c) == F.lit(value)


def drop_events(c, value: str) -> Column:
    """Keep rows whose value is not exactly ``value``; nulls are kept."""
    return ~col_(c).eqNullSafe(F.lit(value))


def is_one_of(c, values) -> Column:
    """Exact membership; null is never a member."""
    return F.coalesce(col_(c).isin(list(values)), F.lit(False))
