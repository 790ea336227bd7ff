"""Timestamp arithmetic and time zone conversions.

Spark's calendar functions and interval arithmetic depend on the session time zone. These expressions use epoch
offsets and an explicit time zone instead, so their results are the same in every session.
"""

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    month,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

DEFAULT_TIMEZONE = "Pacific/Auckland"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def get_local_today(timezone: str) -> date:
    """Return the current date in the given time zone."""
    return datetime.now(ZoneInfo(timezone)).date()


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity, with full 64-bit precision."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def timestamp_literal(micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp constant that supports predicate pushdown."""
    return timestamp_micros(lit(micros).cast("long"))


def to_local_micros(ts: Column | str, timezone: str) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01 00:00 local time."""
    return unix_micros(from_utc_timestamp(ts, timezone))


def to_local_time(ts: Column | str, timezone: str) -> Column:
    """Convert a timestamp to local wall-clock time as a ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", to_local_micros(ts, timezone), expr(_NTZ_EPOCH))


def to_local_epoch_hour(ts: Column | str, timezone: str) -> Column:
    """Convert a timestamp to whole wall-clock hours since 1970-01-01 00:00 local time."""
    return to_epoch_hour(from_utc_timestamp(ts, timezone))


def epoch_hour_to_date(epoch_hour: Column) -> Column:
    """Return the date that contains the given epoch hour."""
    return date_from_unix_date(floor(epoch_hour / 24).cast("int"))


def local_date(ts: Column | str, timezone: str) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return epoch_hour_to_date(to_local_epoch_hour(ts, timezone))


def to_local_seconds(local_ts: Column) -> Column:
    """Convert a ``timestamp_ntz`` to wall-clock seconds since 1970-01-01 00:00."""
    return (local_ts - expr(_NTZ_EPOCH)).cast("long")


def local_seconds_to_timestamp(local_seconds: Column, timezone: str) -> Column:
    """Convert wall-clock seconds since 1970-01-01 00:00 local time to a timestamp.

    Ambiguous times resolve to the first occurrence, and times in a DST gap are shifted forward.
    """
    return to_utc_timestamp(timestamp_seconds(local_seconds), timezone)


def timestamp_at_local_hour(day: Column | str, timezone: str, hour: int = 0) -> Column:
    """Return the timestamp for ``hour`` o'clock local time on ``day``."""
    return local_seconds_to_timestamp(
        unix_date(day).cast("long") * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR,
        timezone,
    )


def to_epoch_hour(ts: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_seconds(ts) / SECONDS_PER_HOUR)


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(to_epoch_hour(ts) * SECONDS_PER_HOUR)


def micros_past_hour(ts: Column | str) -> Column:
    """Return the microseconds past the UTC hour. Timestamps with equal values are a whole number of hours apart."""
    return pmod(unix_micros(ts), lit(MICROS_PER_HOUR))


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add ``hours`` of elapsed time to a timestamp."""
    return timestamp_micros(unix_micros(ts) + hours * MICROS_PER_HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed hours from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_HOUR)


def to_month_index(day: Column | str) -> Column:
    """Convert a date to a sequential month index that increases by one each month."""
    return year(day) * 12 + month(day)
