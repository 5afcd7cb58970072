"""UTC arithmetic on timestamp columns, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def slot(time_column: str, slot_seconds: int) -> Column:
    """Return the index of the slot containing ``time_column``, counting slots of ``slot_seconds`` from the epoch."""
    return F.expr(f"floor(unix_seconds({time_column}) / {slot_seconds})")


def slots_around(time_column: str, tolerance_seconds: int, slot_seconds: int) -> Column:
    """Return an array of the indexes of all slots overlapping ``time_column`` +/- ``tolerance_seconds``, inclusive."""
    epoch_seconds = f"unix_seconds({time_column})"
    return F.expr(
        f"sequence(floor(({epoch_seconds} - {tolerance_seconds}) / {slot_seconds}), floor(({epoch_seconds} + {tolerance_seconds}) / {slot_seconds}))"
    )


def slot_start(time_column: str, slot_seconds: int) -> Column:
    """Round ``time_column`` down to a multiple of ``slot_seconds``."""
    return F.timestamp_seconds(slot(time_column, slot_seconds) * slot_seconds)


def utc_day(time_column: str) -> Column:
    """Return the UTC date of ``time_column``."""
    return F.date_from_unix_date(slot(time_column, DAY).cast("int"))


def format_utc(time_column: str) -> Column:
    """Format ``time_column`` in the camera format, ``yyyy-MM-dd HH:mm:ss``. A plain cast would use the session zone."""
    return F.expr(
        f"string(TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds({time_column})))"
    )


def utc_hour(time_column: str) -> Column:
    """Return the UTC hour of ``time_column``, from 0 to 23."""
    return F.pmod(slot(time_column, HOUR), 24)


def half_hour_of_day(time_column: str) -> Column:
    """Return the half-hour index of ``time_column`` within its day, from 0 to 47."""
    return F.pmod(slot(time_column, HOUR // 2), 48)


def is_weekend(time_column: str) -> Column:
    """Return whether ``time_column`` falls on a Saturday or Sunday."""
    return F.weekday(utc_day(time_column)) >= 5


def seconds_between(start_column: str, end_column: str) -> Column:
    """Return the difference in whole seconds from ``start_column`` to ``end_column``."""
    return F.expr(f"unix_seconds({end_column}) - unix_seconds({start_column})")


def shifted(time_column: str, offset_seconds: int) -> Column:
    """Add ``offset_seconds`` to ``time_column``, preserving fractional seconds."""
    return F.expr(
        f"timestamp_micros(unix_micros({time_column}) + {offset_seconds * 1_000_000}L)"
    )


def midnight(day: date) -> Column:
    """Return the timestamp for 00:00:00 UTC on ``day``."""
    return F.expr(f"TIMESTAMP '{day.isoformat()} 00:00:00Z'")


def clock_hours(first_day: date, num_days: int) -> Column:
    """Return an array of hour start timestamps covering ``num_days`` days from ``first_day``."""
    start = F.unix_seconds(midnight(first_day))
    hour_starts = F.sequence(start, start + (num_days * DAY - HOUR), F.lit(HOUR))
    return F.transform(
        hour_starts, lambda epoch_seconds: F.timestamp_seconds(epoch_seconds)
    )
