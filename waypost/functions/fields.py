"""Strict parsers for the string fields of a passage. Invalid values become null.

Spark's casts accept spaces, short forms and decimals, so a regex validates the format first and
the cast then rejects out-of-range dates and times.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = _DAY_PATTERN + r" \d\d:\d\d:\d\d"
_SPEED_PATTERN = r"[+-]?\d{1,9}"
_COUNT_PATTERN = r"\d{1,9}"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def valid_date(text: Column) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``."""
    return F.when(_matches_fully(text, _DAY_PATTERN), text.try_cast("date"))


def valid_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss`` as UTC, regardless of session time zone."""
    epoch_seconds = F.unix_timestamp(text.try_cast("timestamp_ntz"))
    return F.when(
        _matches_fully(text, _TIME_PATTERN), F.timestamp_seconds(epoch_seconds)
    )


def valid_speed(text: Column) -> Column:
    """Parse an integer of one to nine digits, with an optional sign."""
    return F.when(_matches_fully(text, _SPEED_PATTERN), text.try_cast("bigint"))


def valid_count(text: Column) -> Column:
    """Parse an unsigned integer of one to nine digits."""
    return F.when(_matches_fully(text, _COUNT_PATTERN), text.try_cast("bigint"))


def text_or_null(name: str) -> Column:
    """Replace empty strings with null, keeping the column name."""
    return F.expr(f"nullif({name}, '') AS {name}")


def with_pushdown_barrier(*columns: Column) -> Column:
    """Wrap named expressions in a generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    would parse every field twice. It does not push filters through a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


FIELD_PARSERS = {"date": valid_date, "action_time": valid_time, "speed": valid_speed}
