"""Parsing and validation of feed messages, whose ``line`` holds the eight tab-separated passage fields.

The parsing functions work on both the batch archive and the live stream.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.clock import HOUR, slot_start
from waypost.functions.fields import FIELD_PARSERS, with_pushdown_barrier
from waypost.sources.inputs import PASSAGE_COLUMNS

QUARANTINE_SCHEMA = (
    "message_id bigint, received_at timestamp, line string, reason string"
)
# A line is on time if it arrives at most this long before or after its event time.
ON_TIME_TOLERANCE_SECONDS = 60

_REJECTION_REASON = f"""
    CASE WHEN line IS NULL OR line = '' THEN 'empty'
         WHEN field_count < {len(PASSAGE_COLUMNS)} THEN 'too_few_fields'
         WHEN field_count > {len(PASSAGE_COLUMNS)} THEN 'too_many_fields'
         WHEN date IS NULL THEN 'bad_date'
         WHEN action_time IS NULL THEN 'bad_time'
         WHEN speed IS NULL THEN 'bad_speed'
    END"""


def split_lines(messages: DataFrame) -> DataFrame:
    """Add ``field_count`` and the passage fields as strings, without unquoting or trimming. Empty fields become null."""
    fields = (
        f"nullif(get(_fields, {index}), '') AS {name}"
        for index, name in enumerate(PASSAGE_COLUMNS)
    )
    return messages.withColumn("_fields", F.split("line", "\t")).selectExpr(
        *messages.columns, "array_size(_fields) AS field_count", *fields
    )


def parse_lines(messages: DataFrame) -> DataFrame:
    """Add the typed passage fields and a rejection ``reason``, which is null for valid lines."""
    fields = (
        (
            FIELD_PARSERS[name](F.col(name)).alias(name)
            if name in FIELD_PARSERS
            else F.col(name)
        )
        for name in ("field_count", *PASSAGE_COLUMNS)
    )
    parsed = split_lines(messages).select(
        *messages.columns, with_pushdown_barrier(*fields)
    )
    return parsed.withColumn("reason", F.expr(_REJECTION_REASON)).drop("field_count")


def good_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that have eight fields and a valid date, time and speed."""
    return lines.filter("reason IS NULL").drop("reason")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection reason, in the quarantine schema."""
    return lines.filter("reason IS NOT NULL").select(
        "message_id", "received_at", "line", "reason"
    )


def arrival_delay_seconds() -> Column:
    """Return the seconds from a parsed line's event time to its arrival; negative if the camera's clock is ahead."""
    return F.expr("(unix_micros(received_at) - unix_micros(action_time)) / 1000000")


def filter_on_time_lines(lines: DataFrame) -> DataFrame:
    """Keep valid, on-time lines. Only a line's own timestamps are compared, so batch boundaries have no effect."""
    return good_lines(lines).filter(
        F.abs(arrival_delay_seconds()) <= ON_TIME_TOLERANCE_SECONDS
    )


def rejected_line_counts(messages: DataFrame) -> DataFrame:
    """Count rejected lines by arrival hour and reason, with their share of all messages in that hour."""
    counts = (
        parse_lines(messages)
        .groupBy(slot_start("received_at", HOUR).alias("hour_start"), "reason")
        .agg(F.expr("count(*) AS line_count"))
    )
    share = F.col("line_count") / F.sum("line_count").over(
        Window.partitionBy("hour_start")
    )
    return counts.withColumn("line_share", share).filter("reason IS NOT NULL")
