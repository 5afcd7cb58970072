"""Typed views of the passage table. Every analysis accepts passages with either string or typed columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.fields import (
    FIELD_PARSERS,
    with_pushdown_barrier,
    text_or_null,
    valid_date,
)
from waypost.sources.inputs import PASSAGE_COLUMNS


def _text_columns(passages: DataFrame) -> set[str]:
    return {name for name, dtype in passages.dtypes if dtype == "string"}


def select_valid_passages(
    passages: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select and parse the given columns, dropping rows where any ``required`` column is null.

    Empty strings and invalid dates, times and speeds are treated as null. Only the selected columns are parsed.
    """
    string_cols = _text_columns(passages)
    names = [*required, *optional]
    for name in required:
        if name in string_cols:
            passages = passages.filter(f"{name} <> ''")
    cols_to_parse = [
        name for name in names if name in string_cols and name in FIELD_PARSERS
    ]
    nullable_cols = string_cols.difference(required)
    columns = [
        text_or_null(name) if name in nullable_cols else name
        for name in names
        if name not in cols_to_parse
    ]
    if cols_to_parse:
        columns.append(
            with_pushdown_barrier(
                *(
                    FIELD_PARSERS[name](F.col(name)).alias(name)
                    for name in cols_to_parse
                )
            )
        )
    return passages.select(*columns).dropna(subset=list(required)).select(*names)


def with_parsed_columns(passages: DataFrame, *names: str) -> DataFrame:
    """Add ``parsed_<name>`` for each given date, time or speed column, leaving existing columns unchanged."""
    string_cols = _text_columns(passages)
    parsed = (
        FIELD_PARSERS[name](F.col(name)) if name in string_cols else F.col(name)
        for name in names
    )
    return passages.select(
        "*",
        with_pushdown_barrier(
            *(value.alias(f"parsed_{name}") for name, value in zip(names, parsed))
        ),
    )


def validate_passages(passages: DataFrame) -> DataFrame:
    """Parse every passage and add ``invalid_fields``, listing the non-empty fields that failed validation."""
    string_cols = _text_columns(passages)
    failures = (
        F.expr(f"IF({name} <> '' AND parsed_{name} IS NULL, '{name}', NULL)")
        for name in FIELD_PARSERS
        if name in string_cols
    )
    fields = (
        (
            F.col(f"parsed_{name}").alias(name)
            if name in FIELD_PARSERS
            else text_or_null(name)
        )
        for name in PASSAGE_COLUMNS
    )
    return with_parsed_columns(passages, *FIELD_PARSERS).select(
        *fields, F.concat_ws(",", *failures).alias("invalid_fields")
    )


def filter_by_date_range(
    passages: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Filter to passages whose ``date`` is valid and within the inclusive range, leaving rows unchanged."""
    # Valid date strings sort chronologically, so the predicate is pushed down for both string and date columns.
    in_range = passages.filter(
        F.col("date").between(first_day.isoformat(), last_day.isoformat())
    )
    if "date" in _text_columns(passages):
        return in_range.filter(valid_date(F.col("date")).isNotNull())
    return in_range


def daily_counts(passages: DataFrame, *keys: str) -> DataFrame:
    """Return the ``count`` of passages grouped by valid ``date`` and non-empty ``keys``.

    Aggregation runs before parsing, so each distinct date is parsed a few times instead of once per row.
    """
    return select_valid_passages(
        passages.groupBy("date", *keys).count(), ["date", *keys], ["count"]
    )
