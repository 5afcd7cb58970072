"""Skew-tolerant window operations over each key's rows in time order.

A plain window sends all rows for a key to one task. That needs a single shuffle and suits most keys,
but a dummy plate can account for a third of the table. With ``sliced``, an operator runs within hourly
slices instead and combines only the few boundary rows in a second pass, whose size per key depends
on the time range rather than the traffic volume. Callers must then aggregate duplicate rows first,
so that duplicates cannot skew a slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waypost.functions.clock import HOUR, slot

SLICE_SECONDS = HOUR


def _build_window_spec(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *(F.asc_nulls_last(name) for name in order_by)
    )


def lag_column_name(column: str, offset: int = 1) -> str:
    """Return the name that ``with_lag_columns`` uses for ``column`` lagged by ``offset`` rows."""
    return {0: column, 1: f"prev_{column}"}.get(offset, f"prev{offset}_{column}")


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    *,
    sliced: bool,
    depth: int = 1,
) -> DataFrame:
    """Add ``lag`` values of ``columns`` for offsets 1 to ``depth``, partitioned by ``keys``.

    ``order_by`` starts with a timestamp column and sorts ascending with nulls last. With ``sliced``, it must
    be unique within each key. The new columns are ``prev_<column>``, ``prev2_<column>`` and so on.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            lag_column_name(column, offset): F.lag(column, offset).over(window)
            for column in columns
            for offset in range(1, depth + 1)
        }

    if not sliced:
        return df.withColumns(build_lag_columns(_build_window_spec(keys, order_by)))

    slice_window = _build_window_spec([*keys, "_slice"], order_by)
    flagged_df = df.withColumn("_slice", slot(order_by[0], SLICE_SECONDS)).withColumns(
        {
            **build_lag_columns(slice_window),
            "_head": F.lag(F.lit(False), depth, True).over(slice_window),
            "_tail": F.lead(F.lit(False), depth, True).over(slice_window),
        }
    )
    # Boundary rows are sufficient: a head row's predecessors are other head rows or tail rows of earlier slices.
    head_rows_df = (
        flagged_df.filter("_head OR _tail")
        .withColumns(build_lag_columns(_build_window_spec(keys, order_by)))
        .filter("_head")
    )
    return (
        flagged_df.filter("NOT _head")
        .unionByName(head_rows_df)
        .drop("_slice", "_head", "_tail")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    *,
    sliced: bool,
) -> DataFrame:
    """Add a 1-based ``row_number`` within each non-null key. See ``with_lag_columns`` for ``order_by``."""
    if not sliced:
        return df.withColumn(
            output_col,
            F.row_number().over(_build_window_spec(keys, order_by)).cast("bigint"),
        )

    slice_keys = [*keys, "_slice"]
    sliced_df = df.withColumn("_slice", slot(order_by[0], SLICE_SECONDS))
    preceding_count = F.sum("count").over(_build_window_spec(keys, ["_slice"])) - F.col(
        "count"
    )
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .count()
        .select(*slice_keys, preceding_count.alias("_earlier"))
    )
    return (
        sliced_df.withColumn(
            "_place", F.row_number().over(_build_window_spec(slice_keys, order_by))
        )
        .join(offsets_df, slice_keys)
        .selectExpr(*df.columns, f"_earlier + _place AS {output_col}")
    )


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: int,
    agg_exprs: Sequence[Column] = (),
    *,
    sliced: bool,
) -> DataFrame:
    """Merge each key's spans (``start_time`` to ``end_time``) that are at most ``max_gap_seconds`` apart.

    Spans must be point events or non-overlapping intervals. With ``sliced``, they must be point events, and
    ``agg_exprs`` must preserve the names and meaning of their inputs, such as ``sum(n) AS n``,
    because they are applied within slices and again across them.
    """
    if not sliced:
        window = _build_window_spec(keys, ["start_time"])
        gap_seconds = F.unix_seconds("start_time") - F.unix_seconds(
            F.lag("end_time").over(window)
        )
        return (
            spans_df.withColumn("_opens", gap_seconds > max_gap_seconds)
            .withColumn("_span", F.count_if("_opens").over(window))
            .groupBy(*keys, "_span")
            .agg(
                F.expr("min(start_time) AS start_time"),
                F.expr("max(end_time) AS end_time"),
                *agg_exprs,
            )
            .drop("_span")
        )

    slice_keys = [*keys, "_slice"]
    sliced_df = spans_df.withColumn("_slice", slot("start_time", SLICE_SECONDS))
    partial_spans_df = merge_spans(
        sliced_df, slice_keys, max_gap_seconds, agg_exprs, sliced=False
    )
    is_interior = F.expr(
        f"unix_seconds(start_time) - {max_gap_seconds} >= _slice * {SLICE_SECONDS} "
        f"AND unix_seconds(end_time) + {max_gap_seconds} < (_slice + 1) * {SLICE_SECONDS}"
    )
    # Spans near a boundary get a null slice so they can merge across slices; interior spans keep their own slice.
    regrouped_df = partial_spans_df.withColumn(
        "_slice", F.when(is_interior, F.col("_slice"))
    )
    return merge_spans(
        regrouped_df, slice_keys, max_gap_seconds, agg_exprs, sliced=False
    ).drop("_slice")
