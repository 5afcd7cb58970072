"""Mean speed per checkpoint over a sliding window with a short slide interval.

With the defaults, each passage falls in 120 windows, so exploding it into each would grow the shuffle 120-fold.
Instead, passages are pre-aggregated into panes of one slide interval. Each pane emits two deltas, one when it
enters the window and one when it leaves, and a running sum of the deltas gives the totals for every window.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.functions.clock import MINUTE, shifted, slot_start
from waypost.operators.sequences import merge_spans
from waypost.sources.workspace import materialize

WINDOWS_PER_SLICE = 36


@dataclass(frozen=True)
class SlidingWindow:
    """End-exclusive windows of ``length`` seconds that start every ``slide`` seconds."""

    length: int = 10 * MINUTE
    slide: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                f"The window length {self.length} is not a positive multiple of the slide {self.slide}"
            )

    @property
    def slice_seconds(self) -> int:
        """The duration of the time slices that partition each checkpoint's running sum."""
        return self.length * WINDOWS_PER_SLICE


def speed_panes(passages: DataFrame, window: SlidingWindow) -> DataFrame:
    """Aggregate ``passage_count`` and ``speed_sum`` per checkpoint and slide interval starting at ``pane_start``."""
    return (
        select_valid_passages(passages, ["monitor_id", "action_time", "speed"])
        .groupBy(
            "monitor_id", slot_start("action_time", window.slide).alias("pane_start")
        )
        .agg(F.expr("count(*) AS passage_count"), F.expr("sum(speed) AS speed_sum"))
    )


def _slice_window_spec() -> WindowSpec:
    return Window.partitionBy("monitor_id", "slice").orderBy("first_end")


def _window_ranges(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Return ranges of windows, ``first_end`` to ``last_end`` in epoch seconds, that have the same panes or are empty.

    The running sum is partitioned by checkpoint and time slice, so a pane still in the window at a slice
    boundary is replicated into the next slice. Every slice ends with a zero-count row.
    """
    slice_seconds = window.slice_seconds
    deltas = (
        panes.withColumn("enters", F.expr(f"unix_seconds(pane_start) + {window.slide}"))
        .withColumn("leaves", F.expr(f"enters + {window.length}"))
        .withColumn(
            "slice",
            F.expr(
                f"explode(sequence(floor(enters / {slice_seconds}), floor((leaves - 1) / {slice_seconds})))"
            ),
        )
        .selectExpr(
            "monitor_id",
            "slice",
            f"""stack(2, greatest(enters, slice * {slice_seconds}), passage_count, speed_sum,
                         least(leaves, (slice + 1) * {slice_seconds}), -passage_count, -speed_sum
                ) AS (first_end, count_change, sum_change)""",
        )
    )
    cumulative_window = _slice_window_spec().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        deltas.select(
            "monitor_id",
            "slice",
            "first_end",
            (F.lead("first_end").over(_slice_window_spec()) - window.slide).alias(
                "last_end"
            ),
            F.sum("count_change").over(cumulative_window).alias("passage_count"),
            F.sum("sum_change").over(cumulative_window).alias("speed_sum"),
        )
        .filter("first_end <= last_end OR last_end IS NULL")
        .withColumn("avg_speed", F.expr("speed_sum div nullif(passage_count, 0)"))
    )


def sliding_totals(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Return ``passage_count`` and ``speed_sum`` per checkpoint and ``window_end`` for non-empty windows."""
    window_ends = F.expr(f"explode(sequence(first_end, last_end, {window.slide}))")
    return (
        _window_ranges(panes, window)
        .filter("passage_count > 0")
        .withColumn("end_second", window_ends)
        .selectExpr(
            "monitor_id",
            "timestamp_seconds(end_second) AS window_end",
            "passage_count",
            "speed_sum",
        )
    )


def with_mean_speed(totals: DataFrame, window: SlidingWindow) -> DataFrame:
    """Convert sliding totals to the report schema, with both window bounds and the truncated mean speed."""
    window_start = shifted("window_end", -window.length).alias("window_start")
    avg_speed = F.expr("speed_sum div passage_count AS avg_speed")
    return totals.select(
        "monitor_id", window_start, "window_end", "passage_count", avg_speed
    )


def rolling_speed(
    passages: DataFrame, window: SlidingWindow = SlidingWindow()
) -> DataFrame:
    """Compute the mean speed per checkpoint and event-time sliding window for a batch of passages."""
    return with_mean_speed(
        sliding_totals(speed_panes(passages, window), window), window
    )


def rolling_speed_history(
    passages: DataFrame, window: SlidingWindow = SlidingWindow()
) -> DataFrame:
    """Return the ``rolling_speed`` means, merging consecutive windows with the same value into one row."""
    runs = materialize(
        _window_ranges(speed_panes(passages, window), window)
        .withColumn("before", F.lag("avg_speed").over(_slice_window_spec()))
        .filter("avg_speed IS DISTINCT FROM before")
        .withColumn(
            "last_end", F.lead("first_end").over(_slice_window_spec()) - window.slide
        )
        .filter("avg_speed IS NOT NULL")
        .select("monitor_id", "avg_speed", "first_end", "last_end")
    ).selectExpr(
        "*",
        "timestamp_seconds(first_end) AS start_time",
        "timestamp_seconds(last_end) AS end_time",
    )
    # Only runs at a slice boundary can continue into an adjacent slice and need merging.
    slice_seconds = window.slice_seconds
    is_at_boundary = F.expr(
        f"first_end % {slice_seconds} = 0 OR (last_end + {window.slide}) % {slice_seconds} = 0"
    )
    merged_runs = merge_spans(
        runs.filter(is_at_boundary),
        ["monitor_id", "avg_speed"],
        window.slide,
        sliced=False,
    )
    return merged_runs.unionByName(
        runs.filter(~is_at_boundary).select(*merged_runs.columns)
    ).selectExpr(
        "monitor_id",
        "start_time AS first_window_end",
        "end_time AS last_window_end",
        "avg_speed",
    )
