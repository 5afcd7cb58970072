"""Streaming jobs that emit results once a custom watermark has passed them.

Spark's built-in watermarks are unsuitable here: they silently drop late records and do not advance while the
feed is idle. These jobs instead keep pending state in a small table and store the watermark in its metadata.
A late record, one whose time is behind the watermark, is therefore never lost: it either corrects the stored
result or, if that result must be final, is written to a separate table.
"""

import time
from abc import abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.analyses.feed import (
    ON_TIME_TOLERANCE_SECONDS,
    parse_lines,
    filter_on_time_lines,
)
from waypost.functions.clock import slot_start
from waypost.sources.folders import Folder
from waypost.sources.streams import MESSAGE_SCHEMA, with_heartbeat
from waypost.sources.tables import SnapshotTable, StreamTable, create_empty_df
from waypost.sources.workspace import scratch_scope
from waypost.streaming.job import FeedJob, format_batch_label

# How long to wait for out-of-order messages, since arrival order is not preserved across partitions.
ALLOWED_LATENESS_SETTING = "spark.waypost.feedDisorderSeconds"
DEFAULT_ALLOWED_LATENESS_SECONDS = 5

# Sentinels: an epoch second later than any timestamp, and the batch ID used for the final flush.
UNBOUNDED_SECONDS = 1 << 40
END_OF_FEED = 9_999_999_999


class WatermarkAdvance(NamedTuple):
    """The range of epoch seconds ``[since, until)`` over which a micro-batch advances the watermark.

    ``feed_time`` is the latest arrival time so far, and ``heard_at`` is the wall-clock time when the job saw it.
    """

    batch: int = -1
    since: int = -UNBOUNDED_SECONDS
    until: int = -UNBOUNDED_SECONDS
    may_straggle: bool = False
    feed_time: int = -UNBOUNDED_SECONDS
    heard_at: float = 0.0

    def covers(self, second: str = "second") -> Column:
        return F.expr(f"{second} >= {self.since} AND {second} < {self.until}")

    def has_passed(self, second: str = "second") -> Column:
        return F.expr(f"{second} < {self.since}")


class WatermarkJob(FeedJob):
    """Advances a watermark in steps of ``step_seconds``, slightly behind the feed time.

    Feed time is the latest arrival time. While a live feed is idle, it advances with the wall clock.
    """

    # Maximum time by which a line's effective timestamp may precede its arrival.
    lateness_seconds = 0

    def __init__(self, output: Folder, pending_schema: str, step_seconds: int):
        super().__init__(output)
        self.step_seconds = step_seconds
        self.disorder_seconds = int(
            self.spark.conf.get(
                ALLOWED_LATENESS_SETTING, str(DEFAULT_ALLOWED_LATENESS_SECONDS)
            )
        )
        self.pending = SnapshotTable(self.folder / "pending", pending_schema)

    @abstractmethod
    def gather(
        self, lines: DataFrame, previous_state: DataFrame, advance: WatermarkAdvance
    ) -> DataFrame:
        """Build the new pending state from the parsed ``lines`` and the ``previous_state`` rows still needed."""

    @abstractmethod
    def settle(self, pending: DataFrame, advance: WatermarkAdvance) -> DataFrame | None:
        """Write the results that the watermark has passed and return their live view."""

    def plan(self, messages: DataFrame, archived: bool) -> DataFrame:
        return messages if archived else with_heartbeat(messages)

    def process(
        self, rows: DataFrame, batch_id: int, on_schedule: bool
    ) -> DataFrame | None:
        previous = self._advance_before(batch_id)
        now = time.time()
        min_arrival, max_arrival = rows.selectExpr(
            "unix_seconds(min(received_at))", "unix_seconds(max(received_at))"
        ).first()
        is_heartbeat = on_schedule and previous.batch >= 0
        # An empty batch must still be completed if it started as a heartbeat and was interrupted.
        if (
            max_arrival is None
            and not is_heartbeat
            and format_batch_label(batch_id) not in self.pending.labels()
        ):
            return None
        feed_time = previous.feed_time
        observed_at = previous.heard_at
        if max_arrival is not None and max_arrival > feed_time:
            feed_time, observed_at = max_arrival, now
        idle_seconds = int(now - observed_at) if on_schedule else 0
        cutoff = (
            feed_time + idle_seconds - self.lateness_seconds - self.disorder_seconds
        )
        watermark = max(previous.until, cutoff - cutoff % self.step_seconds)
        may_have_late_rows = (
            min_arrival is not None
            and min_arrival - self.lateness_seconds < previous.until
        )
        return self._apply(
            rows,
            WatermarkAdvance(
                batch_id,
                previous.until,
                watermark,
                may_have_late_rows,
                feed_time,
                observed_at,
            ),
        )

    def finish(self) -> None:
        """Finish the job and flush all pending state."""
        super().finish()
        with scratch_scope():
            empty_df = create_empty_df(self.spark, StructType.fromDDL(MESSAGE_SCHEMA))
            self._apply(
                empty_df,
                WatermarkAdvance(
                    END_OF_FEED,
                    self._advance_before(END_OF_FEED).until,
                    UNBOUNDED_SECONDS,
                ),
            )

    def _advance_before(self, batch_id: int) -> WatermarkAdvance:
        return WatermarkAdvance(
            **self.pending.note(before=format_batch_label(batch_id))
        )

    def _apply(
        self, messages: DataFrame, advance: WatermarkAdvance
    ) -> DataFrame | None:
        batch_label = format_batch_label(advance.batch)
        new_state = self.gather(
            parse_lines(messages), self.pending.read(before=batch_label), advance
        )
        pending = self.pending.replace(new_state, batch_label, advance._asdict())
        # For idempotency, a retried batch must use the watermark range recorded by its first attempt.
        return self.settle(pending, WatermarkAdvance(**self.pending.note()))


class CameraTimeJob(WatermarkJob):
    """Watermarks on-time lines by event (camera) time. Results are final, so late records go to ``stragglers``."""

    lateness_seconds = ON_TIME_TOLERANCE_SECONDS

    def __init__(self, output: Folder, pending_schema: str, step_seconds: int):
        super().__init__(output, pending_schema, step_seconds)
        self.stragglers = StreamTable(
            self.folder / "stragglers", MESSAGE_SCHEMA, "received_at"
        )

    def set_stragglers_aside(
        self, relevant_lines: DataFrame, advance: WatermarkAdvance
    ) -> Column:
        """Store the raw messages of on-time lines behind the watermark, and return the behind-watermark predicate."""
        is_behind_watermark = advance.has_passed("unix_seconds(action_time)")
        if advance.may_straggle:
            self.stragglers.append(
                filter_on_time_lines(relevant_lines).filter(is_behind_watermark),
                advance.batch,
            )
        return is_behind_watermark


class CorrectedTotals:
    """Totals written once when the watermark passes them, with deltas from late records in a corrections table."""

    def __init__(
        self,
        folder: Folder,
        name: str,
        schema: str,
        time: str,
        sum_columns: Sequence[str],
    ):
        self.settled = StreamTable(folder / name, schema, time)
        self.corrections = StreamTable(folder / f"{name}_corrections", schema, time)
        self.sums = list(sum_columns)
        self.keys = [
            column for column in self.settled.columns if column not in sum_columns
        ]

    def summed(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        return rows.groupBy(*self.keys, *extra_keys).agg(
            *(F.sum(name).alias(name) for name in self.sums)
        )

    def store(
        self,
        rows: DataFrame,
        advance: WatermarkAdvance,
        get_deltas: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Write and return the ``rows`` whose ``second`` is within ``advance``, and write older rows as corrections.

        If the older ``rows`` include amounts already written, ``get_deltas`` returns only this batch's contribution.
        """
        if advance.may_straggle:
            deltas = get_deltas() if get_deltas else rows
            self.corrections.append(deltas.filter(advance.has_passed()), advance.batch)
        if advance.since == advance.until:
            return rows.select(*self.settled.columns).limit(0)
        return self.settled.append(rows.filter(advance.covers()), advance.batch)

    def read(self, start_second: int = -UNBOUNDED_SECONDS) -> DataFrame:
        """Return the totals with corrections applied, optionally from ``start_second`` onwards."""
        base_totals = self.settled.between(start_second, UNBOUNDED_SECONDS)
        if self.corrections.is_empty():
            return base_totals
        corrections = self.corrections.between(start_second, UNBOUNDED_SECONDS)
        corrected_totals = self.summed(
            base_totals.join(corrections, self.keys, "left_semi").unionByName(
                corrections
            )
        )
        return base_totals.join(corrections, self.keys, "left_anti").unionByName(
            corrected_totals
        )


class TotalsJob(WatermarkJob):
    """Maintains sums per arrival-time step. Late records correct them, so results do not depend on delivery order."""

    def __init__(
        self,
        output: Folder,
        schema: str,
        time: str,
        sum_columns: Sequence[str],
        step_seconds: int,
    ):
        super().__init__(output, f"{schema}, second bigint", step_seconds)
        self.totals = CorrectedTotals(self.folder, "totals", schema, time, sum_columns)

    @abstractmethod
    def contributions(self, lines: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        """Return the deltas that the parsed lines add to the totals, with each step's start in ``second``."""

    def gather(
        self, lines: DataFrame, previous_state: DataFrame, advance: WatermarkAdvance
    ) -> DataFrame:
        deltas = self.contributions(lines, advance).select(*previous_state.columns)
        return self.totals.summed(
            previous_state.filter(~advance.has_passed()).unionByName(deltas), "second"
        )


class WindowJob(TotalsJob):
    """Maintains additive ``aggregates`` over each checkpoint's valid lines in tumbling arrival-time windows."""

    def __init__(
        self, output: Folder, aggregates: dict[str, Column], window_seconds: int
    ):
        schema = ", ".join(
            [
                "monitor_id string",
                "window_start timestamp",
                *(f"{name} bigint" for name in aggregates),
            ]
        )
        super().__init__(
            output, schema, "window_start", list(aggregates), window_seconds
        )
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]

    def contributions(self, lines: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        return (
            lines.filter("reason IS NULL AND monitor_id IS NOT NULL")
            .groupBy(
                "monitor_id",
                slot_start("received_at", self.step_seconds).alias("window_start"),
            )
            .agg(*self._aggregates)
            .withColumn("second", F.unix_seconds("window_start"))
        )

    def updated_windows(
        self, pending: DataFrame, advance: WatermarkAdvance
    ) -> DataFrame:
        """Write closed windows and corrections. Return full totals for open, newly closed or just corrected windows."""
        self.totals.store(pending, advance)
        corrected_windows = (
            pending.filter(advance.has_passed())
            .select("window_start", "second")
            .distinct()
        )
        earliest_start = (
            corrected_windows.agg(F.min("second")).first()[0]
            if advance.may_straggle
            else None
        )
        if earliest_start is None:
            return pending
        corrected_totals = self.totals.read(earliest_start).join(
            corrected_windows, "window_start"
        )
        return pending.filter(~advance.has_passed()).unionByName(corrected_totals)
