"""Streaming speed metrics: sliding-window means per checkpoint and traffic slowdown alerts."""

from abc import abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.analyses.feed import (
    ON_TIME_TOLERANCE_SECONDS,
    arrival_delay_seconds,
    good_lines,
)
from waypost.analyses.rolling import SlidingWindow, sliding_totals, with_mean_speed
from waypost.analyses.speed import CONGESTION_SLOT_SECONDS, usual_hourly_speeds
from waypost.functions.clock import HOUR, slot_start, utc_hour
from waypost.operators.joins import broadcast_if_small, spread
from waypost.operators.ranking import top_n_per_group
from waypost.sources.folders import Folder
from waypost.sources.inputs import Source, read_messages, read_passages
from waypost.sources.tables import KeyedTable, StreamTable
from waypost.sources.workspace import resolve_output_folder, get_table_size_bytes
from waypost.streaming.job import format_batch_label
from waypost.streaming.replay import replay
from waypost.streaming.settling import (
    WatermarkAdvance,
    CameraTimeJob,
    CorrectedTotals,
    WatermarkJob,
    WindowJob,
)

# One pane can fan out to a hundred or more windows, so keep the input per task small.
PANE_BYTES_PER_TASK = 40_000


def _speed_aggregates() -> dict[str, Column]:
    return {"passage_count": F.count("*"), "speed_sum": F.sum("speed")}


class _RollingSpeed(WatermarkJob):
    """Computes sliding mean speeds from slide-length panes, so state holds each line once rather than per window."""

    def __init__(self, output: Folder, window: SlidingWindow):
        totals_schema = "passage_count bigint, speed_sum bigint"
        pane_schema = f"monitor_id string, left_out string, pane_start timestamp, {totals_schema}, new boolean"
        super().__init__(output, pane_schema, window.slide)
        self.window = window
        window_schema = f"monitor_id string, window_end timestamp, {totals_schema}"
        self.windows = CorrectedTotals(
            self.folder,
            "windows",
            window_schema,
            "window_end",
            list(_speed_aggregates()),
        )

    @abstractmethod
    def timed(self, lines: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        """Return the lines to aggregate, with a ``counted_at`` timestamp and any exclusion reason in ``left_out``."""

    def gather(
        self, lines: DataFrame, previous_state: DataFrame, advance: WatermarkAdvance
    ) -> DataFrame:
        new_panes = (
            self.timed(lines, advance)
            .withColumn("monitor_id", F.expr("IF(left_out IS NULL, monitor_id, NULL)"))
            .groupBy(
                "monitor_id",
                "left_out",
                slot_start("counted_at", self.window.slide).alias("pane_start"),
            )
            .agg(
                *(
                    aggregate.alias(name)
                    for name, aggregate in _speed_aggregates().items()
                ),
                F.expr("true AS new"),
            )
        )
        retention_filter = f"left_out IS NULL AND unix_seconds(pane_start) + {self.window.length} > {advance.since}"
        return (
            previous_state.filter(retention_filter)
            .withColumn("new", F.lit(False))
            .unionByName(new_panes)
        )

    def settle(self, pending: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        """Write the newly closed windows and return the latest one per checkpoint as the live view."""
        max_partitions = get_table_size_bytes(pending) // PANE_BYTES_PER_TASK + 1

        def aggregate_windows(panes: DataFrame) -> DataFrame:
            totals = sliding_totals(
                spread(
                    panes.filter("left_out IS NULL"),
                    "monitor_id",
                    at_most=max_partitions,
                ),
                self.window,
            )
            return totals.withColumn(
                "second", F.unix_seconds("window_end") - self.window.slide
            )

        closed_windows = self.windows.store(
            aggregate_windows(pending),
            advance,
            lambda: aggregate_windows(pending.filter("new")),
        )
        latest_windows = top_n_per_group(
            closed_windows, ["monitor_id"], [F.desc("window_end")], 1, "age"
        )
        return (
            with_mean_speed(latest_windows, self.window)
            .coalesce(1)
            .sortWithinPartitions("monitor_id")
        )

    def result(self) -> DataFrame:
        return with_mean_speed(self.windows.read(), self.window)


class RollingSpeedByArrival(_RollingSpeed):
    """Windows by arrival time, so no line is excluded as late. If given, ``day`` filters on the ``date`` column."""

    name = "rolling_speed"

    def __init__(
        self,
        output: Folder,
        day: date | None = None,
        window_seconds: int = 600,
        slide_seconds: int = 5,
    ):
        super().__init__(output, SlidingWindow(window_seconds, slide_seconds))
        self.day = day

    def timed(self, lines: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        valid_lines = good_lines(lines).filter("monitor_id IS NOT NULL")
        if self.day:
            valid_lines = valid_lines.filter(F.col("date") == self.day)
        return valid_lines.selectExpr(
            "*", "string(NULL) AS left_out", "received_at AS counted_at"
        )


class RollingSpeedByCameraTime(_RollingSpeed, CameraTimeJob):
    """Windows by event time. Invalid, late, early and behind-watermark lines are excluded and counted separately."""

    name = "rolling_speed_event_time"

    def __init__(
        self, output: Folder, window_seconds: int = 600, slide_seconds: int = 5
    ):
        super().__init__(output, SlidingWindow(window_seconds, slide_seconds))
        schema = "hour_start timestamp, left_out string, line_count bigint"
        self.left_out = StreamTable(self.folder / "left_out", schema, "hour_start")

    def timed(self, lines: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        exclusion_reason = (
            F.when(F.col("reason").isNotNull(), "bad")
            .when(arrival_delay_seconds() > ON_TIME_TOLERANCE_SECONDS, "late")
            .when(arrival_delay_seconds() < -ON_TIME_TOLERANCE_SECONDS, "early")
            .when(F.col("monitor_id").isNull(), "no_checkpoint")
            .when(
                self.set_stragglers_aside(
                    lines.filter("monitor_id IS NOT NULL"), advance
                ),
                "straggler",
            )
        )
        classified_lines = lines.withColumn("left_out", exclusion_reason)
        return classified_lines.withColumn(
            "counted_at", F.expr("IF(left_out IS NULL, action_time, received_at)")
        )

    def settle(self, pending: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        hour_start = slot_start("pane_start", HOUR).alias("hour_start")
        grouped_exclusions = pending.filter("left_out IS NOT NULL").groupBy(
            hour_start, "left_out"
        )
        self.left_out.append(
            grouped_exclusions.agg(F.expr("sum(passage_count) AS line_count")),
            advance.batch,
        )
        return super().settle(pending, advance)

    def left_out_counts(self) -> DataFrame:
        """Return the number of lines excluded so far, by reason."""
        return (
            self.left_out.read()
            .groupBy("left_out")
            .agg(F.expr("sum(line_count) AS line_count"))
        )


class SlowdownAlerts(WindowJob):
    """Flags ten-minute arrival-time windows where a checkpoint's mean speed is below half its hourly baseline.

    A window is evaluated when it closes and again after late records, which can raise, update or retract its alert.
    """

    name = "slowdown_alerts"

    def __init__(self, output: Folder, passages: DataFrame):
        super().__init__(output, _speed_aggregates(), CONGESTION_SLOT_SECONDS)
        self.usual_speeds = broadcast_if_small(usual_hourly_speeds(passages))
        self.alerts = KeyedTable(
            self.folder / "alerts",
            "monitor_id string, window_start timestamp, passage_count bigint, avg_speed bigint, usual_speed bigint, "
            "slow boolean",
            keys=["monitor_id", "window_start"],
        )

    def settle(self, pending: DataFrame, advance: WatermarkAdvance) -> DataFrame | None:
        if advance.since == advance.until and not advance.may_straggle:
            return None
        alert_updates = (
            self.updated_windows(pending, advance)
            .withColumns(
                {
                    "avg_speed": F.expr("speed_sum div passage_count"),
                    "hour_of_day": utc_hour("window_start"),
                }
            )
            .join(self.usual_speeds, ["monitor_id", "hour_of_day"])
            .withColumn("slow", F.expr("2 * avg_speed < usual_speed"))
            .filter(advance.covers() & F.col("slow") | advance.has_passed())
            .select(*self.alerts.schema.names)
        )
        self.alerts.upsert(alert_updates, format_batch_label(advance.batch))
        return alert_updates.filter("slow").drop("slow")

    def result(self) -> DataFrame:
        return self.alerts.read().filter("slow").drop("slow")


def rolling_speed_stream(
    spark: SparkSession,
    source: Source,
    *,
    day: date = date(2021, 2, 13),
    output: str | None = None,
) -> DataFrame:
    """Compute one day's mean speeds per checkpoint over ten-minute arrival-time windows sliding every five seconds."""
    return replay(
        RollingSpeedByArrival(resolve_output_folder(spark, output), day),
        read_messages(spark, source),
    )


def rolling_speed_event_time_stream(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Compute sliding mean speeds per checkpoint by event time, using lines at most a minute late or early."""
    return replay(
        RollingSpeedByCameraTime(resolve_output_folder(spark, output)),
        read_messages(spark, source),
    )


def slowdown_alert_stream(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Return alerts for checkpoints whose live speed falls below half their historical mean for the hour."""
    job = SlowdownAlerts(
        resolve_output_folder(spark, output), read_passages(spark, source)
    )
    return replay(job, read_messages(spark, source))
