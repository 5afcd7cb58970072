"""Streaming health monitoring: camera liveness and checkpoint silence alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waypost.analyses.health import CAMERA_KEY, distinct_cameras
from waypost.functions.clock import MINUTE, shifted, slot
from waypost.operators.joins import broadcast_if_small
from waypost.sources.folders import Folder
from waypost.sources.inputs import Source, read_cameras, read_messages
from waypost.sources.tables import KeyedTable, SnapshotTable
from waypost.sources.workspace import materialize, resolve_output_folder
from waypost.streaming.job import EagerJob, format_batch_label
from waypost.streaming.replay import replay


class CameraLiveness(EagerJob):
    """Tracks whether each registered camera is ``live``, is ``silent`` or has ``never`` reported.

    The current time is the arrival time of the feed's latest message. Invalid lines and unregistered cameras
    share one group that only advances this time, so the state is bounded by the registry size. Every batch sees
    the complete state, so a delayed batch cannot move the time backwards.
    """

    name = "camera_liveness"
    output_mode = "complete"

    def __init__(self, output: Folder, cameras: DataFrame, silent_minutes: int = 60):
        super().__init__(output)
        self.silent_seconds = silent_minutes * MINUTE
        self.registry = distinct_cameras(cameras)
        self.cameras = SnapshotTable(
            self.folder / "cameras",
            "monitor_id string, camera_id string, line_count bigint, last_received_at timestamp, status string",
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return (
            lines.join(
                broadcast_if_small(self.registry.withColumn("registered", F.lit(True))),
                CAMERA_KEY,
                "left",
            )
            .groupBy(
                *(
                    F.expr(f"IF(registered AND reason IS NULL, {name}, NULL) AS {name}")
                    for name in CAMERA_KEY
                )
            )
            .agg(
                F.expr("count(*) AS line_count"),
                F.expr("max(received_at) AS last_received_at"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.cameras.replace(
            self._states(batch_df), format_batch_label(batch_id)
        )

    def result(self) -> DataFrame:
        """Return the stored statuses. Before the first message, every registered camera has status ``never``."""
        stored_df = self.cameras.read()
        return self._states(stored_df) if stored_df.isEmpty() else stored_df

    def _states(self, totals: DataFrame) -> DataFrame:
        """Left-join the registry to ``totals`` and derive each camera's status as of the latest arrival time."""
        feed_time = totals.agg(F.max("last_received_at")).scalar()
        status = (
            F.when(F.col("line_count") == 0, "never")
            .when(
                shifted("last_received_at", self.silent_seconds) < feed_time, "silent"
            )
            .otherwise("live")
        )
        return (
            self.registry.join(totals, CAMERA_KEY, "left")
            .fillna({"line_count": 0})
            .withColumn("status", status)
        )


class CheckpointSilence(EagerJob):
    """Raises alerts for checkpoints that are silent beyond a threshold. An open alert has a null ``next_heard``.

    A gap over the threshold cannot fit inside a time bucket of that length, so a batch is first reduced to each
    checkpoint's first and last arrival per bucket. A late record shortens, splits or retracts the alert it falls
    into, so results do not depend on delivery order. Stored alerts are read only for batches with late records.
    """

    name = "checkpoint_silence"

    def __init__(self, output: Folder, silent_minutes: int = 30):
        super().__init__(output)
        self.silent_seconds = silent_minutes * MINUTE
        self.heard = SnapshotTable(
            self.folder / "last_heard",
            "monitor_id string, first_heard timestamp, last_heard timestamp",
        )
        self.alerts = KeyedTable(
            self.folder / "alerts",
            "monitor_id string, last_heard timestamp, alert_at timestamp, next_heard timestamp",
            keys=["monitor_id", "last_heard"],
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines.selectExpr(
            "IF(reason IS NULL, monitor_id, NULL) AS monitor_id", "received_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        label = format_batch_label(batch_id)
        prior_state = self.heard.read(before=label)
        arrivals = (
            batch_df.groupBy("monitor_id", slot("received_at", self.silent_seconds))
            .agg(F.expr("array(min(received_at), max(received_at)) AS ends"))
            .selectExpr("monitor_id", "explode(ends) AS moment")
        )
        window = Window.partitionBy("monitor_id").orderBy("moment")
        timeline = materialize(
            arrivals.unionByName(
                self._silence_edges(prior_state, arrivals), allowMissingColumns=True
            )
            .groupBy("monitor_id", "moment")
            .agg(
                F.expr("max(falls_silent) AS falls_silent"),
                F.expr("max(alerted) AS alerted"),
            )
            .withColumn(
                "in_silence",
                F.coalesce(
                    F.last("falls_silent", ignorenulls=True).over(window), F.lit(True)
                ),
            )
            .withColumn("next_heard", F.lead("moment").over(window))
        )
        feed_time = timeline.agg(F.max("moment")).scalar()
        alert_updates = (
            timeline.filter("monitor_id IS NOT NULL AND in_silence")
            .withColumns(
                {
                    "last_heard": F.col("moment"),
                    "alert_at": shifted("moment", self.silent_seconds),
                }
            )
            .filter(
                F.col("alerted")
                | (F.coalesce("next_heard", feed_time) > F.col("alert_at"))
            )
            .select(*self.alerts.schema.names)
        )
        self.alerts.upsert(alert_updates, label)
        arrival_bounds = F.expr("min(moment) AS first_heard"), F.expr(
            "max(moment) AS last_heard"
        )
        self.heard.replace(timeline.groupBy("monitor_id").agg(*arrival_bounds), label)
        return alert_updates

    def result(self) -> DataFrame:
        """Return alerts that were not retracted. Retracted ones stay stored, with ``next_heard <= alert_at``."""
        return self.alerts.read().filter("next_heard IS NULL OR next_heard > alert_at")

    def _silence_edges(self, prior_state: DataFrame, arrivals: DataFrame) -> DataFrame:
        """Return the start and end times of the gaps that the new ``arrivals`` can affect.

        These are the periods before a checkpoint's first line and after its last, plus any alerts that contain
        a late record. An arrival at any other time only shortens a gap that was already too short to alert on.
        """
        feed_time = prior_state.agg(F.max("last_heard")).scalar()
        gaps = prior_state.withColumn(
            "alerted", shifted("last_heard", self.silent_seconds) < feed_time
        ).selectExpr("monitor_id", "last_heard", "first_heard AS next_heard", "alerted")
        if (
            not arrivals.join(prior_state, "monitor_id")
            .filter("moment < last_heard")
            .isEmpty()
        ):
            affected = (
                self.result()
                .join(arrivals, "monitor_id")
                .filter("last_heard < moment AND moment < next_heard")
            )
            gaps = gaps.union(
                affected.selectExpr(
                    "monitor_id", "last_heard", "next_heard", "true AS alerted"
                )
            )
        bounds = "stack(2, last_heard, true, alerted, next_heard, false, false) AS (moment, falls_silent, alerted)"
        return gaps.selectExpr("monitor_id", bounds)


def camera_liveness_stream(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Track the status and last report time of every registered camera."""
    job = CameraLiveness(
        resolve_output_folder(spark, output), read_cameras(spark, source)
    )
    return replay(job, read_messages(spark, source))


def checkpoint_silence_stream(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Open an alert when a checkpoint is silent for over 30 minutes, and close it when reporting resumes."""
    return replay(
        CheckpointSilence(resolve_output_folder(spark, output)),
        read_messages(spark, source),
    )
