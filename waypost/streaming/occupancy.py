"""Streaming counts of the vehicles on the road in each area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.analyses.feed import good_lines
from waypost.analyses.rolling import SlidingWindow
from waypost.functions.clock import slot
from waypost.operators.ranking import top_n_per_group
from waypost.sources.folders import Folder
from waypost.sources.inputs import Source, read_messages
from waypost.sources.tables import StreamTable
from waypost.sources.workspace import resolve_output_folder
from waypost.streaming.job import with_earlier_sightings
from waypost.streaming.replay import replay
from waypost.streaming.settling import WatermarkAdvance, TotalsJob


class AreaOccupancy(TotalsJob):
    """Counts vehicles per area at every tick, using each vehicle's latest sighting in the last ``presence_seconds``.

    Counts are maintained incrementally. A sighting adds its vehicle to its area for the upcoming ticks, and
    subtracts it from the previous area for the ticks in which it would still have been counted there.
    """

    name = "area_occupancy"

    def __init__(
        self, output: Folder, presence_seconds: int = 600, tick_seconds: int = 5
    ):
        self.presence = SlidingWindow(presence_seconds, tick_seconds)
        schema = "area_id string, tick_time timestamp, vehicle_count bigint"
        super().__init__(output, schema, "tick_time", ["vehicle_count"], tick_seconds)
        sighting_schema = (
            "car string, received_at timestamp, message_id bigint, area_id string"
        )
        self.sightings = StreamTable(
            self.folder / "sightings", sighting_schema, "received_at"
        )

    def contributions(self, lines: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        duration = self.presence.length
        tick = self.presence.slide
        # Only a vehicle's latest sighting per tick matters. This also bounds the row count for placeholder plates.
        latest_sightings = (
            good_lines(lines)
            .filter("car IS NOT NULL AND area_id IS NOT NULL")
            .groupBy("car", slot("received_at", tick))
            .agg(F.expr("max(struct(received_at, message_id, area_id)) AS last"))
        )
        new_sightings = self.sightings.append(
            latest_sightings.select("car", "last.*"), advance.batch
        )
        over_clause = "OVER (PARTITION BY car ORDER BY received_at, message_id)"
        return (
            with_earlier_sightings(
                new_sightings,
                self.sightings,
                "received_at",
                duration + tick,
                advance.batch,
            )
            .withColumn("enters", slot("received_at", tick) * tick)
            .selectExpr(
                "*",
                f"least(enters + {duration}, lead(enters) {over_clause}) AS leaves",
                f"least(enters + {duration}, lead(IF(new, NULL, enters)) IGNORE NULLS {over_clause}) AS would_leave",
            )
            .selectExpr(
                "*",
                "IF(new, enters, leaves) AS start",
                "IF(new, leaves, would_leave) AS stop",
            )
            .groupBy("area_id", "start", "stop")
            .agg(F.expr("sum(IF(new, 1, -1)) AS vehicle_count"))
            .filter("start < stop")
            .selectExpr(
                "area_id",
                "vehicle_count",
                f"explode(sequence(start, stop - {tick}, {tick})) AS second",
            )
            .withColumn("tick_time", F.timestamp_seconds(F.col("second") + tick))
        )

    def settle(self, pending: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        """Store the non-zero counts, and return the latest stored count per area for display."""
        stored_df = self.totals.store(pending.filter("vehicle_count <> 0"), advance)
        latest_df = top_n_per_group(
            stored_df, ["area_id"], [F.desc("tick_time")], 1, "age"
        )
        return latest_df.drop("age").coalesce(1).sortWithinPartitions("area_id")

    def result(self) -> DataFrame:
        return self.totals.read().filter("vehicle_count > 0")


def area_occupancy_stream(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Count the vehicles on the road in each area every five seconds, even while the feed is idle."""
    return replay(
        AreaOccupancy(resolve_output_folder(spark, output)),
        read_messages(spark, source),
    )
