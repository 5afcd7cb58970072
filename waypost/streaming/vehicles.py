"""Streaming vehicle tracking: positions, trips, checkpoint transitions and sightings in two areas."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.analyses.feed import good_lines, filter_on_time_lines
from waypost.analyses.routes import LINK_KEY, with_rates
from waypost.analyses.tracks import (
    POINT_KEY,
    TRIP_PAUSE_SECONDS,
    track_steps,
    trip_spans,
    trip_totals,
)
from waypost.functions.clock import MINUTE, seconds_between, slot, slots_around
from waypost.functions.text import TRACK_SEPARATOR, concat_track
from waypost.operators.joins import broadcast_if_small
from waypost.operators.sequences import merge_spans
from waypost.sources.folders import Folder
from waypost.sources.inputs import Source, read_messages
from waypost.sources.tables import KeyedTable, SnapshotTable, StreamTable
from waypost.sources.workspace import materialize, resolve_output_folder
from waypost.streaming.job import EagerJob, format_batch_label, with_earlier_sightings
from waypost.streaming.replay import replay
from waypost.streaming.settling import WatermarkAdvance, CameraTimeJob

# At this size, an open trip's track is spilled to a separate table to avoid rewriting it in every batch.
OPEN_TRACK_BYTES = 4096

_POINT_SCHEMA = "car string, action_time timestamp, monitor_id string"
_TRACEABLE_FILTER = "car IS NOT NULL AND monitor_id IS NOT NULL"


class VehiclePositions(EagerJob):
    """Keeps the latest line per plate by event time, so a late line never overwrites a newer one."""

    name = "vehicle_positions"
    output_mode = "update"

    def __init__(self, output: Folder):
        super().__init__(output)
        self.positions = KeyedTable(
            self.folder / "positions",
            "car string, message_id bigint, action_time timestamp, monitor_id string, speed bigint, "
            "road_id string, area_id string, line_count bigint",
            keys=["car"],
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        latest = F.expr(
            "max(struct(action_time, message_id, monitor_id, speed, road_id, area_id)) AS latest"
        )
        positions = (
            good_lines(lines)
            .filter(_TRACEABLE_FILTER)
            .groupBy("car")
            .agg(latest, F.expr("count(*) AS line_count"))
        )
        return positions.select("car", "latest.*", "line_count")

    def store(self, rows: DataFrame, batch_id: int) -> DataFrame:
        self.positions.upsert(rows, format_batch_label(batch_id))
        return rows

    def result(self) -> DataFrame:
        return self.positions.read()


class _TrackJob(CameraTimeJob):
    """Deduplicates on-time passages and processes each one once, when the watermark passes its time step."""

    def __init__(self, output: Folder, step_seconds: int):
        super().__init__(output, _POINT_SCHEMA, step_seconds)

    @abstractmethod
    def follow(self, points: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        """Extend the stored tracks with ``points``, which are newer than all previous ones, and return new results."""

    def gather(
        self, lines: DataFrame, previous_state: DataFrame, advance: WatermarkAdvance
    ) -> DataFrame:
        traceable_lines = lines.filter(_TRACEABLE_FILTER)
        is_behind_watermark = self.set_stragglers_aside(traceable_lines, advance)
        return (
            previous_state.unionByName(
                filter_on_time_lines(traceable_lines).select(*POINT_KEY)
            )
            .filter(~is_behind_watermark)
            .distinct()
        )

    def settle(self, pending: DataFrame, advance: WatermarkAdvance) -> DataFrame | None:
        if advance.since == advance.until:
            return None
        return self.follow(
            pending.filter(advance.covers("unix_seconds(action_time)")), advance
        )


class VehicleTrips(_TrackJob):
    """Sessionizes passages into trips, written after an inactivity gap. Each open trip is one compact state row."""

    name = "vehicle_trips"

    def __init__(
        self,
        output: Folder,
        pause_seconds: int = TRIP_PAUSE_SECONDS,
        step_seconds: int = MINUTE,
    ):
        super().__init__(output, step_seconds)
        self.pause_seconds = pause_seconds
        span_schema = "car string, start_time timestamp, end_time timestamp"
        trip_schema = f"{span_schema}, passage_count bigint"
        self.finished_trips = StreamTable(
            self.folder / "finished_trips",
            f"{trip_schema}, trip_track string",
            "end_time",
        )
        self.open_trips = SnapshotTable(
            self.folder / "open_trips",
            f"{trip_schema}, car_track string, has_pieces boolean",
        )
        self.pieces = StreamTable(
            self.folder / "pieces", f"{span_schema}, car_track string", "start_time"
        )

    def follow(self, points: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        batch_label = format_batch_label(advance.batch)
        trips = materialize(
            self._extended(self.open_trips.read(before=batch_label), points)
        ).selectExpr(
            "*",
            f"unix_seconds(end_time) + {self.pause_seconds} < {advance.until} AS finished",
            f"NOT finished AND octet_length(nvl(car_track, '')) >= {OPEN_TRACK_BYTES} AS long",
        )
        needs_spill, spill_start_second = trips.selectExpr(
            "bool_or(long)",
            "min(unix_seconds(start_time)) FILTER (WHERE finished AND has_pieces)",
        ).first()
        finished_trips = self.finished_trips.append(
            self._whole(trips.filter("finished"), spill_start_second, advance),
            advance.batch,
        )
        if needs_spill:
            self.pieces.append(trips.filter("long"), advance.batch)
        spill_updates = {
            "car_track": F.expr("IF(long, NULL, car_track)"),
            "has_pieces": F.expr("has_pieces OR long"),
        }
        self.open_trips.replace(
            trips.filter("NOT finished").withColumns(spill_updates), batch_label
        )
        return finished_trips

    def result(self) -> DataFrame:
        return self.finished_trips.read()

    def _extended(self, open_trips: DataFrame, points: DataFrame) -> DataFrame:
        new_spans = trip_spans(
            points.selectExpr("*", "1L AS copies"),
            sliced=True,
            pause_seconds=self.pause_seconds,
        )
        spans = new_spans.unionByName(open_trips, allowMissingColumns=True)
        aggregates = [
            *trip_totals(),
            F.expr("bool_or(has_pieces) IS TRUE AS has_pieces"),
        ]
        trips = merge_spans(
            spans, ["car"], self.pause_seconds, aggregates, sliced=False
        )
        return trips.withColumn("car_track", F.expr("nullif(car_track, '')"))

    def _whole(
        self,
        trips: DataFrame,
        spill_start_second: int | None,
        advance: WatermarkAdvance,
    ) -> DataFrame:
        """Build the full ``trip_track`` of each finished trip by prepending its spilled segments."""
        if spill_start_second is None:
            return trips.withColumnRenamed("car_track", "trip_track")
        join_keys = ["car", "start_time"]
        segments = self.pieces.between(spill_start_second, advance.until).join(
            trips.filter("has_pieces"), join_keys, "left_semi"
        )
        track_prefixes = segments.groupBy(*join_keys).agg(
            concat_track("end_time").alias("beginning")
        )
        full_track = F.concat_ws(TRACK_SEPARATOR, "beginning", "car_track")
        return trips.join(track_prefixes, join_keys, "left").withColumn(
            "trip_track", full_track
        )


class CheckpointTransitions(_TrackJob):
    """Computes checkpoint transition counts and rates by linking each plate's consecutive passages.

    Each step reads only recently seen plates. Plates that return after a longer absence are looked up in the
    table of all plates every ``relink_minutes``, so that one transition may be counted up to that much later.
    """

    name = "checkpoint_transitions"

    def __init__(
        self, output: Folder, step_seconds: int = 30, relink_minutes: int = 15
    ):
        super().__init__(output, step_seconds)
        self.relink_seconds = relink_minutes * MINUTE
        self.transitions = SnapshotTable(
            self.folder / "transitions",
            "from_monitor_id string, to_monitor_id string, transition_count bigint, rate double",
        )
        self.recent_points = SnapshotTable(
            self.folder / "recent_points", f"{_POINT_SCHEMA}, returned_at string"
        )
        self.last_points = KeyedTable(
            self.folder / "last_points", _POINT_SCHEMA, keys=["car"]
        )

    def follow(self, points: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        batch_label = format_batch_label(advance.batch)
        combined_points = self.recent_points.read(before=batch_label).unionByName(
            points.selectExpr("*", "monitor_id AS returned_at")
        )
        new_transitions = (
            track_steps(combined_points.select(*POINT_KEY), sliced=True)
            .select("prev_monitor_id", "monitor_id")
            .dropna()
        )
        endpoints = (
            F.expr(f"{agg}(struct(action_time, monitor_id, returned_at)) AS {agg}")
            for agg in ("min", "max")
        )
        recent_points = (
            combined_points.groupBy("car")
            .agg(*endpoints)
            .select("car", "max.action_time", "max.monitor_id", "min.returned_at")
        )

        should_relink = (
            advance.until // self.relink_seconds > advance.since // self.relink_seconds
        )
        if should_relink:
            recent_points = materialize(recent_points)
            returning_vehicles = broadcast_if_small(
                recent_points.select("car", "returned_at").dropna()
            )
            previous_points = self.last_points.read(keys_of=returning_vehicles).join(
                returning_vehicles, "car"
            )
            new_transitions = new_transitions.union(
                previous_points.select("monitor_id", "returned_at")
            )
        # Write the counts first: on a retry, they are either already committed or recomputed from the old points.
        transition_counts = self.transitions.replace(
            self._counted(new_transitions), batch_label
        )
        if should_relink:
            self.last_points.upsert(recent_points, batch_label)
            unexpired_points = recent_points.filter(
                f"unix_seconds(action_time) >= {advance.until - self.relink_seconds}"
            )
            recent_points = unexpired_points.withColumn("returned_at", F.lit(None))
        self.recent_points.replace(recent_points, batch_label)
        return transition_counts

    def result(self) -> DataFrame:
        return self.transitions.read()

    def _counted(self, new_transitions: DataFrame) -> DataFrame:
        counts = (
            self.transitions.read()
            .drop("rate")
            .union(new_transitions.selectExpr("*", "1L"))
        )
        return with_rates(
            counts.groupBy(*LINK_KEY).agg(
                F.expr("sum(transition_count) AS transition_count")
            )
        )


class CommonVehicles(EagerJob):
    """Finds pairs of sightings of the same plate in two areas within ``max_minutes``.

    Each batch is joined to stored sightings of the same plates at nearby times, so late records are matched
    regardless of their delay. The time bucket in the join key reduces skew from frequently seen plates.
    """

    name = "common_vehicles"

    def __init__(
        self,
        output: Folder,
        area_a: str = "01",
        area_b: str = "02",
        max_minutes: int = 30,
    ):
        super().__init__(output)
        self.area_a = area_a
        self.area_b = area_b
        self.max_seconds = max_minutes * MINUTE
        sighting_schema = "car string, area_id string, action_time timestamp"
        self.sightings = StreamTable(
            self.folder / "sightings", sighting_schema, "action_time"
        )
        match_schema = (
            "car string, time_a timestamp, time_b timestamp, gap_seconds bigint"
        )
        self.matches = StreamTable(self.folder / "matches", match_schema, "time_a")

    def prepare(self, lines: DataFrame) -> DataFrame:
        sighting_filter = F.col("car").isNotNull() & F.col("area_id").isin(
            self.area_a, self.area_b
        )
        return (
            filter_on_time_lines(lines)
            .filter(sighting_filter)
            .select(*self.sightings.columns)
        )

    def store(self, rows: DataFrame, batch_id: int) -> DataFrame:
        batch_sightings = self.sightings.append(rows.distinct(), batch_id)
        candidates = with_earlier_sightings(
            batch_sightings, self.sightings, "action_time", self.max_seconds, batch_id
        )
        deduplicated = candidates.groupBy(*self.sightings.columns).agg(
            F.expr("bool_and(new) AS new")
        )
        bucket_seconds = 2 * self.max_seconds + 1
        sightings_a, sightings_b = (
            deduplicated.filter(F.col("area_id") == area).selectExpr(
                "car", f"action_time AS time_{side}", f"new AS new_{side}"
            )
            for side, area in (("a", self.area_a), ("b", self.area_b))
        )
        matches = (
            sightings_a.withColumn("slot", slot("time_a", bucket_seconds))
            .join(
                sightings_b.withColumn(
                    "slot",
                    F.explode(slots_around("time_b", self.max_seconds, bucket_seconds)),
                ),
                ["car", "slot"],
            )
            .withColumn("gap_seconds", seconds_between("time_a", "time_b"))
            .filter(f"(new_a OR new_b) AND abs(gap_seconds) <= {self.max_seconds}")
        )
        return self.matches.append(matches, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()


def vehicle_position_stream(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Track each vehicle's last known position from the feed."""
    return replay(
        VehiclePositions(resolve_output_folder(spark, output)),
        read_messages(spark, source),
    )


def vehicle_trips_stream(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Sessionize the feed into trips, closing each after 30 minutes without a sighting."""
    return replay(
        VehicleTrips(resolve_output_folder(spark, output)), read_messages(spark, source)
    )


def checkpoint_transitions_stream(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Compute checkpoint-to-checkpoint transition counts and rates from the feed, in event-time order."""
    return replay(
        CheckpointTransitions(resolve_output_folder(spark, output)),
        read_messages(spark, source),
    )


def common_vehicles_stream(
    spark: SparkSession,
    source: Source,
    *,
    area_a: str = "01",
    area_b: str = "02",
    output: str | None = None,
) -> DataFrame:
    """Report vehicles in the feed that are seen in both areas within 30 minutes."""
    job = CommonVehicles(resolve_output_folder(spark, output), area_a, area_b)
    return replay(job, read_messages(spark, source))
