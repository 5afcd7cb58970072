"""Incremental vehicle tracks that merge late-arriving passages in event-time order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.analyses.tracks import POINT_KEY, track_points
from waypost.functions.clock import DAY, slot_start, utc_day
from waypost.functions.text import TRACK_SEPARATOR, concat_track
from waypost.operators.sequences import SLICE_SECONDS
from waypost.operators.skew import find_hot_keys, apply_with_hot_key_split
from waypost.sources.folders import Folder
from waypost.sources.tables import DailyTable

_SCHEMA = (
    "pass_day date, car string, piece_start timestamp, "
    "points array<struct<action_time: timestamp, monitor_id: string, copies: bigint, load: string>>"
)


def _pieces(points: DataFrame, hot: bool) -> DataFrame:
    if hot:
        points = points.groupBy(*POINT_KEY, "load").agg(F.expr("sum(copies) AS copies"))
    return (
        points.groupBy(
            "car",
            slot_start("action_time", SLICE_SECONDS if hot else DAY).alias(
                "piece_start"
            ),
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(action_time, monitor_id, copies, load))) AS points"
            )
        )
        .withColumn("pass_day", utc_day("piece_start"))
    )


class StoredTracks:
    """Tracks stored as daily segments (hourly for hot plates), so a load rewrites only the affected date partitions."""

    def __init__(self, folder: Folder):
        self.table = DailyTable(folder / "vehicle_tracks", _SCHEMA, "pass_day")

    def apply(
        self, passages: DataFrame, load_id: str, metadata: dict | None = None
    ) -> None:
        """Merge a load's passages into their track segments in event-time order."""
        if load_id in self.table.labels():
            return
        new_points = track_points(passages, sliced=False).withColumn(
            "load", F.lit(load_id)
        )
        affected_segments = self.table.read(
            days_of=new_points.withColumn("pass_day", utc_day("action_time"))
        )
        existing_points = affected_segments.select("car", F.inline("points"))
        hot_plates = find_hot_keys(
            passages.select("car").unionByName(existing_points.select("car")), "car"
        )
        self.table.replace_days(
            apply_with_hot_key_split(
                existing_points.unionByName(new_points), "car", hot_plates, _pieces
            ),
            load_id,
            metadata,
        )

    def read(self, latest_load_id: str) -> DataFrame:
        """Return each plate's full track, passage counts from earlier loads and the latest load, and last seen time."""
        checkpoints_expr = "flatten(transform(points, point -> array_repeat(point.monitor_id, int(point.copies))))"
        segments = self.table.read().withColumn(
            "added", F.filter("points", lambda point: point["load"] == latest_load_id)
        )
        return (
            segments.selectExpr(
                "car",
                "piece_start",
                f"array_join({checkpoints_expr}, '{TRACK_SEPARATOR}') AS car_track",
                "aggregate(points.copies, 0L, (total, copies) -> total + copies) AS passage_count",
                "aggregate(added.copies, 0L, (total, copies) -> total + copies) AS added_count",
                "array_max(points.action_time) AS last_seen",
            )
            .groupBy("car")
            .agg(
                concat_track("piece_start"),
                F.expr("sum(passage_count - added_count) AS old_count"),
                F.expr("sum(added_count) AS added_count"),
                F.expr("max(last_seen) AS last_seen"),
            )
        )
