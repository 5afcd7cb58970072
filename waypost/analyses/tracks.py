"""Vehicle tracks: the checkpoints that each plate passed, ordered by time and then by checkpoint id.

Non-hot plates need one shuffle, however many steps follow. Hot plates, which have too many rows for one task,
are processed in hourly slices. ``transform_tracks`` scans them separately, which works for any window; full tracks
and transitions use ``group_track_points``, which handles hot and non-hot plates in a single scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.functions.clock import MINUTE, seconds_between, slot, utc_day, utc_hour
from waypost.functions.text import TRACK_SEPARATOR, concat_track, point_track
from waypost.operators.partitions import get_required_task_count
from waypost.operators.sequences import SLICE_SECONDS, merge_spans, with_lag_columns
from waypost.operators.skew import (
    find_hot_keys,
    estimate_hot_keys_and_row_count,
    apply_with_hot_key_split,
)
from waypost.sources.workspace import get_bucket_count

POINT_KEY = ["car", "action_time", "monitor_id"]
TRACK_ORDER = ["action_time", "monitor_id"]
TRIP_PAUSE_SECONDS = 30 * MINUTE

# A table's hot plates and approximate count of rows with a plate, from ``estimate_hot_keys_and_row_count``.
PlateStats = tuple[list[str], int]


def track_points(
    passages: DataFrame, sliced: bool, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the plate, time, checkpoint and ``extra_columns`` of valid passages, with a row count in ``copies``.

    If ``sliced``, duplicate rows are aggregated into one point. Otherwise each row is kept with ``copies`` set to 1.
    """
    points = select_valid_passages(passages, POINT_KEY, extra_columns)
    if sliced:
        return points.groupBy(*points.columns).agg(F.expr("count(*) AS copies"))
    return points.selectExpr("*", "1L AS copies")


def transform_tracks(
    passages: DataFrame,
    transform_fn: Callable[[DataFrame, bool], DataFrame],
    extra_columns: Sequence[str] = (),
    *,
    by_plate: bool = False,
    stats: PlateStats | None = None,
) -> DataFrame:
    """Apply ``transform_fn(points, sliced)`` to the track points of all plates, slicing only the hot ones.

    For a large table, non-hot plates are repartitioned according to the row count. With ``by_plate``, small tables
    are repartitioned too, which avoids shuffles in later steps keyed by plate and additional columns.
    Without ``stats``, the ``car`` column is scanned eagerly to estimate hot plates and row count. The rest is lazy.
    """
    hot_plates, row_count = stats or estimate_hot_keys_and_row_count(passages, "car")
    num_partitions = get_required_task_count(passages.sparkSession, row_count)

    def repartition_if_needed(points: DataFrame) -> DataFrame:
        if num_partitions is None:
            return points.repartition("car") if by_plate else points
        return (
            points.repartition(num_partitions, "car")
            if num_partitions > get_bucket_count(passages, "car")
            else points
        )

    def transform_split(split_df: DataFrame, is_hot: bool) -> DataFrame:
        points = track_points(split_df, is_hot, extra_columns)
        return transform_fn(points if is_hot else repartition_if_needed(points), is_hot)

    return apply_with_hot_key_split(passages, "car", hot_plates, transform_split)


def transform_tracks_with_shared_shuffle(
    passages: DataFrame,
    transform_fn: Callable[[DataFrame, bool], DataFrame],
    stats: PlateStats | None,
) -> DataFrame:
    """Run ``transform_tracks`` so that steps of a query with the same ``stats`` share one scan and shuffle."""
    return transform_tracks(
        passages,
        transform_fn,
        by_plate=not get_bucket_count(passages, "car"),
        stats=stats,
    )


def group_track_points(passages: DataFrame, hot_plates: Sequence[str]) -> DataFrame:
    """Return a row of sorted ``points`` per non-hot plate, and a row per distinct ``hot_point`` with its ``copies``."""
    is_hot = F.col("car").isin(*hot_plates)
    point = F.struct(*TRACK_ORDER)
    return (
        select_valid_passages(passages, POINT_KEY)
        .groupBy("car", F.when(is_hot, point).alias("hot_point"))
        .agg(
            F.sort_array(F.collect_list(F.when(~is_hot, point))).alias("points"),
            F.expr("count(*) AS copies"),
        )
    )


def track_steps(points: DataFrame, sliced: bool) -> DataFrame:
    """Add ``prev_monitor_id`` and ``prev_action_time`` from the previous point in the same track."""
    return with_lag_columns(points, ["car"], TRACK_ORDER, TRACK_ORDER, sliced=sliced)


def steps_with_speed(points: DataFrame, sliced: bool) -> DataFrame:
    """Return track steps between distinct points, with each point's maximum ``speed`` and the ``prev_speed``."""
    distinct_points = points.groupBy(*POINT_KEY).agg(F.expr("max(speed) AS speed"))
    return with_lag_columns(
        distinct_points, ["car"], TRACK_ORDER, [*TRACK_ORDER, "speed"], sliced=sliced
    )


def visits(points: DataFrame, sliced: bool) -> DataFrame:
    """Collapse consecutive track steps at the same checkpoint into one visit, keeping the first passage's time."""
    return (
        track_steps(points, sliced)
        .filter("monitor_id IS DISTINCT FROM prev_monitor_id")
        .drop("copies")
    )


def timed_moves(steps: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the steps between different checkpoints within a trip that have a positive duration in ``seconds``."""
    return (
        steps.withColumn("seconds", seconds_between("prev_action_time", "action_time"))
        .filter(
            f"monitor_id <> prev_monitor_id AND seconds BETWEEN 1 AND {TRIP_PAUSE_SECONDS}"
        )
        .selectExpr(
            "car",
            "prev_action_time AS from_time",
            "prev_monitor_id AS from_monitor_id",
            "monitor_id AS to_monitor_id",
            "seconds",
            *extra_columns,
        )
    )


def concat_track_points(
    points: DataFrame, sliced: bool, keys: Sequence[str] = ("car",), *totals: Column
) -> DataFrame:
    """Compute ``totals`` per group and concatenate its points into ``car_track``. ``totals`` must be re-aggregable."""
    segments = points.withColumn("car_track", point_track())
    if not sliced:
        return segments.groupBy(*keys).agg(*totals, concat_track(*TRACK_ORDER))
    return _concat_in_slices(segments, keys, *totals)


def _concat_in_slices(
    segments: DataFrame, keys: Sequence[str], *totals: Column
) -> DataFrame:
    slices = segments.groupBy(*keys, slot("action_time", SLICE_SECONDS).alias("slice"))
    return (
        slices.agg(*totals, concat_track(*TRACK_ORDER))
        .groupBy(*keys)
        .agg(*totals, concat_track("slice"))
    )


def joined_by_day(points: DataFrame, sliced: bool, *totals: Column) -> DataFrame:
    """Apply ``concat_track_points`` per plate and ``pass_day``."""
    return concat_track_points(
        points.withColumn("pass_day", utc_day("action_time")),
        sliced,
        ["car", "pass_day"],
        *totals,
    )


def vehicle_tracks(passages: DataFrame) -> DataFrame:
    """Return each plate's full track as a string, such as ``0007-->0007-->0012``. Duplicates are kept."""
    hot_plates = find_hot_keys(passages, "car")
    if not hot_plates:
        return concat_track_points(track_points(passages, sliced=False), sliced=False)
    segment = F.coalesce(
        point_track(), F.array_join("points.monitor_id", TRACK_SEPARATOR)
    )
    segments = (
        group_track_points(passages, hot_plates)
        .select("*", "hot_point.*")
        .withColumn("car_track", segment)
    )
    return _concat_in_slices(segments, ["car"])


def tracks_with_counts(
    passages: DataFrame, stats: PlateStats | None = None
) -> DataFrame:
    """Return each plate's full track, with its passage count in ``copies``."""
    passage_count = F.expr("sum(copies) AS copies")
    return transform_tracks_with_shared_shuffle(
        passages,
        lambda points, sliced: concat_track_points(
            points, sliced, ["car"], passage_count
        ),
        stats,
    )


def daily_tracks(passages: DataFrame) -> DataFrame:
    """Return one track per plate and ``pass_day``."""
    return transform_tracks(passages, joined_by_day)


def to_zero_length_spans(points: DataFrame) -> DataFrame:
    """Convert points to spans that start and end at ``action_time``."""
    return points.selectExpr(
        "*", "action_time AS start_time", "action_time AS end_time"
    )


def crossings(passages: DataFrame, max_gap_seconds: int = 5) -> DataFrame:
    """Merge a plate's reads at a checkpoint into crossings, splitting at gaps longer than ``max_gap_seconds``."""
    totals = [
        F.expr("sum(copies) AS copies"),
        F.expr("max(speed) AS speed"),
        F.expr("flatten(collect_set(cameras)) AS cameras"),
    ]

    def merge_reads(points: DataFrame, sliced: bool) -> DataFrame:
        reads = to_zero_length_spans(points).withColumn(
            "cameras", F.expr("IF(camera_id IS NULL, NULL, array(camera_id))")
        )
        return merge_spans(
            reads, ["car", "monitor_id"], max_gap_seconds, totals, sliced=sliced
        )

    return transform_tracks(passages, merge_reads, ["camera_id", "speed"]).selectExpr(
        "car",
        "monitor_id",
        "start_time AS first_time",
        "end_time AS last_time",
        "copies AS read_count",
        "bigint(size(IF(size(cameras) > 1, array_distinct(cameras), cameras))) AS camera_count",
        "speed AS max_speed",
    )


def trip_totals() -> list[Column]:
    """Return the aggregates that merge trip segments. ``monitor_id`` is only a tiebreaker for equal start times."""
    return [
        F.expr("sum(passage_count) AS passage_count"),
        F.expr("min(monitor_id) AS monitor_id"),
        concat_track("start_time", "monitor_id"),
    ]


def trip_spans(
    points: DataFrame, sliced: bool, pause_seconds: int = TRIP_PAUSE_SECONDS
) -> DataFrame:
    """Sessionize track points into trips, each with start and end times, ``passage_count`` and ``car_track``."""
    point_spans = to_zero_length_spans(points).withColumns(
        {"passage_count": F.col("copies"), "car_track": point_track()}
    )
    return merge_spans(
        point_spans, ["car"], pause_seconds, trip_totals(), sliced=sliced
    )


def vehicle_trips(
    passages: DataFrame, pause_seconds: int = TRIP_PAUSE_SECONDS
) -> DataFrame:
    """Split each plate's track into numbered trips at gaps longer than ``pause_seconds``."""
    # The gap threshold limits even a hot plate to a few dozen trips a day, so numbering needs no slicing.
    trip_no = (
        F.row_number()
        .over(Window.partitionBy("car").orderBy("start_time"))
        .cast("bigint")
    )

    def build_numbered_trips(points: DataFrame, sliced: bool) -> DataFrame:
        return trip_spans(points, sliced, pause_seconds).withColumn("trip_no", trip_no)

    return transform_tracks(passages, build_numbered_trips).selectExpr(
        "car",
        "trip_no",
        "start_time",
        "end_time",
        "passage_count",
        "car_track AS trip_track",
    )


def origin_destination_matrix(
    passages: DataFrame, pause_seconds: int = TRIP_PAUSE_SECONDS
) -> DataFrame:
    """Compute trip count, vehicle count and mean duration per origin area, destination area and departure hour.

    A trip is included if it passes at least two distinct checkpoints and both of its endpoints have an area.
    """
    endpoint_expr = (
        "struct(action_time, monitor_id, area_id IS NULL AS no_area, area_id)"
    )
    totals = [
        *(F.min(name).alias(name) for name in ("origin", "lowest_id")),
        *(F.max(name).alias(name) for name in ("destination", "highest_id")),
    ]

    def find_trip_endpoints(points: DataFrame, sliced: bool) -> DataFrame:
        point_spans = to_zero_length_spans(points).selectExpr(
            "*",
            f"{endpoint_expr} AS origin",
            f"{endpoint_expr} AS destination",
            "monitor_id AS lowest_id",
            "monitor_id AS highest_id",
        )
        return merge_spans(point_spans, ["car"], pause_seconds, totals, sliced=sliced)

    return (
        transform_tracks(passages, find_trip_endpoints, ["area_id"])
        .filter(
            "lowest_id <> highest_id AND NOT origin.no_area AND NOT destination.no_area"
        )
        .groupBy(
            F.col("origin.area_id").alias("origin_area_id"),
            F.col("destination.area_id").alias("destination_area_id"),
            utc_hour("start_time").alias("hour_of_day"),
        )
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr("count(DISTINCT car) AS vehicle_count"),
            F.avg(seconds_between("start_time", "end_time")).alias("mean_seconds"),
        )
    )
