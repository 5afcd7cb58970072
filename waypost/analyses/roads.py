"""Analyses that join tracks to the road network: section speeds, capture rates and detours.

Lookup tables derived from the road links scale with the network, so they are broadcast only after a size check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.analyses.routes import LINK_KEY
from waypost.analyses.tracks import (
    TRACK_ORDER,
    TRIP_PAUSE_SECONDS,
    transform_tracks,
    to_zero_length_spans,
    steps_with_speed,
    track_steps,
    visits,
)
from waypost.functions.clock import seconds_between, utc_day
from waypost.operators.graphs import shortest_paths
from waypost.operators.joins import broadcast_if_small
from waypost.operators.sequences import merge_spans, with_lag_columns


def _valid_links(road_links: DataFrame) -> DataFrame:
    return road_links.filter(
        "from_monitor_id <> '' AND to_monitor_id <> '' AND from_monitor_id <> to_monitor_id"
    )


def section_speeding(
    passages: DataFrame, road_links: DataFrame, tolerance_percent: int = 20
) -> DataFrame:
    """Return moves that exceed a link's speed limit by more than the tolerance, flagging those both cameras missed.

    Duplicate links are resolved in the vehicle's favour, using the minimum length and maximum speed limit.
    """
    link_limits = (
        _valid_links(road_links)
        .filter("length_m > 0 AND speed_limit > 0")
        .groupBy(*LINK_KEY)
        .agg(
            F.expr("min(length_m) AS length_m"),
            F.expr("max(speed_limit) AS speed_limit"),
        )
    )
    moves = transform_tracks(
        passages, steps_with_speed, ["speed"], by_plate=True
    ).selectExpr(
        "car",
        "prev_action_time AS from_time",
        "action_time AS to_time",
        "prev_monitor_id AS from_monitor_id",
        "monitor_id AS to_monitor_id",
        "greatest(prev_speed, speed) AS camera_speed",
    )
    # Compare whole numbers on both sides so that rounding never flags a speed exactly at the threshold.
    scaled_threshold_sql = f"double(speed_limit) * {100 + tolerance_percent}"
    return (
        moves.join(broadcast_if_small(link_limits), LINK_KEY)
        .withColumn("seconds", seconds_between("from_time", "to_time"))
        .filter(f"seconds > 0 AND 360 * length_m > {scaled_threshold_sql} * seconds")
        .selectExpr(
            *("car", "from_time", "to_time", *LINK_KEY, "length_m", "speed_limit"),
            "3.6D * length_m / seconds AS section_speed",
            "camera_speed",
            f"(100 * camera_speed > {scaled_threshold_sql}) IS NOT TRUE AS camera_missed",
        )
    )


def _unique_intermediate_checkpoints(road_links: DataFrame) -> DataFrame:
    """Return the intermediate ``monitor_id`` of checkpoint pairs with exactly one two-hop path and no direct link."""
    links = _valid_links(road_links).select(*LINK_KEY).distinct()
    return (
        links.toDF("source", "middle")
        .join(links.toDF("middle", "target"), "middle")
        .groupBy("source", "target")
        .agg(F.expr("min(middle) AS monitor_id"), F.expr("count(*) AS ways"))
        .filter("ways = 1 AND source <> target")
        .join(links.toDF("source", "target"), ["source", "target"], "left_anti")
    )


def capture_rates(
    passages: DataFrame, road_links: DataFrame, max_seconds: int = TRIP_PAUSE_SECONDS
) -> DataFrame:
    """Compute each checkpoint's daily capture rate among vehicles seen immediately upstream and downstream of it."""

    def with_previous_two_visits(points: DataFrame, sliced: bool) -> DataFrame:
        checkpoint_visits = visits(points, sliced).select("car", *TRACK_ORDER)
        return with_lag_columns(
            checkpoint_visits, ["car"], TRACK_ORDER, TRACK_ORDER, sliced=sliced, depth=2
        )

    return (
        transform_tracks(passages, with_previous_two_visits)
        .selectExpr(
            "monitor_id AS target",
            "action_time",
            """stack(2, prev2_monitor_id, prev2_action_time, prev_monitor_id,
                        prev_monitor_id, prev_action_time, NULL) AS (source, source_time, seen_at)""",
        )
        .filter(seconds_between("source_time", "action_time") <= max_seconds)
        .join(
            broadcast_if_small(_unique_intermediate_checkpoints(road_links)),
            ["source", "target"],
        )
        .filter("seen_at IS NULL OR seen_at = monitor_id")
        .groupBy("monitor_id", utc_day("source_time").alias("pass_day"))
        .agg(
            F.expr("count(seen_at) AS seen_count"),
            F.expr("count_if(seen_at IS NULL) AS missed_count"),
        )
        .withColumn("capture_rate", F.expr("seen_count / (seen_count + missed_count)"))
    )


def trip_detours(
    passages: DataFrame, road_links: DataFrame, pause_seconds: int = TRIP_PAUSE_SECONDS
) -> DataFrame:
    """Compute the driven, shortest-path and detour distance in metres for each trip over two or more checkpoints.

    Vehicles are assumed to take the shortest path between consecutive passages. A distance is null if no path exists.
    """
    edges = (
        _valid_links(road_links)
        .filter("length_m > 0")
        .groupBy(*LINK_KEY)
        .min("length_m")
        .toDF("source", "target", "cost")
    )
    distances = broadcast_if_small(shortest_paths(edges, with_via=False).drop("hops"))
    aggregations = [
        F.expr("min(origin) AS origin"),
        F.expr("max(destination) AS destination"),
        F.expr("sum(metres) AS metres"),
        *(F.bool_or(name).alias(name) for name in ("moves", "off_map")),
    ]

    def with_distance(
        df: DataFrame, source_col: str, target_col: str, output_col: str
    ) -> DataFrame:
        joined = df.join(
            distances.toDF(source_col, target_col, output_col),
            [source_col, target_col],
            "left",
        )
        return joined.withColumn(
            output_col, F.expr(f"IF({source_col} = {target_col}, 0, {output_col})")
        )

    def aggregate_trips(points: DataFrame, sliced: bool) -> DataFrame:
        is_same_trip = (
            seconds_between("prev_action_time", "action_time") <= pause_seconds
        )
        leg_source = F.when(is_same_trip, F.col("prev_monitor_id")).otherwise(
            F.col("monitor_id")
        )
        steps = to_zero_length_spans(track_steps(points, sliced)).withColumn(
            "came_from", leg_source
        )
        legs = with_distance(steps, "came_from", "monitor_id", "metres").selectExpr(
            "*",
            *(
                f"struct(action_time, monitor_id) AS {endpoint}"
                for endpoint in ("origin", "destination")
            ),
            "came_from <> monitor_id AS moves",
            "metres IS NULL AS off_map",
        )
        return merge_spans(legs, ["car"], pause_seconds, aggregations, sliced=sliced)

    trips = (
        transform_tracks(passages, aggregate_trips)
        .filter("moves")
        .selectExpr(
            "car",
            "start_time",
            "origin.monitor_id AS from_monitor_id",
            "destination.monitor_id AS to_monitor_id",
            "IF(off_map, NULL, metres) AS driven_m",
        )
    )
    return with_distance(trips, *LINK_KEY, "direct_m").selectExpr(
        *trips.columns, "direct_m", "driven_m - direct_m AS detour_m"
    )
