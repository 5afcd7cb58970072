"""Random samples of passages, stratified by hour of day in proportion to traffic volume."""

from pyspark.sql import DataFrame

from waypost.analyses.passages import select_valid_passages, with_parsed_columns
from waypost.analyses.tracks import POINT_KEY, joined_by_day, track_points
from waypost.functions.clock import utc_day, utc_hour
from waypost.operators.joins import broadcast_if_small
from waypost.operators.sampling import proportional_sample, with_quotas
from waypost.sources.tables import format_timestamps


def hourly_quotas(passages: DataFrame, size: int = 100) -> DataFrame:
    """Count passages per hour of day across all days and allocate each hour its proportional share of ``size``."""
    hourly_counts = (
        select_valid_passages(passages, ["action_time"])
        .groupBy(utc_hour("action_time").alias("hour_of_day"))
        .count()
    )
    return with_quotas(hourly_counts, [], size).withColumnRenamed(
        "count", "passage_count"
    )


def hourly_sample(passages: DataFrame, size: int = 100, seed: int = 42) -> DataFrame:
    """Sample each hour's quota of passages, returning ``hour_of_day`` followed by the original columns."""
    passages_with_hour = (
        with_parsed_columns(passages, "action_time")
        .filter("parsed_action_time IS NOT NULL")
        .select(utc_hour("parsed_action_time").alias("hour_of_day"), *passages.columns)
    )
    return proportional_sample(
        passages_with_hour, [], "hour_of_day", size, seed, POINT_KEY
    )


def sampled_plates(sample: DataFrame) -> DataFrame:
    """Return the plate, day and hour of each sampled passage in the result table's schema."""
    return format_timestamps(sample).selectExpr(
        "car AS car_info",
        "left(action_time, 10) AS date_d",
        "left(action_time, 13) AS date_hour",
    )


def sampled_tracks(passages: DataFrame, size: int = 100, seed: int = 42) -> DataFrame:
    """Sample about ``size`` passages per day, stratified by hour, and join each to its vehicle's track for that day."""
    points = select_valid_passages(passages, POINT_KEY).select(
        utc_day("action_time").alias("pass_day"),
        utc_hour("action_time").alias("hour_of_day"),
        "car",
        "monitor_id",
        "action_time",
    )
    sample = broadcast_if_small(
        proportional_sample(points, ["pass_day"], "hour_of_day", size, seed, POINT_KEY)
    )
    vehicle_passages = select_valid_passages(
        passages.join(sample.select("car"), "car", "left_semi"), POINT_KEY
    )
    vehicle_day_passages = vehicle_passages.withColumn(
        "pass_day", utc_day("action_time")
    ).join(sample.select("car", "pass_day"), ["car", "pass_day"], "left_semi")
    # Hot plates are the most likely to be sampled, so always build these few tracks in slices to avoid skew.
    tracks = joined_by_day(track_points(vehicle_day_passages, sliced=True), sliced=True)
    return tracks.join(sample, ["car", "pass_day"]).select(*points.columns, "car_track")
