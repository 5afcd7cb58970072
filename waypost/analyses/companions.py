"""Vehicles that travel together, passing several checkpoints within seconds of each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.analyses.tracks import POINT_KEY
from waypost.operators.graphs import connected_components
from waypost.operators.meetings import compute_meeting_totals
from waypost.sources.workspace import materialize, tidied


@tidied
def companion_vehicles(
    passages: DataFrame, max_seconds: int = 5, min_checkpoints: int = 5
) -> DataFrame:
    """Find pairs of plates that pass at least ``min_checkpoints`` checkpoints at most ``max_seconds`` apart.

    Random co-occurrences grow quadratically with a checkpoint's traffic, so they are counted in the task that
    finds them and are neither shuffled nor stored. The result is exact.
    """
    points = select_valid_passages(passages, POINT_KEY).selectExpr(
        "car", "monitor_id", "unix_seconds(action_time) AS second"
    )
    plate_counts = select_valid_passages(passages, [], ["car"]).groupBy("car").count()
    pairs = compute_meeting_totals(
        points,
        plate_counts,
        row_count=None,
        max_seconds=max_seconds,
        min_checkpoints=min_checkpoints,
    )
    return materialize(pairs)


@tidied
def convoy_groups(
    passages: DataFrame, max_seconds: int = 5, min_checkpoints: int = 5
) -> DataFrame:
    """Group plates into connected components of the companion graph, using the lowest plate as ``group_id``."""
    pairs = companion_vehicles(passages, max_seconds, min_checkpoints)
    edges = pairs.selectExpr("car_a AS source", "car_b AS target")
    members = connected_components(edges).toDF("car", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    companion_counts = (
        edges.selectExpr("explode(array(source, target)) AS car").groupBy("car").count()
    )
    return (
        members.join(group_sizes, "group_id")
        .join(companion_counts, "car")
        .selectExpr("car", "group_id", "group_size", "count AS companion_count")
    )
