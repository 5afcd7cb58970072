"""Road network analyses derived from vehicle tracks: checkpoint centrality, shortest paths and traffic zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.analyses.routes import LINK_KEY, transition_counts, travel_time_summary
from waypost.analyses.tracks import transform_tracks, timed_moves, track_steps
from waypost.operators.graphs import modularity_communities, page_rank, shortest_paths
from waypost.operators.joins import broadcast_if_small
from waypost.sources.workspace import materialize

# A transition below this percentage of a checkpoint's outgoing moves is assumed to have skipped a checkpoint.
MIN_LINK_PERCENT = 2


def _move_graph(passages: DataFrame) -> DataFrame:
    """Build weighted edges between consecutive track points. A track's first point becomes a self-loop."""
    endpoints = F.expr("coalesce(from_monitor_id, to_monitor_id) AS source"), F.expr(
        "to_monitor_id AS target"
    )
    return (
        transition_counts(passages)
        .groupBy(*endpoints)
        .agg(F.expr("sum(transition_count) AS weight"))
    )


def checkpoint_importance(passages: DataFrame) -> DataFrame:
    """Compute the PageRank of every checkpoint that appears in a track, weighted by transition counts."""
    return page_rank(_move_graph(passages)).toDF("monitor_id", "importance")


def traffic_zones(passages: DataFrame) -> DataFrame:
    """Cluster checkpoints into zones by modularity, using each zone's lowest checkpoint id as ``zone_id``."""
    return modularity_communities(_move_graph(passages)).toDF(
        "monitor_id", "move_count", "zone_id"
    )


def _checkpoint_pairs(moves: DataFrame) -> DataFrame:
    """Return each checkpoint pair with a timed move, its median travel seconds as ``cost`` and an ``is_link`` flag."""
    outgoing_total = F.sum("move_count").over(Window.partitionBy("from_monitor_id"))
    return travel_time_summary(moves).select(
        F.col("from_monitor_id").alias("source"),
        F.col("to_monitor_id").alias("target"),
        F.col("p50_seconds").alias("cost"),
        (F.col("move_count") * 100 >= outgoing_total * MIN_LINK_PERCENT).alias(
            "is_link"
        ),
    )


def quickest_travel_times(passages: DataFrame) -> DataFrame:
    """Compute the shortest travel time over road links between all connected checkpoints; ties go to fewest links."""
    links = _checkpoint_pairs(
        timed_moves(transform_tracks(passages, track_steps))
    ).filter("is_link")
    return shortest_paths(links, with_via=False).toDF(
        *LINK_KEY, "travel_seconds", "link_count"
    )


def track_gaps(passages: DataFrame) -> DataFrame:
    """Find moves that match no road link, listing the quickest path's intermediate checkpoints as ``missed_ids``."""
    moves = materialize(timed_moves(transform_tracks(passages, track_steps)))
    pairs = materialize(_checkpoint_pairs(moves))
    inferred_paths = (
        shortest_paths(pairs.filter("is_link"))
        .join(pairs.filter("NOT is_link"), ["source", "target"], "left_semi")
        .select("source", "target", "cost", "via")
        .toDF(*LINK_KEY, "path_seconds", "missed_ids")
    )
    gaps = moves.join(broadcast_if_small(inferred_paths), LINK_KEY)
    return gaps.select("car", "from_time", *LINK_KEY, "path_seconds", "missed_ids")
