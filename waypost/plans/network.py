"""Jobs that analyse the road network inferred from vehicle tracks."""

from pyspark.sql import DataFrame, SparkSession

from waypost.analyses import coverage, network
from waypost.sources.inputs import Source, read_passages


def checkpoint_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Score each checkpoint's centrality by the traffic flowing to it, directly or through other checkpoints."""
    return network.checkpoint_importance(read_passages(spark, source))


def quickest_travel_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the shortest travel time between all pairs of checkpoints connected by road links."""
    return network.quickest_travel_times(read_passages(spark, source))


def track_gap_filling(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in tracks and infer the checkpoints that the vehicle probably passed undetected."""
    return network.track_gaps(read_passages(spark, source))


def traffic_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster checkpoints so that most transitions stay within a zone, without using the official areas."""
    return network.traffic_zones(read_passages(spark, source))


def checkpoint_coverage_plan(
    spark: SparkSession, source: Source, *, checkpoints: int = 20
) -> DataFrame:
    """Greedily select checkpoints for roadside checks, each adding the most vehicles not yet covered."""
    return coverage.coverage_plan(read_passages(spark, source), checkpoints)
