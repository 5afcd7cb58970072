"""Jobs that flag plates and groups of plates for investigation."""

from pyspark.sql import DataFrame, SparkSession

from waypost.analyses import companions, plates, similarity
from waypost.sources.inputs import Source, read_passages


def cloned_plate_suspects(
    spark: SparkSession, source: Source, *, max_seconds: int = 20, min_jumps: int = 3
) -> DataFrame:
    """Find plates that repeatedly appear in different areas faster than one vehicle could travel between them."""
    return plates.cloned_plate_suspects(
        read_passages(spark, source), max_seconds, min_jumps
    )


def misread_plate_matches(
    spark: SparkSession,
    source: Source,
    *,
    min_sightings: int = 5,
    max_seconds: int = 600
) -> DataFrame:
    """Match plates seen only once to the known vehicle they were probably misread from."""
    return plates.misread_plate_matches(
        read_passages(spark, source), min_sightings, max_seconds
    )


def unusual_track_scores(
    spark: SparkSession, source: Source, *, min_moves: int = 5
) -> DataFrame:
    """Score how unusual each vehicle's moves are, given the conversion rates across all traffic."""
    return plates.unusual_track_scores(read_passages(spark, source), min_moves)


def companion_vehicles(
    spark: SparkSession,
    source: Source,
    *,
    max_seconds: int = 5,
    min_checkpoints: int = 5
) -> DataFrame:
    """Find pairs of vehicles that pass several checkpoints within seconds of each other."""
    return companions.companion_vehicles(
        read_passages(spark, source), max_seconds, min_checkpoints
    )


def convoy_groups(
    spark: SparkSession,
    source: Source,
    *,
    max_seconds: int = 5,
    min_checkpoints: int = 5
) -> DataFrame:
    """Group vehicles into convoys, the connected components of the companion graph."""
    return companions.convoy_groups(
        read_passages(spark, source), max_seconds, min_checkpoints
    )


def similar_vehicles_approx(
    spark: SparkSession, source: Source, *, threshold: float = 0.6, min_stops: int = 20
) -> DataFrame:
    """Find pairs of vehicles that visit nearly the same checkpoints on the same days."""
    return similarity.similar_vehicles(
        read_passages(spark, source), threshold, min_stops
    )
