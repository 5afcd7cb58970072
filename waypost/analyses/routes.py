"""Route analyses: checkpoint transitions, travel times, funnels and frequent routes."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.analyses.tracks import (
    POINT_KEY,
    TRACK_ORDER,
    PlateStats,
    transform_tracks_with_shared_shuffle,
    transform_tracks,
    group_track_points,
    timed_moves,
    track_points,
    track_steps,
    visits,
)
from waypost.functions.fields import with_pushdown_barrier
from waypost.operators.quantiles import exact_percentiles
from waypost.operators.ranking import top_n_per_group
from waypost.operators.sequences import lag_column_name, with_lag_columns
from waypost.operators.skew import find_hot_keys

LINK_KEY = ["from_monitor_id", "to_monitor_id"]


def with_rates(transitions: DataFrame) -> DataFrame:
    """Add ``rate``, each pair's share of the total ``transition_count`` from its source checkpoint."""
    outgoing_total = F.sum("transition_count").over(
        Window.partitionBy("from_monitor_id")
    )
    return transitions.withColumn("rate", F.col("transition_count") / outgoing_total)


def _transitions(steps: DataFrame) -> DataFrame:
    """Count one incoming transition per track point, plus one self-transition for each of its duplicates."""
    pairs = steps.selectExpr(
        "stack(2, prev_monitor_id, 1L, monitor_id, copies - 1) AS (from_monitor_id, times)",
        "monitor_id AS to_monitor_id",
    )
    return pairs.filter("times > 0")


def transition_counts(
    passages: DataFrame, stats: PlateStats | None = None
) -> DataFrame:
    """Count transitions between consecutive checkpoints in a single scan. A track's first point has a null source.

    If the same query also builds tracks, pass the ``stats`` used for them to reuse their shuffle.
    """
    if stats:
        transitions = transform_tracks_with_shared_shuffle(
            passages,
            lambda points, sliced: _transitions(track_steps(points, sliced)),
            stats,
        )
    elif hot_keys := find_hot_keys(passages, "car"):
        pairs_sql = "transform(points, (p, i) -> struct(get(points, i - 1).monitor_id AS source, p.monitor_id AS target))"
        # Aggregate hot and regular plates together before splitting them, so both branches reuse one shuffle.
        counts = (
            group_track_points(passages, hot_keys)
            .selectExpr(
                "IF(hot_point IS NULL, NULL, car) AS car",
                "hot_point.*",
                "copies",
                f"inline_outer({pairs_sql})",
            )
            .groupBy(*POINT_KEY, "source", "target")
            .agg(F.expr("sum(IF(car IS NULL, 1, copies)) AS copies"))
        )
        shared_counts = counts.select(
            with_pushdown_barrier(*map(F.col, counts.columns))
        )
        regular_transitions = (
            shared_counts.filter("car IS NULL")
            .select("source", "target", "copies")
            .toDF(*LINK_KEY, "times")
        )
        hot_points = shared_counts.filter("car IS NOT NULL").select(
            *POINT_KEY, "copies"
        )
        transitions = regular_transitions.unionByName(
            _transitions(track_steps(hot_points, sliced=True))
        )
    else:
        transitions = _transitions(
            track_steps(track_points(passages, sliced=False), sliced=False)
        )
    return transitions.groupBy(*LINK_KEY).agg(F.expr("sum(times) AS transition_count"))


def checkpoint_transitions(
    passages: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return transition counts and rates per checkpoint pair, including self-transitions, most frequent first.

    Pass precomputed ``transition_counts`` as ``counts`` to avoid scanning the passages.
    """
    counts = transition_counts(passages) if counts is None else counts
    return with_rates(counts.filter("from_monitor_id IS NOT NULL")).orderBy(
        F.desc("transition_count"), *LINK_KEY
    )


def travel_time_summary(moves: DataFrame) -> DataFrame:
    """Compute the move count and the mean, median and 95th percentile travel time per checkpoint pair."""
    summary = exact_percentiles(
        moves, LINK_KEY, "seconds", {"p50_seconds": 50, "p95_seconds": 95}
    )
    return summary.withColumnsRenamed(
        {"row_count": "move_count", "mean": "mean_seconds"}
    )


def link_travel_times(passages: DataFrame) -> DataFrame:
    """Compute travel time statistics between consecutive checkpoints."""
    return travel_time_summary(timed_moves(transform_tracks(passages, track_steps)))


def checkpoint_ngrams(
    passages: DataFrame,
    length: int,
    ending_at: Sequence[str] | None = None,
    per_plate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return each visit's plate and the n-gram of ``length`` checkpoints ending there, null-padded at a track's start.

    With ``ending_at``, visits to other checkpoints are filtered out early. The last checkpoint of a detour
    still appears in ``trail``, but the elements before it may be inaccurate.
    ``per_plate`` further transforms the n-grams while each regular (non-hot) plate is still in a single partition.
    """

    def build_ngrams(points: DataFrame, sliced: bool) -> DataFrame:
        checkpoint_visits = visits(points, sliced)
        if ending_at is not None:
            checkpoint_visits = checkpoint_visits.filter(
                F.col("monitor_id").isin(*ending_at)
            )
        if length > 2:
            checkpoint_visits = with_lag_columns(
                checkpoint_visits,
                ["car"],
                TRACK_ORDER,
                ["prev_monitor_id"],
                sliced=sliced,
                depth=length - 2,
            )
        lag_cols = (
            lag_column_name("prev_monitor_id", offset)
            for offset in reversed(range(length - 1))
        )
        return per_plate(
            checkpoint_visits.select(
                "car", F.array(*lag_cols, "monitor_id").alias("trail")
            )
        )

    return transform_tracks(passages, build_ngrams)


def route_funnel(passages: DataFrame, route: Sequence[str]) -> DataFrame:
    """Count the traversals and distinct vehicles that follow ``route`` up to each step.

    ``rate`` is the conversion rate from the previous step.
    """
    if not route:
        raise ValueError("A route needs at least one checkpoint")
    length = len(route)
    prefix_matches = (
        reduce(
            and_,
            (
                F.col("trail")[length - step + i] == monitor_id
                for i, monitor_id in enumerate(route[:step])
            ),
        )
        for step in range(1, length + 1)
    )
    reach_counts = F.array(
        *(F.count_if(condition) for condition in prefix_matches)
    ).alias("reaches")
    per_vehicle = (
        checkpoint_ngrams(passages, length, ending_at=route)
        .groupBy("car")
        .agg(reach_counts)
    )
    totals = per_vehicle.agg(
        F.array(
            *(F.expr(f"coalesce(sum(reaches[{step}]), 0)") for step in range(length))
        ).alias("reaches"),
        F.array(
            *(F.expr(f"count_if(reaches[{step}] > 0)") for step in range(length))
        ).alias("vehicles"),
    )
    return totals.select(
        "*", F.posexplode(F.lit(list(route))).alias("step", "monitor_id")
    ).selectExpr(
        "step + 1L AS step_no",
        "monitor_id",
        "reaches[step] AS reach_count",
        "vehicles[step] AS vehicle_count",
        "try_divide(reaches[step], get(reaches, step - 1)) AS rate",
    )


def frequent_routes(
    passages: DataFrame, shortest: int = 3, longest: int = 6, per_length: int = 100
) -> DataFrame:
    """Return the top sequences of consecutive checkpoints for each length, ranked by distinct vehicle count."""
    if not 1 <= shortest <= longest:
        raise ValueError(
            f"Route lengths must run upward from at least 1, not from {shortest} to {longest}"
        )

    def count_routes_per_plate(ngrams: DataFrame) -> DataFrame:
        return (
            ngrams.withColumn(
                "length", F.explode(F.lit(list(range(shortest, longest + 1))))
            )
            .filter(f"trail[{longest} - length] IS NOT NULL")
            .groupBy("car", F.expr("slice(trail, -length, length) AS route"))
            .count()
        )

    routes = (
        checkpoint_ngrams(passages, longest, per_plate=count_routes_per_plate)
        .groupBy("route")
        .agg(
            F.expr("count(*) AS vehicle_count"),
            F.expr("sum(count) AS occurrence_count"),
        )
        .withColumn("route_length", F.expr("bigint(size(route))"))
    )
    sort_order = [F.desc("vehicle_count"), F.desc("occurrence_count"), "route"]
    return top_n_per_group(
        routes, ["route_length"], sort_order, per_length, "route_rank"
    ).select("route_length", "route_rank", "route", "vehicle_count", "occurrence_count")
