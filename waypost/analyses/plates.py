"""Plate anomaly detection: cloned plates, misreads and unusual routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.analyses.routes import LINK_KEY, with_rates
from waypost.analyses.tracks import (
    TRACK_ORDER,
    transform_tracks,
    to_zero_length_spans,
    concat_track_points,
    visits,
)
from waypost.functions.clock import seconds_between, slot, slots_around, utc_day
from waypost.operators.joins import broadcast_if_small
from waypost.operators.partitions import repartition_if_large
from waypost.operators.sequences import merge_spans, with_lag_columns
from waypost.sources.workspace import materialize, tidied

MASKS_PER_PLATE = 16


def cloned_plate_suspects(
    passages: DataFrame, max_seconds: int = 20, min_jumps: int = 3
) -> DataFrame:
    """Find plates that change both checkpoint and area within ``max_seconds`` at least ``min_jumps`` times."""
    point_cols = [*TRACK_ORDER, "area_id"]

    def with_previous_point(points: DataFrame, sliced: bool) -> DataFrame:
        return with_lag_columns(points, ["car"], point_cols, point_cols, sliced=sliced)

    return (
        transform_tracks(passages, with_previous_point, ["area_id"])
        .withColumn("seconds", seconds_between("prev_action_time", "action_time"))
        .filter("monitor_id <> prev_monitor_id AND area_id <> prev_area_id")
        .filter(F.col("seconds") <= max_seconds)
        .groupBy("car")
        .agg(
            F.expr("count(*) AS jump_count"),
            F.expr("min(seconds) AS shortest_seconds"),
            F.expr("min(action_time) AS first_jump"),
            F.expr("max(action_time) AS last_jump"),
            F.count_distinct(utc_day("action_time")).alias("jump_days"),
        )
        .filter(F.col("jump_count") >= min_jumps)
    )


def _explode_masks(plates: DataFrame, plate_col: str) -> DataFrame:
    """Explode each plate into one row per segment, hashing the rest of the plate into the blocking key ``mask``.

    Two plates that differ in one position share exactly one mask. A segment is one character, except
    that very long plates use wider segments to keep the cost linear in plate length.
    """
    return (
        plates.withColumn(
            "_width", F.expr(f"int(ceil(length({plate_col}) / {MASKS_PER_PLATE}))")
        )
        .withColumn(
            "_start", F.expr(f"explode(sequence(1, length({plate_col}), _width))")
        )
        .selectExpr(
            *plates.columns,
            f"xxhash64(length({plate_col}), _start, left({plate_col}, _start - 1), substr({plate_col}, _start + _width)) AS mask",
        )
    )


@tidied
def misread_plate_matches(
    passages: DataFrame, min_sightings: int = 5, max_seconds: int = 600
) -> DataFrame:
    """Match each plate seen only once to the known plate that differs by one character and is closest in time.

    A known plate has at least ``min_sightings`` distinct timestamps. Candidates are joined on a shared
    mask, and a known plate's sightings are looked up only in the time slots around the single sighting.
    """
    row_count = passages.count()
    reads = select_valid_passages(passages, ["car", "action_time"])
    sightings = materialize(
        repartition_if_large(reads, row_count, *reads.columns).distinct()
    )
    plate_stats = materialize(
        sightings.groupBy("car").agg(
            F.expr("count(*) AS times"), F.expr("min(action_time) AS seen")
        )
    )
    singleton_plates = plate_stats.filter("times = 1").select("car", "seen")
    known_plates = plate_stats.filter(F.col("times") >= min_sightings).selectExpr(
        "car AS likely_car"
    )
    slot_seconds = 2 * max_seconds + 1
    candidates = (
        _explode_masks(singleton_plates, "car")
        .join(_explode_masks(known_plates, "likely_car").hint("merge"), "mask")
        .filter(
            "length(car) = length(likely_car) AND levenshtein(car, likely_car, 1) = 1"
        )
        .withColumn("slot", F.explode(slots_around("seen", max_seconds, slot_seconds)))
    )
    sightings_by_slot = sightings.withColumnRenamed("car", "likely_car").withColumn(
        "slot", slot("action_time", slot_seconds)
    )
    return materialize(
        candidates.join(
            repartition_if_large(sightings_by_slot, row_count, "likely_car", "slot"),
            ["likely_car", "slot"],
        )
        .withColumn("gap_seconds", F.abs(seconds_between("seen", "action_time")))
        .filter(F.col("gap_seconds") <= max_seconds)
        .groupBy("car")
        .agg(
            F.expr("min(struct(gap_seconds, likely_car)) AS best"),
            F.expr("count(DISTINCT likely_car) AS candidates"),
        )
        .selectExpr(
            "car",
            "best.likely_car",
            "best.gap_seconds",
            "candidates AS candidate_count",
        )
    )


def repaired_tracks(
    passages: DataFrame,
    min_sightings: int = 5,
    max_seconds: int = 600,
    read_seconds: int = 5,
) -> DataFrame:
    """Build each plate's track of checkpoint crossings after replacing misread plates with their likely match.

    Consecutive reads at a checkpoint are merged into one crossing if they are at most ``read_seconds`` apart.
    """
    corrections = broadcast_if_small(
        misread_plate_matches(passages, min_sightings, max_seconds).select(
            "car", "likely_car"
        )
    )
    repaired = passages.join(corrections, "car", "left").selectExpr(
        "coalesce(likely_car, car) AS car",
        *TRACK_ORDER,
        "likely_car IS NOT NULL AS moved",
    )
    read_totals = [
        F.expr("sum(read_count) AS read_count"),
        F.expr("sum(moved_count) AS moved_count"),
    ]

    def build_crossing_tracks(points: DataFrame, sliced: bool) -> DataFrame:
        reads = to_zero_length_spans(points).selectExpr(
            "*", "copies AS read_count", "IF(moved, copies, 0) AS moved_count"
        )
        crossings = merge_spans(
            reads, ["car", "monitor_id"], read_seconds, read_totals, sliced=sliced
        ).selectExpr(
            "*", "start_time AS action_time", "1L AS copies", "1L AS crossing_count"
        )
        return concat_track_points(
            crossings,
            sliced,
            ["car"],
            F.expr("sum(crossing_count) AS crossing_count"),
            *read_totals,
        )

    tracks = transform_tracks(repaired, build_crossing_tracks, ["moved"], by_plate=True)
    return tracks.select(
        "car", "car_track", "crossing_count", "read_count", "moved_count"
    )


@tidied
def unusual_track_scores(passages: DataFrame, min_moves: int = 5) -> DataFrame:
    """Compute each plate's ``surprise``: the mean negative log of its moves' transition rates across all traffic."""
    plate_moves = materialize(
        transform_tracks(passages, visits)
        .filter("prev_monitor_id IS NOT NULL")
        .selectExpr(
            "car", "prev_monitor_id AS from_monitor_id", "monitor_id AS to_monitor_id"
        )
    )
    rates = with_rates(
        plate_moves.groupBy(*LINK_KEY).agg(F.expr("count(*) AS transition_count"))
    )
    return materialize(
        plate_moves.join(broadcast_if_small(rates.drop("transition_count")), LINK_KEY)
        .groupBy("car")
        .agg(
            F.expr("count(*) AS move_count"),
            F.expr("avg(ln(1 / rate)) AS surprise"),
            F.expr("min(rate) AS lowest_rate"),
        )
        .filter(F.col("move_count") >= min_moves)
    )
