"""Traffic flow aggregations by location and time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.functions.clock import (
    DAY,
    HOUR,
    clock_hours,
    midnight,
    is_weekend,
    slot_start,
    utc_day,
    utc_hour,
)
from waypost.functions.speeds import IS_HIGH_SPEED, band_counts
from waypost.operators.joins import limit_and_broadcast
from waypost.operators.ranking import with_global_row_number


def flow_sort_order() -> list[Column]:
    """Return the sort keys for checkpoints: ``car_count`` descending, breaking ties by lowest id."""
    return [F.desc("car_count"), F.asc("monitor_id")]


def camera_totals(passages: DataFrame) -> DataFrame:
    """Aggregate ``car_count`` and speed bands by checkpoint and camera, including passages without a camera id.

    This small aggregate lets the checkpoint health, flow and speed band analyses share one scan.
    """
    by_camera = select_valid_passages(
        passages, ["monitor_id"], ["camera_id", "speed"]
    ).groupBy("monitor_id", "camera_id")
    return by_camera.agg(F.expr("count(*) AS car_count"), *band_counts())


def checkpoint_flow(passages: DataFrame, *, totalled: bool = False) -> DataFrame:
    """Count passages per checkpoint as ``car_count``. Set ``totalled`` if the input comes from ``camera_totals``."""
    if totalled:
        return passages.groupBy("monitor_id").agg(F.expr("sum(car_count) AS car_count"))
    return (
        select_valid_passages(passages, ["monitor_id"])
        .groupBy("monitor_id")
        .agg(F.expr("count(*) AS car_count"))
    )


def flow_ranking(passages: DataFrame) -> DataFrame:
    """Rank all checkpoints by descending flow as ``flow_rank``, breaking ties by lowest id."""
    return with_global_row_number(
        checkpoint_flow(passages), flow_sort_order(), "flow_rank"
    )


def filter_to_top_checkpoints(
    passages: DataFrame, sorted_checkpoints: DataFrame, checkpoints: int
) -> DataFrame:
    """Filter passages to those matching the first ``checkpoints`` rows of ``sorted_checkpoints``."""
    top_checkpoints = limit_and_broadcast(
        sorted_checkpoints.select("monitor_id"), checkpoints
    )
    return passages.join(top_checkpoints, "monitor_id", "left_semi").select(
        *passages.columns
    )


def busiest_checkpoint_passages(passages: DataFrame, checkpoints: int = 3) -> DataFrame:
    """Return all passages at the busiest checkpoints, unchanged."""
    return filter_to_top_checkpoints(
        passages, checkpoint_flow(passages).orderBy(*flow_sort_order()), checkpoints
    )


def traffic_rollup(passages: DataFrame) -> DataFrame:
    """Roll up flow, distinct vehicles and speed at the city, area, road and checkpoint grains.

    Passages are pre-aggregated to one row per vehicle and location, so only those rows are expanded
    for the four grains.
    """
    location_cols = ["area_id", "road_id", "monitor_id"]
    vehicle_totals = (
        select_valid_passages(passages, [], [*location_cols, "car", "speed"])
        .groupBy(*location_cols, "car")
        .agg(
            F.expr("count(*) AS passage_count"),
            F.expr(f"count_if({IS_HIGH_SPEED}) AS high_count"),
            F.expr("sum(speed) AS speed_sum"),
            F.expr("count(speed) AS speed_count"),
        )
    )
    # A rollup of empty input has no grand total, so add a zero-count row to always get the city row.
    zero_row = passages.sparkSession.sql("SELECT 0L AS passage_count, 0L AS high_count")
    return (
        vehicle_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*location_cols)
        .agg(
            F.expr(
                "array('checkpoint', 'road', 'area', 'city')[bit_count(grouping_id())] AS grain"
            ),
            F.expr("sum(passage_count) AS passage_count"),
            F.expr("count(DISTINCT car) AS vehicle_count"),
            F.expr("sum(high_count) AS high_count"),
            F.expr("try_divide(sum(speed_sum), sum(speed_count)) AS mean_speed"),
        )
        .filter("passage_count > 0 OR grain = 'city'")
        .select(
            "grain",
            *location_cols,
            "passage_count",
            "vehicle_count",
            "high_count",
            "mean_speed",
        )
    )


def peak_hours(passages: DataFrame) -> DataFrame:
    """Find the busiest 60-minute window starting at a passage, per checkpoint and day; ties go to the earliest.

    Passages are aggregated per second, and a window's count is the difference between two running totals.
    """
    day_window = Window.partitionBy("monitor_id", "pass_day").orderBy("second")
    total_through_end = F.sum("count").over(
        day_window.rangeBetween(Window.unboundedPreceding, HOUR - 1)
    )
    total_before_start = F.sum("count").over(day_window) - F.col("count")
    return (
        select_valid_passages(passages, ["monitor_id", "action_time"])
        .groupBy("monitor_id", "action_time")
        .count()
        .withColumns(
            {
                "pass_day": utc_day("action_time"),
                "second": F.unix_seconds("action_time"),
            }
        )
        .withColumn("span_count", total_through_end - total_before_start)
        .groupBy("monitor_id", "pass_day")
        .agg(
            F.expr("sum(count) AS day_count"),
            # Start times differ by less than a day, so this key orders by count and breaks ties by start time.
            F.expr(f"max_by(action_time, span_count * {DAY} - second) AS peak_start"),
            F.expr("max(span_count) AS peak_count"),
        )
        .withColumn("peak_share", F.expr("peak_count / day_count"))
    )


def hourly_flow(passages: DataFrame, first_day: date, days: int) -> DataFrame:
    """Return the zero-filled hourly ``passage_count`` over a period for each checkpoint with passages in it."""
    if days < 1:
        raise ValueError(f"A period has at least one day, not {days}")
    hour_offset = F.floor(
        (F.unix_seconds("action_time") - F.unix_seconds(midnight(first_day))) / HOUR
    )
    return (
        select_valid_passages(passages, ["monitor_id", "action_time"])
        .filter(hour_offset.between(0, days * 24 - 1))
        .groupBy("monitor_id", slot_start("action_time", HOUR).alias("hour_start"))
        .count()
        .groupBy("monitor_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(hour_start, count))) AS counts"
            )
        )
        .withColumn("hour_start", F.explode(clock_hours(first_day, days)))
        .selectExpr(
            "monitor_id",
            "hour_start",
            "coalesce(try_element_at(counts, hour_start), 0) AS passage_count",
        )
    )


def hourly_flow_anomalies(
    passages: DataFrame, first_day: date, days: int, deviations: float = 4.0
) -> DataFrame:
    """Find hours whose flow is far from the checkpoint's median for the same hour of day and day type.

    The standard deviation of a Poisson arrival count is about its square root, so that is the unit of
    ``deviations``. Weekdays and weekends have separate baselines.
    """
    baseline_window = Window.partitionBy(
        "monitor_id", utc_hour("hour_start"), is_weekend("hour_start")
    )
    residual = F.expr("passage_count - usual_count")
    return (
        hourly_flow(passages, first_day, days)
        .withColumn("usual_count", F.median("passage_count").over(baseline_window))
        .filter(residual * residual > F.expr("usual_count + 1") * deviations**2)
        .withColumn(
            "direction", F.expr("IF(passage_count > usual_count, 'high', 'low')")
        )
    )
