"""Vehicle summaries: per-plate profiles, new vehicle counts and plate lists per checkpoint."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.analyses.tracks import POINT_KEY
from waypost.functions.clock import DAY, HOUR, slot, slot_start, utc_day

WEEK_DAYS = 7


def hourly_plate_lists(passages: DataFrame) -> DataFrame:
    """List the plates read per checkpoint and clock hour, sorted ascending and including duplicates."""
    return (
        select_valid_passages(passages, POINT_KEY)
        .groupBy("monitor_id", slot_start("action_time", HOUR).alias("hour_start"))
        .agg(
            F.expr("count(*) AS plate_count"),
            F.expr("sort_array(collect_list(car)) AS plates"),
        )
    )


def plates_containing(passages: DataFrame, substring: str) -> DataFrame:
    """List the plates containing the literal ``substring`` per checkpoint, sorted ascending and including duplicates.

    Duplicates are shuffled as counts and only expanded in the final list.
    """
    return (
        select_valid_passages(
            passages.filter(F.col("car").contains(substring)), ["monitor_id", "car"]
        )
        .groupBy("monitor_id", "car")
        .count()
        .groupBy("monitor_id")
        .agg(
            F.expr("sum(count) AS match_count"),
            F.expr("count(*) AS vehicle_count"),
            F.expr("sort_array(collect_list(struct(car, count))) AS plates"),
        )
        .withColumn(
            "plates",
            F.expr(
                "flatten(transform(plates, plate -> array_repeat(plate.car, int(plate.count))))"
            ),
        )
    )


def vehicle_profiles(passages: DataFrame) -> DataFrame:
    """Summarize each plate's activity, checkpoint and area counts, most common daily starting checkpoint and speed."""
    daily_stats = (
        select_valid_passages(passages, POINT_KEY, ["area_id", "speed"])
        .groupBy("car", utc_day("action_time"))
        .agg(
            F.expr("count(*) AS passage_count"),
            F.expr("min(struct(action_time, monitor_id)) AS start"),
            F.expr("max(action_time) AS last_seen"),
            F.expr("collect_set(monitor_id) AS checkpoints"),
            F.expr("collect_set(area_id) AS areas"),
            F.expr("sum(speed) AS speed_sum"),
            F.expr("count(speed) AS speed_count"),
            F.expr("max(speed) AS max_speed"),
        )
    )
    return daily_stats.groupBy("car").agg(
        F.expr("sum(passage_count) AS passage_count"),
        F.expr("min(start.action_time) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("count(*) AS active_days"),
        F.expr(
            "bigint(size(array_distinct(flatten(collect_list(checkpoints))))) AS checkpoint_count"
        ),
        F.expr(
            "bigint(size(array_distinct(flatten(collect_list(areas))))) AS area_count"
        ),
        F.mode("start.monitor_id", deterministic=True).alias("usual_start_id"),
        F.expr("try_divide(sum(speed_sum), sum(speed_count)) AS mean_speed"),
        F.expr("max(max_speed) AS max_speed"),
    )


def daily_new_vehicles(passages: DataFrame) -> DataFrame:
    """Count distinct vehicles per area and day: total, new, returning from the previous day and rolling seven-day.

    Each active day contributes to the rolling count until the vehicle's next active day in the area, up to a week.
    This counts the vehicle exactly once per window without exploding its row into seven days.
    """
    vehicle_window = Window.partitionBy("area_id", "car").orderBy("day")
    interval_counts = (
        select_valid_passages(passages, ["area_id", "car", "action_time"])
        .select("area_id", "car", slot("action_time", DAY).alias("day"))
        .distinct()
        .withColumns(
            {
                "before": F.lag("day").over(vehicle_window),
                "after": F.lead("day").over(vehicle_window),
            }
        )
        .groupBy(
            "area_id", "day", F.expr(f"least(after, day + {WEEK_DAYS}) - 1 AS until")
        )
        .agg(
            F.expr("count(*) AS vehicle_count"),
            F.expr("count_if(before IS NULL) AS new_count"),
            F.expr("count_if(before = day - 1) AS returning_count"),
        )
    )
    same_day_totals = (
        F.expr(f"sum(IF(covered = day, {name}, 0)) AS {name}")
        for name in interval_counts.columns[3:]
    )
    return (
        interval_counts.withColumn("covered", F.expr("explode(sequence(day, until))"))
        .groupBy("area_id", F.expr("date_from_unix_date(int(covered)) AS pass_day"))
        .agg(*same_day_totals, F.expr("sum(vehicle_count) AS week_count"))
        .filter("vehicle_count > 0")
    )
