"""Fault detection for reporting cameras: outages, read quality, speed miscalibration and feed delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.analyses.feed import (
    ON_TIME_TOLERANCE_SECONDS,
    arrival_delay_seconds,
    good_lines,
    parse_lines,
)
from waypost.analyses.health import CAMERA_KEY, distinct_cameras, with_registered
from waypost.analyses.passages import select_valid_passages
from waypost.functions.clock import HOUR, seconds_between, slot, utc_day
from waypost.functions.fields import text_or_null
from waypost.operators.partitions import repartition_if_large
from waypost.operators.quantiles import leave_one_out_medians


def camera_outages(
    passages: DataFrame,
    cameras: DataFrame,
    min_hours: int = 6,
    min_other_passages: int = 50,
) -> DataFrame:
    """Find long gaps in a registered camera's reads during which its checkpoint still recorded traffic.

    If a camera never recovers, ``next_seen`` is null and the gap ends at the checkpoint's latest
    passage. A long gap can only run from a camera's last read in one hour to its first in another,
    so only those two reads are kept per hour, along with the checkpoint's running passage count.
    The traffic during a gap is the difference between the running counts at its boundaries.
    """
    if min_hours < 1:
        raise ValueError(f"An outage lasts at least one hour, not {min_hours}")
    intra_hour_window = Window.partitionBy("monitor_id", "hour").orderBy("second")
    prior_seconds_total = F.coalesce(
        F.sum("count").over(
            intra_hour_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    hourly_stats = (
        select_valid_passages(passages, ["monitor_id", "action_time"], ["camera_id"])
        .groupBy(*CAMERA_KEY, "action_time")
        .count()
        .withColumns(
            {"hour": slot("action_time", HOUR), "second": F.unix_seconds("action_time")}
        )
        .withColumns(
            {
                "before": prior_seconds_total,
                "upto": F.sum("count").over(intra_hour_window),
            }
        )
        .groupBy(*CAMERA_KEY, "hour")
        .agg(
            F.expr("sum(count) AS count"),
            F.expr("min(action_time) AS first_seen"),
            F.expr("max(action_time) AS last_seen"),
            F.expr("min(before) AS before_first"),
            F.expr("max(before) AS before_last"),
            F.expr("max(upto) AS upto_last"),
        )
    )

    hourly_window = Window.partitionBy("monitor_id").orderBy("hour")
    prior_hours_total = F.coalesce(
        F.sum("count").over(hourly_window.rangeBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    running_counts = hourly_stats.withColumn("earlier", prior_hours_total).withColumns(
        {
            name: F.expr(f"earlier + {name}")
            for name in ("before_first", "before_last", "upto_last")
        }
    )

    checkpoint_window = Window.partitionBy("monitor_id")
    camera_window = Window.partitionBy(*CAMERA_KEY).orderBy("hour")
    gaps = running_counts.withColumn(
        "next_seen", F.lead("first_seen").over(camera_window)
    ).withColumns(
        {
            "gap_end": F.coalesce(
                "next_seen", F.max("last_seen").over(checkpoint_window)
            ),
            "before_end": F.coalesce(
                F.lead("before_first").over(camera_window),
                F.max("before_last").over(checkpoint_window),
            ),
        }
    )
    return (
        gaps.filter(seconds_between("last_seen", "gap_end") >= min_hours * HOUR)
        .selectExpr(
            *CAMERA_KEY,
            "last_seen",
            "next_seen",
            "before_end - upto_last AS other_passages",
        )
        .filter(F.col("other_passages") >= min_other_passages)
        .join(distinct_cameras(cameras), CAMERA_KEY, "left_semi")
    )


def camera_read_quality(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count duplicate rows, missing plates, invalid times and speeds, and late rows per reporting camera."""
    fields = (
        text_or_null(name) if dtype == "string" else name
        for name, dtype in passages.dtypes
    )
    # Nearly all rows are distinct, so map-side aggregation would hold a scan task's entire input in memory.
    repartitioned = repartition_if_large(
        passages.select(*fields), passages.count(), *passages.columns
    )
    distinct_rows = repartitioned.groupBy(*passages.columns).count()
    reads = select_valid_passages(
        distinct_rows, CAMERA_KEY, ["date", "car", "action_time", "speed", "count"]
    )
    quality_checks = {
        "missing_plates": F.expr("car IS NULL"),
        "bad_times": F.expr("action_time IS NULL"),
        "bad_speeds": F.expr("speed IS NULL"),
        "late_rows": F.col("date") > utc_day("action_time"),
    }
    profile = reads.groupBy(*CAMERA_KEY).agg(
        F.expr("sum(count) AS passage_count"),
        F.expr("sum(count - 1) AS repeated_rows"),
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in quality_checks.items()
        ),
    )
    return with_registered(profile, cameras).select(
        *CAMERA_KEY, "registered", "passage_count", "repeated_rows", *quality_checks
    )


def camera_speed_bias(passages: DataFrame) -> DataFrame:
    """Compare each camera's median speed with that of the other cameras at its checkpoint."""
    speeds = select_valid_passages(passages, [*CAMERA_KEY, "speed"])
    return leave_one_out_medians(speeds, "monitor_id", "camera_id", "speed").selectExpr(
        *CAMERA_KEY,
        "row_count AS passage_count",
        "median AS median_speed",
        "others_median",
        "median - others_median AS speed_bias",
    )


def camera_feed_delays(messages: DataFrame) -> DataFrame:
    """Count each camera's valid lines that arrived too late or early for the streaming jobs, with min and max delay.

    Many late lines suggest a poor connection; early lines suggest the camera's clock is ahead.
    """
    return (
        good_lines(parse_lines(messages))
        .dropna(subset=CAMERA_KEY)
        .withColumn("delay", arrival_delay_seconds())
        .groupBy(*CAMERA_KEY)
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"count_if(delay > {ON_TIME_TOLERANCE_SECONDS}) AS late_count"),
            F.expr(f"count_if(delay < -{ON_TIME_TOLERANCE_SECONDS}) AS early_count"),
            F.expr("min(delay) AS min_delay_seconds"),
            F.expr("max(delay) AS max_delay_seconds"),
        )
    )
