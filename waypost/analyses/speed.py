"""Speed analyses: speed bands, percentiles, congestion episodes and repeat speeders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.analyses.flow import filter_to_top_checkpoints
from waypost.analyses.passages import select_valid_passages, with_parsed_columns
from waypost.functions.clock import MINUTE, shifted, slot_start, utc_day, utc_hour
from waypost.functions.speeds import (
    BAND_COLUMNS,
    IS_HIGH_SPEED,
    band_counts,
    truncated_mean_speed,
)
from waypost.operators.quantiles import exact_percentiles
from waypost.operators.ranking import with_global_row_number, top_n_per_group
from waypost.operators.sequences import merge_spans

CONGESTION_SLOT_SECONDS = 10 * MINUTE


def _speed_band_sort_order() -> list[Column]:
    return [*(F.desc(band) for band in BAND_COLUMNS), F.asc("monitor_id")]


def speed_bands(passages: DataFrame, *, totalled: bool = False) -> DataFrame:
    """Count high, middle and low speeds per checkpoint. Set ``totalled`` if the input comes from ``camera_totals``."""
    if totalled:
        nonzero_totals = passages.filter(F.greatest(*BAND_COLUMNS) > 0)
        return nonzero_totals.groupBy("monitor_id").agg(
            *(F.sum(band).alias(band) for band in BAND_COLUMNS)
        )
    return (
        select_valid_passages(passages, ["monitor_id", "speed"])
        .groupBy("monitor_id")
        .agg(*band_counts())
    )


def speed_band_ranking(passages: DataFrame) -> DataFrame:
    """Assign each checkpoint a ``speed_rank`` by descending high, middle and low count, breaking ties by id."""
    return with_global_row_number(
        speed_bands(passages), _speed_band_sort_order(), "speed_rank"
    )


def fastest_passages(
    passages: DataFrame,
    checkpoints: int = 3,
    per_checkpoint: int = 10,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return the fastest passages, with their ``speed_rank``, at the checkpoints with the most high-speed traffic.

    ``speed`` is parsed to a number and the other columns are unchanged. Ties rank the later passage first.
    Pass precomputed ``speed_bands`` as ``bands`` to avoid an extra scan.
    """
    bands = speed_bands(passages) if bands is None else bands
    top_checkpoint_passages = filter_to_top_checkpoints(
        passages, bands.orderBy(*_speed_band_sort_order()), checkpoints
    )
    valid_passages = (
        with_parsed_columns(top_checkpoint_passages, "speed")
        .filter("parsed_speed IS NOT NULL")
        .withColumn("speed", F.col("parsed_speed"))
        .drop("parsed_speed")
    )
    tie_breakers = (
        F.asc_nulls_last(name)
        for name in ("car", "camera_id", "date", "road_id", "area_id")
    )
    sort_order = [F.desc("speed"), F.desc_nulls_last("action_time"), *tie_breakers]
    return top_n_per_group(
        valid_passages, ["monitor_id"], sort_order, per_checkpoint, "speed_rank"
    )


def road_speed_percentiles(passages: DataFrame) -> DataFrame:
    """Compute the exact 15th, 50th and 85th percentile speed per road and hour of day."""
    speeds = select_valid_passages(passages, ["road_id", "action_time", "speed"])
    percentiles = exact_percentiles(
        speeds.withColumn("hour_of_day", utc_hour("action_time")),
        ["road_id", "hour_of_day"],
        "speed",
        {"p15_speed": 15, "p50_speed": 50, "p85_speed": 85},
    )
    return percentiles.withColumnRenamed("row_count", "passage_count").drop("mean")


def usual_hourly_speeds(passages: DataFrame) -> DataFrame:
    """Compute the mean speed per checkpoint and hour of day as ``usual_speed``."""
    return (
        select_valid_passages(passages, ["monitor_id", "action_time", "speed"])
        .groupBy("monitor_id", utc_hour("action_time").alias("hour_of_day"))
        .agg(truncated_mean_speed().alias("usual_speed"))
    )


def congestion_episodes(passages: DataFrame) -> DataFrame:
    """Find runs of consecutive ten-minute slots in which a checkpoint's mean speed is below half its overall mean.

    The first aggregation reduces each checkpoint to at most 144 rows per day, regardless of traffic volume.
    """
    checkpoint_window = Window.partitionBy("monitor_id")
    congested_slots = (
        select_valid_passages(passages, ["monitor_id", "action_time", "speed"])
        .groupBy(
            "monitor_id",
            slot_start("action_time", CONGESTION_SLOT_SECONDS).alias("start_time"),
        )
        .agg(F.expr("count(*) AS passage_count"), F.expr("sum(speed) AS speed_sum"))
        .withColumns(
            {
                f"all_{name}": F.sum(name).over(checkpoint_window)
                for name in ("passage_count", "speed_sum")
            }
        )
        .withColumn("usual_speed", F.expr("all_speed_sum div all_passage_count"))
        .filter("2 * (speed_sum div passage_count) < usual_speed")
        .withColumn("end_time", shifted("start_time", CONGESTION_SLOT_SECONDS))
    )
    aggregations = [
        F.expr("sum(passage_count) AS passage_count"),
        F.expr("sum(speed_sum) div sum(passage_count) AS avg_speed"),
        F.expr("max(usual_speed) AS usual_speed"),
    ]
    return merge_spans(congested_slots, ["monitor_id"], 0, aggregations, sliced=False)


def repeat_speeders(passages: DataFrame, min_days: int = 3) -> DataFrame:
    """Return vehicles recorded at high speed on at least ``min_days`` days, each with its fastest passage.

    Passages are deduplicated on plate, checkpoint, time and speed.
    """
    daily_stats = (
        select_valid_passages(passages, ["car", "monitor_id", "action_time", "speed"])
        .distinct()
        .groupBy("car", utc_day("action_time"))
        .agg(
            F.expr("count(*) AS passage_count"),
            F.expr(f"count_if({IS_HIGH_SPEED}) AS high_count"),
            F.expr("min(struct(-speed AS slowness, action_time, monitor_id)) AS worst"),
        )
    )
    return (
        daily_stats.groupBy("car")
        .agg(
            F.expr("sum(passage_count) AS passage_count"),
            F.expr("sum(high_count) AS high_count"),
            F.expr("count_if(high_count > 0) AS high_days"),
            F.expr("-min(worst).slowness AS max_speed"),
            F.expr("min(worst).action_time AS worst_time"),
            F.expr("min(worst).monitor_id AS worst_monitor_id"),
        )
        .filter(F.col("high_days") >= min_days)
    )
