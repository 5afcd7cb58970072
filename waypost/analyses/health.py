"""Camera and checkpoint health, computed by comparing the registry with the passages.

A camera is keyed by checkpoint id and camera id. Passages are deduplicated on that key before any
join, so join size depends only on the size of the camera network.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.functions.text import (
    CAMERA_LIST_PREFIX,
    CAMERA_SEPARATOR,
    CHECKPOINT_SEPARATOR,
    concat_ordered,
)
from waypost.sources.workspace import materialize

CAMERA_KEY = ["monitor_id", "camera_id"]

_HAS_BOTH_IDS = "monitor_id <> '' AND camera_id <> ''"


def distinct_cameras(df: DataFrame) -> DataFrame:
    """Return the distinct camera keys in a registry or passage table, skipping rows missing either id."""
    return df.filter(_HAS_BOTH_IDS).select(*CAMERA_KEY).distinct()


def with_registered(df: DataFrame, cameras: DataFrame) -> DataFrame:
    """Add a ``registered`` flag indicating whether each row's camera is in the registry."""
    registry = distinct_cameras(cameras).withColumn("registered", F.lit(True))
    return df.join(registry, CAMERA_KEY, "left").fillna({"registered": False})


def clean_registry(cameras: DataFrame) -> DataFrame:
    """Deduplicate the registry, counting entries per camera, cameras per checkpoint and checkpoints per camera id."""
    return (
        cameras.filter(_HAS_BOTH_IDS)
        .groupBy(*CAMERA_KEY)
        .agg(F.expr("count(*) AS entry_count"))
        .withColumn(
            "checkpoint_cameras", F.count("*").over(Window.partitionBy("monitor_id"))
        )
        .withColumn(
            "id_checkpoints", F.count("*").over(Window.partitionBy("camera_id"))
        )
    )


def incomplete_entries(cameras: DataFrame) -> DataFrame:
    """Return the registry rows missing a checkpoint id or camera id."""
    return cameras.filter(f"({_HAS_BOTH_IDS}) IS NOT TRUE")


def silent_cameras(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the registered cameras that have no passages."""
    return distinct_cameras(cameras).join(
        distinct_cameras(passages), CAMERA_KEY, "left_anti"
    )


def checkpoint_status(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Classify each registered checkpoint as normal, degraded or down, and list its silent cameras."""
    active_cameras = distinct_cameras(passages).withColumn("seen", F.lit(True))
    silent_id = F.expr("IF(seen IS NULL, camera_id, NULL)")
    status = F.expr(
        "CASE abnormal_camera_count WHEN 0 THEN 'normal' WHEN camera_count THEN 'down' ELSE 'degraded' END"
    )
    return (
        distinct_cameras(cameras)
        .join(active_cameras, CAMERA_KEY, "left")
        .groupBy("monitor_id")
        .agg(
            F.expr("count(*) AS camera_count"),
            F.count(silent_id).alias("abnormal_camera_count"),
            concat_ordered(silent_id, CAMERA_SEPARATOR).alias("abnormal_cameras"),
        )
        .withColumn("status", status)
    )


def health_report(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Build a one-row report that counts normal and abnormal checkpoints and cameras and lists silent cameras."""
    return summarise_status(checkpoint_status(passages, cameras))


def summarise_status(status: DataFrame) -> DataFrame:
    """Aggregate the output of ``checkpoint_status`` into the health report."""
    faults = F.expr(
        f"IF(status = 'normal', NULL, monitor_id || '{CAMERA_LIST_PREFIX}' || abnormal_cameras)"
    )
    return status.agg(
        F.expr("count_if(status = 'normal') AS normal_monitor_count"),
        F.expr(
            "coalesce(sum(camera_count - abnormal_camera_count), 0) AS normal_camera_count"
        ),
        F.expr("count_if(status <> 'normal') AS abnormal_monitor_count"),
        F.expr("coalesce(sum(abnormal_camera_count), 0) AS abnormal_camera_count"),
        concat_ordered(faults, CHECKPOINT_SEPARATOR, "monitor_id").alias(
            "abnormal_monitor_camera_infos"
        ),
    )


def observed_cameras(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """List the reporting cameras at each checkpoint and which of them are unregistered."""
    return (
        with_registered(distinct_cameras(passages), cameras)
        .groupBy("monitor_id")
        .agg(
            F.expr("count(*) AS camera_count"),
            F.expr("sort_array(collect_list(camera_id)) AS camera_ids"),
            F.expr(
                "sort_array(collect_list(IF(registered, NULL, camera_id))) AS unregistered_ids"
            ),
        )
    )


def daily_health(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Compute health counts, including camera failures and recoveries, for each date with passages.

    Only a camera's active days are tracked. A failure is the date after a run of active days ends and
    a recovery is the start of a run, which avoids a cross join of cameras and dates.
    """
    camera_days = materialize(
        select_valid_passages(
            passages.select("date", *CAMERA_KEY).distinct(), ["date"], CAMERA_KEY
        )
    )
    date_index = camera_days.selectExpr(
        "sort_array(collect_set(date)) AS dates"
    ).selectExpr("posexplode(dates) AS (day_no, date)")
    registry = distinct_cameras(cameras).withColumn(
        "needed", F.count("*").over(Window.partitionBy("monitor_id"))
    )
    camera_total, checkpoint_total = registry.selectExpr(
        "count(*)", "count(DISTINCT monitor_id)"
    ).first()

    camera_window = Window.partitionBy(*CAMERA_KEY).orderBy("day_no")
    status_changes = (
        camera_days.join(registry, CAMERA_KEY)
        .join(date_index, "date")
        .withColumns(
            {
                "before": F.lag("day_no", 1, -1).over(camera_window),
                "after": F.lead("day_no", 1, -1).over(camera_window),
            }
        )
        .selectExpr(
            "monitor_id",
            "needed",
            """stack(2, day_no, true, before <> day_no - 1, false,
                        day_no + 1, false, false, after <> day_no + 1) AS (day_no, working, recovered, failed)""",
        )
    )
    counts = (
        status_changes.groupBy("day_no", "monitor_id", "needed")
        .agg(
            *(
                F.count_if(name).alias(name)
                for name in ("working", "recovered", "failed")
            )
        )
        .groupBy("day_no")
        .agg(
            F.expr("count_if(working = needed) AS complete"),
            *(F.sum(name).alias(name) for name in ("working", "recovered", "failed")),
        )
    )
    return (
        date_index.join(counts, "day_no", "left")
        .fillna(0)
        .selectExpr(
            "date",
            "complete AS normal_monitor_count",
            "working AS normal_camera_count",
            f"{checkpoint_total} - complete AS abnormal_monitor_count",
            f"{camera_total} - working AS abnormal_camera_count",
            "failed AS failed_camera_count",
            "recovered AS recovered_camera_count",
        )
    )
