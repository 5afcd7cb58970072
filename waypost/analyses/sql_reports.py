"""Temporary views over the input tables, and reports written in Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from waypost.functions.text import (
    CAMERA_LIST_PREFIX,
    CAMERA_SEPARATOR,
    CHECKPOINT_SEPARATOR,
)

# View aliases that match the traffic warehouse's table names, so SQL written against it runs unchanged.
WAREHOUSE_NAMES = {"passages": "monitor_flow_action", "cameras": "monitor_camera_info"}

TOP_ROADS_PER_AREA = """
    SELECT area_id, road_id, cnt, bigint(rk) AS rk
    FROM (
        SELECT area_id, road_id, count(*) AS cnt,
               rank() OVER (PARTITION BY area_id ORDER BY count(*) DESC) AS rk
        FROM passages
        GROUP BY area_id, road_id
    )
    WHERE rk <= :roads
"""

DEVICE_HEALTH = f"""
    WITH registered AS (
        SELECT DISTINCT monitor_id, camera_id FROM cameras WHERE monitor_id <> '' AND camera_id <> ''
    ),
    reporting AS (
        SELECT DISTINCT monitor_id, camera_id, true AS seen FROM passages
    ),
    states AS (
        SELECT monitor_id, camera_id, IF(seen IS NULL, camera_id, NULL) AS silent_id
        FROM registered LEFT JOIN reporting USING (monitor_id, camera_id)
    ),
    devices AS (
        SELECT monitor_id, camera_id,
               listagg(silent_id, '{CAMERA_SEPARATOR}') WITHIN GROUP (ORDER BY silent_id) AS faults
        FROM states
        GROUP BY GROUPING SETS ((monitor_id), (camera_id))
    )
    SELECT count(monitor_id) FILTER (WHERE faults IS NULL) AS healthy_monitor_id,
           count(monitor_id) FILTER (WHERE faults IS NOT NULL) AS error_monitor_id,
           count(camera_id) FILTER (WHERE faults IS NULL) AS healthy_camera_id,
           count(camera_id) FILTER (WHERE faults IS NOT NULL) AS error_camera_id,
           coalesce(
               listagg(monitor_id || '{CAMERA_LIST_PREFIX}' || faults, '{CHECKPOINT_SEPARATOR}')
                   WITHIN GROUP (ORDER BY monitor_id),
               ''
           ) AS error_camera_info
    FROM devices
"""


def register_views(**tables: DataFrame) -> None:
    """Register each table as a temporary view under its given name and its warehouse alias, if any."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
        if name in WAREHOUSE_NAMES:
            table.createOrReplaceTempView(WAREHOUSE_NAMES[name])


def run_sql(
    spark: SparkSession, text: str, parameters: dict | None = None, **tables: DataFrame
) -> DataFrame:
    """Run a SQL query against the given tables, binding ``parameters`` to its ``:name`` markers."""
    register_views(**tables)
    return spark.sql(text, parameters)


def top_roads_per_area(passages: DataFrame, roads: int = 3) -> DataFrame:
    """Return the busiest roads per area, including ties. Ids are not validated, so null and empty ids are kept."""
    return run_sql(
        passages.sparkSession, TOP_ROADS_PER_AREA, {"roads": roads}, passages=passages
    )


def device_health(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return a single-row summary of checkpoint and camera health.

    Each camera id is counted once, and is faulty if any checkpoint it is registered at has no passages from it.
    """
    return run_sql(
        passages.sparkSession, DEVICE_HEALTH, passages=passages, cameras=cameras
    )
