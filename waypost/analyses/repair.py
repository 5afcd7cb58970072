"""Repair of missing or incorrect location ids in passages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.analyses.health import distinct_cameras
from waypost.functions.fields import text_or_null
from waypost.operators.joins import broadcast_if_small
from waypost.sources.inputs import PASSAGE_COLUMNS

# Columns that should have the same value for all passages at a checkpoint.
SITE_COLUMNS = ("road_id", "area_id")


def _with_true_monitor_id(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Add ``true_monitor_id``, replacing an unregistered checkpoint with the camera's registered one if unique."""
    registry = distinct_cameras(cameras)
    registered_checkpoints = registry.selectExpr(
        "monitor_id", "monitor_id AS registered"
    ).distinct()
    checkpoint_by_camera = registry.groupBy("camera_id").agg(
        F.expr("IF(count(*) = 1, min(monitor_id), NULL) AS home")
    )
    return (
        passages.join(broadcast_if_small(registered_checkpoints), "monitor_id", "left")
        .join(broadcast_if_small(checkpoint_by_camera), "camera_id", "left")
        .withColumn("true_monitor_id", F.coalesce("registered", "home", "monitor_id"))
    )


def _majority_site_ids(resolved_passages: DataFrame) -> DataFrame:
    """Infer each checkpoint's ``true_road_id`` and ``true_area_id`` by strict majority vote over non-null values."""
    site_counts = resolved_passages.groupBy("true_monitor_id", *SITE_COLUMNS).count()
    return (
        site_counts.unpivot(
            ["true_monitor_id", "count"], list(SITE_COLUMNS), "field", "value"
        )
        .dropna()
        .groupBy("true_monitor_id", "field", "value")
        .agg(F.expr("sum(count) AS votes"))
        .withColumn(
            "all_votes", F.expr("sum(votes) OVER (PARTITION BY true_monitor_id, field)")
        )
        .filter("2 * votes > all_votes")
        .groupBy("true_monitor_id")
        .agg(
            *(
                F.expr(f"max(value) FILTER (WHERE field = '{name}') AS true_{name}")
                for name in SITE_COLUMNS
            )
        )
    )


def repaired_locations(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Repair the checkpoint, road and area of all-string passages, listing changed columns in ``repaired_fields``.

    The checkpoint is resolved from the registry, then the road and area by majority vote of that checkpoint's rows.
    One scan counts votes and a second applies repairs; the passages are not shuffled. Empty strings become null.
    """
    resolved_passages = _with_true_monitor_id(
        passages.select(*map(text_or_null, PASSAGE_COLUMNS)), cameras
    )
    location_cols = ["monitor_id", *SITE_COLUMNS]
    repaired_fields = F.concat_ws(
        ",",
        *(
            F.expr(f"IF(nvl(true_{name}, {name}) <=> {name}, NULL, '{name}')")
            for name in location_cols
        ),
    )
    return (
        resolved_passages.join(
            broadcast_if_small(_majority_site_ids(resolved_passages)),
            "true_monitor_id",
            "left",
        )
        .withColumns(
            {
                "repaired_fields": repaired_fields,
                **{name: F.coalesce(f"true_{name}", name) for name in location_cols},
            }
        )
        .select(*PASSAGE_COLUMNS, "repaired_fields")
    )
