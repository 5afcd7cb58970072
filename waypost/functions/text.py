"""String aggregation with a deterministic order that is independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report separators: a track is formatted as 0001-->0002, a fault list as 0011:7,8~~~0012:9.
TRACK_SEPARATOR = "-->"
CAMERA_LIST_PREFIX = ":"
CAMERA_SEPARATOR = ","
CHECKPOINT_SEPARATOR = "~~~"


def concat_ordered(text: Column, separator: str, *order_by: str) -> Column:
    """Concatenate a group's non-null strings, sorted ascending by ``order_by``. Return '' if there are none."""
    entries = F.sort_array(F.collect_list(F.struct(*order_by, text.alias("text"))))
    return F.array_join(entries["text"], separator)


def concat_track(*order_by: str) -> Column:
    """Concatenate a group's ``car_track`` segments, sorted ascending by ``order_by``."""
    return concat_ordered(F.col("car_track"), TRACK_SEPARATOR, *order_by).alias(
        "car_track"
    )


def point_track() -> Column:
    """Return the track segment for one point: its ``monitor_id`` repeated ``copies`` times."""
    repeated_suffix = f"repeat('{TRACK_SEPARATOR}' || monitor_id, int(copies) - 1)"
    return F.expr(f"IF(copies = 1, monitor_id, monitor_id || {repeated_suffix})")
