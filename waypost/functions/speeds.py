"""Expressions over a numeric ``speed`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper bounds of the low and middle speed bands, in km/h.
LOW_SPEED_LIMIT = 60
MIDDLE_SPEED_LIMIT = 90
# Models clamp speed readings to this range, in km/h.
MIN_PLAUSIBLE_SPEED = 5
MAX_PLAUSIBLE_SPEED = 200

IS_HIGH_SPEED = f"speed > {MIDDLE_SPEED_LIMIT}"
BAND_COLUMNS = ("high_count", "middle_count", "low_count")


def band_counts() -> list[Column]:
    """Return count aggregates for the high, middle and low speed bands. Null speeds are excluded."""
    return [
        F.expr(f"count_if({IS_HIGH_SPEED}) AS high_count"),
        F.expr(
            f"count_if(speed > {LOW_SPEED_LIMIT} AND NOT {IS_HIGH_SPEED}) AS middle_count"
        ),
        F.expr(f"count_if(speed <= {LOW_SPEED_LIMIT}) AS low_count"),
    ]


def truncated_mean_speed() -> Column:
    """Return the mean speed as an integer, truncated toward zero: 30 and 35 give 32."""
    return F.expr("sum(speed) div count(speed)")


def log_speed() -> Column:
    """Return the natural log of the speed after clamping it to the plausible range. Null speeds stay null."""
    return F.expr(
        f"IF(speed IS NULL, NULL, ln(least(greatest(speed, {MIN_PLAUSIBLE_SPEED}), {MAX_PLAUSIBLE_SPEED})))"
    )
