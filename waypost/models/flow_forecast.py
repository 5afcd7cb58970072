"""Hourly traffic flow forecasts per checkpoint."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.analyses.flow import hourly_flow
from waypost.functions.clock import midnight, is_weekend, utc_hour
from waypost.sources.workspace import materialize

# Prior strength: when an hour has this many expected passages across the training days, the checkpoint's
# observed counts and the citywide profile are weighted equally.
PRIOR_PASSAGES = 10


def forecast_hourly_flow(
    passages: DataFrame, cutoff: date, training_days: int, forecast_days: int
) -> DataFrame:
    """Return hourly ``predicted_count`` and ``actual_count`` per checkpoint for the days starting at ``cutoff``.

    The baseline is the citywide weekday or weekend hourly profile, scaled to the checkpoint's volume.
    It is then adjusted by the checkpoint's observed counts for that hour, which weigh more at higher volumes.
    """
    time_keys = ["weekend", "hour"]
    hourly_counts = materialize(
        hourly_flow(
            passages,
            cutoff - timedelta(days=training_days),
            training_days + forecast_days,
        )
    ).withColumns(
        {
            "weekend": is_weekend("hour_start"),
            "hour": utc_hour("hour_start"),
            "known": F.when(
                F.col("hour_start") < midnight(cutoff), F.col("passage_count")
            ),
        }
    )
    city_total = hourly_counts.agg(F.sum("known")).scalar()
    city_profile = hourly_counts.groupBy(*time_keys).agg(
        F.sum("known").alias("city_count")
    )
    hour_window = Window.partitionBy("monitor_id", *time_keys)
    smoothed_count = (
        f"expected * (observed + {PRIOR_PASSAGES}) / (expected + {PRIOR_PASSAGES})"
    )
    return (
        hourly_counts.withColumn(
            "level", F.sum("known").over(Window.partitionBy("monitor_id"))
        )
        .withColumns(
            {
                "observed": F.sum("known").over(hour_window),
                "like_days": F.count("known").over(hour_window),
            }
        )
        .filter("known IS NULL AND level > 0")
        # Safe to broadcast: the citywide profile has at most 48 rows.
        .join(F.broadcast(city_profile), time_keys)
        .withColumn("expected", F.col("level") * F.try_divide("city_count", city_total))
        .selectExpr(
            "monitor_id",
            "hour_start",
            "passage_count AS actual_count",
            f"coalesce(try_divide({smoothed_count}, like_days), level / {training_days * 24}) AS predicted_count",
        )
    )
