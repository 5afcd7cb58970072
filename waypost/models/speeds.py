"""Imputation of speeds that a camera failed to measure."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.analyses.tracks import POINT_KEY
from waypost.functions.clock import half_hour_of_day, midnight, is_weekend, utc_hour
from waypost.functions.speeds import log_speed
from waypost.models.effects import EffectGrouping, apply_group_effects
from waypost.sources.workspace import materialize, tidied

GROUPINGS = (
    EffectGrouping(["weekend", "half_hour"], prior_rows=5),
    EffectGrouping(["monitor_id"], prior_rows=2),
    EffectGrouping(["monitor_id", "weekend", "hour"], prior_rows=5),
    EffectGrouping(["car"], prior_rows=3),
)
MAX_LOG_RESIDUAL = 0.7


@tidied
def estimate_speeds(passages: DataFrame, cutoff: date) -> DataFrame:
    """Compute ``estimated_speed`` for sightings with no speed and, for evaluation, all on or after ``cutoff``.

    The estimate is a baseline speed multiplied by factors for time of day, checkpoint, checkpoint-specific
    hour and vehicle, all fitted on speeds measured before ``cutoff``.
    """
    valid_passages = select_valid_passages(passages, POINT_KEY, ["speed"])
    sightings = materialize(
        valid_passages.groupBy(*POINT_KEY).agg(F.expr("max(speed) AS speed"))
    ).withColumns(
        {
            "weekend": is_weekend("action_time"),
            "hour": utc_hour("action_time"),
            "half_hour": half_hour_of_day("action_time"),
        }
    )
    is_training = F.col("speed").isNotNull() & (F.col("action_time") < midnight(cutoff))
    training = sightings.filter(is_training).withColumn("label", log_speed())
    mean_log_speed = F.lit(training.selectExpr("coalesce(avg(label), 0D)").first()[0])
    estimates = apply_group_effects(
        training.withColumn("estimate", mean_log_speed),
        sightings.filter(~is_training).withColumn("estimate", mean_log_speed),
        GROUPINGS,
        MAX_LOG_RESIDUAL,
    )
    speed_columns = "speed AS measured_speed", "exp(estimate) AS estimated_speed"
    return materialize(
        estimates.selectExpr("car", "monitor_id", "action_time", *speed_columns)
    )
