"""Travel time prediction between consecutive checkpoints."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.analyses.routes import LINK_KEY
from waypost.analyses.tracks import transform_tracks, steps_with_speed, timed_moves
from waypost.functions.clock import half_hour_of_day, midnight, is_weekend
from waypost.functions.speeds import log_speed
from waypost.models.effects import EffectGrouping, apply_group_effects
from waypost.operators.joins import broadcast_if_small
from waypost.operators.quantiles import exact_percentiles
from waypost.sources.workspace import materialize, tidied

GROUPINGS = (
    EffectGrouping(["pace"], prior_rows=5),
    EffectGrouping(["weekend", "half_hour"], prior_rows=5),
    EffectGrouping(LINK_KEY, prior_rows=2),
)
MAX_LOG_RESIDUAL = 0.7
# Pace bucket width in log speed: one step is about 10% above or below the checkpoint's average speed.
PACE_STEP = 0.1


@tidied
def predict_travel_times(passages: DataFrame, cutoff: date) -> DataFrame:
    """Compute ``predicted_seconds`` for each move ending on or after ``cutoff``, training on earlier moves.

    The prediction is the link's median travel time, scaled by factors for the vehicle's relative speed at
    departure and the time of day. Only features available at departure are used.
    """
    raw_moves = timed_moves(
        transform_tracks(passages, steps_with_speed, ["speed"], by_plate=True),
        "prev_speed AS speed",
    )
    moves = materialize(raw_moves).withColumn("prev_log_speed", log_speed())
    is_training = F.unix_seconds("from_time") + F.col("seconds") < F.unix_seconds(
        midnight(cutoff)
    )
    training_moves = moves.filter(is_training)

    mean_log_seconds = training_moves.selectExpr(
        "coalesce(avg(ln(seconds)), 0D)"
    ).first()[0]
    medians = exact_percentiles(
        training_moves, LINK_KEY, "seconds", {"median": 50}
    ).select(*LINK_KEY, "median")
    mean_log_speeds = training_moves.groupBy("from_monitor_id").agg(
        F.expr("avg(prev_log_speed) AS usual_log_speed")
    )
    features = (
        moves.join(broadcast_if_small(medians), LINK_KEY, "left")
        .join(broadcast_if_small(mean_log_speeds), "from_monitor_id", "left")
        .withColumns(
            {
                "estimate": F.coalesce(F.ln("median"), F.lit(mean_log_seconds)),
                "pace": F.expr(
                    f"floor((prev_log_speed - usual_log_speed) / {PACE_STEP}D + 0.5D)"
                ),
                "weekend": is_weekend("from_time"),
                "half_hour": half_hour_of_day("from_time"),
            }
        )
    )
    training = features.filter(is_training).withColumn("label", F.ln("seconds"))
    predictions = apply_group_effects(
        training, features.filter(~is_training), GROUPINGS, MAX_LOG_RESIDUAL
    ).selectExpr(
        "car",
        "from_time",
        *LINK_KEY,
        "seconds AS actual_seconds",
        "exp(estimate) AS predicted_seconds",
    )
    return materialize(predictions)
