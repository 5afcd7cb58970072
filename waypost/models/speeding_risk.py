"""Per-vehicle probability of a high-speed passage within the forecast horizon."""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.functions.clock import utc_day
from waypost.functions.speeds import IS_HIGH_SPEED, MIDDLE_SPEED_LIMIT, log_speed
from waypost.sources.workspace import materialize

NEAR_HIGH_SPEED_THRESHOLD = MIDDLE_SPEED_LIMIT - 10

_log = logging.getLogger(__name__)


def _aggregate_vehicle_days(passages: DataFrame) -> DataFrame:
    return (
        select_valid_passages(passages, ["car", "action_time", "speed"])
        .groupBy("car", utc_day("action_time").alias("day"))
        .agg(
            F.expr("count(*) AS passages"),
            F.expr(f"count_if({IS_HIGH_SPEED}) AS high"),
            F.expr(f"count_if(speed > {NEAR_HIGH_SPEED_THRESHOLD}) AS nearly_high"),
            F.sum(log_speed()).alias("log_speeds"),
        )
    )


def _build_examples(
    daily_stats: DataFrame, cutoff: date, horizon_days: int, min_passages: int
) -> DataFrame:
    """Build features from the history before ``cutoff`` and the label from the horizon starting at it.

    Counts are normalised by the number of history days, so features are comparable across cutoffs.
    """
    in_history = f"day < DATE '{cutoff}'"
    history_days = max(
        daily_stats.filter(in_history).select("day").distinct().count(), 1
    )
    in_horizon = f"datediff(day, DATE '{cutoff}') BETWEEN 0 AND {horizon_days - 1}"
    count_columns = (
        "history_count",
        "active_days",
        "high_count",
        "high_days",
        "nearly_high_days",
    )
    features = [
        *(f"ln(({name} + 0.5D) / {history_days})" for name in count_columns),
        "log_speeds / history_count",
    ]
    return (
        daily_stats.groupBy("car")
        .agg(
            F.expr(f"sum(passages) FILTER (WHERE {in_history}) AS history_count"),
            F.expr(f"sum(high) FILTER (WHERE {in_history}) AS high_count"),
            F.expr(f"sum(log_speeds) FILTER (WHERE {in_history}) AS log_speeds"),
            F.expr(f"count_if({in_history}) AS active_days"),
            F.expr(f"count_if({in_history} AND high > 0) AS high_days"),
            F.expr(f"count_if({in_history} AND nearly_high > 0) AS nearly_high_days"),
            F.expr(f"bool_or({in_horizon} AND high > 0) AS did_speed"),
        )
        .filter(F.col("history_count") >= min_passages)
        .withColumn(
            "features", array_to_vector(F.expr(f"array({', '.join(features)})"))
        )
        .withColumn(
            "own_rate",
            F.expr(
                f"1 - pow(1 - (high_days + 0.5D) / {history_days + 1}, {horizon_days})"
            ),
        )
    )


def predict_speeding_risk(
    passages: DataFrame, cutoff: date, horizon_days: int = 2, min_passages: int = 10
) -> DataFrame:
    """Return each vehicle's speeding ``risk`` and ``did_speed`` outcome for the horizon starting at ``cutoff``.

    A logistic regression is trained on historical data only, predicting its last days from the earlier ones.
    If the training set lacks either class, the risk falls back to the vehicle's own rate of speeding days.
    """
    daily_stats = materialize(_aggregate_vehicle_days(passages))
    training_examples = _build_examples(
        daily_stats, cutoff - timedelta(days=horizon_days), horizon_days, min_passages
    )
    training = materialize(
        training_examples.selectExpr("features", "double(did_speed) AS label")
    )
    vehicles = _build_examples(daily_stats, cutoff, horizon_days, min_passages)
    if training.select("label").distinct().count() < 2:
        _log.warning(
            "The history lacks examples of both outcomes, so risks are the vehicles' own rates"
        )
        return vehicles.selectExpr(
            "car", "history_count", "did_speed", "own_rate AS risk"
        )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return model.transform(vehicles).select("car", "history_count", "did_speed", risk)
