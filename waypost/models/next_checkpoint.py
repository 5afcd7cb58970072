"""Next-checkpoint prediction for vehicles."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.analyses.tracks import TRACK_ORDER, transform_tracks, visits
from waypost.functions.clock import midnight
from waypost.operators.joins import broadcast_if_small
from waypost.operators.sequences import with_row_number, with_lag_columns
from waypost.sources.workspace import materialize, tidied


def _build_visit_sequences(points: DataFrame, sliced: bool) -> DataFrame:
    """Number each visit and add its two previous checkpoints. ``came_from`` is empty at the start of a track."""
    tracks = with_lag_columns(
        visits(points, sliced), ["car"], TRACK_ORDER, ["prev_monitor_id"], sliced=sliced
    )
    return with_row_number(
        tracks, ["car"], TRACK_ORDER, "visit_no", sliced=sliced
    ).selectExpr(
        "car",
        "visit_no",
        *TRACK_ORDER,
        "prev_monitor_id AS from_monitor_id",
        "coalesce(prev_prev_monitor_id, '') AS came_from",
    )


def _get_most_frequent_successor(
    counts: DataFrame, context_keys: list[str], output_column: str
) -> DataFrame:
    """Return the most frequent next checkpoint for each context, breaking ties by lowest id."""
    return (
        counts.groupBy(*context_keys, "monitor_id")
        .agg(F.expr("sum(count) AS count"))
        .groupBy(*context_keys)
        .agg(F.expr(f"min(struct(-count, monitor_id)).monitor_id AS {output_column}"))
    )


@tidied
def predict_next_checkpoints(passages: DataFrame, cutoff: date) -> DataFrame:
    """Predict the checkpoint of each visit on or after ``cutoff``, excluding the first visit of a track.

    Uses a Markov model with backoff. It picks this vehicle's most frequent successor of the last two
    checkpoints, then falls back to that of all vehicles, then to that of the last checkpoint alone, and
    finally to the most visited checkpoint. Only visits before ``cutoff`` are used for training.
    """
    tracks = materialize(transform_tracks(passages, _build_visit_sequences))
    context_keys = ["came_from", "from_monitor_id"]
    training = tracks.filter(F.col("action_time") < midnight(cutoff)).withColumn(
        "count", F.lit(1)
    )
    transitions = materialize(training.groupBy(*context_keys, "monitor_id").count())
    prediction = F.coalesce(
        "by_habit",
        "by_direction",
        "by_place",
        _get_most_frequent_successor(transitions, [], "anywhere").scalar(),
    )
    return materialize(
        tracks.filter(F.col("action_time") >= midnight(cutoff))
        .filter("from_monitor_id IS NOT NULL")
        .join(
            _get_most_frequent_successor(
                training, ["car", *context_keys], "by_habit"
            ).hint("merge"),
            ["car", *context_keys],
            "left",
        )
        .join(
            broadcast_if_small(
                _get_most_frequent_successor(transitions, context_keys, "by_direction")
            ),
            context_keys,
            "left",
        )
        .join(
            broadcast_if_small(
                _get_most_frequent_successor(
                    transitions, ["from_monitor_id"], "by_place"
                )
            ),
            "from_monitor_id",
            "left",
        )
        .select(
            "car",
            "visit_no",
            "from_monitor_id",
            F.col("monitor_id").alias("actual_monitor_id"),
            prediction.alias("predicted_monitor_id"),
        )
    )
