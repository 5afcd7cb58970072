"""Tests that the models score the expected rows, beat simple baselines on held-out days and avoid data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import duckdb_rows, collect_rows
from tests.made_up import make_dataframe, make_passage
from waypost.models.flow_forecast import forecast_hourly_flow
from waypost.models.next_checkpoint import predict_next_checkpoints
from waypost.models.speeding_risk import predict_speeding_risk
from waypost.models.speeds import estimate_speeds
from waypost.models.travel_times import predict_travel_times
from waypost.models.usage_clusters import (
    CENTRE_SCHEMA,
    cluster_profiles,
    build_usage_profiles,
)
from waypost.plans import predictions
from waypost.plans.predictions import CUTOFF
from waypost.sources.folders import Folder
from waypost.sources.inputs import read_passages
from waypost.sources.tables import SnapshotTable


def align_with_baseline(result, data_dir, baseline_query):
    """Return actuals, predictions and baseline predictions after asserting rows match on all but the last column."""
    predicted = collect_rows(result)
    baseline = {row[:-1]: row[-1] for row in duckdb_rows(data_dir, baseline_query)}
    assert (
        len(predicted) == len(baseline)
        and {row[:-1] for row in predicted} == baseline.keys()
    )
    return zip(*((row[-2], row[-1], baseline[row[:-1]]) for row in predicted))


def to_float_arrays(columns):
    return (np.array(column, dtype=float) for column in columns)


def test_flow_forecast_beats_constant_mean_baseline(spark, city):
    baseline_query = """
        SELECT monitor_id, hour_start, coalesce(n, 0), level
        FROM (
            SELECT monitor_id, count(*) / 288 AS level,
                   unnest(range(TIMESTAMP '2021-02-11', TIMESTAMP '2021-02-13', INTERVAL 1 HOUR)) AS hour_start
            FROM typed WHERE monitor_id IS NOT NULL AND action_time::DATE BETWEEN '2021-01-30' AND '2021-02-10'
            GROUP BY monitor_id
        )
        LEFT JOIN (
            SELECT monitor_id, date_trunc('hour', action_time) AS hour_start, count(*) AS n FROM typed GROUP BY ALL
        ) USING (monitor_id, hour_start)
    """
    result = predictions.hourly_flow_forecast(spark, city)
    actual, predicted, baseline = to_float_arrays(
        align_with_baseline(result, city, baseline_query)
    )
    assert (predicted >= 0).all()
    assert ((predicted - actual) ** 2).sum() <= 0.6 * ((baseline - actual) ** 2).sum()


def test_next_checkpoint_beats_most_frequent_successor_baseline(spark, city):
    baseline_query = """
        SELECT car, visit_no, from_monitor_id, monitor_id, successor
        FROM visits
        LEFT JOIN (
            SELECT from_monitor_id, mode(monitor_id) AS successor
            FROM visits WHERE action_time < '2021-02-11' GROUP BY ALL
        ) USING (from_monitor_id)
        WHERE action_time >= '2021-02-11' AND visit_no > 1
    """
    result = predictions.next_checkpoint_prediction(spark, city)
    actual, predicted, baseline = map(
        np.array, align_with_baseline(result, city, baseline_query)
    )
    assert (predicted == actual).mean() >= (baseline == actual).mean() + 0.2


def test_travel_times_beat_checkpoint_pair_median_baseline(spark, city):
    baseline_query = """
        SELECT car, from_time, from_monitor_id, to_monitor_id, seconds,
               coalesce(median(known) OVER (PARTITION BY from_monitor_id, to_monitor_id), median(known) OVER ())
        FROM (SELECT *, CASE WHEN to_time < '2021-02-11' THEN seconds END AS known FROM moves)
        QUALIFY known IS NULL
    """
    result = predictions.travel_time_prediction(spark, city)
    actual, predicted, baseline = to_float_arrays(
        align_with_baseline(result, city, baseline_query)
    )
    assert (predicted > 0).all()
    assert np.abs(predicted - actual).mean() <= 0.85 * np.abs(baseline - actual).mean()


def test_speed_estimates_beat_checkpoint_mean_baseline(spark, city):
    baseline_query = """
        SELECT car, monitor_id, action_time, speed,
               coalesce(avg(known) OVER (PARTITION BY monitor_id), avg(known) OVER ())
        FROM (
            SELECT car, monitor_id, action_time, max(speed) AS speed,
                   max(speed) FILTER (action_time < '2021-02-11') AS known
            FROM tracked GROUP BY car, monitor_id, action_time
        )
        QUALIFY known IS NULL
    """
    result = predictions.missing_speed_estimation(spark, city)
    actual, predicted, baseline = to_float_arrays(
        align_with_baseline(result, city, baseline_query)
    )
    assert (predicted >= 0).all()
    assert np.nanmean(np.abs(predicted - actual)) <= 0.7 * np.nanmean(
        np.abs(baseline - actual)
    )


def test_speeding_risk_ranks_speeders_higher(spark, city):
    labels_query = """
        SELECT car, count(*) FILTER (action_time < '2021-02-11') AS history,
               bool_or(speed > 90 AND action_time::DATE BETWEEN '2021-02-11' AND '2021-02-12'), 0
        FROM typed WHERE car IS NOT NULL AND action_time IS NOT NULL AND speed IS NOT NULL
        GROUP BY car HAVING history >= 10
    """
    labels, risk, _ = to_float_arrays(
        align_with_baseline(
            predictions.speeding_risk_scores(spark, city), city, labels_query
        )
    )
    roc_auc = (
        np.sign(np.subtract.outer(risk[labels == 1], risk[labels == 0])).mean() + 1
    ) / 2
    assert ((risk >= 0) & (risk <= 1)).all()
    assert roc_auc >= 0.75


def test_usage_clusters_are_compact_and_centroids_are_saved(spark, city, tmp_path):
    periods_query = """
        SELECT car, list(hour(action_time) // 3) FROM typed WHERE car IS NOT NULL AND action_time IS NOT NULL
        GROUP BY car HAVING count(*) >= 20
    """
    periods_by_car = dict(duckdb_rows(city, periods_query))
    result = collect_rows(
        predictions.vehicle_usage_clusters(spark, city, output=str(tmp_path))
    )
    assert sorted(row[:2] for row in result) == sorted(
        (car, len(periods)) for car, periods in periods_by_car.items()
    )

    profiles = np.array(
        [
            np.bincount(periods_by_car[car], minlength=8) / count
            for car, count, _ in result
        ]
    )
    clusters = np.array([cluster for _, _, cluster in result])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((profiles - centroids[clusters]) ** 2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    stored = SnapshotTable(
        Folder(spark, tmp_path / "usage_cluster_centres"), CENTRE_SCHEMA
    ).read()
    np.testing.assert_allclose(
        [centroid for _, _, centroid in sorted(collect_rows(stored))], centroids
    )


@pytest.mark.parametrize(
    "predict",
    [
        pytest.param(lambda passages: estimate_speeds(passages, CUTOFF), id="speeds"),
        pytest.param(
            lambda passages: predict_speeding_risk(passages, CUTOFF), id="risks"
        ),
        pytest.param(
            lambda passages: forecast_hourly_flow(passages, CUTOFF, 12, 2), id="flow"
        ),
    ],
)
def test_held_out_speeds_and_counts_do_not_change_predictions(spark, awkward, predict):
    passages = read_passages(spark, awkward)
    is_held_out = F.col("action_time") >= CUTOFF.isoformat()
    perturbed = passages.filter(is_held_out).withColumn("speed", F.lit("199"))
    before, after = (
        collect_rows(predict(df)) for df in (passages, passages.unionByName(perturbed))
    )
    assert {row[:-1] for row in before} != {row[:-1] for row in after}
    assert {row[:-2]: row[-1] for row in after} == pytest.approx(
        {row[:-2]: row[-1] for row in before}
    )


@pytest.mark.parametrize("predict", [predict_travel_times, predict_next_checkpoints])
def test_prediction_has_no_leakage_from_label_or_held_out_traffic(
    spark, awkward, predict
):
    def get_label_and_prediction(arrival, speed, destination, other_car_count):
        rows = [
            make_passage("own", "0002", "2021-02-11 08:00:00"),
            make_passage("own", destination, arrival, speed),
        ]
        rows += [
            row._replace(car=f"other-{i}")
            for i in range(other_car_count)
            for row in rows
        ]
        passages = read_passages(spark, awkward).unionByName(
            make_dataframe(spark, "passages", rows)
        )
        return predict(passages, CUTOFF).filter("car = 'own'").first()[-2:]

    # The destination is an input to the travel time model, so keep it fixed for that model only.
    perturbed_destination = "0003" if predict is predict_travel_times else "0008"
    original = get_label_and_prediction("2021-02-11 08:01:00", 50, "0003", 0)
    perturbed = get_label_and_prediction(
        "2021-02-11 08:29:00", 5, perturbed_destination, 900
    )
    assert original[0] != perturbed[0] and original[1] == pytest.approx(perturbed[1])


def test_next_checkpoint_falls_back_from_vehicle_history_to_overall_traffic(spark):
    def make_trip(car, day, *checkpoints):
        return [
            make_passage(car, stop, f"2021-02-{day} 08:0{minute}:00")
            for minute, stop in enumerate(checkpoints)
        ]

    history = (
        make_trip("habit", 10, "a", "b", "x")
        + make_trip("p", 10, "a", "b", "y")
        + make_trip("q", 10, "a", "b", "y")
    )
    held_out = make_trip("habit", 11, "a", "b", "z") + make_trip(
        "new", 11, "a", "b", "z", "z2"
    )
    result = collect_rows(
        predict_next_checkpoints(
            make_dataframe(spark, "passages", history + held_out), CUTOFF
        )
    )
    predicted = {(car, visit): prediction for car, visit, _, _, prediction in result}
    assert [
        predicted[key] for key in (("habit", 6), ("new", 3), ("new", 2), ("new", 4))
    ] == ["x", "y", "b", "a"]


def test_models_handle_missing_training_data(spark):
    rows = [
        make_passage("A", f"000{minute % 3 + 1}", f"2021-02-11 08:{minute:02d}:00", -5)
        for minute in range(20)
    ]
    passages = make_dataframe(spark, "passages", rows)
    assert [
        row[-1] for row in collect_rows(predict_next_checkpoints(passages, CUTOFF))
    ] == [None] * 19
    assert [
        row[-1] > 0 for row in collect_rows(predict_travel_times(passages, CUTOFF))
    ] == [True] * 19
    assert [
        row[-1] >= 0 for row in collect_rows(estimate_speeds(passages, CUTOFF))
    ] == [True] * 20
    assert [
        0 < row[-1] < 1
        for row in collect_rows(predict_speeding_risk(passages, date(2021, 2, 12)))
    ] == [True]
    assert [
        row[-1]
        for row in collect_rows(cluster_profiles(build_usage_profiles(passages)))
    ] == [0]
