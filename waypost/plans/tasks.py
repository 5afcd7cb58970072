"""Jobs that process the requests in the task table."""

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.analyses import (
    flow,
    health,
    overlap,
    routes,
    samples,
    speed,
    tasks,
    tracks,
)
from waypost.analyses.passages import filter_by_date_range
from waypost.operators.skew import estimate_hot_keys_and_row_count
from waypost.sources.inputs import (
    TEXT_PASSAGE_SCHEMA,
    Source,
    read_areas,
    read_cameras,
    read_passages,
    read_tasks,
)
from waypost.sources.results import ResultTarget, append_result, with_task_id, print_all
from waypost.sources.tables import SnapshotTable, create_empty_df
from waypost.sources.workspace import (
    materialize,
    materialize_both,
    resolve_output_folder,
    tidied,
)

# Maps each result table to the grouping key and the expression to sum for its control totals.
_CONTROL_TOTALS = {
    "monitor_state": ("monitor_id", "abnormal_camera_count"),
    "topn_monitor_car_count": ("monitor_id", "car_count"),
    "topn_monitor_detail_info": ("monitor_id", "1"),
    "top10_speed_detail": ("monitor_id", "speed"),
    "car_track": ("car", "copies"),
    "random_extract_car": ("right(date_hour, 2)", "1"),
}

_log = logging.getLogger(__name__)


def task_parameters(spark: SparkSession, source: Source) -> DataFrame:
    """Parse and validate the JSON parameters of every task."""
    return tasks.task_parameters(read_tasks(spark, source))


def task_passages_export(
    spark: SparkSession, source: Source, *, task_id: int = 1, output: str | None = None
) -> DataFrame:
    """Export the passages in a task's date range and area to ``exports/task-<id>``. Reruns overwrite the export."""
    task_passages = tasks.task_passages(
        read_passages(spark, source),
        read_tasks(spark, source),
        read_areas(spark, source),
        task_id,
    )
    folder = resolve_output_folder(spark, output) / f"exports/task-{task_id:d}"
    return SnapshotTable(folder, f"task_id bigint, {TEXT_PASSAGE_SCHEMA}").replace(
        with_task_id(task_passages, task_id)
    )


def task_top_checkpoints(spark: SparkSession, source: Source) -> DataFrame:
    """Find the busiest checkpoints in each task's date range, processing all tasks together."""
    return tasks.task_top_checkpoints(
        read_passages(spark, source), read_tasks(spark, source)
    )


def task_area_top_roads(spark: SparkSession, source: Source) -> DataFrame:
    """Find the busiest roads in each task's date range and area, processing all tasks together."""
    return tasks.task_area_top_roads(
        read_passages(spark, source),
        read_tasks(spark, source),
        read_areas(spark, source),
    )


@tidied
def task_analysis_run(
    spark: SparkSession,
    source: Source,
    *,
    task_id: int = 1,
    area_a: str = "01",
    area_b: str = "02",
    output: ResultTarget = None,
) -> DataFrame:
    """Run all eight batch analyses on a task's date range, append to the six result tables and return control totals.

    Vehicles common to both areas and checkpoint transitions are printed. Nothing is written if the task is
    missing or has an invalid date range or ``topNum``.
    """
    task = tasks.task_parameters(
        read_tasks(spark, source).filter(F.col("task_id") == task_id)
    ).first()
    if task is None or None in (task.start_date, task.end_date, task.top_num):
        _log.warning(
            "Task %d is missing or has invalid parameters, so nothing was run", task_id
        )
        return create_empty_df(
            spark, StructType.fromDDL("result_table string, item string, total bigint")
        )
    passages = filter_by_date_range(
        read_passages(spark, source), task.start_date, task.end_date
    )
    target = output or resolve_output_folder(spark, None).path

    camera_totals = materialize(flow.camera_totals(passages))
    status = materialize(
        health.checkpoint_status(camera_totals, read_cameras(spark, source))
    )
    flow_counts = materialize(flow.checkpoint_flow(camera_totals, totalled=True))
    speed_bands = speed.speed_bands(camera_totals, totalled=True)
    plate_stats = estimate_hot_keys_and_row_count(passages, "car")
    car_tracks, transition_counts = materialize_both(
        tracks.tracks_with_counts(passages, plate_stats),
        routes.transition_counts(passages, plate_stats),
    )
    results = {
        "monitor_state": health.summarise_status(status),
        "topn_monitor_car_count": flow_counts,
        "topn_monitor_detail_info": flow.filter_to_top_checkpoints(
            passages, flow_counts.orderBy(*flow.flow_sort_order()), task.top_num
        ),
        "top10_speed_detail": speed.fastest_passages(
            passages, task.top_num, bands=speed_bands
        ),
        "car_track": car_tracks.withColumn("date", F.lit(datetime.now(UTC).date())),
        "random_extract_car": samples.sampled_plates(samples.hourly_sample(passages)),
    }
    written = {
        table: append_result(with_task_id(df, task_id), table, target)
        for table, df in results.items()
    }
    print_all(overlap.common_vehicles(passages, area_a, area_b))
    print_all(routes.checkpoint_transitions(passages, transition_counts))

    # Two tables serialize their details as strings, so their totals are computed from the source rows.
    control_inputs = written | {"monitor_state": status, "car_track": car_tracks}
    amount_dfs = (
        control_inputs[table].selectExpr(
            f"'{table}' AS result_table",
            f"{item} AS item",
            f"bigint({amount}) AS amount",
        )
        for table, (item, amount) in _CONTROL_TOTALS.items()
    )
    totals = (
        reduce(DataFrame.union, amount_dfs)
        .groupBy("result_table", "item")
        .agg(F.expr("sum(amount) AS total"))
    )
    return materialize(
        totals.filter("total > 0 OR result_table = 'top10_speed_detail'")
    )
