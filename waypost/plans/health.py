"""Camera and checkpoint health monitoring jobs."""

from pyspark.sql import DataFrame, SparkSession

from waypost.analyses import cameras, health, sql_reports
from waypost.sources.inputs import Source, read_cameras, read_messages, read_passages
from waypost.sources.results import ResultTarget, append_result, with_task_id
from waypost.sources.workspace import materialize


def _print_report(report_df: DataFrame) -> DataFrame:
    report_df.show(truncate=False, vertical=True)
    return report_df


def checkpoint_health_report(
    spark: SparkSession,
    source: Source,
    *,
    task_id: int = 1,
    output: ResultTarget = None
) -> DataFrame:
    """Count healthy and faulty checkpoints and cameras, print the report and append it to ``monitor_state``."""
    report_df = health.health_report(
        read_passages(spark, source), read_cameras(spark, source)
    )
    return _print_report(
        append_result(with_task_id(report_df, task_id), "monitor_state", output)
    )


def device_health_sql(spark: SparkSession, source: Source) -> DataFrame:
    """Print the SQL health report, which counts cameras by ID alone across checkpoints."""
    return _print_report(
        materialize(
            sql_reports.device_health(
                read_passages(spark, source), read_cameras(spark, source)
            )
        )
    )


def silent_cameras(spark: SparkSession, source: Source) -> DataFrame:
    """List registered cameras that never reported a passage and need repair."""
    return health.silent_cameras(
        read_passages(spark, source), read_cameras(spark, source)
    )


def checkpoint_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cameras, faulty cameras and status of each registered checkpoint."""
    return health.checkpoint_status(
        read_passages(spark, source), read_cameras(spark, source)
    )


def observed_cameras(spark: SparkSession, source: Source) -> DataFrame:
    """List the cameras observed at each checkpoint and those missing from the registry."""
    return health.observed_cameras(
        read_passages(spark, source), read_cameras(spark, source)
    )


def daily_checkpoint_health(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily checkpoint health, including cameras that failed or recovered since the previous day."""
    return health.daily_health(
        read_passages(spark, source), read_cameras(spark, source)
    )


def camera_outages(
    spark: SparkSession,
    source: Source,
    *,
    min_hours: int = 6,
    min_other_passages: int = 50
) -> DataFrame:
    """Find periods when a registered camera reported no passages although its checkpoint had traffic."""
    passages_df = read_passages(spark, source)
    registry_df = read_cameras(spark, source)
    return cameras.camera_outages(
        passages_df, registry_df, min_hours, min_other_passages
    )


def camera_read_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Count each camera's duplicate rows, late-arriving rows and rows missing a plate, time or speed."""
    return cameras.camera_read_quality(
        read_passages(spark, source), read_cameras(spark, source)
    )


def camera_speed_bias(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each camera's median speed with that of its neighbours to detect miscalibration."""
    return cameras.camera_speed_bias(read_passages(spark, source))


def camera_feed_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Count each camera's late and early feed lines to detect network problems and clock skew."""
    return cameras.camera_feed_delays(read_messages(spark, source))
