"""Result tables that reports append to, stored as Parquet or in a database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.sources.database import Database
from waypost.sources.tables import AppendTable, conform_to_schema, format_timestamps
from waypost.sources.workspace import materialize, resolve_output_folder

_PASSAGE_DETAIL = "task_id bigint, date string, monitor_id string, camera_id string, car string, action_time string"

# Result table names and schemas, as expected by downstream applications.
RESULT_TABLES = {
    "monitor_state": (
        "task_id bigint, normal_monitor_count bigint, normal_camera_count bigint, "
        "abnormal_monitor_count bigint, abnormal_camera_count bigint, abnormal_monitor_camera_infos string"
    ),
    "topn_monitor_car_count": "task_id bigint, monitor_id string, car_count bigint",
    "topn_monitor_detail_info": f"{_PASSAGE_DETAIL}, speed string, road_id string",
    "top10_speed_detail": f"{_PASSAGE_DETAIL}, speed bigint, road_id string",
    "car_track": "task_id bigint, date string, car string, car_track string",
    "random_extract_car": "task_id bigint, car_info string, date_d string, date_hour string",
}

# A folder, a database, or None for the session's default output.
ResultTarget = str | Database | None


def with_task_id(df: DataFrame, task_id: int) -> DataFrame:
    """Prepend a ``task_id`` column to ``df``."""
    return df.select(F.lit(task_id).cast("bigint").alias("task_id"), "*")


def append_result(df: DataFrame, table: str, target: ResultTarget) -> DataFrame:
    """Conform ``df`` to the result table's schema, append it and return the appended rows."""
    schema = RESULT_TABLES[table]
    if isinstance(target, Database):
        # Materialize before the first insert, so that a failed analysis leaves no partial result.
        conformed_df = materialize(conform_to_schema(df, StructType.fromDDL(schema)))
        target.append(conformed_df, table)
        return conformed_df
    return AppendTable(
        resolve_output_folder(df.sparkSession, target) / table, schema
    ).append(df)


def print_all(df: DataFrame) -> None:
    """Print a header and all rows as tab-separated values with UTC timestamps, fetching one partition at a time."""
    for index, row in enumerate(format_timestamps(df).toLocalIterator()):
        if not index:
            print(*df.columns, sep="\t")
        print(*("" if value is None else value for value in row), sep="\t")
