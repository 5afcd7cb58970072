"""Readers for input tables in Parquet, the catalog or a database, with columns resolved by name."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from waypost.sources.database import Database
from waypost.sources.folders import Folder
from waypost.sources.tables import resolve_snapshot_folder

# Passage fields and their parsed types, in the order they appear in a feed line.
PASSAGE_TYPES = {
    "date": "date",
    "monitor_id": "string",
    "camera_id": "string",
    "car": "string",
    "action_time": "timestamp",
    "speed": "bigint",
    "road_id": "string",
    "area_id": "string",
}
PASSAGE_COLUMNS = tuple(PASSAGE_TYPES)
TYPED_PASSAGE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in PASSAGE_TYPES.items()
)
TEXT_PASSAGE_SCHEMA = ", ".join(f"{name} string" for name in PASSAGE_COLUMNS)

INPUT_COLUMNS = {
    "passages": dict.fromkeys(PASSAGE_COLUMNS, "string"),
    "passage_lines": {
        "message_id": "bigint",
        "received_at": "timestamp",
        "line": "string",
    },
    "cameras": {"monitor_id": "string", "camera_id": "string"},
    "analysis_tasks": {"task_id": "bigint", "task_param": "string"},
    "areas": {"area_id": "string", "area_name": "string"},
    "road_links": {
        "from_monitor_id": "string",
        "to_monitor_id": "string",
        "length_m": "bigint",
        "speed_limit": "bigint",
    },
}


@dataclass(frozen=True)
class Inputs:
    """Input table locations. Inputs not listed in any mapping default to ``<folder>/<input>.parquet``."""

    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    catalog_tables: Mapping[str, str] = field(default_factory=dict)
    database_tables: Mapping[str, tuple[Database, str]] = field(default_factory=dict)

    def has(self, spark: SparkSession, name: str) -> bool:
        """Return whether the input is listed in a mapping or exists in the default folder."""
        if any(
            name in mapping
            for mapping in (self.paths, self.catalog_tables, self.database_tables)
        ):
            return True
        return (
            self.folder is not None
            and Folder(spark, f"{self.folder}/{name}.parquet").exists()
        )

    def scan(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the named input with its source schema."""
        if name in self.paths:
            return spark.read.parquet(
                resolve_snapshot_folder(Folder(spark, self.paths[name])).path
            )
        if name in self.catalog_tables:
            return spark.table(self.catalog_tables[name])
        if name in self.database_tables:
            database, table = self.database_tables[name]
            return database.read(spark, table)
        if self.folder is None:
            raise ValueError(f"No location was given for the input {name}")
        return spark.read.parquet(f"{self.folder}/{name}.parquet")


Source = str | Inputs


def read_input(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input defined in ``INPUT_COLUMNS``, ignoring extra columns and failing on missing ones.

    Passage fields that are stored already parsed keep their type, so a typed table is not parsed
    again and its date partitions can be pruned.
    """
    inputs = source if isinstance(source, Inputs) else Inputs(folder=str(source))
    source_df = inputs.scan(spark, name)
    source_types = {column.lower(): dtype for column, dtype in source_df.dtypes}
    columns = INPUT_COLUMNS[name]
    if missing := [column for column in columns if column not in source_types]:
        raise ValueError(f"The input {name} lacks these columns: {', '.join(missing)}")

    def cast_if_needed(column: str) -> str:
        # A redundant cast would add an alias that prevents Spark from reusing a shuffle within a plan.
        type_matches = source_types[column] in (
            columns[column],
            PASSAGE_TYPES.get(column),
        )
        return (
            column
            if type_matches
            else f"CAST({column} AS {columns[column]}) AS {column}"
        )

    return source_df.selectExpr(*map(cast_if_needed, columns))


def read_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the passage history, with one row per camera detection of a vehicle."""
    return read_input(spark, source, "passages")


def read_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the live feed archive, with one row per message."""
    return read_input(spark, source, "passage_lines")


def read_cameras(spark: SparkSession, source: Source) -> DataFrame:
    """Read the registry of cameras that are expected to report."""
    return read_input(spark, source, "cameras")


def read_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Read the job requests and their JSON parameters."""
    return read_input(spark, source, "analysis_tasks")


def read_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Read the lookup table that maps area names to area ids."""
    return read_input(spark, source, "areas")


def read_road_links(spark: SparkSession, source: Source) -> DataFrame:
    """Read the road links between adjacent checkpoints, with one row per direction."""
    return read_input(spark, source, "road_links")
