"""Jobs that validate raw inputs and keep stored tables up to date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waypost.analyses import feed, health, repair
from waypost.analyses.passages import validate_passages
from waypost.incremental.daily_flow import DailyFlow
from waypost.incremental.filing import load_date_range
from waypost.incremental.history import PassageHistory
from waypost.incremental.tracks import StoredTracks
from waypost.sources.inputs import (
    TEXT_PASSAGE_SCHEMA,
    TYPED_PASSAGE_SCHEMA,
    Source,
    read_cameras,
    read_messages,
    read_passages,
)
from waypost.sources.tables import SnapshotTable, conform_to_schema
from waypost.sources.workspace import resolve_output_folder

NEW_LOAD_FROM = date(2021, 2, 12)


def passages_typed_load(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Load the string-typed passages into ``typed_passages``, partitioned by date, and flag invalid values.

    Rows without a valid date are kept in the null partition. A rerun overwrites the table.
    """
    table_path = resolve_output_folder(spark, output) / "typed_passages"
    table = SnapshotTable(
        table_path, f"{TYPED_PASSAGE_SCHEMA}, invalid_fields string", ["date"]
    )
    return table.replace(validate_passages(read_passages(spark, source)))


def passage_location_repair(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Fill in missing checkpoints, roads and areas and write ``repaired_passages``. A rerun overwrites the table."""
    passages_df = conform_to_schema(
        read_passages(spark, source), StructType.fromDDL(TEXT_PASSAGE_SCHEMA)
    )
    table_path = resolve_output_folder(spark, output) / "repaired_passages"
    table = SnapshotTable(table_path, f"{TEXT_PASSAGE_SCHEMA}, repaired_fields string")
    return table.replace(
        repair.repaired_locations(passages_df, read_cameras(spark, source))
    )


def camera_registry_load(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write the cleaned ``camera_registry`` with duplicate and shared ID counts, and quarantine rows missing an ID."""
    output_dir = resolve_output_folder(spark, output)
    cameras_df = read_cameras(spark, source)
    id_schema = "monitor_id string, camera_id string"
    SnapshotTable(output_dir / "incomplete_cameras", id_schema).replace(
        health.incomplete_entries(cameras_df)
    )
    count_schema = (
        "entry_count bigint, checkpoint_cameras bigint, id_checkpoints bigint"
    )
    return SnapshotTable(
        output_dir / "camera_registry", f"{id_schema}, {count_schema}"
    ).replace(health.clean_registry(cameras_df))


def passage_lines_parse(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Parse the feed archive into ``parsed_passages`` and write rejected lines to ``quarantined_lines``."""
    output_dir = resolve_output_folder(spark, output)
    parsed_df = feed.parse_lines(read_messages(spark, source))
    quarantine_table = SnapshotTable(
        output_dir / "quarantined_lines", feed.QUARANTINE_SCHEMA
    )
    table = SnapshotTable(
        output_dir / "parsed_passages",
        f"message_id bigint, {TYPED_PASSAGE_SCHEMA}",
        ["date"],
    )
    return table.replace_sifting(
        parsed_df, parsed_df["reason"].isNotNull(), quarantine_table
    )


def rejected_line_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count rejected feed lines by arrival hour and rejection reason."""
    return feed.rejected_line_counts(read_messages(spark, source))


def passage_history_merge(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge the feed into ``passage_history``, inserting only new passages, and return the history."""
    history = PassageHistory(resolve_output_folder(spark, output))
    history.start_from(read_passages(spark, source))
    history.merge(read_messages(spark, source))
    return history.read()


def daily_flow_upsert(
    spark: SparkSession,
    source: Source,
    *,
    new_from: date = NEW_LOAD_FROM,
    new_until: date = date.max,
    output: str | None = None,
) -> DataFrame:
    """Upsert an incremental load into the ``daily_flow`` totals, correcting earlier days for late-arriving rows.

    The load covers the ingestion dates in the given range that have not been loaded yet.
    """
    daily_flow = DailyFlow(resolve_output_folder(spark, output))
    return daily_flow.outcomes(
        load_date_range(daily_flow, read_passages(spark, source), new_from, new_until)
    )


def vehicle_tracks_update(
    spark: SparkSession,
    source: Source,
    *,
    new_from: date = NEW_LOAD_FROM,
    new_until: date = date.max,
    output: str | None = None,
) -> DataFrame:
    """Apply an incremental load to ``vehicle_tracks``, inserting late-arriving passages in event-time order.

    The load covers the ingestion dates in the given range that have not been loaded yet.
    """
    tracks = StoredTracks(resolve_output_folder(spark, output))
    return tracks.read(
        load_date_range(tracks, read_passages(spark, source), new_from, new_until)
    )
