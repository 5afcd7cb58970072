"""Ingestion of the live feed into a typed passage table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.analyses.feed import QUARANTINE_SCHEMA, good_lines, rejected_lines
from waypost.operators.joins import null_safe_anti_join
from waypost.sources.folders import Folder
from waypost.sources.inputs import (
    PASSAGE_COLUMNS,
    TYPED_PASSAGE_SCHEMA,
    Source,
    read_messages,
)
from waypost.sources.tables import StreamTable
from waypost.sources.workspace import materialize, resolve_output_folder
from waypost.streaming.job import EagerJob
from waypost.streaming.replay import replay

# Only speed has multiple text representations, so this key is equivalent to the raw text of a valid line.
_DEDUP_KEY = [*PASSAGE_COLUMNS, "speed_text"]


class PassageLanding(EagerJob):
    """Deduplicates valid lines into a date-partitioned table, keeping the first message, and quarantines the rest.

    A line can be resent after any delay, so no watermark can catch every duplicate. Instead of keeping every line
    in streaming state, each batch is anti-joined against the stored lines for just the dates and seconds it contains.
    """

    name = "passage_landing"

    def __init__(self, output: Folder):
        super().__init__(output)
        schema = f"message_id bigint, received_at timestamp, {TYPED_PASSAGE_SCHEMA}, speed_text string"
        self.passages = StreamTable(
            self.folder / "passages", schema, "action_time", day="date"
        )
        self.quarantine = StreamTable(
            self.folder / "quarantine", QUARANTINE_SCHEMA, "received_at"
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        speed_text = F.get(F.split("line", "\t"), PASSAGE_COLUMNS.index("speed"))
        return lines.withColumns(
            {"speed_text": speed_text, "line": F.expr("IF(reason IS NULL, NULL, line)")}
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        self.quarantine.append(rejected_lines(batch_df), batch_id)
        deduplicated_df = materialize(
            good_lines(batch_df)
            .groupBy(*_DEDUP_KEY)
            .agg(F.expr("min(struct(received_at, message_id)) AS first"))
            .select("first.*", *_DEDUP_KEY)
        )
        new_df = null_safe_anti_join(
            deduplicated_df, self.passages.at_times_of(deduplicated_df), _DEDUP_KEY
        )
        return self.passages.append(
            new_df.hint("rebalance", "date").sortWithinPartitions(
                "date", "action_time"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.passages.read().drop("speed_text")


def passage_landing_stream(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Ingest the feed into a typed, date-partitioned table, dropping duplicates and quarantining invalid lines."""
    return replay(
        PassageLanding(resolve_output_folder(spark, output)),
        read_messages(spark, source),
    )
