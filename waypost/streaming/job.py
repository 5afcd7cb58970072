"""Shared streaming job logic: checkpointing, console output and idempotent micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waypost.analyses.feed import parse_lines
from waypost.operators.joins import broadcast_if_small
from waypost.sources.folders import Folder
from waypost.sources.results import print_all
from waypost.sources.tables import StreamTable
from waypost.sources.workspace import materialize, scratch_scope


def format_batch_label(batch_id: int) -> str:
    """Return the label that identifies a micro-batch in a versioned table."""
    return f"batch-{batch_id}"


def with_earlier_sightings(
    df: DataFrame, table: StreamTable, time_col: str, margin: int, batch_id: int
) -> DataFrame:
    """Union a batch's sightings, flagged as ``new``, with sightings of the same plates from earlier batches.

    Only sightings within ``margin`` seconds of the batch's time range are included.
    """
    flagged_df = df.selectExpr("*", "true AS new")
    start, end = df.selectExpr(
        f"unix_seconds(min({time_col}))", f"unix_seconds(max({time_col}))"
    ).first()
    if start is None:
        return flagged_df
    plates = broadcast_if_small(df.select("car").distinct())
    history_df = table.between(
        start - margin, end + margin, before_batch=batch_id
    ).join(plates, "car", "left_semi")
    return flagged_df.unionByName(history_df.selectExpr("*", "false AS new"))


class FeedJob(ABC):
    """A streaming query that stores its checkpoint and tables in the ``name`` subfolder of its output.

    Starting a job on the output of an earlier run resumes that run. Writes are labelled with the
    micro-batch ID, so a batch that is redelivered after a failure is not stored twice.
    """

    name: str
    output_mode = "append"

    def __init__(self, output: Folder):
        self.spark = output.spark
        self.folder = output / self.name
        self.checkpoint = self.folder / "checkpoint"
        self._end_marker = self.folder / "_end-of-feed"

    @abstractmethod
    def plan(self, messages: DataFrame, archived: bool) -> DataFrame:
        """Build the streaming plan over live or ``archived`` messages."""

    @abstractmethod
    def process(
        self, batch_df: DataFrame, batch_id: int, on_schedule: bool
    ) -> DataFrame | None:
        """Write a micro-batch of the plan's output, and return the rows to display, if any."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results the job has stored so far."""

    def finish(self) -> None:
        """Mark the feed as ended once the stream has caught up and stopped. The job cannot be resumed afterwards."""
        self._end_marker.create()

    def has_ended(self) -> bool:
        return self._end_marker.exists()

    def start(
        self,
        messages: DataFrame,
        interval: str | None = "5 seconds",
        echo: bool = False,
        archived: bool = False,
    ) -> StreamingQuery:
        """Process ``messages`` every ``interval``, or process all available data and stop if ``interval`` is None.

        If ``echo`` is set, print all rows that ``process`` returns for each micro-batch.
        """
        if self.has_ended():
            raise FileExistsError(f"The feed of {self.folder.path} was declared ended")
        if not self.checkpoint.exists() and any(
            not name.startswith("_") for name in self.folder.names("")
        ):
            raise FileExistsError(
                f"{self.folder.path} has tables but no checkpoint, so new batches would be skipped"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                updates = self.process(
                    batch_df, batch_id, on_schedule=bool(interval) and not archived
                )
                if echo and updates is not None:
                    print_all(updates)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.plan(messages, archived)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint.path)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


class EagerJob(FeedJob):
    """A streaming job that updates its tables as soon as lines arrive and skips empty micro-batches."""

    @abstractmethod
    def prepare(self, lines: DataFrame) -> DataFrame:
        """Build the streaming plan over the parsed lines, both valid and invalid."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a non-empty micro-batch of the plan's output, and return the new or updated rows."""

    def plan(self, messages: DataFrame, archived: bool) -> DataFrame:
        return self.prepare(parse_lines(messages))

    def process(
        self, batch_df: DataFrame, batch_id: int, on_schedule: bool
    ) -> DataFrame | None:
        # Materialize the batch so that later reads do not recompute the plan.
        materialized_df = materialize(batch_df, reader=self.spark)
        return (
            None if materialized_df.isEmpty() else self.store(materialized_df, batch_id)
        )
