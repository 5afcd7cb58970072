"""A live leaderboard of the busiest checkpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.analyses.flow import flow_sort_order
from waypost.functions.clock import MINUTE
from waypost.functions.speeds import BAND_COLUMNS, band_counts
from waypost.operators.ranking import top_n_per_group
from waypost.sources.folders import Folder
from waypost.sources.inputs import Source, read_messages
from waypost.sources.tables import KeyedTable
from waypost.sources.workspace import resolve_output_folder
from waypost.streaming.job import format_batch_label
from waypost.streaming.replay import replay
from waypost.streaming.settling import WatermarkAdvance, WindowJob


class TopCheckpoints(WindowJob):
    """Ranks the busiest checkpoints in each arrival-time window, with counts per speed band.

    The open window is ranked on every micro-batch. A closed window is re-ranked when it receives late data.
    """

    name = "top_checkpoints"

    def __init__(self, output: Folder, checkpoints: int = 3, window_minutes: int = 10):
        aggregations = {
            "car_count": F.count("*"),
            **dict(zip(BAND_COLUMNS, band_counts())),
        }
        super().__init__(output, aggregations, window_minutes * MINUTE)
        self.checkpoints = checkpoints
        self.board = KeyedTable(
            self.folder / "board",
            "window_start timestamp, flow_rank bigint, monitor_id string, car_count bigint, "
            "high_count bigint, middle_count bigint, low_count bigint",
            keys=["window_start", "flow_rank"],
        )

    def settle(self, pending: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        window_counts = self.updated_windows(pending, advance)
        ranked_df = top_n_per_group(
            window_counts,
            ["window_start"],
            flow_sort_order(),
            self.checkpoints,
            "flow_rank",
        )
        self.board.upsert(ranked_df, format_batch_label(advance.batch))
        return ranked_df.select(*self.board.schema.names)

    def result(self) -> DataFrame:
        return self.board.read()


def top_checkpoints_stream(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the three busiest checkpoints per ten-minute window, with counts per speed band."""
    return replay(
        TopCheckpoints(resolve_output_folder(spark, output)),
        read_messages(spark, source),
    )
