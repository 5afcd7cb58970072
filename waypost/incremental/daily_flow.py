"""Incremental daily flow and speed-band totals that support late-arriving rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.functions.clock import utc_day
from waypost.functions.speeds import BAND_COLUMNS, band_counts
from waypost.sources.folders import Folder
from waypost.sources.tables import DailyTable
from waypost.sources.workspace import materialize

TOTAL_COLUMNS = ("passage_count", *BAND_COLUMNS)


class DailyFlow:
    """Totals per checkpoint and event date, with the ``first_load`` and ``last_load`` that contributed to them."""

    def __init__(self, folder: Folder):
        totals_ddl = ", ".join(f"{name} bigint" for name in TOTAL_COLUMNS)
        schema = f"pass_day date, monitor_id string, {totals_ddl}, first_load string, last_load string"
        self.table = DailyTable(folder / "daily_flow", schema, "pass_day")

    def apply(
        self, passages: DataFrame, load_id: str, metadata: dict | None = None
    ) -> None:
        """Merge a load's passages into the totals, rewriting only the affected date partitions."""
        if load_id in self.table.labels():
            return
        new_totals = materialize(
            select_valid_passages(passages, ["monitor_id", "action_time"], ["speed"])
            .groupBy(utc_day("action_time").alias("pass_day"), "monitor_id")
            .agg(F.expr("count(*) AS passage_count"), *band_counts())
        )
        merged_totals = (
            self.table.read(days_of=new_totals)
            .unionByName(
                new_totals.withColumn("load", F.lit(load_id)), allowMissingColumns=True
            )
            .groupBy("pass_day", "monitor_id")
            .agg(
                *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
                F.expr("coalesce(max(first_load), max(load)) AS first_load"),
                F.expr("coalesce(max(load), max(last_load)) AS last_load"),
            )
        )
        self.table.replace_days(merged_totals, load_id, metadata)

    def read(self) -> DataFrame:
        return self.table.read()

    def outcomes(self, latest_load_id: str) -> DataFrame:
        """Return the totals with each row's outcome in the latest load: ``kept``, ``inserted`` or ``updated``."""
        outcome = (
            F.when(F.col("first_load") == latest_load_id, "inserted")
            .when(F.col("last_load") == latest_load_id, "updated")
            .otherwise("kept")
        )
        return self.read().select(
            "pass_day", "monitor_id", *TOTAL_COLUMNS, outcome.alias("outcome")
        )
