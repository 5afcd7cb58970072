"""Passage history, stored as raw strings and loaded incrementally from the feed."""

from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.analyses.feed import (
    QUARANTINE_SCHEMA,
    good_lines,
    parse_lines,
    rejected_lines,
    split_lines,
)
from waypost.functions.fields import valid_date
from waypost.operators.joins import null_safe_anti_join
from waypost.operators.partitions import repartition_if_large, get_required_task_count
from waypost.sources.folders import Folder
from waypost.sources.inputs import PASSAGE_COLUMNS, TEXT_PASSAGE_SCHEMA
from waypost.sources.tables import AppendTable, DailyAppendTable
from waypost.sources.workspace import materialize

# Row count per filing date. Rows without a valid date are counted under None.
_DayCounts = dict[date | None, int]


def _with_load_metadata(passages: DataFrame, origin: str) -> DataFrame:
    normalized = passages.selectExpr(
        *(f"nullif({name}, '') AS {name}" for name in PASSAGE_COLUMNS)
    )
    return normalized.withColumns(
        {"origin": F.lit(origin), "filed_on": valid_date(F.col("date"))}
    )


def _distinct_passages(lines: DataFrame, line_count: int) -> DataFrame:
    return _with_load_metadata(
        split_lines(
            repartition_if_large(lines.select("line"), line_count, "line").distinct()
        ),
        "feed",
    )


def _day_counts_to_df(spark: SparkSession, counts: _DayCounts) -> DataFrame:
    """Build a DataFrame with each date's row count (``day_rows``) and the running total (``rows_so_far``)."""
    days = sorted(counts, key=str)
    row_counts = [counts[day] for day in days]
    columns = {
        "filed_on": pa.array(days, pa.date32()),
        "day_rows": pa.array(row_counts, pa.int64()),
        "rows_so_far": pa.array(accumulate(row_counts), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def _repartition_by_day_range(
    passages: DataFrame, counts: _DayCounts, num_partitions: int
) -> DataFrame:
    """Repartition evenly with few dates per partition, since each write task sorts by date and writes a file per date.

    Boundaries are derived from ``counts``, because ``repartitionByRange`` would recompute all rows to sample them.
    """
    day_counts_df = F.broadcast(
        _day_counts_to_df(passages.sparkSession, counts).withColumnRenamed(
            "filed_on", "day"
        )
    )
    row_position = F.expr("rows_so_far - day_rows") + F.pmod(
        F.xxhash64(*PASSAGE_COLUMNS), "day_rows"
    )
    partition_id = (row_position * num_partitions / sum(counts.values())).cast("int")
    with_partition_id = passages.join(
        day_counts_df, F.expr("filed_on <=> day"), "left"
    ).select(*passages.columns, partition_id.alias("task"))
    return with_partition_id.repartitionById(num_partitions, "task").drop("task")


class PassageHistory:
    """Passages partitioned by filing date, each tagged with its ``origin``."""

    def __init__(self, folder: Folder):
        schema = f"{TEXT_PASSAGE_SCHEMA}, origin string, filed_on date"
        self.passages = DailyAppendTable(folder / "passage_history", schema, "filed_on")
        self.quarantine = AppendTable(
            folder / "passage_history_quarantine", QUARANTINE_SCHEMA
        )

    def start_from(self, passages: DataFrame) -> None:
        """Run the initial full load, including duplicate and invalid rows. Subsequent calls have no effect."""
        if any(
            dtype != "string" for _, dtype in passages.select(*PASSAGE_COLUMNS).dtypes
        ):
            raise ValueError(
                "Feed lines are compared with the history by their exact text, which typed passages lack"
            )
        # Group by the raw string first to parse each distinct date once instead of once per row.
        counts = dict(
            passages.groupBy("date")
            .count()
            .groupBy(valid_date(F.col("date")))
            .sum("count")
            .collect()
        )
        history = _with_load_metadata(passages, "history")
        num_partitions = get_required_task_count(
            passages.sparkSession, sum(counts.values())
        )
        self.passages.append(
            (
                _repartition_by_day_range(history, counts, num_partitions)
                if num_partitions
                else history
            ),
            "history",
        )

    def merge(self, messages: DataFrame) -> None:
        """Deduplicate valid lines, append new ones to their date partitions and quarantine invalid lines.

        Only dates present in both the feed and the history are compared. Existing data is never rewritten.
        """
        spark = messages.sparkSession
        lines = materialize(
            parse_lines(messages).select(*messages.columns, "date", "reason")
        )
        valid_lines = good_lines(lines)
        counts = dict(valid_lines.groupBy("date").count().collect())
        line_count = sum(counts.values())

        # Use SQL date literals, because a Python date would be converted through Java's legacy calendar.
        is_existing_day = F.col("date").isin(
            [F.expr(f"DATE '{day}'") for day in counts if self.passages.has_day(day)]
        )
        candidates = materialize(
            _distinct_passages(valid_lines.filter(is_existing_day), line_count)
        )
        existing_passages = self.passages.read(days_of=_day_counts_to_df(spark, counts))
        missing_passages = null_safe_anti_join(
            candidates, existing_passages, PASSAGE_COLUMNS, line_count
        )
        new_passages = missing_passages.unionByName(
            _distinct_passages(valid_lines.filter(~is_existing_day), line_count)
        )

        num_partitions = get_required_task_count(spark, line_count)
        self.passages.append(
            _repartition_by_day_range(new_passages, counts, num_partitions)
            if num_partitions
            else new_passages.hint("rebalance", "filed_on")
        )
        self.quarantine.append(
            rejected_lines(lines).join(
                self.quarantine.read(), "message_id", "left_anti"
            )
        )

    def read(self) -> DataFrame:
        return self.passages.read().drop("filed_on")
