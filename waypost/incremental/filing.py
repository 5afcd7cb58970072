"""Incremental loads of passages, batched by filing date (the ``date`` column)."""

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.analyses.passages import filter_by_date_range, daily_counts
from waypost.sources.tables import DailyTable


class LoadTarget(Protocol):
    table: DailyTable

    def apply(
        self, passages: DataFrame, load_id: str, metadata: dict | None = None
    ) -> None: ...


def load_date_range(
    target: LoadTarget, passages: DataFrame, first_day: date, last_day: date
) -> str:
    """Apply the missing filing dates in an inclusive range as one load, and return its id.

    Earlier missing dates are backfilled first in a separate load. If nothing is new, return the range's latest load
    id, or an empty string. The table metadata records each date's row count. A changed count raises ``ValueError``,
    because rows have no unique key to distinguish new rows from those already loaded.
    """
    counts = daily_counts(passages).filter(F.col("date") <= last_day).collect()
    source_counts = {day.isoformat(): count for day, count in sorted(counts)}
    loaded_days = target.table.note()
    if changed_days := [
        day
        for day in source_counts
        if day in loaded_days and loaded_days[day]["rows"] != source_counts[day]
    ]:
        raise ValueError(
            f"The rows filed under {', '.join(changed_days)} have changed since they were loaded"
        )

    for in_range in (False, True):
        if missing_days := [
            day
            for day in source_counts
            if day not in loaded_days and (day >= first_day.isoformat()) == in_range
        ]:
            load_id = f"filed_{missing_days[0]}_{missing_days[-1]}"
            loaded_days |= {
                day: {"rows": source_counts[day], "load": load_id}
                for day in missing_days
            }
            batch = filter_by_date_range(
                passages, *map(date.fromisoformat, (missing_days[0], missing_days[-1]))
            )
            target.apply(
                batch.filter(F.col("date").isin(missing_days)), load_id, loaded_days
            )
    load_ids = [
        entry["load"]
        for day, entry in loaded_days.items()
        if first_day.isoformat() <= day <= last_day.isoformat()
    ]
    return load_ids[-1] if load_ids else ""
