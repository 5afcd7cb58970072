"""Parquet tables with atomic, idempotent writes.

Each write goes to a staging folder and is committed by renaming it under a label, such as a load
name or a micro-batch ID. Readers never see partially written data, and a write whose label is
already committed is skipped. Like Spark's own streaming checkpoints, this requires a file system
with atomic renames and a single writer per table.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import UTC, date, datetime
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.functions.clock import DAY, utc_day, format_utc
from waypost.sources.folders import Folder, OwnFolders

# A long-running writer retains this many of its own versions, since readers may still be using them.
RETAINED_VERSIONS = 64
CHANGES_PER_COMPACTION = 16
# A lookup with more distinct seconds than this falls back to scanning whole day partitions.
LOOKED_UP_SECONDS = 5000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def format_timestamps(rows: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Format timestamp columns as UTC strings, limited to the columns in ``names`` if given."""
    time_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype == "timestamp" and (names is None or name in names)
    ]
    return (
        rows.withColumns({name: format_utc(name) for name in time_cols})
        if time_cols
        else rows
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of ``rows`` to match ``schema``."""
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    rows = format_timestamps(
        rows, [name for name, dtype in dtypes.items() if dtype == "string"]
    )
    return rows.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items())
    )


def find_compaction_start(folders: Sequence[Folder]) -> int:
    """Return the index of the first folder to compact, given folders ordered oldest first.

    A folder qualifies once the newer ones total half its size, so a row is rewritten a logarithmic number of times.
    """
    sizes = [folder.size() for folder in folders]
    return next(
        (
            index
            for index, size in enumerate(sizes)
            if size <= 2 * sum(sizes[index + 1 :])
        ),
        len(sizes) - 2,
    )


class _Version(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"version={self.number:010d}.{self.kind}.{self.label}"


def _list_versions(folder: Folder) -> list[_Version]:
    parts = (
        name.removeprefix("version=").split(".")
        for name in folder.names("version=")
        if name.count(".") == 2
    )
    return [_Version(int(number), kind, label) for number, kind, label in parts]


def resolve_snapshot_folder(folder: Folder) -> Folder:
    """Return the Parquet folder of a snapshot table's latest version, or ``folder`` itself if it is unversioned."""
    versions = _list_versions(folder)
    if versions and versions[-1].kind != "full":
        raise ValueError(
            f"{folder.path} holds changes that only its table class can merge"
        )
    return folder / versions[-1].name if versions else folder


def _resolve_label(label: str | None) -> str:
    """Validate that ``label`` is safe in a folder name, or generate a unique timestamped label if it is None."""
    if label is None:
        return f"run-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
    if not label.replace("-", "").replace("_", "").isalnum():
        raise ValueError(
            f"A label may hold only letters, digits, '-' and '_': {label!r}"
        )
    return label


def _prune_day_partitions(
    partitions: list[str], rows: DataFrame | None, day: str
) -> list[str]:
    """Return the ``<day>=<date>`` partitions whose date occurs in ``rows``, or all of them if ``rows`` is None."""
    if rows is None or not partitions:
        return partitions
    required_partitions = {
        f"{day}={value}" for (value,) in rows.select(day).distinct().collect()
    }
    return [name for name in partitions if name in required_partitions]


class _Table:
    def __init__(self, folder: Folder, schema: str, partition_by: Sequence[str] = ()):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)

    def _staged(self, rows: DataFrame, owner: OwnFolders | None = None) -> Folder:
        staged = self.folder / f"_staging/{uuid4().hex}"
        if owner:
            owner.claim(staged)
        conform_to_schema(rows, self.schema).write.partitionBy(
            *self.partition_by
        ).parquet(staged.path)
        return staged

    def _scan(self, names: Sequence[str]) -> DataFrame:
        paths = (f"{self.folder.path}/{name}" for name in names)
        return (
            self.folder.spark.read.schema(self.schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _rows(self, names: Sequence[str]) -> DataFrame:
        if names:
            return self._scan(names).select(*self.schema.names)
        return create_empty_df(self.folder.spark, self.schema)


class AppendTable(_Table):
    """An append-only table, stored as a plain Parquet dataset partitioned by ``load``."""

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` unless ``label`` is already committed, and return the rows stored under that label."""
        partition = f"load={_resolve_label(label)}"
        if not (target := self.folder / partition).exists():
            self._staged(rows).move_to(target)
        return self._rows([partition])

    def read(self) -> DataFrame:
        return self._rows([""] if self.folder.exists() else [])


class DailyAppendTable(_Table):
    """An append-only table, stored as a plain Parquet dataset partitioned by day and then by ``load``.

    Reading a subset of days neither scans nor lists the other partitions. The trade-off is that a load
    commits one day at a time. Retrying an interrupted load appends the missing days.
    """

    def __init__(self, folder: Folder, schema: str, day: str):
        super().__init__(folder, schema, [day])
        self.day = day

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` to each day partition that lacks ``label``, and return the newly appended rows."""
        load_partition = f"load={_resolve_label(label)}"
        completion_marker = self.folder / f"_finished/{load_partition}"
        added_partitions = []
        if not completion_marker.exists():
            staged = self._staged(rows)
            for day in staged.names(f"{self.day}="):
                if not (target := self.folder / day / load_partition).exists():
                    (self.folder / day).create()
                    (staged / day).move_to(target)
                    added_partitions.append(f"{day}/{load_partition}")
            (self.folder / "_finished").create()
            staged.move_to(completion_marker)
        return self._rows(added_partitions)

    def has_day(self, day: date) -> bool:
        """Return whether a partition exists for ``day``. A day without a partition has no rows."""
        return (self.folder / f"{self.day}={day}").exists()

    def read(self, days_of: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the days that occur in ``days_of``."""
        return self._rows(
            _prune_day_partitions(self.folder.names(f"{self.day}="), days_of, self.day)
        )


class StreamTable(_Table):
    """An append-only streaming sink, partitioned as ``<day>=<date>/batches=<first>-<last>``.

    The day comes from the ``day`` column if given, otherwise from ``time``. Each day's small batches are compacted
    and sorted by time, so the folder count scales with the number of days and time lookups skip most of the data.
    A compacted folder is committed before its inputs are deleted, so read through this class to avoid duplicates.
    """

    def __init__(self, folder: Folder, schema: str, time: str, day: str | None = None):
        self.columns = StructType.fromDDL(schema).names
        self.day = day or "day"
        # Unlike a timestamp, an integer column has min/max statistics in every Parquet encoding.
        self._added = {"epoch_second": F.unix_seconds(time)} | (
            {} if day else {"day": utc_day(time)}
        )
        super().__init__(
            folder,
            f"{schema}, epoch_second bigint" + ("" if day else ", day date"),
            [self.day],
        )
        self._written: dict[str, OwnFolders] = defaultdict(OwnFolders)

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append ``rows`` to each day partition that lacks this batch, and return the batch's stored rows."""
        staging = OwnFolders()
        staged = self._staged(rows.withColumns(self._added), staging)
        name = _format_batch_range(batch_id, batch_id)
        days = staged.names(f"{self.day}=")
        for day in days:
            batch_ranges = self._batches(day)
            if not batch_ranges or batch_ranges[-1][1] < batch_id:
                if len(batch_ranges) >= CHANGES_PER_COMPACTION:
                    self._fold(day, batch_ranges, staging)
                (self.folder / day).create()
                (staged / day).move_to(
                    self._written[day].claim(self.folder / day / name)
                )
        staging.remove()
        return self._rows([f"{day}/{name}" for day in days]).select(*self.columns)

    def is_empty(self) -> bool:
        return not self._days()

    def read(self) -> DataFrame:
        return self._of_days(self._days()).select(*self.columns)

    def between(
        self, first_second: int, last_second: int, before_batch: int | None = None
    ) -> DataFrame:
        """Read the rows in an inclusive range of epoch seconds. The partition day must be the day of ``time``."""
        days = [
            day
            for day in self._days()
            if first_second - DAY < _partition_start_seconds(day) <= last_second
        ]
        df = self._of_days(days, before_batch).filter(
            F.col("epoch_second").between(first_second, last_second)
        )
        return df.select(*self.columns)

    def at_times_of(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows that match ``rows`` on day and second. The result may include other rows too."""
        stored_df = self._of_days(_prune_day_partitions(self._days(), rows, self.day))
        seconds = (
            rows.select(self._added["epoch_second"])
            .distinct()
            .take(LOOKED_UP_SECONDS + 1)
        )
        if 0 < len(seconds) <= LOOKED_UP_SECONDS:
            stored_df = stored_df.filter(
                f"epoch_second IN ({', '.join(f'{second}L' for (second,) in seconds)})"
            )
        return stored_df.select(*self.columns)

    def _days(self) -> list[str]:
        return self.folder.names(f"{self.day}=")

    def _batches(self, day: str) -> list[tuple[int, int]]:
        """List a day's ``(first, last)`` batch ranges in order, excluding those superseded by compaction."""
        names = (self.folder / day).names("batches=")
        ranges = [
            tuple(map(int, name.removeprefix("batches=").split("-"))) for name in names
        ]
        return [
            span
            for span in ranges
            if sum(first <= span[0] and span[1] <= last for first, last in ranges) == 1
        ]

    def _of_days(
        self, days: Sequence[str], before_batch: int | None = None
    ) -> DataFrame:
        ranges = ((day, *span) for day in days for span in self._batches(day))
        return self._rows(
            [
                f"{day}/{_format_batch_range(first, last)}"
                for day, first, last in ranges
                if last != before_batch
            ]
        )

    def _fold(
        self, day: str, ranges: list[tuple[int, int]], staging: OwnFolders
    ) -> None:
        names = [f"{day}/{_format_batch_range(*span)}" for span in ranges]
        start = find_compaction_start([self.folder / name for name in names])
        staged = self._staged(
            self._rows(names[start:]).orderBy(self.day, "epoch_second"), staging
        )
        (staged / day).move_to(
            self._written[day].claim(
                self.folder / day / _format_batch_range(ranges[start][0], ranges[-1][1])
            )
        )
        self._written[day].remove(
            in_use=[_format_batch_range(*span) for span in self._batches(day)]
        )


def _format_batch_range(first: int, last: int) -> str:
    return f"batches={first:010d}-{last:010d}"


def _partition_start_seconds(partition: str) -> float:
    return (
        datetime.fromisoformat(partition.partition("=")[2])
        .replace(tzinfo=UTC)
        .timestamp()
    )


class _VersionedTable(_Table):
    """Base class for tables that store each write in a ``version=<number>.<kind>.<label>`` folder."""

    def __init__(self, folder: Folder, schema: str, partition_by: Sequence[str] = ()):
        super().__init__(folder, schema, partition_by)
        self._written = OwnFolders()

    def labels(self) -> list[str]:
        """Return the labels of the committed writes, oldest first."""
        return [version.label for version in _list_versions(self.folder)]

    def _add_version(
        self,
        rows: DataFrame,
        kind: str,
        label: str | None,
        metadata: dict | None = None,
    ) -> None:
        if (label := _resolve_label(label)) not in self.labels():
            staged = self._staged(rows)
            if metadata is not None:
                staged.write_note(metadata)
            self._publish(staged, kind, label)

    def _publish(self, staged: Folder, kind: str, label: str) -> None:
        next_number = (
            max((version.number for version in _list_versions(self.folder)), default=0)
            + 1
        )
        staged.move_to(
            self._written.claim(self.folder / _Version(next_number, kind, label).name)
        )

    def _latest(self, before: str | None) -> list[str]:
        prior_versions = takewhile(
            lambda version: version.label != before, _list_versions(self.folder)
        )
        return [version.name for version in prior_versions][-1:]

    def note(self, before: str | None = None) -> dict:
        """Return the metadata of the latest version, or of the version preceding the one labelled ``before``."""
        return next(
            ((self.folder / name).read_note() for name in self._latest(before)), {}
        )


class SnapshotTable(_VersionedTable):
    """A table that is fully overwritten on each write. The latest version is the current snapshot."""

    def replace(
        self, rows: DataFrame, label: str | None = None, metadata: dict | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` unless ``label`` is already committed, and return the current snapshot."""
        self._add_version(rows, "full", label, metadata)
        self._written.remove(keep_latest=RETAINED_VERSIONS)
        return self.read()

    def replace_sifting(
        self, rows: DataFrame, is_rejected: Column, quarantine: "SnapshotTable"
    ) -> DataFrame:
        """Overwrite ``quarantine`` with the few rejected rows and this table with the rest, computing ``rows`` once.

        Both tables come from a single write, so this table's files have an extra, always-null ``_rejected`` column.
        """
        staging = OwnFolders()
        is_valid = ~is_rejected.eqNullSafe(True)
        staged = staging.claim(self.folder / f"_staging/{uuid4().hex}")
        rows.select(
            *(
                F.when(is_valid, F.col(field.name))
                .cast(field.dataType)
                .alias(field.name)
                for field in self.schema
            ),
            F.when(is_rejected, F.struct(*quarantine.schema.names))
            .cast(quarantine.schema)
            .alias("_rejected"),
            is_valid.alias("kept"),
        ).write.partitionBy("kept", *self.partition_by).parquet(staged.path)
        valid_folder = staged / "kept=true"
        rejected_folder = staged / "kept=false"
        valid_folder.create()
        rejected_folder.create()
        reader = self.folder.spark.read.schema(
            StructType().add("_rejected", quarantine.schema)
        )
        quarantine.replace(reader.parquet(rejected_folder.path).select("_rejected.*"))
        self._publish(valid_folder, "full", _resolve_label(None))
        staging.remove()
        return self.read()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot or, for a retried step, the one preceding the write labelled ``before``."""
        return self._rows(self._latest(before))


class DailyTable(_VersionedTable):
    """A table that is overwritten by day partition, so a load rewrites only the days it touches."""

    def __init__(self, folder: Folder, schema: str, day: str):
        super().__init__(folder, schema, [day])
        self.day = day

    def replace_days(
        self, rows: DataFrame, label: str, metadata: dict | None = None
    ) -> None:
        """Overwrite every day partition that occurs in ``rows``, unless ``label`` is already committed."""
        self._add_version(rows.hint("rebalance", self.day), "days", label, metadata)

    def read(self, days_of: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the days that occur in ``days_of``."""
        latest = {
            day: version.name
            for version in _list_versions(self.folder)
            for day in (self.folder / version.name).names(f"{self.day}=")
        }
        return self._rows(
            [
                f"{latest[day]}/{day}"
                for day in _prune_day_partitions(list(latest), days_of, self.day)
            ]
        )


class KeyedTable(_VersionedTable):
    """A merge-on-read table. An upsert writes only its own rows, and a read returns the latest row per key.

    A read merges at most ``CHANGES_PER_COMPACTION`` versions. Beyond that, the newest are compacted into one version
    of kind ``since<number>``. The whole table is rewritten only when the changes have grown to half its size.
    """

    def __init__(self, folder: Folder, schema: str, keys: Sequence[str]):
        super().__init__(folder, schema)
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Upsert ``rows`` unless ``label`` is already committed. Keys must be unique and non-null."""
        versions = self._current_versions()
        if len(versions) < CHANGES_PER_COMPACTION:
            self._add_version(rows, "changes", label)
            return
        start = find_compaction_start(
            [self.folder / version.name for version in versions]
        )
        unchanged_df = self._merged(versions[start:]).join(rows, self.keys, "left_anti")
        kind = f"since{versions[start].number}" if start else "full"
        self._add_version(
            unchanged_df.unionByName(rows.select(*self.schema.names)), kind, label
        )
        self._written.remove(
            RETAINED_VERSIONS,
            in_use=[version.name for version in self._current_versions()],
        )

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the keys in ``keys_of``. The key filter is applied before versions are merged."""
        return self._merged(self._current_versions(), keys_of)

    def _merged(
        self, versions: Sequence[_Version], keys_of: DataFrame | None = None
    ) -> DataFrame:
        df = (
            self._scan([version.name for version in versions])
            if versions
            else self._rows([])
        )
        if keys_of is not None:
            df = df.join(keys_of, self.keys, "left_semi")
        if len(versions) > 1:
            values = F.struct(
                *(name for name in self.schema.names if name not in self.keys)
            )
            df = (
                df.groupBy(*self.keys)
                .agg(F.max_by(values, "version").alias("_row"))
                .select(*self.keys, "_row.*")
            )
        return df.select(*self.schema.names)

    def _current_versions(self) -> list[_Version]:
        current: list[_Version] = []
        for version in _list_versions(self.folder):
            if version.kind != "changes":
                compacted_from = (
                    0
                    if version.kind == "full"
                    else int(version.kind.removeprefix("since"))
                )
                current = [prior for prior in current if prior.number < compacted_from]
            current.append(version)
        return current
