"""Intermediate tables stored in the cluster's shared folder, so they survive executor loss."""

import logging
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from waypost.sources.folders import Folder, OwnFolders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.waypost.outputDir"

_log = logging.getLogger(__name__)
_Arguments = ParamSpec("_Arguments")
_scope: ContextVar[OwnFolders | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waypost-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/waypost/{prefix}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Resolve a job's output folder from ``output``, then ``OUTPUT_SETTING``, or else generate and log a new path."""
    path = output or spark.conf.get(OUTPUT_SETTING, None)
    if not path:
        path = generate_unique_path(spark, "output")
        _log.warning(
            "Neither an output nor %s is given, so tables go to %s",
            OUTPUT_SETTING,
            path,
        )
    return Folder(spark, path)


def _allocate_scratch_folder(spark: SparkSession) -> Folder:
    """Return a folder that does not exist yet, registered for cleanup with the enclosing ``scratch_scope``, if any."""
    folder = Folder(spark, generate_unique_path(spark, "scratch"))
    scope = _scope.get()
    return scope.claim(folder) if scope else folder


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, enables column pruning downstream and gives the planner accurate size statistics.
    The result belongs to the ``reader`` session, which defaults to the session of ``df``.
    """
    spark = reader or df.sparkSession
    path = _allocate_scratch_folder(spark).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_both(
    first: DataFrame, second: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize two DataFrames with different columns in one query, so a shared shuffle runs only once."""
    first_tagged = first.selectExpr("*", "1 AS _table")
    second_tagged = second.selectExpr("*", "2 AS _table")
    combined = materialize(
        first_tagged.unionByName(second_tagged, allowMissingColumns=True)
    )
    return combined.filter("_table = 1").select(*first.columns), combined.filter(
        "_table = 2"
    ).select(*second.columns)


def get_table_size_bytes(scan_df: DataFrame) -> int:
    """Return the total file size of a plain table scan from plan statistics, without reading the data."""
    return int(str(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def get_bucket_count(scan_df: DataFrame, key: str) -> int:
    """Return the number of buckets if the table is bucketed by ``key`` alone, otherwise 0."""
    partitioning = (
        scan_df._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
    )
    match = re.fullmatch(rf"hashpartitioning\({key}#\d+, (\d+)\)", partitioning)
    return int(match[1]) if match else 0


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Consume results before leaving the block."""
    scratch_folders = OwnFolders()
    token = _scope.set(scratch_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_folders.remove()


def tidied(build: Callable[_Arguments, DataFrame]) -> Callable[_Arguments, DataFrame]:
    """Decorate a function to delete, on return, any scratch tables it created that its result does not read.

    Spark does not report the input files of scalar subqueries, so the result must not read a scratch table in one.
    """

    @wraps(build)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        scratch_folders, in_use = OwnFolders(), set()
        token = _scope.set(scratch_folders)
        try:
            result = build(*args, **kwargs)
            in_use = {file.rsplit("/", 2)[1] for file in result.inputFiles()}
            return result
        finally:
            _scope.reset(token)
            scratch_folders.remove(in_use=in_use)
            scratch_folders.hand_over(_scope.get() or OwnFolders())

    return wrapper
