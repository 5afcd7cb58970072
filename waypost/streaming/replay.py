"""Replays the feed archive through a streaming job for backfills or trial runs."""

import logging
import math
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from waypost.sources.folders import Folder, OwnFolders
from waypost.sources.streams import read_folder_stream
from waypost.streaming.job import FeedJob

# A micro-batch holds at most this many messages per shuffle partition, on average.
MESSAGES_PER_PARTITION = 1_000_000
# Each state store writes several files per micro-batch, so small replays use fewer stores.
MESSAGES_PER_STATE_STORE = 25_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_log = logging.getLogger(__name__)


def _create_stream_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Copy ``spark``'s config to a new session, so setting its shuffle partitions does not affect other queries."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(name, value)
        except AnalysisException as exc:
            # A session attached to a running application may list launch-time configs, which cannot be modified.
            if not (exc.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    session.conf.set(_SHUFFLE_PARTITIONS, num_partitions)
    return session


def _assign_replay_batches(messages: DataFrame, num_batches: int) -> DataFrame:
    """Add a batch index column, ``stretch``. Splitting on arrival-time quantiles avoids skew from outliers."""
    arrival_ms = "unix_millis(received_at)"
    quantiles = ", ".join(
        f"{(index + 1) / num_batches}D" for index in range(num_batches)
    )
    bounds = messages.selectExpr(
        f"percentile_approx({arrival_ms}, array({quantiles}))"
    ).first()[0] or [0]
    return messages.selectExpr(
        "*",
        f"size(filter(array({', '.join(map(str, bounds))}), e -> e < {arrival_ms})) AS stretch",
    )


def _stream_replay_batches(
    job: FeedJob, replay_dir: Folder, num_partitions: int
) -> None:
    """Move staged batches into the input directory one at a time, so that each becomes a micro-batch."""
    pending_dir = replay_dir / "waiting"
    input_dir = replay_dir / "inbox"
    input_dir.create()
    query = job.start(
        read_folder_stream(
            _create_stream_session(job.spark, num_partitions), input_dir.path
        ),
        "0 seconds",
        archived=True,
    )
    try:
        # An interrupted replay may have left a batch in the input directory.
        query.processAllAvailable()
        for index in sorted(
            int(name.removeprefix("stretch=")) for name in pending_dir.names("stretch=")
        ):
            (pending_dir / f"stretch={index}").move_to(input_dir / str(index))
            query.processAllAvailable()
    finally:
        query.stop()


def replay(job: FeedJob, messages: DataFrame, min_batches: int = 3) -> DataFrame:
    """Stream all archived ``messages`` through a job in arrival order, finish the job and return its result.

    A copy of the archive is split into roughly equal batches, with more batches for larger archives. The copy stays
    in the job's folder until completion, so rerunning with the same output resumes an interrupted replay.
    """
    replay_dir = job.folder / "_replay"
    if job.checkpoint.exists() and not replay_dir.exists():
        raise FileExistsError(
            f"{job.folder.path} already holds a live run or a complete replay"
        )
    message_count = messages.count()
    num_partitions = int(job.spark.conf.get(_SHUFFLE_PARTITIONS))
    num_batches = max(
        min_batches,
        math.ceil(message_count / (MESSAGES_PER_PARTITION * num_partitions)),
    )

    owned_folders = OwnFolders()
    if replay_dir.exists():
        _log.warning(
            "Resuming from %s. An earlier run made that copy, so it is left for you to remove",
            replay_dir.path,
        )
    else:
        staging_dir = job.folder / f"_cutting-{uuid4().hex}"
        _assign_replay_batches(messages, num_batches).write.partitionBy(
            "stretch"
        ).parquet((staging_dir / "waiting").path)
        staging_dir.move_to(owned_folders.claim(replay_dir))
    if not job.has_ended():
        _stream_replay_batches(
            job,
            replay_dir,
            max(
                2,
                min(
                    num_partitions,
                    math.ceil(message_count / num_batches / MESSAGES_PER_STATE_STORE),
                ),
            ),
        )
    job.finish()
    owned_folders.remove()
    return job.result()
