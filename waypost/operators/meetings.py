"""Aggregate meetings between plates, pruning infrequent pairs within each task before the shuffle.

Plates are hash-partitioned into blocks, and the blocks are self-joined. A pair of blocks contains all meetings between
their plates, so its task can drop the pairs below the threshold. Each sighting is shuffled directly to its block and
stored once, and a task processes two blocks and one batch of their meetings at a time.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.joins import broadcast_if_small
from waypost.operators.partitions import repartition_if_large
from waypost.sources.workspace import materialize

# Pickle this module by value so that executors need only NumPy and Arrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 2_000_000
MIN_BLOCKS = 4
# Plates with more sightings than this are split across blocks by checkpoint.
PLATE_ROWS = 1_000_000
PORTION_MEETINGS = 1_000_000
# Offset in seconds between checkpoints in the composite (checkpoint, time) sort key.
# It is more than twice the span of all four-digit years.
CHECKPOINT_STRIDE = 1 << 40

_BLOCK_SCHEMA = (
    "block int, cars array<string>, checkpoints array<string>, origin bigint, "
    "divided binary, sizes binary, seconds binary, plates binary"
)
_TOTAL_COLUMNS = ("checkpoint_count", "meeting_count", "first_second", "last_second")


def _pack_integers(values: np.ndarray) -> list[bytes]:
    """Serialize non-negative integers into a single binary value, using the smallest dtype that fits."""
    buffer = BytesIO()
    np.save(buffer, values.astype(np.min_scalar_type(values.max())))
    return [buffer.getvalue()]


def _pack_block(sightings: pa.Table) -> pa.Table:
    """Pack a block's sightings into a single row, deduplicated and sorted by checkpoint and time."""
    cars, checkpoints = (
        sightings[name].combine_chunks().dictionary_encode()
        for name in ("car", "monitor_id")
    )
    plate_ids = cars.indices.to_numpy()
    checkpoint_ids = checkpoints.indices.to_numpy().astype(np.int64)
    seconds = sightings["second"].to_numpy()
    sort_keys = checkpoint_ids * CHECKPOINT_STRIDE + seconds
    order = np.lexsort((plate_ids, sort_keys))
    order = order[
        np.append(
            True, (np.diff(sort_keys[order]) != 0) | (np.diff(plate_ids[order]) != 0)
        )
    ]
    return pa.table(
        {
            "block": sightings["block"][:1],
            "cars": pa.ListArray.from_arrays(
                [0, len(cars.dictionary)], cars.dictionary
            ),
            "checkpoints": pa.ListArray.from_arrays(
                [0, len(checkpoints.dictionary)], checkpoints.dictionary
            ),
            "origin": [seconds.min()],
            "divided": _pack_integers(
                np.bincount(plate_ids, sightings["divided"].to_numpy()) > 0
            ),
            "sizes": _pack_integers(np.bincount(checkpoint_ids[order])),
            "seconds": _pack_integers(seconds[order] - seconds.min()),
            "plates": _pack_integers(plate_ids[order]),
        }
    )


class _SightingBlock:
    """A block deserialized into arrays. ``plates`` and ``places`` are indices into ``cars`` and ``checkpoints``."""

    def __init__(self, row: pa.StructScalar):
        self.divided, sizes, seconds, self.plates = (
            np.load(BytesIO(row[name].as_py()))
            for name in ("divided", "sizes", "seconds", "plates")
        )
        self.number = row["block"].as_py()
        self.cars = row["cars"].values
        self.checkpoints = row["checkpoints"].values
        self.places = np.repeat(np.arange(len(sizes)), sizes)
        self.seconds = np.add(seconds, row["origin"].as_py(), dtype=np.int64)


def _find_meetings(
    left: _SightingBlock, right: _SightingBlock, max_seconds: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of left and right indices of sightings at the same checkpoint at most ``max_seconds`` apart.

    A left plate is never split across batches.
    """
    tolerance = min(max_seconds, CHECKPOINT_STRIDE // 2)
    right_checkpoint_ids = (
        pc.index_in(left.checkpoints, right.checkpoints)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    left_keys = (right_checkpoint_ids * CHECKPOINT_STRIDE)[left.places] + left.seconds
    right_keys = right.places * CHECKPOINT_STRIDE + right.seconds
    starts = np.searchsorted(right_keys, left_keys - tolerance)
    candidate_idx = np.flatnonzero(
        right_keys.take(starts, mode="clip") <= left_keys + tolerance
    )
    starts = starts[candidate_idx]
    plate_ids = left.plates[candidate_idx]
    match_counts = (
        np.searchsorted(right_keys, left_keys[candidate_idx] + tolerance, "right")
        - starts
    )
    batch_ids = (
        np.bincount(plate_ids, match_counts).astype(np.int64).cumsum()
        // PORTION_MEETINGS
    )
    for batch_id in np.unique(batch_ids):
        in_batch = (batch_ids == batch_id)[plate_ids]
        counts = match_counts[in_batch]
        left_idx = np.repeat(candidate_idx[in_batch], counts)
        yield left_idx, np.repeat(
            starts[in_batch] + counts - counts.cumsum(), counts
        ) + np.arange(len(left_idx))


def _aggregate_pairs(
    left: _SightingBlock,
    right: _SightingBlock,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    min_checkpoints: int,
) -> pa.RecordBatch:
    """Aggregate meetings per plate pair, keeping pairs that meet at ``min_checkpoints`` or more checkpoints.

    Pairs with a plate that is split across blocks are always kept, because their totals are only partial.
    """
    if left.number == right.number:
        is_canonical_pair = left.plates[left_idx] < right.plates[right_idx]
        left_idx = left_idx[is_canonical_pair]
        right_idx = right_idx[is_canonical_pair]
    left_plates = left.plates[left_idx].astype(np.int64)
    right_plates = right.plates[right_idx].astype(np.int64)
    stride = len(right.cars)
    pair_keys = left_plates * stride + right_plates
    is_partial = left.divided[left_plates] | right.divided[right_plates]

    # Most plates are in no frequent pair, and a plain sort prunes them much faster than grouping would.
    sorted_keys = np.sort(pair_keys)
    shifted_keys = sorted_keys[max(min_checkpoints - 1, 0) :]
    frequent_keys = shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]
    candidate_idx = np.flatnonzero(
        is_partial
        | (
            np.isin(left_plates, frequent_keys // stride)
            & np.isin(right_plates, frequent_keys % stride)
        )
    )

    # Meetings are already ordered by checkpoint, and a stable sort preserves that order within each pair.
    candidate_idx = candidate_idx[np.argsort(pair_keys[candidate_idx], kind="stable")]
    is_new_pair = np.diff(pair_keys[candidate_idx], prepend=-1) != 0
    is_new_checkpoint = is_new_pair | (
        np.diff(left.places[left_idx[candidate_idx]], prepend=-1) != 0
    )
    seconds = np.minimum(
        left.seconds[left_idx[candidate_idx]], right.seconds[right_idx[candidate_idx]]
    )
    pair_starts = np.flatnonzero(is_new_pair)
    totals = (
        np.add.reduceat(is_new_checkpoint.astype(np.int64), pair_starts),
        np.diff(pair_starts, append=len(candidate_idx)),
        np.minimum.reduceat(seconds, pair_starts),
        np.maximum.reduceat(seconds, pair_starts),
    )
    keep_mask = (totals[0] >= min_checkpoints) | is_partial[candidate_idx[pair_starts]]
    result_idx = candidate_idx[pair_starts[keep_mask]]
    car_columns = [
        left.cars.take(left_plates[result_idx]),
        right.cars.take(right_plates[result_idx]),
    ]
    return pa.record_batch(
        [*car_columns, *(total[keep_mask] for total in totals)],
        ["car", "other_car", *_TOTAL_COLUMNS],
    )


def _find_hot_plates(sizes: DataFrame) -> DataFrame:
    """Return each hot plate with the number of ``parts`` to split it into and the ``total`` count across all plates.

    If there are no hot plates, return a single row with only ``total`` set.
    """
    hot_plate_expr = f"IF(car IS NOT NULL AND count > {PLATE_ROWS}, struct(car, ceil(count / {PLATE_ROWS}) AS parts), NULL)"
    summary_df = sizes.selectExpr(
        f"collect_list({hot_plate_expr}) AS plates", "coalesce(sum(count), 0) AS total"
    )
    return summary_df.selectExpr("inline_outer(plates)", "total")


def _build_blocks(
    sightings: DataFrame, sizes: DataFrame, row_count: int | None
) -> DataFrame:
    """Deduplicate sightings and pack them into one row per ``block`` of plates."""
    hot_plates_df = broadcast_if_small(_find_hot_plates(sizes))
    total_rows, total_parts = hot_plates_df.selectExpr(
        "max(total)", "sum(parts)"
    ).first()
    num_blocks = max(math.ceil((row_count or total_rows) / BLOCK_ROWS), MIN_BLOCKS)
    flagged_df = sightings.join(hot_plates_df, "car", "left")
    if total_parts:
        # Only hot plates can have enough duplicates to overflow a block, so only they are deduplicated up front.
        hot_sightings_df = repartition_if_large(
            flagged_df.filter("parts IS NOT NULL"),
            total_parts * PLATE_ROWS,
            *sightings.columns,
        )
        flagged_df = flagged_df.filter("parts IS NULL").unionByName(
            hot_sightings_df.distinct()
        )
    assigned_df = flagged_df.selectExpr(
        *sightings.columns,
        "parts IS NOT NULL AS divided",
        f"int(pmod(xxhash64(car, pmod(xxhash64(monitor_id), parts)), {num_blocks})) AS block",
    )
    # Use exactly one partition per block, because shuffling into hundreds of partitions makes large scan tasks spill.
    grouped = assigned_df.repartitionById(num_blocks, "block").groupBy("block")
    return materialize(grouped.applyInArrow(_pack_block, _BLOCK_SCHEMA))


def compute_meeting_totals(
    sightings: DataFrame,
    sizes: DataFrame,
    row_count: int | None,
    max_seconds: int,
    min_checkpoints: int,
) -> DataFrame:
    """Return totals for plate pairs seen at most ``max_seconds`` apart at ``min_checkpoints`` or more checkpoints.

    ``sightings`` has approximately ``row_count`` rows with columns ``car``, ``monitor_id`` and ``second``. ``sizes``
    holds the approximate sighting ``count`` per ``car``. If ``row_count`` is None, these counts are summed in the pass
    that finds hot plates. The estimates affect only partitioning, never the result. Duplicate sightings count once.
    """

    def process_block_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(
                map(_SightingBlock, batch["own"]), map(_SightingBlock, batch["other"])
            ):
                for left_idx, right_idx in _find_meetings(left, right, max_seconds):
                    yield _aggregate_pairs(
                        left, right, left_idx, right_idx, min_checkpoints
                    )

    blocks_df = _build_blocks(sightings, sizes, row_count).select(F.struct("*"))
    return (
        blocks_df.toDF("own")
        .join(
            blocks_df.toDF("other").hint("shuffle_replicate_nl"),
            F.expr("own.block <= other.block"),
        )
        .mapInArrow(
            process_block_pairs,
            ", ".join(
                [
                    "car string",
                    "other_car string",
                    *(f"{name} bigint" for name in _TOTAL_COLUMNS),
                ]
            ),
        )
        .groupBy(
            F.expr("least(car, other_car) AS car_a"),
            F.expr("greatest(car, other_car) AS car_b"),
        )
        .agg(
            F.expr("sum(checkpoint_count) AS checkpoint_count"),
            F.expr("sum(meeting_count) AS meeting_count"),
            F.expr("timestamp_seconds(min(first_second)) AS first_meeting"),
            F.expr("timestamp_seconds(max(last_second)) AS last_meeting"),
        )
        .filter(f"car_a <> car_b AND checkpoint_count >= {min_checkpoints}")
    )
