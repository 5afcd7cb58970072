"""Join strategies that check input sizes before relying on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.partitions import repartition_if_large, get_required_task_count
from waypost.sources.workspace import materialize, get_table_size_bytes

BROADCAST_LIMIT_SETTING = "spark.waypost.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Metadata overhead allowed per Parquet file.
FOOTER_BYTES = 4096
BROADCAST_KEY_ROWS = 100_000
TILE_ROWS = 1000
LANE_ROWS = 100_000


def fits_broadcast(stored_df: DataFrame) -> bool:
    """Check whether a stored table's uncompressed size is within the broadcast limit.

    The scan is skipped if the size on disk already exceeds the limit.
    """
    limit_bytes = int(
        stored_df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    size_expr = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    min_size_bytes = get_table_size_bytes(stored_df) - FOOTER_BYTES * len(
        stored_df.inputFiles()
    )
    return (
        min_size_bytes <= limit_bytes
        and stored_df.selectExpr(size_expr).first()[0] <= limit_bytes
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the uncompressed size is within the limit.

    Larger tables fall back to a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    materialized_df = materialize(rows)
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def limit_and_broadcast(keys: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of the sorted ``keys``, with a broadcast hint unless ``limit`` is too large."""
    top_keys_df = keys.limit(limit)
    return F.broadcast(top_keys_df) if limit <= BROADCAST_KEY_ROWS else top_keys_df


def spread(
    rows: DataFrame, *keys: str, at_most: int | None = None, row_count: int = 0
) -> DataFrame:
    """Repartition by ``keys`` into the session's shuffle partition count, capped at ``at_most``.

    Use this for stages whose work is far larger than their input. AQE considers only input size
    and would coalesce their partitions into a few long-running tasks. The partition count is raised
    above the session's if ``row_count`` requires it.
    """
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        get_required_task_count(spark, row_count) or 0,
    )
    return rows.repartition(min(num_partitions, at_most or num_partitions), *keys)


def null_safe_anti_join(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Return the ``rows`` with no match on ``keys`` in the much larger ``existing_df``, treating nulls as equal.

    ``existing_df`` is prefiltered at the scan by hashes of the incoming keys, so only deduplicated candidate
    matches are shuffled. The anti join then compares the actual keys. Both steps are repartitioned if
    ``row_count`` is too large for the session's default task count.
    """
    key_hash = F.xxhash64(*keys).alias("_digest")
    join_key = F.struct(*keys)
    incoming_hashes_df = materialize(
        repartition_if_large(rows.select(key_hash), row_count, "_digest").distinct()
    )
    existing_keys_df = existing_df.select(join_key.alias("_held"), key_hash)
    if fits_broadcast(incoming_hashes_df):
        incoming_hashes_df = F.broadcast(incoming_hashes_df)
    elif get_required_task_count(rows.sparkSession, row_count):
        existing_keys_df = repartition_if_large(
            existing_keys_df, row_count + existing_df.count(), "_digest"
        )
    candidates_df = existing_keys_df.join(
        incoming_hashes_df, "_digest", "left_semi"
    ).select("_held")
    distinct_keys_df = repartition_if_large(
        candidates_df, row_count, "_held"
    ).distinct()
    return repartition_if_large(rows, row_count, join_key).join(
        distinct_keys_df, join_key == F.col("_held"), "left_anti"
    )


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, sizes: DataFrame
) -> DataFrame:
    """Inner join ``rows``, which may be skewed on ``key``, to a ``table`` with few rows per key.

    ``sizes`` holds each ``key`` and its ``count`` in ``rows``. A hot key gets one salt value per
    ``LANE_ROWS`` rows, and its rows in ``table`` are replicated for each salt value.
    """
    hot_keys_df = sizes.filter(f"count > {LANE_ROWS}").selectExpr(
        key, f"ceil(count / {LANE_ROWS}) AS _lanes"
    )
    if hot_keys_df.isEmpty():
        return rows.join(table, key)
    hot_keys_df = broadcast_if_small(hot_keys_df)
    num_salts = F.coalesce("_lanes", F.lit(1))
    salt = F.pmod(F.xxhash64(*rows.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = rows.join(hot_keys_df, key, "left").select(
        *rows.columns, salt.alias("_lane")
    )
    replicated_df = table.join(hot_keys_df, key, "left").select(
        *table.columns, all_salts.alias("_lane")
    )
    return salted_df.join(replicated_df, [key, "_lane"]).drop("_lane")


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    sizes: DataFrame,
    id_cols: tuple[str, str],
    tile_rows: int = TILE_ROWS,
    row_count: int = 0,
) -> DataFrame:
    """Run an inner equi-join on keys that may be skewed on both sides.

    ``sizes`` holds the join keys and their approximate row ``count`` per side. A key with more than
    ``tile_rows`` rows is split into a grid of tiles by hashing the left and right columns in ``id_cols``.
    Each match falls in exactly one tile. Tiles are distributed across enough tasks to handle
    ``row_count`` rows per side.
    """
    join_keys = [name for name in sizes.columns if name != "count"]
    hot_keys_df = broadcast_if_small(
        sizes.filter(f"count > {tile_rows}").selectExpr(
            *join_keys, f"ceil(count / {tile_rows}) AS _tiles"
        )
    )
    tile_keys = [*join_keys, "_row", "_column"]

    def assign_tiles(
        df: DataFrame, id_col: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        tiled_df = df.join(hot_keys_df, join_keys, "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({id_col}), coalesce(_tiles, 1)) AS {hashed_axis}",
            f"explode(sequence(0, coalesce(_tiles, 1) - 1)) AS {replicated_axis}",
        )
        return spread(tiled_df, *tile_keys, row_count=row_count)

    left_tiled_df = assign_tiles(left_df, id_cols[0], "_row", "_column")
    right_tiled_df = assign_tiles(right_df, id_cols[1], "_column", "_row")
    return left_tiled_df.join(right_tiled_df.hint("merge"), tile_keys).drop(
        "_row", "_column"
    )
