"""Deterministic, exact-size stratified sampling with proportional allocation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.operators.joins import broadcast_if_small
from waypost.sources.workspace import materialize, tidied

BUCKETS_PER_LEVEL = 1024
BUCKET_LEVELS = 4
# Buckets with more rows than this are subdivided instead of sorted.
SORTED_ROWS = 10_000


def with_quotas(strata_df: DataFrame, pool: Sequence[str], size: int) -> DataFrame:
    """Allocate ``size`` across the strata of each pool in proportion to their ``count``, rounding down.

    ``strata_df`` has one row per stratum, and each pool has a fixed number of strata, such as 24 hours.
    """
    if size < 0:
        raise ValueError(f"A sample size cannot be negative: {size}")
    stratum_struct = F.struct(*(name for name in strata_df.columns if name not in pool))
    return (
        strata_df.groupBy(*pool)
        .agg(
            F.collect_list(stratum_struct).alias("_strata"),
            F.sum("count").alias("_pool_count"),
        )
        .select(*pool, "_pool_count", F.inline("_strata"))
        .selectExpr(
            *strata_df.columns,
            f"(CAST(count AS DECIMAL(19)) * {size}) div _pool_count AS quota",
        )
    )


def _sample_positions(stratum_keys: Sequence[str], seed: int) -> Column:
    """Uniformly sample ``quota`` distinct positions below ``count``, or all of them if there are fewer.

    Small strata use a full random permutation. In large strata, fewer than one draw in four is a duplicate,
    so drawing twice the quota plus a margin almost always yields enough positions. If not, the job fails.
    """
    hash_expr = f"xxhash64({seed}L, {', '.join(stratum_keys)}, i)"
    permutation_expr = f"sort_array(transform(sequence(0, count - 1), i -> struct({hash_expr} AS lot, i AS place))).place"
    draws_expr = f"array_distinct(transform(sequence(0, 2 * quota + 64), i -> pmod({hash_expr}, count)))"
    checked_draws_expr = f"IF(size({draws_expr}) >= quota, {draws_expr}, raise_error('Too many draws repeat; choose another seed'))"
    return F.expr(
        f"slice(IF(count <= 4 * quota, {permutation_expr}, {checked_draws_expr}), 1, int(quota))"
    )


def _build_bucket_layout(
    rows: DataFrame, stratum_keys: Sequence[str], buckets: int
) -> DataFrame:
    """Return each parent ``_bucket`` with its row ``count`` and the position ranges of its children in ``parts``."""
    parent_keys = [*stratum_keys, "_parent"]
    return (
        rows.groupBy(*stratum_keys, "_bucket")
        .count()
        .withColumn("_parent", F.expr(f"_bucket div {buckets}"))
        .withColumn(
            "upto",
            F.sum("count").over(Window.partitionBy(*parent_keys).orderBy("_bucket")),
        )
        .groupBy(*parent_keys)
        .agg(
            F.expr("sum(count) AS count"),
            F.expr(
                "collect_list(struct(_bucket, upto - count AS start, upto)) AS parts"
            ),
        )
        .withColumnRenamed("_parent", "_bucket")
    )


def _locate_sampled_positions(
    layout_df: DataFrame, stratum_keys: Sequence[str]
) -> DataFrame:
    """Return the child buckets containing the sampled ``_places``, each with its ``_size`` and relative positions."""
    matching_bucket_expr = (
        "filter(parts, part -> part.start <= place AND place < part.upto)[0] AS hit"
    )
    return broadcast_if_small(
        layout_df.selectExpr(
            *stratum_keys,
            f"inline(transform(_places, place -> struct(place, {matching_bucket_expr})))",
        )
        .groupBy(
            *stratum_keys,
            F.expr("hit._bucket AS _bucket"),
            F.expr("hit.upto - hit.start AS _size"),
        )
        .agg(F.expr("collect_list(place - hit.start) AS _places"))
    )


@tidied
def proportional_sample(
    rows: DataFrame,
    pool: Sequence[str],
    stratum: str,
    size: int,
    seed: int,
    bucket_by: Sequence[str],
    buckets: int = BUCKETS_PER_LEVEL,
    sorted_rows: int = SORTED_ROWS,
) -> DataFrame:
    """Sample each stratum's quota of rows without replacement. Duplicates are treated as separate rows.

    Rows in a stratum are logically ordered by a hash of the ``bucket_by`` columns, which should be nearly unique,
    and then by their values. The first scan counts rows per hash range to map the sampled positions to buckets
    and offsets within them. The second scan keeps only those buckets, at most ``size`` per pool. They are
    subdivided the same way while any has more than ``sorted_rows`` rows, so the data shuffled and sorted does not
    grow with the table. The sample is independent of that limit and of the input's order and partitioning.
    """
    stratum_keys = [*pool, stratum]
    bucket_keys = [*stratum_keys, "_bucket"]
    coarsest_bucket, *finer_buckets = (
        F.expr(f"_lot div {buckets**level}") for level in reversed(range(BUCKET_LEVELS))
    )
    row_hash = F.pmod(F.xxhash64(*bucket_by), buckets**BUCKET_LEVELS)
    candidates_df = rows.withColumn("_lot", row_hash).withColumn(
        "_bucket", coarsest_bucket
    )
    quotas_df = with_quotas(
        _build_bucket_layout(candidates_df, stratum_keys, buckets), pool, size
    )
    positions_df = _locate_sampled_positions(
        quotas_df.withColumn("_places", _sample_positions(stratum_keys, seed)),
        stratum_keys,
    )
    for child_bucket in finer_buckets:
        if positions_df.filter(F.col("_size") > sorted_rows).isEmpty():
            break
        candidates_df = materialize(
            candidates_df.join(positions_df, bucket_keys, "left_semi").withColumn(
                "_bucket", child_bucket
            )
        )
        positions_df = _locate_sampled_positions(
            _build_bucket_layout(candidates_df, stratum_keys, buckets).join(
                positions_df, bucket_keys
            ),
            stratum_keys,
        )
    return (
        candidates_df.join(positions_df, bucket_keys)
        .groupBy(*rows.columns, "_bucket", "_lot", "_places")
        .agg(F.expr("count(*) AS _copies"))
        .withColumn(
            "_upto",
            F.sum("_copies").over(
                Window.partitionBy(*bucket_keys).orderBy("_lot", *rows.columns)
            ),
        )
        .withColumn(
            "_drawn",
            F.expr(
                "explode(filter(_places, place -> _upto - _copies <= place AND place < _upto))"
            ),
        )
        .select(*rows.columns)
    )
