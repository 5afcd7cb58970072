"""Similarity search over vehicle itineraries. An itinerary is the set of a vehicle's (day, checkpoint) stops."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.analyses.passages import select_valid_passages
from waypost.analyses.tracks import POINT_KEY
from waypost.functions.clock import utc_day
from waypost.functions.fields import with_pushdown_barrier
from waypost.operators.joins import TILE_ROWS, broadcast_if_small, tiled_join, spread
from waypost.sources.workspace import materialize

HASHES_PER_BAND = 5
# Probability of missing a pair exactly at the threshold. It drops quickly above the threshold.
MAX_FALSE_NEGATIVE_RATE = 0.01
# Sketches are sized to at most this many stops per 64-bit word.
STOPS_PER_WORD = 16


def band_count(threshold: float) -> int:
    """Return the number of MinHash bands needed to meet ``MAX_FALSE_NEGATIVE_RATE`` for pairs at ``threshold``."""
    if not 0 < threshold < 1:
        raise ValueError(f"The threshold must lie between 0 and 1: {threshold}")
    return math.ceil(
        math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-(threshold**HASHES_PER_BAND))
    )


def _band_keys(stops: DataFrame, num_bands: int) -> DataFrame:
    """Compute one LSH ``key`` per itinerary and band, with collision probability ``similarity ** HASHES_PER_BAND``."""
    minhashes_sql = ", ".join(
        f"min(xxhash64(stop ^ (band * {HASHES_PER_BAND} + {i})))"
        for i in range(HASHES_PER_BAND)
    )
    return (
        stops.withColumn("band", F.expr(f"explode(sequence(1, {num_bands}))"))
        .groupBy("id", "size", "band")
        .agg(F.expr(f"xxhash64({minhashes_sql}) AS key"))
        .drop("band")
    )


def _sketches(stops: DataFrame) -> DataFrame:
    """Build a bitmap ``sketch`` per itinerary, in which each stop toggles one bit. The word count is a power of two."""
    return (
        stops.withColumn(
            "width",
            F.expr(f"shiftleft(1, int(ceil(log2(ceil(size / {STOPS_PER_WORD})))))"),
        )
        .groupBy(
            "id", "width", F.expr("int(pmod(shiftright(stop, 6), width)) AS place")
        )
        .agg(F.expr("bit_xor(shiftleft(1L, int(stop & 63))) AS word"))
        .groupBy("id", "width")
        .agg(F.expr("map_from_entries(collect_list(struct(place, word))) AS words"))
        .selectExpr(
            "id",
            "transform(sequence(0, width - 1), place -> coalesce(words[place], 0L)) AS sketch",
        )
    )


def _similarity_upper_bound() -> Column:
    """Return an upper bound on the Jaccard similarity of two itineraries from their sizes and sketches.

    After XOR-folding the wider sketch to the width of the other, shared stops toggle the same bits in both.
    The Hamming distance is therefore a lower bound on the size of the symmetric difference.
    """
    width_sql = "least(size(sketch_a), size(sketch_b))"
    word_a_sql, word_b_sql = (
        f"aggregate(sequence(place, size({sketch_col}) - 1, {width_sql}), 0L, (word, part) -> word ^ {sketch_col}[part])"
        for sketch_col in ("sketch_a", "sketch_b")
    )
    hamming_sql = f"(bits, place) -> bits + bit_count({word_a_sql} ^ {word_b_sql})"
    similarity_sql = "bits -> (size_a + size_b - bits) / (size_a + size_b + bits)"
    return F.expr(
        f"aggregate(sequence(0, {width_sql} - 1), 0, {hamming_sql}, {similarity_sql})"
    )


def _self_join_on_band_key(band_keys: DataFrame, row_count: int) -> DataFrame:
    """Self-join ``band_keys`` on ``key``. Both sides reuse one shuffle, except for hot keys, which use a tiled join."""

    def build_join_sides(df: DataFrame) -> list[DataFrame]:
        return [
            df.withColumnsRenamed(
                {name: f"{name}_{suffix}" for name in ("id", "size", "sketch")}
            )
            for suffix in "ab"
        ]

    hot_keys = broadcast_if_small(
        band_keys.groupBy("key").count().filter(f"count > {TILE_ROWS}")
    )
    left, right = build_join_sides(
        spread(band_keys.join(hot_keys, "key", "left_anti"), "key", row_count=row_count)
    )
    hot_sides = build_join_sides(band_keys.join(hot_keys, "key", "left_semi"))
    hot_pairs = tiled_join(*hot_sides, hot_keys, ("id_a", "id_b"), row_count=row_count)
    return left.join(right.hint("merge"), "key").unionByName(hot_pairs)


def _similar_itineraries(itineraries: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of distinct itineraries that share a band key and whose exact similarity meets ``threshold``.

    Random band collisions grow quadratically with traffic volume. The sketches prune them inside the join,
    before they are shuffled, without introducing false negatives.
    """
    num_bands = band_count(threshold)
    row_count = num_bands * itineraries.count()
    stops = spread(itineraries, "id", row_count=row_count).selectExpr(
        "id", "size(stops) AS size", "explode(stops) AS stop"
    )
    band_keys = materialize(
        _band_keys(stops, num_bands).join(_sketches(stops).hint("shuffle_hash"), "id")
    )
    candidates = (
        _self_join_on_band_key(band_keys, row_count)
        .filter(
            f"id_a < id_b AND least(size_a, size_b) / greatest(size_a, size_b) >= {threshold}D"
        )
        .filter(_similarity_upper_bound() >= threshold)
        .select("id_a", "id_b")
        .distinct()
    )
    stop_sets = itineraries.select("id", "digest", "stops")
    return (
        candidates.join(stop_sets.toDF("id_a", "digest_a", "stops_a"), "id_a")
        .join(stop_sets.toDF("id_b", "digest_b", "stops_b"), "id_b")
        .select(
            "*",
            with_pushdown_barrier(
                F.expr("size(array_intersect(stops_a, stops_b)) AS shared")
            ),
        )
        .selectExpr(
            "digest_a",
            "digest_b",
            "shared / (size(stops_a) + size(stops_b) - shared) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )


def similar_vehicles(
    passages: DataFrame, threshold: float = 0.6, min_stops: int = 20
) -> DataFrame:
    """Return pairs of plates whose itineraries have a Jaccard ``similarity`` of at least ``threshold``.

    Candidates come from MinHash LSH and are verified, so every similarity is exact and only pairs close
    to the threshold can be missed. Identical itineraries are deduplicated before the search, and their
    plates are always paired. Hot band keys are distributed across tasks and never truncated.
    """
    vehicles = materialize(
        select_valid_passages(passages, POINT_KEY)
        .select("car", F.xxhash64(utc_day("action_time"), "monitor_id").alias("stop"))
        .groupBy("car")
        .agg(F.expr("sort_array(collect_set(stop)) AS stops"))
        .filter(F.size("stops") >= min_stops)
        .withColumn("digest", F.expr("unhex(sha2(string(stops), 256))"))
    )
    itineraries = materialize(
        vehicles.groupBy("digest").agg(
            F.expr("min(car) AS id"),
            F.expr("any_value(stops) AS stops"),
            F.expr("count(*) AS count"),
        )
    )
    shared_itineraries = itineraries.filter("count > 1")
    identical_pairs = shared_itineraries.selectExpr(
        "digest AS digest_a", "digest AS digest_b", "1D AS similarity"
    )
    pairs_with_left_plate = (
        _similar_itineraries(itineraries, threshold)
        .unionByName(identical_pairs)
        .join(vehicles.selectExpr("digest AS digest_a", "car AS other_car"), "digest_a")
        .withColumnRenamed("digest_b", "digest")
    )
    plate_counts = itineraries.select("digest", "count")
    return (
        tiled_join(
            pairs_with_left_plate,
            vehicles.select("digest", "car"),
            plate_counts,
            ("other_car", "car"),
        )
        .filter("digest <> digest_a OR car < other_car")
        .selectExpr(
            "least(car, other_car) AS car_a",
            "greatest(car, other_car) AS car_b",
            "similarity",
        )
    )
