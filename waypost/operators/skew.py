"""Detect hot keys that are too large for one task, so that only they incur the cost of skew handling."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with fewer rows than this is never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.waypost.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 5000
# The sample is sized to contain about this many rows of the smallest hot key.
SAMPLED_ROWS_PER_HOT_KEY = 50
# A key is hot if its row count exceeds the average shuffle partition size divided by this value.
PARTS_PER_PARTITION = 4


def find_hot_keys(df: DataFrame, key: str) -> list[str]:
    """Return the non-empty values of a string column that would skew a shuffle, estimated from a sample.

    There are always fewer than ``PARTS_PER_PARTITION`` hot keys per shuffle partition.
    """
    return estimate_hot_keys_and_row_count(df, key)[0]


def estimate_hot_keys_and_row_count(df: DataFrame, key: str) -> tuple[list[str], int]:
    """Estimate the hot keys (see ``find_hot_keys``) and the number of rows with a non-empty key from one sample."""
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    hot_key_limit = PARTS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(SAMPLED_ROWS_PER_HOT_KEY / max(min_rows, 1), 1.0)
    sample_df = df.filter(f"{key} <> ''").select(key).sample(fraction, seed=0)
    key_counts = dict(
        sample_df.rollup(key)
        .count()
        .orderBy(F.desc("count"))
        .limit(hot_key_limit)
        .collect()
    )
    sample_size = key_counts.pop(None, 0)
    hot_keys = sorted(
        value
        for value, count in key_counts.items()
        if count >= min_rows * fraction and count * hot_key_limit > sample_size
    )
    return hot_keys, round(sample_size / fraction)


def apply_with_hot_key_split(
    df: DataFrame,
    key: str,
    hot_keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Return the union of ``transform(non-hot rows, False)`` and ``transform(hot-key rows, True)``.

    Both branches must be equivalent for every key, so that the choice of hot keys never changes the result.
    """
    if not hot_keys:
        return transform(df, False)
    is_hot = F.col(key).isin(*hot_keys)
    return transform(df.filter(~is_hot | F.col(key).isNull()), False).unionByName(
        transform(df.filter(is_hot), True)
    )
