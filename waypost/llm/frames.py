"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sanitize_utf8(text: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def row_key(docs_df: DataFrame) -> Column:
    """Build a join key shared only by identical rows. Unlike ``doc_id`` alone, it is null-safe."""
    values = [quoted_col(name).cast("string") for name in docs_df.columns]
    return F.struct(
        "doc_id",
        F.xxhash64(*values, *(value.isNull() for value in values)).alias("content"),
    )


def bucket_index(bounds: Sequence[float], value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``value``, using binary search."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.lit(list(bounds))
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda rank, step: F.when(
            F.get(bounds_array, rank + step - 1) <= value, rank + step
        ).otherwise(rank),
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hashes of ``keys``, regardless of partitioning or row order.

    A pre-filter keeps only slightly more than ``max_rows`` rows, so the sort input does not grow with the table.
    """
    unit_hash = F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / (1 << 52)
    return (
        df.filter(unit_hash < (1.5 * max_rows + 100) / max(df.count(), 1))
        .orderBy(unit_hash, *keys)
        .limit(max_rows)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
