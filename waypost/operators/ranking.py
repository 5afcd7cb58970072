"""Ranking operators that avoid shuffling an entire table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.sources.workspace import materialize

Ordering = Sequence[Column | str]


def with_global_row_number(
    df: DataFrame, order_by: Ordering, output_col: str
) -> DataFrame:
    """Add a 1-based global row number, following the total order given by ``order_by``.

    Rows are range-partitioned and sorted, then each partition is offset by the row count of the preceding ones.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    next_row_number = 1
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count
    offset_literals = ", ".join(f"{offset}L" for offset in offsets)
    return sorted_df.selectExpr(
        *df.columns, f"_serial + array({offset_literals})[_range] AS {output_col}"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number.

    The literal bound lets Spark apply the group limit within each input partition, before the shuffle.
    """
    ranked_df = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"{output_col} <= {n}").withColumn(
        output_col, F.expr(f"bigint({output_col})")
    )
