"""Exact percentiles of integer columns, computed from histograms.

Speeds and durations have low cardinality, so a histogram stays small regardless of group size
and is pre-aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group with ``row_count``, ``mean`` and a column for each entry in ``percentiles``.

    Uses the nearest-rank method: percentile P of n values is the k-th smallest, where k = ceil(P * n / 100).
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*keys, value_col)
        .count()
        .withColumns(
            {
                "_upto": F.sum("count").over(cumulative_window),
                "_all": F.sum("count").over(full_window),
            }
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(f"sum(double({value_col}) * count) / sum(count) AS mean"),
            *(
                F.expr(
                    f"min(IF(_upto * 100 >= _all * {percentile}, {value_col}, NULL)) AS {name}"
                )
                for name, percentile in percentiles.items()
            ),
        )
    )


def leave_one_out_medians(
    df: DataFrame, group_col: str, member_col: str, value_col: str
) -> DataFrame:
    """Return each member's ``row_count`` and ``median``, plus the median of the rest of its group as ``others_median``.

    Medians use the lower middle value. No self-join is needed: the k-th value excluding a member has
    rank k + m in the whole group, where m is the number of that member's values before it, so a single
    lookup in the group's histogram finds it.
    """
    group_window = Window.partitionBy(group_col).orderBy(value_col)
    member_window = Window.partitionBy(group_col, member_col).orderBy(value_col)
    preceding_frame = (Window.unboundedPreceding, -1)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    count_sum = F.sum("count")
    histogram_df = (
        df.groupBy(group_col, member_col, value_col)
        .count()
        .withColumns(
            {
                "group_below": count_sum.over(
                    group_window.rangeBetween(*preceding_frame)
                ),
                "group_count": count_sum.over(group_window.rowsBetween(*full_frame)),
                "own_below": count_sum.over(
                    member_window.rangeBetween(*preceding_frame)
                ),
                "row_count": count_sum.over(member_window.rowsBetween(*full_frame)),
            }
        )
        .fillna(0, ["group_below", "own_below"])
        .withColumn("k", F.expr("nullif((group_count - row_count + 1) div 2, 0)"))
    )
    member_stats_df = histogram_df.groupBy(group_col, member_col, "row_count", "k").agg(
        F.expr(f"max(IF(own_below * 2 < row_count, {value_col}, NULL)) AS median"),
        F.expr("k + sum(IF(group_below - own_below < k, count, 0)) AS place"),
    )
    value_ranks_df = histogram_df.selectExpr(
        group_col, value_col, "group_below + 1 AS place"
    ).distinct()
    value_at_rank = F.max(value_col).over(
        Window.partitionBy(group_col).orderBy("place")
    )
    return (
        member_stats_df.unionByName(value_ranks_df, allowMissingColumns=True)
        .withColumn("others_median", value_at_rank)
        .filter("row_count IS NOT NULL")
        .select(group_col, member_col, "row_count", "median", "others_median")
    )
