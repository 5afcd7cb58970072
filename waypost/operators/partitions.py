"""Scale shuffle partitions with row count to keep per-task memory bounded.

Spark sizes scans and shuffles by compressed bytes, but passages take ten to twenty times that in a sort or a hash
table. Adaptive query execution also never splits an aggregation or a window beyond the session's shuffle partitions.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.waypost.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def get_required_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks needed for ``row_count`` rows, or None if the session's defaults are sufficient."""
    required_tasks = math.ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    default_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return required_tasks if required_tasks > default_tasks else None


def repartition_if_large(
    df: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` ahead of an operation on those keys, unless the estimated ``row_count`` is small."""
    num_partitions = get_required_task_count(df.sparkSession, row_count)
    return df.repartition(num_partitions, *keys) if num_partitions else df
