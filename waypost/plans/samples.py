"""Jobs that sample passages for spot checks."""

from pyspark.sql import DataFrame, SparkSession

from waypost.analyses import samples
from waypost.sources.inputs import Source, read_passages
from waypost.sources.results import ResultTarget, append_result, with_task_id
from waypost.sources.workspace import materialize, tidied


def hourly_quotas(spark: SparkSession, source: Source, *, size: int = 100) -> DataFrame:
    """Compute the traffic volume and sample quota for each hour of the day."""
    return samples.hourly_quotas(read_passages(spark, source), size)


@tidied
def hourly_sample(
    spark: SparkSession,
    source: Source,
    *,
    size: int = 100,
    seed: int = 42,
    task_id: int = 1,
    output: ResultTarget = None,
) -> DataFrame:
    """Sample passages in proportion to hourly traffic and append their plates to ``random_extract_car``."""
    sample = materialize(
        samples.hourly_sample(read_passages(spark, source), size, seed)
    )
    append_result(
        with_task_id(samples.sampled_plates(sample), task_id),
        "random_extract_car",
        output,
    )
    return sample


def sampled_vehicle_tracks(
    spark: SparkSession, source: Source, *, size: int = 100, seed: int = 42
) -> DataFrame:
    """Sample each day in proportion to hourly traffic and return each sampled vehicle's track for that day."""
    return samples.sampled_tracks(read_passages(spark, source), size, seed)
