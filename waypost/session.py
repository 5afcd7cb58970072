"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 default, this timestamp encoding has statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and graph iterations repeat their plans. These two settings let them hit the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The plan description is rebuilt after every adaptive query stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
}

# Keep state off-heap for long-running streams.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "waypost",
    settings: Mapping[str, str] | None = None,
    hive: bool = False,
) -> SparkSession:
    """Get or create a Spark session. The master and resources are configured through ``spark-submit``.

    In local mode, the number of shuffle partitions defaults to the number of cores.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if hive:
        builder = builder.enableHiveSupport()
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set("spark.sql.shuffle.partitions", sc.defaultParallelism)
    return spark
