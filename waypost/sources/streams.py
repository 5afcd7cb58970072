"""Streaming sources for the live feed, with the columns ``message_id``, ``received_at`` and ``line``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from waypost.sources.inputs import INPUT_COLUMNS

MESSAGE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in INPUT_COLUMNS["passage_lines"].items()
)

_OFFSET_BITS = 48
# Kafka timestamp types: 1 is LogAppendTime (broker clock) and 0 is CreateTime (producer clock).
_ARRIVAL_TIME_SQL = "CASE timestampType WHEN 1 THEN timestamp WHEN 0 THEN least(timestamp, now()) ELSE now() END"


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving the id from the partition and offset.

    Producer timestamps are capped at ingestion time, so one producer's clock skew cannot advance the feed's clock.
    """
    return records.selectExpr(
        f"shiftleft(bigint(partition), {_OFFSET_BITS}) + offset AS message_id",
        f"{_ARRIVAL_TIME_SQL} AS received_at",
        "string(value) AS line",
    )


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic, which should use ``LogAppendTime`` timestamps. Requires Spark's Kafka connector."""
    reader_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        **(options or {}),
    }
    return parse_kafka_records(
        spark.readStream.format("kafka").options(**reader_options).load()
    )


def read_folder_stream(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream messages from Parquet files as they arrive in a folder or its subfolders."""
    reader_options = {"recursiveFileLookup": "true", **(options or {})}
    return (
        spark.readStream.schema(MESSAGE_SCHEMA).options(**reader_options).parquet(path)
    )


def with_heartbeat(messages: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even if no messages have arrived, without adding any rows."""
    heartbeat = (
        messages.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return messages.unionByName(
        heartbeat.filter("value < 0").selectExpr("value AS message_id"),
        allowMissingColumns=True,
    )
