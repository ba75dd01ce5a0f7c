"""Kafka source and sink for the raw log schema. Both require Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def stream_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to topics from their earliest offsets; ``options`` are passed to the connector."""
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "includeHeaders": "true",
        "startingOffsets": "earliest",
        # Allow multiple tasks to read a high-volume partition.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        **(options or {}),
    }
    return from_kafka_schema(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def publish(
    log_df: DataFrame, bootstrap_servers: str, options: Mapping[str, str] | None = None
) -> None:
    """Publish raw log entries to their topics with at-least-once delivery.

    Kafka only preserves order per producer, so each log partition is sent by a single task after a sort that
    can spill to disk. Add log partitions to increase throughput.
    """
    sorted_df = log_df.repartition("topic", "log_partition").sortWithinPartitions(
        "log_partition", "log_offset"
    )
    kafka_options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}
    to_kafka_schema(sorted_df).write.format("kafka").options(**kafka_options).save()


def from_kafka_schema(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the raw log schema.

    The record timestamp populates both ``log_ts`` and ``arrived_at``, so topics should use ``LogAppendTime``.
    """
    return kafka_df.selectExpr(
        "offset AS log_offset",
        "topic",
        "partition AS log_partition",
        "timestamp AS log_ts",
        "timestamp AS arrived_at",
        "key AS msg_key",
        "value AS msg_value",
        "CAST(headers AS ARRAY<STRUCT<header_key: STRING, header_value: BINARY>>) AS headers",
    )


def to_kafka_schema(log_df: DataFrame) -> DataFrame:
    """Convert raw log entries to the Kafka sink schema. Kafka assigns the partition (by key) and the offset."""
    return log_df.selectExpr(
        "topic",
        "msg_key AS key",
        "msg_value AS value",
        "CAST(headers AS ARRAY<STRUCT<key: STRING, value: BINARY>>) AS headers",
    )
