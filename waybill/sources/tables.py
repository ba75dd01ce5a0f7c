"""Schemas and readers for the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_LOG_SCHEMA = (
    "log_offset BIGINT, topic STRING, log_partition INT, log_ts TIMESTAMP, arrived_at TIMESTAMP, "
    "msg_key BINARY, msg_value BINARY, headers ARRAY<STRUCT<header_key: STRING, header_value: BINARY>>"
)

TABLE_SCHEMAS = {
    "message_log": (
        "seq BIGINT, log_partition INT, producer_id STRING, ts TIMESTAMP, arrived_at TIMESTAMP, kind STRING, "
        "body_producer_id STRING, payload STRING, total_records INT, created_ms BIGINT"
    ),
    "json_log": RAW_LOG_SCHEMA,
    "proto_log": RAW_LOG_SCHEMA,
    "batch_requests": "request_id BIGINT, producer_id STRING, record_count INT, topic STRING, requested_at TIMESTAMP",
    "outbox_records": (
        "record_id BIGINT, producer_id STRING, batch_id BIGINT, line_no INT, payload STRING, written_at TIMESTAMP"
    ),
    "state_lookups": "lookup_id BIGINT, producer_id STRING, store_name STRING, asked_at TIMESTAMP",
    "stored_sessions": (
        "producer_id STRING, start_ms BIGINT, end_ms BIGINT, "
        "records ARRAY<STRUCT<ts_ms: BIGINT, seq: BIGINT, payload: STRING>>, "
        "manifest STRUCT<total_records: INT, created_ms: BIGINT>"
    ),
    "store_changelog": (
        "log_offset BIGINT, log_partition INT, changed_at TIMESTAMP, "
        "producer_id STRING, start_ms BIGINT, end_ms BIGINT, batch_json STRING"
    ),
    "batch_archive": (
        "archive_id BIGINT, producer_id STRING, archived_at TIMESTAMP, "
        "wire_format STRING, shape STRING, stored_value BINARY"
    ),
    "schema_versions": "schema_id BIGINT, topic STRING, version_no INT, registered_at TIMESTAMP, schema_text STRING",
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
}


def get_table_location(tables_dir: str, table_name: str) -> str:
    """Return the path of a standard table under ``tables_dir``."""
    return f"{tables_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read a Parquet file or table using the schema of the standard table ``table_name``."""
    return _load_parquet(spark.read, location, table_name)


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from ``<tables_dir>/<table_name>.parquet``."""
    return read_with_schema(
        spark, get_table_location(tables_dir, table_name), table_name
    )


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read the raw log files under ``location``, without partition discovery."""
    return (
        spark.read.option("recursiveFileLookup", True)
        .schema(RAW_LOG_SCHEMA)
        .parquet(location)
    )


def stream_with_schema(
    spark: SparkSession,
    location: str,
    table_name: str,
    max_bytes_per_step: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``location``, oldest first.

    Partition discovery is disabled, so the files must contain every column.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_bytes_per_step:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_step)
    return _load_parquet(reader, location, table_name)


def stream_log(
    spark: SparkSession, location: str, max_bytes_per_step: int | None = None
) -> DataFrame:
    """Stream the raw log files that arrive under ``location``, in either wire format."""
    return stream_with_schema(spark, location, "json_log", max_bytes_per_step)


def _load_parquet(reader, location: str, table_name: str) -> DataFrame:
    return reader.schema(TABLE_SCHEMAS[table_name]).parquet(str(location))
