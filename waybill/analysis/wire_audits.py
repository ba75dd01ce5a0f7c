"""Audits of raw logs: where a strict consumer would stop, and which schemas are in use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waybill.operators.formats import (
    IS_REJECTED,
    ProtobufFormat,
    WireFormat,
    deduplicate_entries,
)
from waybill.plans.skew import join_skew_aware
from waybill.plans.staging import stage, stage_and_count


def validate_entries(
    entries: DataFrame, wire_format: WireFormat, tombstones_pass: bool
) -> DataFrame:
    """Return each deduplicated entry's log position, key and the ``reason`` a strict consumer rejects it (null if valid)."""
    is_rejected_sql = IS_REJECTED if tombstones_pass else "status != 'ok'"
    return wire_format.decode(deduplicate_entries(entries)).selectExpr(
        "topic",
        "log_partition",
        "log_offset",
        "msg_key",
        f"if({is_rejected_sql}, status, NULL) AS reason",
    )


def find_first_rejections(
    validated_entries: DataFrame,
    partition_cols: Sequence[str] = ("topic", "log_partition"),
) -> DataFrame:
    """Find each partition's first rejection in the output of :func:`validate_entries`, and count the blocked entries."""
    validated_entries = stage(validated_entries)
    first_rejections, blocked_partition_count = stage_and_count(
        validated_entries.filter("reason IS NOT NULL")
        .groupBy(*partition_cols)
        .agg(
            expr("min(log_offset) AS stop_offset"),
            expr("min_by(reason, log_offset) AS stop_reason"),
        )
    )
    is_blocked_sql = "log_offset >= stop_offset"
    return (
        join_skew_aware(
            validated_entries,
            first_rejections,
            partition_cols,
            salt="log_offset",
            how="left",
            details_size=blocked_partition_count,
        )
        .groupBy(*partition_cols, "stop_offset", "stop_reason")
        .agg(
            expr(f"count(*) - count_if({is_blocked_sql}) AS passed_entries"),
            expr(f"count_if({is_blocked_sql}) AS blocked_entries"),
            expr(
                f"count(DISTINCT if({is_blocked_sql}, msg_key, NULL)) AS blocked_producers"
            ),
            expr("count(reason) AS bad_entries"),
        )
        .withColumnRenamed("stop_reason", "reason")
    )


def summarize_schema_usage(
    entries: DataFrame,
    schema_versions: DataFrame,
    wire_format: ProtobufFormat = ProtobufFormat(),
) -> DataFrame:
    """Count frames and producers per topic and schema ID, including unregistered schemas.

    ``current_producers`` counts the producers whose latest frame uses the schema.
    """
    schema_keys = ["topic", "schema_id"]
    frames = (
        entries.withColumn("schema_id", wire_format.open_frames().schema_id)
        .filter("schema_id IS NOT NULL")
        .selectExpr(
            *schema_keys,
            "msg_key",
            "unix_millis(arrived_at) AS arrived_ms",
            "log_partition",
            "log_offset",
        )
        .distinct()
    )
    usage = (
        frames.groupBy(*schema_keys, "msg_key")
        .agg(
            expr("count(*) AS entries"),
            expr("min(arrived_ms) AS first_ms"),
            expr("max(struct(arrived_ms, log_partition, log_offset)) AS last"),
        )
        .selectExpr(
            "*", "last = max(last) OVER (PARTITION BY topic, msg_key) AS is_current"
        )
        .groupBy(*schema_keys)
        .agg(
            expr("sum(entries) AS entries"),
            expr("count(msg_key) AS producers"),
            expr("count_if(is_current AND msg_key IS NOT NULL) AS current_producers"),
            expr("min(first_ms) AS first_ms"),
            expr("max(last.arrived_ms) AS last_ms"),
        )
    )
    registered_schemas = schema_versions.select(*schema_keys, "version_no")
    return registered_schemas.join(usage, schema_keys, "full").fillna(
        0, ["entries", "producers", "current_producers"]
    )
