"""Archive batches, read archives back as rows, and restore a store from its changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from waybill.operators.formats import JsonFormat, WireFormat

STORE_KEY = ("producer_id", "start_ms", "end_ms")


def archive_sessions(stored_sessions: DataFrame, wire_format: WireFormat) -> DataFrame:
    """Serialize each stored session's ordered records and manifest into one ``stored_value``.

    The result has the archive schema, and ``archive_id`` is unique within the result.
    """
    return (
        stored_sessions.selectExpr(
            *STORE_KEY,
            "transform(records, item -> struct(producer_id AS body_producer_id, item.payload AS payload)) AS records",
            "if(manifest IS NULL, NULL, struct(producer_id AS body_producer_id, "
            "manifest.total_records AS total_records, manifest.created_ms AS created_ms)) AS manifest",
        )
        .withColumn("stored_value", wire_format.encode_batch("records", "manifest"))
        .selectExpr(
            *STORE_KEY,
            "bigint(size(records)) AS record_count",
            "monotonically_increasing_id() AS archive_id",
            "current_timestamp() AS archived_at",
            f"'{wire_format.name}' AS wire_format",
            "'batch' AS shape",
            "stored_value",
        )
    )


def read_archive(archive: DataFrame, wire_format: WireFormat) -> DataFrame:
    """Deduplicate one format's rows by ``archive_id`` and decode each into ``batch`` (null if unreadable)."""
    return wire_format.decode_archive(
        archive.filter(col("wire_format") == wire_format.name).dropDuplicates(
            ["archive_id"]
        )
    )


def flatten_archived_messages(decoded_archive: DataFrame) -> DataFrame:
    """Explode batches into rows. Records start at ``pos`` 1; ``pos`` 0 holds the manifest or a ``rejected`` marker."""
    is_header = "pos = 0"
    return (
        decoded_archive.selectExpr(
            "archive_id",
            "batch IS NULL AS unreadable",
            "batch.manifest",
            "posexplode(concat(array(NULL), coalesce(batch.records, array()))) AS (pos, record)",
        )
        .filter("pos > 0 OR unreadable OR manifest IS NOT NULL")
        .selectExpr(
            "archive_id",
            "bigint(pos) AS pos",
            f"CASE WHEN unreadable THEN 'rejected' WHEN {is_header} THEN 'manifest' ELSE 'data' END AS kind",
            f"if({is_header}, manifest.body_producer_id, record.body_producer_id) AS body_producer_id",
            "record.payload",
            f"if({is_header}, manifest.total_records, NULL) AS total_records",
            f"if({is_header}, manifest.created_ms, NULL) AS created_ms",
        )
    )


def verify_archive(archive: DataFrame, formats: list[WireFormat]) -> DataFrame:
    """Check each archived batch's record count against its manifest. Formats not in ``formats`` count as unreadable."""
    id_cols = ["archive_id", "producer_id", "wire_format"]
    batches = archive.filter("shape = 'batch'")
    all_counts = (
        batches.filter(
            ~col("wire_format").isin([wire_format.name for wire_format in formats])
        )
        .select(*id_cols)
        .distinct()
    )
    for wire_format in formats:
        format_counts = read_archive(batches, wire_format).selectExpr(
            *id_cols,
            "bigint(array_size(batch.records)) AS record_count",
            "batch.manifest.total_records",
        )
        all_counts = all_counts.unionByName(format_counts, allowMissingColumns=True)
    status_expr = """CASE WHEN record_count IS NULL THEN 'unreadable' WHEN total_records IS NULL THEN 'no_manifest'
        WHEN record_count = total_records THEN 'complete' WHEN record_count < total_records THEN 'short'
        ELSE 'over' END AS status"""
    return all_counts.selectExpr(*id_cols, status_expr, "record_count", "total_records")


def compact_changelog(store_changelog: DataFrame, wire_format: JsonFormat) -> DataFrame:
    """Keep the latest change per store key, drop tombstones, and decode ``batch`` (null if corrupt)."""
    latest_change_expr = "max_by(struct(log_partition, log_offset, batch_json), struct(log_offset, log_partition)) AS last"
    live_entries = (
        store_changelog.groupBy(*STORE_KEY)
        .agg(expr(latest_change_expr))
        .filter("last.batch_json IS NOT NULL")
        .selectExpr(
            *STORE_KEY,
            "last.log_partition",
            "last.log_offset",
            "'batch' AS shape",
            "last.batch_json AS stored_value",
        )
    )
    return (
        wire_format.decode_archive(live_entries)
        .drop("shape")
        .withColumnRenamed("stored_value", "batch_json")
    )
