"""Queries that read and write the JSON and Protobuf logs and archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from waybill.analysis import wire_audits
from waybill.functions.protobuf_schema import Field, Schema
from waybill.jobs import conversion
from waybill.operators.archives import STORE_KEY, verify_archive
from waybill.operators.batches import payload_bytes
from waybill.operators.formats import (
    ENTRY_ID,
    MESSAGE_FIELDS,
    RAW_COLUMNS,
    JsonFormat,
    ProtobufFormat,
)
from waybill.operators.routing import by_send_time
from waybill.queries.common import read_messages_by_send_time
from waybill.sources.output import Output
from waybill.sources.tables import read_table

VALUE_HEX_EXPR = "lower(hex(msg_value)) AS value_hex"
_PRODUCER_ID_EXPR = "make_valid_utf8(string(msg_key)) AS producer_id"

# The latest version of the Protobuf log's schema, and a variant with different field numbers.
LATEST_SCHEMA = Schema(
    record=(*Schema().record, Field("encoding", "string", 3)),
    manifest=(*Schema().manifest, Field("attempt", "int32", 4)),
)
RENUMBERED_SCHEMA = Schema(
    record=(
        Field("payload", "string", 1),
        Field("encoding", "string", 2),
        Field("producerId", "string", 17),
    ),
    manifest=(
        Field("creationTimestamp", "int64", 1),
        Field("attempt", "int32", 2),
        Field("producerId", "string", 3),
        Field("totalRecords", "int32", 20),
    ),
    envelope_record=1,
    envelope_manifest=2,
)


def ingest_json_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the JSON log's well-formed, trusted entries as typed messages.

    The type is read from the entry's header, falling back to its value. Entries ingested twice are
    deduplicated, and invalid entries are quarantined.
    """
    entries = read_table(spark, tables_dir, "json_log")
    return conversion.ingest(
        entries, JsonFormat(), Output.scratch(spark, "json-messages")
    ).selectExpr(
        "topic",
        "log_partition",
        "seq AS log_offset",
        "producer_id",
        "unix_millis(ts) AS ts_ms",
        *MESSAGE_FIELDS,
    )


def ingest_trusted_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine JSON entries that are malformed or have an untrusted type, and return them with the reason.

    Values declare their own type, so only type names with the trusted prefix are accepted. Quarantined
    entries keep their original bytes so they can be repaired and resent.
    """
    entries = read_table(spark, tables_dir, "json_log")
    return conversion.quarantine_invalid_entries(
        entries, JsonFormat(), Output.scratch(spark, "json-quarantine")
    ).selectExpr(
        *ENTRY_ID,
        "producer_id",
        "bigint(length(msg_value)) AS value_bytes",
        "type_name",
        "reason",
    )


def ingest_protobuf_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each Protobuf log entry as a typed message, or with its rejection reason.

    An envelope is classified as data if it contains a record, and otherwise as a manifest if it contains
    one. The message columns are null unless ``status`` is ``ok``.
    """
    entries = read_table(spark, tables_dir, "proto_log")
    return conversion.ingest_with_status(
        entries, ProtobufFormat(), Output.scratch(spark, "proto-messages")
    ).selectExpr(
        *ENTRY_ID,
        "producer_id",
        "unix_millis(log_ts) AS ts_ms",
        "status",
        "schema_id",
        *MESSAGE_FIELDS,
    )


def halt_on_bad_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find where a fail-fast consumer would stop in each partition of both logs.

    Shows the impact of running without a quarantine: each partition's first invalid entry, and the
    entries and producers it blocks. Tombstones stop only the Protobuf consumer.
    """
    json_results = wire_audits.validate_entries(
        read_table(spark, tables_dir, "json_log"), JsonFormat(), tombstones_pass=True
    )
    proto_results = wire_audits.validate_entries(
        read_table(spark, tables_dir, "proto_log"),
        ProtobufFormat(),
        tombstones_pass=False,
    )
    validation_results = json_results.withColumn(
        "source_table", lit("json_log")
    ).unionByName(proto_results.withColumn("source_table", lit("proto_log")))
    return wire_audits.find_first_rejections(
        validation_results, ("source_table", "topic", "log_partition")
    )


def schema_usage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which schema versions are still in use and which schema ids are unregistered.

    ``current_producers`` counts the producers whose latest entry uses a version. The version can be
    retired once that count is zero.
    """
    return wire_audits.summarize_schema_usage(
        read_table(spark, tables_dir, "proto_log"),
        read_table(spark, tables_dir, "schema_versions"),
    )


def route_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the message log into a data table and a manifest table, and return their union.

    Messages of any other kind, and those without a producer, cannot belong to a batch and are
    dropped.
    """
    return _union_data_and_manifests(
        conversion.route(
            read_messages_by_send_time(spark, tables_dir),
            Output.scratch(spark, "branches"),
        )
    )


def route_by_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the Protobuf log into a data table and a manifest table based on which envelope field is set.

    Envelopes with both fields are treated as data. Those with neither field or no key are dropped, and
    undecodable entries are quarantined.
    """
    output = Output.scratch(spark, "branches")
    messages = by_send_time(
        conversion.ingest(
            read_table(spark, tables_dir, "proto_log"), ProtobufFormat(), output
        )
    )
    common_columns = (
        "topic",
        "log_partition",
        "seq AS log_offset",
        "producer_id",
        "ts_ms",
    )
    return _union_data_and_manifests(conversion.route(messages, output, common_columns))


def export_json_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the message log as JSON and return each serialized value with its decoded fields.

    The type name is written to both the value and a header, as the JSON applications expect.
    """
    messages = read_table(spark, tables_dir, "message_log")
    wire_format = JsonFormat()
    log = conversion.export(
        messages, wire_format, ["json"], Output.scratch(spark, "json-log")
    )
    return wire_format.decode(log.select(*RAW_COLUMNS)).selectExpr(
        "producer_id",
        "log_offset AS seq",
        "type_name",
        "string(msg_value) AS value_json",
        *MESSAGE_FIELDS[1:],
    )


def export_protobuf_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the message log to both Protobuf topics, each with its own framing.

    Values are canonically encoded envelopes. Returns one row per topic and message, with the value in
    hex.
    """
    messages = read_table(spark, tables_dir, "message_log")
    output = Output.scratch(spark, "proto-log")
    log = conversion.export(
        messages, ProtobufFormat(schema_id=1), ["proto", "proto_v2"], output
    )
    return log.selectExpr(
        "topic", _PRODUCER_ID_EXPR, "log_offset AS seq", "kind", VALUE_HEX_EXPR
    )


def migrate_protobuf_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the Protobuf log to a schema with renumbered fields and return each new value with its decoded fields.

    The fields added in later versions, ``encoding`` and ``attempt``, are preserved. Output frames use schema id 500.
    """
    source = ProtobufFormat(schema=LATEST_SCHEMA)
    target = ProtobufFormat(schema_id=500, schema=RENUMBERED_SCHEMA)
    entries = read_table(spark, tables_dir, "proto_log")
    log = conversion.migrate(entries, source, target, Output.scratch(spark, "migrated"))
    fields = (
        "kind",
        "body_producer_id",
        "payload",
        "encoding",
        "total_records",
        "created_ms",
        "attempt",
    )
    return target.decode(log).selectExpr(
        *ENTRY_ID, "producer_id", VALUE_HEX_EXPR, *fields
    )


def transcode_json_to_protobuf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcode the JSON log to Protobuf and report each entry's size in both formats and any data loss.

    Keys, partitions, offsets and timestamps are preserved, so batch verification is unaffected. Protobuf
    strings cannot be null; ``lost_null`` flags entries where a null became an empty string.
    """
    entries = read_table(spark, tables_dir, "json_log")
    target = ProtobufFormat(long_frame_topics=())
    return conversion.transcode(
        entries, JsonFormat(), target, Output.scratch(spark, "transcoded")
    ).selectExpr(
        *ENTRY_ID,
        _PRODUCER_ID_EXPR,
        "kind",
        VALUE_HEX_EXPR,
        "had_null_text AS lost_null",
        "source_bytes AS json_bytes",
        "bigint(length(msg_value)) AS proto_bytes",
    )


def archive_batches_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the stored sessions as JSON batches and return each serialized value with its decoded fields.

    Each value contains a session's ordered records and its manifest, with a type name on every object.
    """
    stored_sessions = read_table(spark, tables_dir, "stored_sessions")
    wire_format = JsonFormat()
    archive = conversion.archive(
        stored_sessions, wire_format, Output.scratch(spark, "archive")
    )
    return wire_format.decode_archive(archive).select(
        *STORE_KEY,
        expr("string(stored_value) AS batch_json"),
        expr("bigint(array_size(batch.records)) AS record_count"),
        payload_bytes("batch.records").alias("payload_bytes"),
        expr("try_element_at(batch.records, -1).payload AS last_payload"),
        "batch.manifest.total_records",
        "batch.manifest.created_ms",
    )


def archive_batches_protobuf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the stored sessions as framed Protobuf batches.

    Returns one row per session, with its canonically encoded value in hex.
    """
    stored_sessions = read_table(spark, tables_dir, "stored_sessions")
    return conversion.archive(
        stored_sessions, ProtobufFormat(), Output.scratch(spark, "archive")
    ).selectExpr(*STORE_KEY, "record_count", "lower(hex(stored_value)) AS value_hex")


def reload_batches_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the archived JSON batches, manifests, records and lists as flattened rows.

    Record positions start at 1, and manifests have position 0. An undecodable value is quarantined and
    produces a single ``rejected`` row.
    """
    archive = read_table(spark, tables_dir, "batch_archive")
    return conversion.reload(archive, JsonFormat(), Output.scratch(spark, "reload"))


def reload_batches_protobuf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the archived Protobuf batches and manifests as flattened rows.

    The output has the same layout as :func:`reload_batches_json`.
    """
    archive = read_table(spark, tables_dir, "batch_archive")
    return conversion.reload(archive, ProtobufFormat(), Output.scratch(spark, "reload"))


def verify_archived_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each archived batch's record count against its manifest.

    Use this to validate an archive before dropping its sources. Each batch is classified as
    ``complete``, ``short``, ``over``, ``no_manifest`` or ``unreadable``.
    """
    return verify_archive(
        read_table(spark, tables_dir, "batch_archive"), [JsonFormat(), ProtobufFormat()]
    )


def rebuild_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore a session store from its changelog and return its keys, including those with corrupt values.

    The latest change determines whether a key exists. A corrupt latest value is quarantined, because
    falling back to an older one would silently restore stale data.
    """
    changes = read_table(spark, tables_dir, "store_changelog")
    store, corrupt = conversion.restore_store(
        changes, Output.scratch(spark, "restored-store")
    )
    restored = store.selectExpr(
        *STORE_KEY,
        "'ok' AS status",
        "bigint(size(records)) AS record_count",
        "try_element_at(records, 1).payload AS first_payload",
        "try_element_at(records, -1).payload AS last_payload",
    )
    return restored.unionByName(
        corrupt.selectExpr(*STORE_KEY, "'corrupt' AS status"), allowMissingColumns=True
    )


def _union_data_and_manifests(tables: dict[str, DataFrame]) -> DataFrame:
    data, manifests = (
        tables[name].select(lit(name).alias("branch"), "*")
        for name in ("data", "manifest")
    )
    return data.unionByName(manifests, allowMissingColumns=True)
