"""Wire formats: convert between raw log entries and typed messages, and between archived values and batches.

``decode`` keeps every entry with its raw columns and adds the message columns and a ``status``:
``ok``, ``tombstone`` for a null value, or the rejection reason. ``encode`` adds ``msg_key``,
``msg_value`` and ``headers`` to messages, or to one copy per topic in ``topics``. Both support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from waybill.functions import json_wire, protobuf_wire
from waybill.functions.json_wire import TRUSTED_PREFIX, TYPE_HEADER, TypeNames
from waybill.functions.protobuf_schema import Schema
from waybill.functions.protobuf_wire import LONG_FRAME_HEADER, STANDARD_FRAME_HEADER
from waybill.plans.staging import with_column_evaluated_once

ENTRY_ID = ("topic", "log_partition", "log_offset")
RAW_COLUMNS = (
    "log_offset",
    "topic",
    "log_partition",
    "log_ts",
    "arrived_at",
    "msg_key",
    "msg_value",
    "headers",
)
MESSAGE_FIELDS = ("kind", "body_producer_id", "payload", "total_records", "created_ms")

IS_REJECTED = "status NOT IN ('ok', 'tombstone')"


@dataclass(frozen=True)
class JsonFormat:
    """JSON objects tagged with a type name; only names starting with ``trusted_prefix`` are accepted."""

    name: ClassVar[str] = "json"
    trusted_prefix: str = TRUSTED_PREFIX

    @property
    def types(self) -> TypeNames:
        """The names of the trusted types."""
        return TypeNames(self.trusted_prefix)

    def decode(self, entries: DataFrame) -> DataFrame:
        """Decode entries and add ``type_name``. Rejects are ``malformed``, ``untyped``, ``untrusted`` or ``bad_field``.

        A value that is too long or too deeply nested for Spark's parser cannot be validated, and is rejected as ``over_limit``.
        """
        value = col("_value")
        type_name = col("type_name")
        with_header_type = entries.withColumn(
            "_header_type", json_wire.get_header_type(col("headers"))
        )
        parsed = json_wire.with_parsed_json(
            with_header_type, col("msg_value"), "_value"
        )
        with_object_flag = parsed.withColumn("_is_object", json_wire.is_object(value))
        resolved_type = coalesce("_header_type", json_wire.get_declared_type(value))
        typed = with_column_evaluated_once(
            with_object_flag, "type_name", when(col("_is_object"), resolved_type)
        )
        body = struct(
            when(type_name == self.types.record, json_wire.read_record(value)).alias(
                "record"
            ),
            when(
                type_name == self.types.manifest, json_wire.read_manifest(value)
            ).alias("manifest"),
        )
        is_unparsed = F.expr("_body.record IS NULL AND _body.manifest IS NULL")
        status = (
            when(isnull("msg_value"), "tombstone")
            .when(
                value.isNull() & json_wire.exceeds_parser_limits(col("msg_value")),
                "over_limit",
            )
            .when(F.expr("NOT _is_object"), "malformed")
            .when(type_name.isNull(), "untyped")
            .when(~type_name.startswith(self.trusted_prefix), "untrusted")
            .when(
                type_name.isin(self.types.record, self.types.manifest) & is_unparsed,
                "bad_field",
            )
            .otherwise("ok")
        )
        return _route_by_presence(
            with_column_evaluated_once(typed, "_body", body), status
        ).drop("_header_type", "_value", "_is_object")

    def encode(self, messages: DataFrame, topics: Sequence[str] = ()) -> DataFrame:
        """Encode messages as JSON, writing the type name to both the value and a header."""
        is_data = F.expr("kind = 'data'")
        fields = struct(*MESSAGE_FIELDS)
        record = json_wire.write_record(fields, self.types)
        manifest = json_wire.write_manifest(fields, self.types)
        type_name = when(is_data, self.types.record).otherwise(self.types.manifest)
        header = struct(
            lit(TYPE_HEADER).alias("header_key"),
            type_name.cast("binary").alias("header_value"),
        )
        encoded_messages = _encode_for_topics(
            messages, when(is_data, record).otherwise(manifest).cast("binary"), topics
        )
        return _to_log_entries(encoded_messages, col("_encoded"), array(header))

    def encode_batch(self, records: str, manifest: str) -> Column:
        """Encode a list of records and a manifest, given as column names, into an archive value."""
        return json_wire.write_batch(col(records), col(manifest), self.types).cast(
            "binary"
        )

    def decode_archive(self, archive: DataFrame) -> DataFrame:
        """Decode ``stored_value`` according to its ``shape`` into ``batch``, which is null if decoding fails."""
        value, shape = col("_value"), col("shape")
        single_record = array(json_wire.read_typed_record(value, self.types))
        records = when(
            shape == "list", json_wire.read_typed_list(value, self.types)
        ).when(shape == "record", single_record)
        return _with_batch(
            json_wire.with_parsed_json(archive, col("stored_value"), "_value"),
            batch=when(shape == "batch", json_wire.read_typed_batch(value, self.types)),
            manifest=when(
                shape == "manifest", json_wire.read_typed_manifest(value, self.types)
            ),
            records=records,
        ).drop("_value")


@dataclass(frozen=True)
class ProtobufFormat:
    """Protobuf envelopes with schema registry framing; the entry's topic determines the frame format."""

    name: ClassVar[str] = "proto"
    schema_id: int = 1
    batch_schema_id: int = 2
    long_frame_topics: tuple[str, ...] = ("proto_v2",)
    schema: Schema = Schema()

    def open_frames(self) -> Column:
        """Parse each entry's frame into ``STRUCT<schema_id, body>``, or null if the frame is incomplete."""
        return when(
            self._has_long_frame(), LONG_FRAME_HEADER.open("msg_value")
        ).otherwise(STANDARD_FRAME_HEADER.open("msg_value"))

    def open_envelopes(self, entries: DataFrame) -> DataFrame:
        """Add ``status``, ``schema_id`` and ``envelope``, which holds the decoded record and manifest unmodified."""
        with_frame = with_column_evaluated_once(entries, "_frame", self.open_frames())
        parsed = with_column_evaluated_once(
            with_frame,
            "envelope",
            protobuf_wire.read_envelope(col("_frame.body"), self.schema),
        )
        status = F.expr(
            "CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN _frame IS NULL THEN 'bad_frame' "
            "WHEN envelope IS NULL THEN 'malformed' ELSE 'ok' END"
        )
        schema_id = F.expr("if(status = 'ok', _frame.schema_id, NULL)")
        return (
            parsed.withColumn("status", status)
            .withColumn("schema_id", schema_id)
            .drop("_frame")
        )

    def seal_envelopes(self, parsed: DataFrame) -> DataFrame:
        """Encode each entry's ``envelope`` into ``msg_value``. Fields are matched to this schema by name."""
        envelope_type = parsed.schema["envelope"].dataType
        part_columns = {}
        for part, fields in (
            ("record", self.schema.record),
            ("manifest", self.schema.manifest),
        ):
            common_fields = [
                field
                for field in fields
                if field.column in envelope_type[part].dataType.names
            ]
            encoded = protobuf_wire.write_message(common_fields, f"envelope.{part}")
            part_columns[f"_{part}"] = when(isnotnull(f"envelope.{part}"), encoded)
        value = concat(
            self._frame_header(),
            protobuf_wire.write_envelope(*part_columns, self.schema),
        )
        return (
            parsed.withColumns(part_columns)
            .withColumn("msg_value", value)
            .drop("envelope", *part_columns)
        )

    def decode(self, entries: DataFrame) -> DataFrame:
        """Decode entries and add ``schema_id`` and any extra schema fields. Rejects are ``bad_frame`` or ``malformed``."""
        standard_schema = self.schema.standard_part
        extra_columns = {}
        for field in (
            field
            for field in self.schema.manifest
            if field not in standard_schema.manifest
        ):
            extra_columns[field.column] = when(
                isnull("envelope.record"), col("envelope.manifest")[field.column]
            )
        for field in (
            field for field in self.schema.record if field not in standard_schema.record
        ):
            manifest_value = extra_columns.get(field.column, lit(None))
            extra_columns[field.column] = coalesce(
                col("envelope.record")[field.column], manifest_value
            )
        parsed = self.open_envelopes(entries).withColumns(extra_columns)
        return _route_by_presence(
            parsed.withColumnRenamed("envelope", "_body"), col("status")
        )

    def encode(self, messages: DataFrame, topics: Sequence[str] = ()) -> DataFrame:
        """Encode messages, including extra fields that have a column. Requires a ``topic`` column if ``topics`` is empty."""
        record, manifest = (
            protobuf_wire.write_message(
                [field for field in fields if field.column in messages.columns]
            )
            for fields in (self.schema.record, self.schema.manifest)
        )
        is_data = F.expr("kind = 'data'")
        part_columns = {
            "_record": when(is_data, record),
            "_manifest": when(~is_data, manifest),
        }
        encoded_messages = _encode_for_topics(
            messages.withColumns(part_columns),
            protobuf_wire.write_envelope(*part_columns, self.schema),
            topics,
        )
        empty_headers = F.expr(
            "CAST(array() AS ARRAY<STRUCT<header_key: STRING, header_value: BINARY>>)"
        )
        return _to_log_entries(
            encoded_messages, concat(self._frame_header(), "_encoded"), empty_headers
        ).drop(*part_columns)

    def encode_batch(self, records: str, manifest: str) -> Column:
        """Encode a list of records and a manifest, given as column names, into an archive value."""
        header = STANDARD_FRAME_HEADER.header(self.batch_schema_id)
        return concat(
            lit(header), protobuf_wire.write_batch(records, manifest, self.schema)
        )

    def decode_archive(self, archive: DataFrame) -> DataFrame:
        """Decode ``stored_value`` according to its ``shape`` into ``batch``, which is null if decoding fails."""
        body = STANDARD_FRAME_HEADER.open("stored_value").body
        shape = col("shape")
        return _with_batch(
            archive,
            batch=protobuf_wire.read_batch(when(shape == "batch", body), self.schema),
            manifest=protobuf_wire.read_manifest(
                when(shape == "manifest", body), self.schema
            ),
            records=F.expr(
                "CAST(NULL AS ARRAY<STRUCT<body_producer_id: STRING, payload: STRING>>)"
            ),
        )

    def _has_long_frame(self) -> Column:
        return col("topic").isin(list(self.long_frame_topics))

    def _frame_header(self) -> Column:
        try:
            standard_header = lit(STANDARD_FRAME_HEADER.header(self.schema_id))
        except OverflowError:
            standard_header = raise_error(
                f"schema id {self.schema_id} only fits the long frame"
            )
        return when(
            self._has_long_frame(), lit(LONG_FRAME_HEADER.header(self.schema_id))
        ).otherwise(standard_header)


WireFormat = JsonFormat | ProtobufFormat


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate re-ingested entries by topic, partition and offset."""
    return entries.dropDuplicates(list(ENTRY_ID))


def get_accepted_messages(decoded: DataFrame) -> DataFrame:
    """Return the valid entries as typed messages, with the ``message_log`` table's columns plus ``topic``."""
    return decoded.filter("status = 'ok'").selectExpr(
        "topic",
        "log_offset AS seq",
        "log_partition",
        "producer_id",
        "log_ts AS ts",
        "arrived_at",
        *MESSAGE_FIELDS,
    )


def get_rejected_entries(decoded: DataFrame) -> DataFrame:
    """Return the rejected entries with their raw columns and a ``reason``. Tombstones are excluded."""
    detail_columns = [
        name for name in ("producer_id", "type_name") if name in decoded.columns
    ]
    return decoded.filter(IS_REJECTED).selectExpr(
        *RAW_COLUMNS, *detail_columns, "status AS reason"
    )


def fail_on_rejects(decoded: DataFrame) -> DataFrame:
    """Fail the job on a rejected entry, reporting its status, topic, partition and offset."""
    error_message = "concat(status, ' entry in topic ', topic, ', partition ', log_partition, ', at offset ', log_offset)"
    return decoded.withColumn(
        "status", F.expr(f"if({IS_REJECTED}, raise_error({error_message}), status)")
    )


def _route_by_presence(parsed: DataFrame, status: Column) -> DataFrame:
    """Flatten ``_body``, treating it as data if it has a record, otherwise as a manifest if it has one."""
    is_data = "_body.record IS NOT NULL"
    field_exprs = {
        "producer_id": "make_valid_utf8(string(msg_key))",
        "kind": f"CASE WHEN {is_data} THEN 'data' WHEN _body.manifest IS NOT NULL THEN 'manifest' "
        "WHEN status = 'ok' THEN 'unknown' END",
        "body_producer_id": f"if({is_data}, _body.record.body_producer_id, _body.manifest.body_producer_id)",
        "payload": "_body.record.payload",
        "total_records": f"if({is_data}, NULL, _body.manifest.total_records)",
        "created_ms": f"if({is_data}, NULL, _body.manifest.created_ms)",
    }
    flattened_columns = {name: F.expr(expr) for name, expr in field_exprs.items()}
    return (
        parsed.withColumn("status", status).withColumns(flattened_columns).drop("_body")
    )


def _encode_for_topics(
    messages: DataFrame, encoded: Column, topics: Sequence[str]
) -> DataFrame:
    """Add ``_encoded``, evaluated once per message before fanning out to ``topics``."""
    if not topics:
        return messages.withColumn("_encoded", encoded)
    return with_column_evaluated_once(messages, "_encoded", encoded).withColumn(
        "topic", explode(lit(list(topics)))
    )


def _to_log_entries(messages: DataFrame, value: Column, headers: Column) -> DataFrame:
    entry_columns = {
        "msg_key": F.expr("binary(producer_id)"),
        "msg_value": value,
        "headers": headers,
    }
    return messages.withColumns(entry_columns).drop("_encoded")


def _with_batch(
    archive: DataFrame, batch: Column, manifest: Column, records: Column
) -> DataFrame:
    """Add ``batch``, wrapping a standalone manifest as a batch with no records, and standalone records as one with no manifest."""
    decoded = with_column_evaluated_once(
        archive,
        "_read",
        struct(
            batch.alias("batch"), manifest.alias("manifest"), records.alias("records")
        ),
    )
    is_valid_standalone = "_read.manifest IS NOT NULL OR forall(_read.records, record -> record IS NOT NULL)"
    standalone_batch = "struct(coalesce(_read.records, array()) AS records, _read.manifest AS manifest)"
    return decoded.withColumn(
        "batch", F.expr(f"if({is_valid_standalone}, {standalone_batch}, _read.batch)")
    ).drop("_read")
