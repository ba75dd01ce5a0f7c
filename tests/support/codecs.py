"""Single-value reference codecs for the wire formats, built on ``json`` and the ``protobuf`` package."""

from __future__ import annotations

import json

from google.protobuf.message import DecodeError

from waybill.functions.protobuf_wire import get_message_class

TYPE_PREFIX = "example.batch.dtos."
RECORD, MANIFEST, BATCH = (
    TYPE_PREFIX + name for name in ("DataRecord", "MetadataRecord", "BatchRecord")
)

Envelope, Manifest, Batch = (
    get_message_class(name) for name in ("Envelope", "MetadataRecord", "BatchRecord")
)

_NULL_FIELDS = dict.fromkeys(
    ("kind", "body_producer_id", "payload", "total_records", "created_ms")
)


def text(raw: bytes | None) -> str | None:
    return None if raw is None else raw.decode(errors="replace")


def encode_frame_header(topic: str, schema_id: int) -> bytes:
    if topic == "proto_v2":
        return b"\x00" + schema_id.to_bytes(8, signed=True)
    return b"\x00" + schema_id.to_bytes(4, signed=True) + b"\x00"


def encode_envelope(message: dict) -> bytes:
    if message["kind"] == "data":
        fields = {
            "data": {
                "producerId": message["body_producer_id"],
                "payload": message["payload"],
            }
        }
    else:
        manifest_values = (
            message[name]
            for name in ("body_producer_id", "total_records", "created_ms")
        )
        fields = {"metadata": _manifest_fields(*manifest_values)}
    return Envelope(**fields).SerializeToString()


def encode_manifest(producer_id, total_records, created_ms) -> bytes:
    return Manifest(
        **_manifest_fields(producer_id, total_records, created_ms)
    ).SerializeToString()


def encode_batch(records: list[tuple], manifest: tuple | None) -> bytes:
    data_records = [
        {"producerId": producer_id, "payload": payload}
        for producer_id, payload in records
    ]
    return Batch(
        dataRecordList=data_records,
        metadataRecord=manifest and _manifest_fields(*manifest),
    ).SerializeToString()


def decode_proto_entry(entry: dict) -> dict:
    value = entry["msg_value"]
    defaults = {**_NULL_FIELDS, "schema_id": None}
    if value is None:
        return {**defaults, "status": "tombstone"}
    schema_id = int.from_bytes(
        value[1 : 9 if entry["topic"] == "proto_v2" else 5], signed=True
    )
    if not value.startswith(header := encode_frame_header(entry["topic"], schema_id)):
        return {**defaults, "status": "bad_frame"}
    try:
        envelope = Envelope.FromString(value[len(header) :])
    except DecodeError:
        return {**defaults, "status": "malformed"}
    fields = {"kind": "unknown"}
    if envelope.HasField("data"):
        fields = _as_data(envelope.data.producerId, envelope.data.payload)
    elif envelope.HasField("metadata"):
        fields = _as_manifest(*_decode_proto_manifest(envelope.metadata))
    return {**defaults, **fields, "status": "ok", "schema_id": schema_id}


def decode_json_entry(entry: dict) -> dict:
    def build_result(status: str, type_name: str | None = None, **fields) -> dict:
        return {**_NULL_FIELDS, **fields, "status": status, "type_name": type_name}

    if entry["msg_value"] is None:
        return build_result("tombstone")
    try:
        value = parse_strict_json(entry["msg_value"])
        _require(isinstance(value, dict))
    except ValueError:
        return build_result("malformed")
    type_headers = [
        header["header_value"]
        for header in entry["headers"] or []
        if header["header_key"] == "__TypeId__"
    ]
    type_name = (
        text(type_headers[-1])
        if type_headers and type_headers[-1] is not None
        else value.get("@class")
    )
    if not isinstance(type_name, str):
        return build_result("untyped")
    if not type_name.startswith(TYPE_PREFIX):
        return build_result("untrusted", type_name)
    try:
        if type_name == RECORD:
            return build_result(
                "ok", type_name, **_as_data(*_decode_json_record(value))
            )
        if type_name == MANIFEST:
            return build_result(
                "ok", type_name, **_as_manifest(*_decode_json_manifest(value))
            )
    except ValueError:
        return build_result("bad_field", type_name)
    return build_result("ok", type_name, kind="unknown")


def decode_archived(
    wire_format: str, shape: str, raw: bytes | None
) -> tuple[list, tuple | None] | None:
    """Decode an archived value into (records, manifest), or return None if it cannot be decoded."""
    try:
        _require(raw is not None and wire_format in ("json", "proto"))
        return (
            _decode_json_shape(shape, parse_strict_json(raw))
            if wire_format == "json"
            else _decode_proto_shape(shape, raw)
        )
    except (ValueError, DecodeError):
        return None


def parse_strict_json(raw: bytes):
    return json.loads(raw.decode(), parse_constant=lambda _: _require(False))


def _decode_json_shape(shape: str, value) -> tuple[list, tuple | None]:
    if shape == "record":
        return [_decode_json_record(_require_type(value, RECORD))], None
    if shape == "manifest":
        return [], _decode_json_manifest(_require_type(value, MANIFEST))
    if shape == "list":
        _require(isinstance(value, list) and len(value) == 2)
        _require(value[0] == "java.util.ArrayList" and isinstance(value[1], list))
        return [
            _decode_json_record(_require_type(item, RECORD)) for item in value[1]
        ], None
    _require(shape == "batch")
    records = _require_type(value, BATCH).get("dataRecordList")
    manifest = value.get("metadataRecord")
    return (
        [] if records is None else _decode_json_shape("list", records)[0],
        None if manifest is None else _decode_json_shape("manifest", manifest)[1],
    )


def _decode_proto_shape(shape: str, raw: bytes) -> tuple[list, tuple | None]:
    _require(len(raw) >= 6 and raw[0] == raw[5] == 0 and shape in ("batch", "manifest"))
    if shape == "manifest":
        return [], _decode_proto_manifest(Manifest.FromString(raw[6:]))
    batch = Batch.FromString(raw[6:])
    manifest = (
        _decode_proto_manifest(batch.metadataRecord)
        if batch.HasField("metadataRecord")
        else None
    )
    return [
        (record.producerId, record.payload) for record in batch.dataRecordList
    ], manifest


def _decode_json_record(value: dict) -> tuple:
    return _get_json_string(value, "producerId"), _get_json_string(value, "payload")


def _decode_json_manifest(value: dict) -> tuple:
    int_values = _get_json_int(value, "totalRecords", 31), _get_json_int(
        value, "creationTimestamp", 63
    )
    return _get_json_string(value, "producerId"), *int_values


def _get_json_string(value: dict, name: str) -> str | None:
    _require(isinstance(value.get(name), str | None))
    return value.get(name)


def _get_json_int(value: dict, name: str, bits: int) -> int:
    number = 0 if value.get(name) is None else value[name]
    _require(type(number) is int and -(2**bits) <= number < 2**bits)
    return number


def _require_type(value, type_name: str) -> dict:
    _require(isinstance(value, dict) and value.get("@class") == type_name)
    return value


def _decode_proto_manifest(message) -> tuple:
    return message.producerId, message.totalRecords, message.creationTimestamp


def _manifest_fields(producer_id, total_records, created_ms) -> dict:
    return {
        "producerId": producer_id,
        "totalRecords": total_records,
        "creationTimestamp": created_ms,
    }


def _as_data(producer_id, payload) -> dict:
    return {"kind": "data", "body_producer_id": producer_id, "payload": payload}


def _as_manifest(producer_id, total_records, created_ms) -> dict:
    fields = {"total_records": total_records, "created_ms": created_ms}
    return {"kind": "manifest", "body_producer_id": producer_id, **fields}


def _require(condition: bool) -> None:
    if not condition:
        raise ValueError("not of the wire format")
