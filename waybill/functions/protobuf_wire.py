"""Framed Protobuf codec using the record, manifest and batch schemas of :mod:`waybill.functions.json_wire`.

Encoding and framing use built-in expressions. Untrusted bytes are decoded by the ``protobuf``
package in an Arrow UDF, because Spark's own Protobuf module is not bundled with its distribution.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, expr
from pyspark.sql.pandas.types import from_arrow_type

from waybill.functions.protobuf_schema import SCALAR_TYPES, Field, Schema

_VARINT, _LENGTH_DELIMITED = 0, 2


@dataclass(frozen=True)
class FrameHeader:
    """Schema registry message header: a zero magic byte, a signed big-endian schema ID and a suffix."""

    id_bytes: int
    suffix: bytes = b""

    @property
    def size(self) -> int:
        """The header length in bytes."""
        return 1 + self.id_bytes + len(self.suffix)

    def header(self, schema_id: int) -> bytes:
        """Return the header bytes for ``schema_id``."""
        return (
            b"\x00"
            + schema_id.to_bytes(self.id_bytes, "big", signed=True)
            + self.suffix
        )

    def open(self, value_col: str) -> Column:
        """Split a binary column into ``STRUCT<schema_id, body>``; return null if the header is truncated or invalid."""
        has_valid_header = (
            f"length({value_col}) >= {self.size} AND substring({value_col}, 1, 1) = X'00' "
            f"AND substring({value_col}, {2 + self.id_bytes}, {len(self.suffix)}) = X'{self.suffix.hex()}'"
        )
        sign_extension_bits = 64 - 8 * self.id_bytes
        raw_id = (
            f"bigint(conv(hex(substring({value_col}, 2, {self.id_bytes})), 16, -10))"
        )
        schema_id = f"shiftright(shiftleft({raw_id}, {sign_extension_bits}), {sign_extension_bits})"
        body = f"substring({value_col}, {self.size + 1})"
        return expr(
            f"if({has_valid_header}, struct({schema_id} AS schema_id, {body} AS body), NULL)"
        )


STANDARD_FRAME_HEADER = FrameHeader(id_bytes=4, suffix=b"\x00")
LONG_FRAME_HEADER = FrameHeader(id_bytes=8)


def read_envelope(body: Column, schema: Schema) -> Column:
    """Decode an envelope into ``STRUCT<record, manifest>`` with all schema fields.

    Missing submessages and malformed input decode to null.
    """
    (record_type, convert_record), (manifest_type, convert_manifest) = (
        _build_struct_converter(schema.record),
        _build_struct_converter(schema.manifest),
    )
    return _parse(
        body,
        schema,
        "Envelope",
        pa.struct([("record", record_type), ("manifest", manifest_type)]),
        lambda envelope: (
            convert_record(envelope.data) if envelope.HasField("data") else None,
            (
                convert_manifest(envelope.metadata)
                if envelope.HasField("metadata")
                else None
            ),
        ),
    )


def read_manifest(body: Column, schema: Schema) -> Column:
    """Decode a manifest's standard fields, returning null for malformed input."""
    return _parse(
        body,
        schema,
        "MetadataRecord",
        *_build_struct_converter(schema.standard_part.manifest),
    )


def read_batch(body: Column, schema: Schema) -> Column:
    """Decode a batch's standard fields, returning null for malformed input. The manifest is nullable."""
    standard_schema = schema.standard_part
    (record_type, convert_record), (manifest_type, convert_manifest) = (
        _build_struct_converter(standard_schema.record),
        _build_struct_converter(standard_schema.manifest),
    )
    return _parse(
        body,
        schema,
        "BatchRecord",
        pa.struct([("records", pa.list_(record_type)), ("manifest", manifest_type)]),
        lambda batch: (
            list(map(convert_record, batch.dataRecordList)),
            (
                convert_manifest(batch.metadataRecord)
                if batch.HasField("metadataRecord")
                else None
            ),
        ),
    )


def write_message(fields: Sequence[Field], struct_col: str = "") -> Column:
    """Encode a record or manifest in canonical form from top-level columns, or from ``struct_col`` if given."""
    return expr(_encode_message(fields, struct_col))


def write_envelope(record_col: str, manifest_col: str, schema: Schema) -> Column:
    """Wrap encoded record and manifest columns in an envelope, omitting null submessages."""
    parts = sorted(
        {
            schema.envelope_record: record_col,
            schema.envelope_manifest: manifest_col,
        }.items()
    )
    return concat(
        *(
            expr(f"coalesce({_encode_embedded_message(field_number, encoded)}, X'')")
            for field_number, encoded in parts
        )
    )


def write_batch(records_col: str, manifest_col: str, schema: Schema) -> Column:
    """Encode a batch from a record array column and a nullable manifest column."""
    standard_schema = schema.standard_part
    encoded_record = _encode_message(standard_schema.record, "item")
    encoded_manifest = _encode_message(standard_schema.manifest, "item")
    parts = {
        schema.batch_records: f"transform({records_col}, item -> {encoded_record})",
        schema.batch_manifest: f"transform(array_compact(array({manifest_col})), item -> {encoded_manifest})",
    }
    return concat(
        *(
            expr(_encode_repeated_field(field_number, encoded))
            for field_number, encoded in sorted(parts.items())
        )
    )


def get_message_class(name: str, schema: Schema = Schema()) -> type:
    """Build the Python class for the named message in ``schema``."""
    try:
        from google.protobuf import descriptor_pb2, message_factory
    except ImportError as exc:
        raise ImportError(
            "reading Protobuf needs the 'protobuf' package on every executor"
        ) from exc

    field_proto = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="batches.proto", syntax="proto3"
    )
    for message_name, fields in schema.messages.items():
        message = file_proto.message_type.add(name=message_name)
        for field_name, field_type, field_number in fields:
            repeated, _, type_name = field_type.rpartition(" ")
            label = (
                field_proto.LABEL_REPEATED if repeated else field_proto.LABEL_OPTIONAL
            )
            field = message.field.add(name=field_name, number=field_number, label=label)
            if type_name in SCALAR_TYPES:
                field.type = field_proto.Type.Value(f"TYPE_{type_name.upper()}")
            else:
                field.type, field.type_name = field_proto.TYPE_MESSAGE, f".{type_name}"
    return message_factory.GetMessages([file_proto])[name]


def _parse(
    body: Column,
    schema: Schema,
    message_name: str,
    result_type: pa.DataType,
    to_row: Callable,
) -> Column:
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from_bytes = get_message_class(message_name, schema).FromString
        from google.protobuf.message import DecodeError

        def decode_row(encoded: bytes | None) -> tuple | None:
            try:
                return None if encoded is None else to_row(from_bytes(encoded))
            except (DecodeError, UnicodeDecodeError):
                return None

        for batch in batches:
            yield pa.array(
                [
                    decode_row(encoded)
                    for encoded in batch.to_numpy(zero_copy_only=False)
                ],
                result_type,
            )

    return arrow_udf(parse, from_arrow_type(result_type))(body)


def _build_struct_converter(fields: Sequence[Field]) -> tuple[pa.DataType, Callable]:
    """Return the Arrow struct type for ``fields`` and a function that extracts their values from a parsed message."""
    struct_type = pa.struct(
        [(field.column, pa.type_for_alias(field.type)) for field in fields]
    )
    return struct_type, attrgetter(*(field.name for field in fields))


def _encode_message(fields: Sequence[Field], struct_col: str) -> str:
    def encode_field(field: Field) -> str:
        value = f"{struct_col}.`{field.column}`" if struct_col else f"`{field.column}`"
        return (
            _encode_string_field(field.number, value)
            if field.type == "string"
            else _encode_integer_field(field.number, value)
        )

    return f"concat({', '.join(map(encode_field, sorted(fields, key=attrgetter('number'))))})"


def _encode_string_field(field_number: int, value: str) -> str:
    tag = _encode_tag(field_number, _LENGTH_DELIMITED)
    length_prefix = _encode_varint(f"octet_length({value})")
    return f"if({value} != '', concat({tag}, {length_prefix}, binary({value})), X'')"


def _encode_integer_field(field_number: int, value: str) -> str:
    return f"if({value} != 0, concat({_encode_tag(field_number, _VARINT)}, {_encode_varint(f'bigint({value})')}), X'')"


def _encode_repeated_field(field_number: int, encoded_items: str) -> str:
    """Encode a repeated field via hex, because Spark can join string arrays in one pass but not binary arrays."""
    return f"unhex(array_join(transform({encoded_items}, encoded -> hex({_encode_embedded_message(field_number, 'encoded')})), ''))"


def _encode_embedded_message(field_number: int, encoded: str) -> str:
    return f"concat({_encode_tag(field_number, _LENGTH_DELIMITED)}, {_encode_varint(f'length({encoded})')}, {encoded})"


def _encode_tag(field_number: int, wire_type: int) -> str:
    tag = field_number << 3 | wire_type
    groups = [tag >> shift & 127 for shift in range(0, tag.bit_length(), 7)]
    return f"X'{bytes([*(group | 128 for group in groups[:-1]), groups[-1]]).hex()}'"


def _encode_varint(value: str) -> str:
    """Encode a varint: 7 bits per byte, least significant first, with the continuation bit on all but the last byte.

    Unrolling the loop would make the generated method too large for the JVM to compile.
    """
    remaining_bits = f"shiftrightunsigned({value}, done)"
    byte_expr = _encode_byte(
        f"{remaining_bits} & 127 | if(({remaining_bits} & -128) = 0, 0, 128)"
    )
    multi_byte_expr = f"aggregate(sequence(0, length(bin({value})) - 1, 7), X'', (bytes, done) -> concat(bytes, {byte_expr}))"
    return f"if({value} BETWEEN 0 AND 127, {_encode_byte(value)}, {multi_byte_expr})"


def _encode_byte(value: str) -> str:
    return f"substring(X'{bytes(range(256)).hex()}', int({value}) + 1, 1)"
