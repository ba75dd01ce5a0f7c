"""Protobuf message schemas, whose field numbers vary by deployment."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

# Field names and types required in every schema, and the columns they map to.
_FIELD_TO_COLUMN = {
    "producerId": "body_producer_id",
    "totalRecords": "total_records",
    "creationTimestamp": "created_ms",
}
_RECORD_TYPES = {"producerId": "string", "payload": "string"}
_MANIFEST_TYPES = {
    "producerId": "string",
    "totalRecords": "int32",
    "creationTimestamp": "int64",
}

SCALAR_TYPES = ("string", "int32", "int64")


class Field(NamedTuple):
    """A proto3 field."""

    name: str
    type: str
    number: int

    @property
    def column(self) -> str:
        """The field's column name in typed messages."""
        return _FIELD_TO_COLUMN.get(self.name, self.name)


@dataclass(frozen=True)
class Schema:
    """Record and manifest definitions, and their field numbers in the envelope and batch messages.

    Additional fields may use any of the :data:`SCALAR_TYPES` and map to columns of the same name.
    """

    record: tuple[Field, ...] = (
        Field("producerId", "string", 1),
        Field("payload", "string", 2),
    )
    manifest: tuple[Field, ...] = (
        Field("producerId", "string", 1),
        Field("totalRecords", "int32", 2),
        Field("creationTimestamp", "int64", 3),
    )
    envelope_manifest: int = 1
    envelope_record: int = 2
    batch_records: int = 1
    batch_manifest: int = 2

    def __post_init__(self) -> None:
        for fields, required in (
            (self.record, _RECORD_TYPES),
            (self.manifest, _MANIFEST_TYPES),
        ):
            if missing := required.items() - {field[:2] for field in fields}:
                raise ValueError(f"the schema lacks the fields {sorted(missing)}")
            if unsupported := [
                field for field in fields if field.type not in SCALAR_TYPES
            ]:
                raise ValueError(
                    f"only the types {SCALAR_TYPES} are supported, not {unsupported}"
                )

    @classmethod
    def from_descriptor(cls, descriptor_set: bytes) -> Schema:
        """Build a schema from ``protoc --descriptor_set_out`` output. Messages are matched by their field names."""
        from google.protobuf.descriptor_pb2 import (
            FieldDescriptorProto,
            FileDescriptorSet,
        )

        def parse_field(field) -> Field:
            repeated_prefix = "repeated " * (
                field.label == FieldDescriptorProto.LABEL_REPEATED
            )
            type_name = (
                FieldDescriptorProto.Type.Name(field.type).removeprefix("TYPE_").lower()
            )
            return Field(field.name, repeated_prefix + type_name, field.number)

        files = FileDescriptorSet.FromString(descriptor_set).file
        message_types = [message for file in files for message in file.message_type]
        messages = [
            {field.name: parse_field(field) for field in message.field}
            for message in message_types
        ]

        def find_message_with_fields(*names: str) -> dict[str, Field]:
            return next(
                (fields for fields in messages if fields.keys() >= set(names)), {}
            )

        if not (envelope := find_message_with_fields("metadata", "data")):
            raise ValueError(
                "the descriptor has no envelope with the fields 'metadata' and 'data'"
            )
        record, manifest = (
            tuple(find_message_with_fields(*names).values())
            for names in (_RECORD_TYPES, _MANIFEST_TYPES)
        )
        batch = find_message_with_fields("dataRecordList", "metadataRecord")
        batch_field_numbers = (
            (batch["dataRecordList"].number, batch["metadataRecord"].number)
            if batch
            else ()
        )
        return cls(
            record,
            manifest,
            envelope["metadata"].number,
            envelope["data"].number,
            *batch_field_numbers,
        )

    @property
    def messages(self) -> dict[str, tuple[Field, ...]]:
        """A mapping from each message name to its fields."""
        return {
            "DataRecord": self.record,
            "MetadataRecord": self.manifest,
            "Envelope": (
                Field("metadata", "MetadataRecord", self.envelope_manifest),
                Field("data", "DataRecord", self.envelope_record),
            ),
            "BatchRecord": (
                Field("dataRecordList", "repeated DataRecord", self.batch_records),
                Field("metadataRecord", "MetadataRecord", self.batch_manifest),
            ),
        }

    @property
    def standard_part(self) -> Schema:
        """A copy of this schema with only the standard fields, in canonical order."""

        def select_fields(
            fields: tuple[Field, ...], names: dict[str, str]
        ) -> tuple[Field, ...]:
            return tuple(
                field for name in names for field in fields if field.name == name
            )

        return replace(
            self,
            record=select_fields(self.record, _RECORD_TYPES),
            manifest=select_fields(self.manifest, _MANIFEST_TYPES),
        )
