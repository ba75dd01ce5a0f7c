"""Strict parsing and serialization of typed JSON using only built-in expressions.

``from_json`` is too permissive for a wire format: it coerces numbers to strings and ignores
trailing text. Values are parsed as variants instead, which preserve each property's type.

Readers return null for values that do not match their schema. Readers and writers share three schemas:

* record: ``STRUCT<body_producer_id, payload>``
* manifest: ``STRUCT<body_producer_id, total_records, created_ms>``
* batch: ``STRUCT<records: ARRAY<record>, manifest>``
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

from waybill.plans.staging import with_column_evaluated_once

# Names defined by the wire format.
TYPE_PROPERTY = "@class"
TYPE_HEADER = "__TypeId__"
LIST_TYPE = "java.util.ArrayList"
TRUSTED_PREFIX = "example.batch.dtos."

# Limits of Spark's JSON parser; these are not configurable.
MAX_TEXT_BYTES = 20_000_000
MAX_NAME_LENGTH = 50_000
MAX_DIGITS = 1_000
MAX_DEPTH = 999

_KEEP_NULLS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class TypeNames:
    """Fully qualified record, manifest and batch type names under a trusted prefix."""

    prefix: str = TRUSTED_PREFIX

    @property
    def record(self) -> str:
        return f"{self.prefix}DataRecord"

    @property
    def manifest(self) -> str:
        return f"{self.prefix}MetadataRecord"

    @property
    def batch(self) -> str:
        return f"{self.prefix}BatchRecord"


def with_parsed_json(df: DataFrame, source: Column, output_col: str) -> DataFrame:
    """Parse ``source`` into a variant column that is null unless the input is exactly one valid UTF-8 JSON value.

    The parser stops after the first value. To detect trailing text, the input is wrapped in an array with
    its own hash appended as a sentinel: the hash is the second element only if the input is one complete
    value. As a side effect, this allows duplicate variant keys in the Spark session (the last value is used).
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(source)
    text = try_validate_utf8(source.cast("string"))
    parsed_array = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_single_value = try_variant_get("_listed", "$[1]", "bigint") == sentinel
    value = when(is_single_value, try_variant_get("_listed", "$[0]", "variant"))
    return with_column_evaluated_once(
        with_column_evaluated_once(df, "_listed", parsed_array), output_col, value
    ).drop("_listed")


def exceeds_parser_limits(source: Column) -> Column:
    """Check whether unparseable text exceeds the parser's size or depth limits, and so may still be valid JSON."""
    text = make_valid_utf8(source.cast("string"))
    text_without_strings = regexp_replace(text, r'(?s)"(?:[^"\\]++|\\.)*+"?', "")
    brackets = regexp_extract_all(text_without_strings, lit(r"[\[\]{}]"), 0)

    def update_depth(depth: Column, bracket: Column) -> Column:
        return (
            when(depth > MAX_DEPTH, depth)
            .when(bracket.isin("[", "{"), depth + 1)
            .otherwise(depth - 1)
        )

    depth = aggregate(brackets, lit(0), update_depth)
    long_name_regex = rf'"[^"]{{{MAX_NAME_LENGTH},}}+"\s*:'
    long_number_regex = rf"(?<![0-9.])[0-9.]{{{MAX_DIGITS}}}"
    return (length(source) > MAX_DEPTH) & (
        (length(source) > MAX_TEXT_BYTES)
        | (depth > MAX_DEPTH)
        | text.rlike(long_name_regex)
        | text_without_strings.rlike(long_number_regex)
    )


def is_object(value: Column) -> Column:
    """Check whether a variant is an object, the only variant type that can be cast to a struct."""
    return try_variant_get(value, "$", "struct<any: int>").isNotNull()


def get_declared_type(value: Column) -> Column:
    """Return the object's ``@class`` property, or null if it is not a string."""
    return when(
        _get_property_type(value, TYPE_PROPERTY) == "STRING",
        _get_property(value, TYPE_PROPERTY, "string"),
    )


def get_header_type(headers: Column) -> Column:
    """Return the value of an entry's last type header."""
    type_headers = F.filter(headers, lambda header: header.header_key == TYPE_HEADER)
    return make_valid_utf8(
        try_element_at(type_headers, lit(-1)).header_value.cast("string")
    )


def read_record(value: Column) -> Column:
    """Parse a record without checking its declared type."""
    return when(
        _is_string_or_null(value, "producerId") & _is_string_or_null(value, "payload"),
        struct(
            _get_property(value, "producerId", "string").alias("body_producer_id"),
            _get_property(value, "payload", "string").alias("payload"),
        ),
    )


def read_manifest(value: Column) -> Column:
    """Parse a manifest without checking its declared type. Missing numeric fields default to 0."""
    return when(
        _is_string_or_null(value, "producerId")
        & _is_integer_or_null(value, "totalRecords", "int")
        & _is_integer_or_null(value, "creationTimestamp", "bigint"),
        struct(
            _get_property(value, "producerId", "string").alias("body_producer_id"),
            coalesce(_get_property(value, "totalRecords", "int"), lit(0)).alias(
                "total_records"
            ),
            coalesce(_get_property(value, "creationTimestamp", "bigint"), lit(0)).alias(
                "created_ms"
            ),
        ),
    )


def read_typed_record(value: Column, type_names: TypeNames) -> Column:
    """Parse a record if the object declares the record type."""
    return when(_declares_type(value, type_names.record), read_record(value))


def read_typed_manifest(value: Column, type_names: TypeNames) -> Column:
    """Parse a manifest if the object declares the manifest type."""
    return when(_declares_type(value, type_names.manifest), read_manifest(value))


def read_typed_list(value: Column, type_names: TypeNames) -> Column:
    """Parse the records in ``[list type, [record, ...]]``, returning null if any element is invalid."""
    is_typed_list = (try_variant_get(value, "$[0]", "string") == LIST_TYPE) & isnull(
        try_variant_get(value, "$[2]", "variant")
    )
    items = try_variant_get(value, "$[1]", "array<variant>")
    records = transform(items, lambda item: read_typed_record(item, type_names))
    return when(
        is_typed_list,
        _null_unless(
            records, lambda parsed: forall(parsed, lambda record: record.isNotNull())
        ),
    )


def read_typed_batch(value: Column, type_names: TypeNames) -> Column:
    """Parse a batch. A missing record list defaults to empty and a missing manifest to null."""
    parsed_records = read_typed_list(
        _get_property(value, "dataRecordList", "variant"), type_names
    )
    records = when(_is_null_or_missing(value, "dataRecordList"), array()).otherwise(
        parsed_records
    )
    manifest = read_typed_manifest(
        _get_property(value, "metadataRecord", "variant"), type_names
    )
    is_manifest_missing = _is_null_or_missing(value, "metadataRecord")
    batch = _null_unless(
        struct(records.alias("records"), manifest.alias("manifest")),
        lambda parsed: parsed.records.isNotNull()
        & (parsed.manifest.isNotNull() | is_manifest_missing),
    )
    return when(_declares_type(value, type_names.batch), batch)


def write_record(record: Column, type_names: TypeNames) -> Column:
    """Serialize a record to JSON, preserving null string fields."""
    return to_json(_build_record_struct(record, type_names), _KEEP_NULLS)


def write_manifest(manifest: Column, type_names: TypeNames) -> Column:
    """Serialize a manifest to JSON, writing null numeric fields as 0."""
    properties = struct(
        lit(type_names.manifest).alias(TYPE_PROPERTY),
        manifest.body_producer_id.alias("producerId"),
        coalesce(manifest.total_records, lit(0)).alias("totalRecords"),
        coalesce(manifest.created_ms, lit(0)).alias("creationTimestamp"),
    )
    return to_json(properties, _KEEP_NULLS)


def write_list(records: Column, type_names: TypeNames) -> Column:
    """Serialize records to JSON as ``[list type, [record, ...]]``."""
    records_json = to_json(
        transform(records, lambda record: _build_record_struct(record, type_names)),
        _KEEP_NULLS,
    )
    return concat(lit(f'["{LIST_TYPE}",'), records_json, lit("]"))


def write_batch(records: Column, manifest: Column, type_names: TypeNames) -> Column:
    """Serialize an array of records and a nullable manifest as a JSON batch."""
    return concat(
        lit(f'{{"{TYPE_PROPERTY}":{json.dumps(type_names.batch)},"dataRecordList":'),
        write_list(records, type_names),
        lit(',"metadataRecord":'),
        when(manifest.isNull(), "null").otherwise(write_manifest(manifest, type_names)),
        lit("}"),
    )


def _build_record_struct(record: Column, type_names: TypeNames) -> Column:
    return struct(
        lit(type_names.record).alias(TYPE_PROPERTY),
        record.body_producer_id.alias("producerId"),
        record.payload.alias("payload"),
    )


def _get_property(value: Column, name: str, sql_type: str) -> Column:
    return try_variant_get(value, f'$["{name}"]', sql_type)


def _get_property_type(value: Column, name: str) -> Column:
    return coalesce(
        schema_of_variant(_get_property(value, name, "variant")), lit("VOID")
    )


def _declares_type(value: Column, type_name: str) -> Column:
    return _get_property(value, TYPE_PROPERTY, "string") == type_name


def _is_null_or_missing(value: Column, name: str) -> Column:
    property_value = _get_property(value, name, "variant")
    return isnull(property_value) | is_variant_null(property_value)


def _is_string_or_null(value: Column, name: str) -> Column:
    return _get_property_type(value, name).isin("STRING", "VOID")


def _is_integer_or_null(value: Column, name: str, sql_type: str) -> Column:
    is_valid_integer = (_get_property_type(value, name) == "BIGINT") & isnotnull(
        _get_property(value, name, sql_type)
    )
    return is_valid_integer | _is_null_or_missing(value, name)


def _null_unless(expr: Column, predicate) -> Column:
    """Return ``expr`` if it satisfies ``predicate`` and null otherwise, evaluating ``expr`` only once."""
    return get(F.filter(array(expr), predicate), 0)
