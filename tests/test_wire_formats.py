"""Tests for wire formats against literal bytes, since a round trip hides symmetric encode and decode bugs."""

from __future__ import annotations

import json

import pytest
from google.protobuf.descriptor_pb2 import FileDescriptorSet
from pyspark.errors import SparkRuntimeException

from tests.support import codecs
from tests.support.scripts import create_table_df, collect_sorted_tuples
from waybill.functions.protobuf_schema import Schema
from waybill.functions.protobuf_wire import get_message_class
from waybill.operators.formats import (
    RAW_COLUMNS,
    JsonFormat,
    ProtobufFormat,
    fail_on_rejects,
)
from waybill.queries.wire import RENUMBERED_SCHEMA
from waybill.sources import kafka

MESSAGE_SCHEMA = (
    "topic STRING, producer_id STRING, kind STRING, body_producer_id STRING, "
    "payload STRING, total_records INT, created_ms BIGINT"
)


def create_entries_df(spark, values: list[bytes], topic: str = "json"):
    rows = [
        {"topic": topic, "log_partition": 3, "log_offset": offset, "msg_value": raw}
        for offset, raw in enumerate(values)
    ]
    return create_table_df(spark, "json_log", rows)


def test_protobuf_encoding_is_canonical(spark):
    expected = {
        (
            "proto",
            "k",
            "data",
            "a",
            "é",
            None,
            None,
        ): "00 0000012c 00 1207 0a0161 1202c3a9",
        ("proto", "k", "data", None, "", 5, 5): "00 0000012c 00 1200",
        ("proto", "k", "manifest", "", None, 0, None): "00 0000012c 00 0a00",
        (
            "proto_v2",
            "k",
            "manifest",
            "a",
            "x",
            300,
            1,
        ): "00 000000000000012c 0a08 0a0161 10ac02 1801",
        (
            "proto",
            "k",
            "manifest",
            None,
            None,
            -1,
            128,
        ): "00 0000012c 00 0a0e 10ffffffffffffffffff01 188001",
    }
    encoded_rows = (
        ProtobufFormat(schema_id=300)
        .encode(spark.createDataFrame(list(expected), MESSAGE_SCHEMA))
        .collect()
    )
    assert {row[:7]: row.msg_value for row in encoded_rows} == {
        row: bytes.fromhex(hex_str) for row, hex_str in expected.items()
    }


def test_varint_encoding_matches_protobuf_library_for_all_lengths(spark):
    boundary_values = [
        2**bits + delta for bits in range(0, 63, 7) for delta in (-1, 0)
    ] + [2**63 - 1, -(2**63)]
    rows = [
        ("proto", "k", "manifest", "a", None, -(2**31), value)
        for value in boundary_values
    ]
    rows += [
        ("proto", "k", "data", "a", "x" * size, None, None)
        for size in (122, 123, 127, 128, 16_384, 2**21)
    ]
    for row in (
        ProtobufFormat().encode(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    ):
        assert row.msg_value == codecs.encode_frame_header(
            "proto", 1
        ) + codecs.encode_envelope(row.asDict())


def test_schema_ids_are_signed_and_framing_depends_on_topic(spark):
    values = [
        bytes.fromhex("00 fffffffe 00 1200"),
        bytes.fromhex("00 8000000001000000 1200"),
    ]
    entries_df = create_entries_df(spark, values, "proto").union(
        create_entries_df(spark, values, "proto_v2")
    )
    assert collect_sorted_tuples(
        ProtobufFormat().decode(entries_df),
        "topic",
        "log_offset",
        "status",
        "schema_id",
    ) == [
        ("proto", 0, "ok", -2),
        ("proto", 1, "bad_frame", None),
        ("proto_v2", 0, "bad_frame", None),
        ("proto_v2", 1, "ok", -(2**63) + 2**24),
    ]


def test_custom_descriptor_determines_field_numbers(spark):
    descriptor_set = FileDescriptorSet()
    get_message_class("Envelope", RENUMBERED_SCHEMA).DESCRIPTOR.file.CopyToProto(
        descriptor_set.file.add()
    )
    wire = ProtobufFormat(
        schema=Schema.from_descriptor(descriptor_set.SerializeToString())
    )
    expected = {
        (
            "proto",
            "k",
            "data",
            "a",
            "b",
            None,
            None,
            "c",
            None,
        ): "00 00000001 00 0a0a 0a0162 120163 8a010161",
        (
            "proto",
            "k",
            "manifest",
            "a",
            None,
            3,
            4,
            None,
            5,
        ): "00 00000001 00 120a 0804 1005 1a0161 a00103",
    }
    messages_df = spark.createDataFrame(
        list(expected), f"{MESSAGE_SCHEMA}, encoding STRING, attempt INT"
    )
    encoded_df = wire.encode(messages_df)
    actual = {row[:9]: row.msg_value for row in encoded_df.collect()}
    assert actual == {row: bytes.fromhex(hex_str) for row, hex_str in expected.items()}
    assert collect_sorted_tuples(
        wire.decode(encoded_df.select("topic", "msg_key", "msg_value")),
        *messages_df.columns,
    ) == list(expected)
    with pytest.raises(ValueError, match="lacks the fields"):
        Schema(record=RENUMBERED_SCHEMA.record[:2])


def test_valid_json_exceeding_parser_limits_is_not_marked_malformed(spark):
    def make_record(payload: str = "", extra: str = '"extra": 0') -> bytes:
        return (
            f'{{"@class": "{codecs.RECORD}", "payload": "{payload}", {extra}}}'.encode()
        )

    expected = {
        make_record("x" * 21_000_000): "over_limit",
        make_record(extra='"deep": ' + "[" * 1_100 + "]" * 1_100): "over_limit",
        make_record(extra='"long": ' + "9" * 1_100): "over_limit",
        make_record(extra=f'"{"n" * 60_000}": 0'): "over_limit",
        make_record("[" * 5_000): "ok",
        # These values are deliberately truncated.
        make_record("[9" * 5_000)[:-20]: "malformed",
        make_record(extra='"wide": [' + "[]," * 2_000): "malformed",
    }
    decoded_df = JsonFormat().decode(create_entries_df(spark, list(expected)))
    assert collect_sorted_tuples(decoded_df, "log_offset", "status") == list(
        enumerate(expected.values())
    )


def test_json_encodes_type_name_in_value_and_header(spark):
    message_df = spark.createDataFrame(
        [("json", "ké", "manifest", None, "ignored", None, 7)], MESSAGE_SCHEMA
    )
    entry = JsonFormat("my.types.").encode(message_df).first()
    expected = {
        "@class": "my.types.MetadataRecord",
        "producerId": None,
        "totalRecords": 0,
        "creationTimestamp": 7,
    }
    assert json.loads(entry.msg_value) == expected
    assert entry.msg_key == "ké".encode()
    assert entry.headers == [("__TypeId__", b"my.types.MetadataRecord")]


def test_trusted_prefix_is_configurable(spark):
    values = [
        b'{"@class":"it\'s.mine.DataRecord","payload":"x"}',
        b'{"@class":"example.batch.dtos.DataRecord"}',
    ]
    decoded_df = JsonFormat("it's.mine.").decode(create_entries_df(spark, values))
    assert collect_sorted_tuples(decoded_df, "log_offset", "status", "payload") == [
        (0, "ok", "x"),
        (1, "untrusted", None),
    ]


def test_fail_on_rejects_reports_topic_partition_and_offset(spark):
    # The second value is deliberately truncated.
    decoded_df = JsonFormat().decode(create_entries_df(spark, [None, b'{"@class":']))
    with pytest.raises(
        SparkRuntimeException,
        match="malformed entry in topic json, partition 3, at offset 1",
    ):
        fail_on_rejects(decoded_df).collect()


@pytest.mark.parametrize(
    "wire, parser", [(JsonFormat(), "parseJson"), (ProtobufFormat(), "ArrowEvalPython")]
)
def test_filtering_decoded_entries_does_not_reparse(spark, wire, parser):
    filtered_df = wire.decode(create_entries_df(spark, [b""]).repartition(2)).filter(
        "status = 'ok' AND kind = 'data'"
    )
    assert (
        filtered_df._jdf.queryExecution().executedPlan().toString().count(parser) == 1
    )


def test_entries_round_trip_through_kafka_connector_schema(spark):
    sent_df = JsonFormat().encode(
        spark.createDataFrame(
            [("json", "k", "data", "k", "x", None, None)], MESSAGE_SCHEMA
        )
    )
    kafka_df = kafka.to_kafka_schema(sent_df).selectExpr(
        "*", "2 AS partition", "9L AS offset", "timestamp_millis(5) AS timestamp"
    )
    assert kafka_df.schema["headers"].dataType.elementType.names == ["key", "value"]
    received_df = kafka.from_kafka_schema(kafka_df)
    assert tuple(received_df.columns) == RAW_COLUMNS
    decoded_df = JsonFormat().decode(received_df)
    assert collect_sorted_tuples(
        decoded_df, "producer_id", "payload", "log_partition", "log_offset"
    ) == [("k", "x", 2, 9)]
